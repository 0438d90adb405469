"""Worked weather examples: every rule of parsing, joining and maxima on small rows.

The station and observation lines below are made up for the tests.
"""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tidewater import schemas
from tidewater.operators import observations as obs_ops
from tidewater.operators import stations as station_ops
from tidewater.operators import weather as weather_ops
from tidewater.plans import weather as weather_jobs
from tidewater.sources import sinks


def station_line(key: str, name: str, country: str) -> str:
    return f"{key} {name:<29} {country}"


def observation_line(key: str, date: str, temperature: str, rest: str = "") -> str:
    return f"{key}  {date}  {temperature:>6}{rest}"


STATION_LINES = [
    "Station list",
    "",
    "KEY          NAME                          CC",
    station_line("100010 99999", "NORTH CAPE", "NO"),
    station_line("100020 99999", "FJORD", "NO"),
    station_line("200010 99999", "PLAINS", "US"),
    station_line("300010 99999", "BORDER POST", "US"),
    station_line("300010 99999", "BORDER POST", "CA"),
    station_line("400010 99999", "BUOY", "  ") + " AT SEA",
    station_line("500010 99999", "NO READINGS", "FR"),
    station_line("A00010 99999", "LETTER KEY", "DE"),
]

OBSERVATION_LINES = [
    "STN--- KEY    DATE        TEMP",
    observation_line("100010 99999", "20150101", "-12.5"),
    observation_line("100020 99999", "20150102", "-3.0"),
    observation_line("100010 99999", "20160701", "61.2"),
    "STN--- KEY    DATE        TEMP",
    observation_line("200010 99999", "20150704", "101.3"),
    observation_line("300010 99999", "20150704", "88.0"),
    observation_line("400010 99999", "20150704", "70.1"),
    observation_line("900010 99999", "20150704", "120.0"),
    observation_line("A00010 99999", "20150704", "75.0"),
    observation_line("200010 99999", "20160101", "9999.9"),
]

EXPECTED_MAXIMA = {
    (2015, "  ", 70.1), (2015, "CA", 88.0), (2015, "NO", -3.0), (2015, "US", 101.3),
    (2016, "NO", 61.2), (2016, "US", 9999.9),
}


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], schemas.LINES)


def test_station_data_lines_keep_repeats_and_raw_country(spark):
    rows = station_ops.parse_stations(lines(spark, STATION_LINES + [
        "300010 99999 short",               # cut before the country
        "１" + "00011 99999 WIDE DIGIT",  # starts with a non-ASCII digit
    ])).collect()
    keys = [(r.stationName, r.country) for r in rows]
    assert ("300010 99999", "US") in keys and ("300010 99999", "CA") in keys
    assert ("400010 99999", "  ") in keys
    assert ("300010 99999", "") in keys
    assert all(not k.startswith("A") for k, _ in keys)
    assert len(keys) == 8


def test_yearly_maxima_worked_example(spark):
    obs = obs_ops.parse_observations(lines(spark, OBSERVATION_LINES))
    stations = station_ops.parse_stations(lines(spark, STATION_LINES))
    got = {tuple(r) for r in weather_ops.yearly_maxima(obs, stations).collect()}
    assert got == EXPECTED_MAXIMA
    sql = {tuple(r) for r in weather_ops.yearly_maxima_sql(spark, obs, stations).collect()}
    assert sql == EXPECTED_MAXIMA


def test_maxima_lines_trim_country_and_keep_one_decimal(spark):
    maxima = spark.createDataFrame(sorted(EXPECTED_MAXIMA), schemas.MAXIMA)
    got = [r.line for r in weather_ops.maxima_line(maxima).orderBy("year", "country").collect()]
    assert got == ["2015,,70.1", "2015,CA,88.0", "2015,NO,-3.0", "2015,US,101.3",
                   "2016,NO,61.2", "2016,US,9999.9"]


def test_bad_lines_are_quarantined_with_first_reason(spark):
    bad = [
        "",                                                        # empty
        "100010 99999  2015",                                      # short
        observation_line("100010 99999", "19X50101", "10.0"),     # year not a number
        observation_line("100010 99999", "20150101", "1O.4"),     # letter O in temperature
        observation_line("100010 99999", "----0101", "***."),     # both bad: year first
    ]
    frame = lines(spark, OBSERVATION_LINES + bad)
    errors = {(r.line, r.reason) for r in obs_ops.observation_line_errors(frame).collect()}
    assert errors == {(bad[0], "short"), (bad[1], "short"), (bad[2], "year"),
                      (bad[3], "temperature"), (bad[4], "year")}
    good = obs_ops.parse_observations(frame).count()
    headers = sum(1 for v in OBSERVATION_LINES + bad if v.startswith("STN---"))
    assert good + len(errors) + headers == len(OBSERVATION_LINES + bad)


def test_header_rules_differ_on_marker_inside_a_line(spark):
    inner = observation_line("100010 99999", "20170101", "5.0", "  remark STN--- seen")
    frame = lines(spark, OBSERVATION_LINES + [inner])
    prefix = obs_ops.parse_observations(frame, obs_ops.PREFIX).where("year = 2017").count()
    anywhere = obs_ops.parse_observations(frame, obs_ops.ANYWHERE).where("year = 2017").count()
    assert (prefix, anywhere) == (1, 0)


def test_observation_fields_null_month_or_day(spark):
    frame = lines(spark, [observation_line("100010 99999", "2015XX07", "1.5")])
    row = obs_ops.observation_fields(frame).collect()[0]
    assert (row.year, row.month, row.day, row.temperature) == (2015, None, 7, 1.5)


def test_typed_maxima_null_year_null_temperatures_and_nan(spark):
    stations = station_ops.parse_stations(lines(spark, STATION_LINES))
    readings = spark.createDataFrame([
        ("100010 99999", None, 1, 1, 5.0),
        ("100010 99999", 2020, 1, 1, None),
        ("200010 99999", 2020, 1, 1, float("nan")),
        ("200010 99999", 2020, 1, 2, 50.0),
        ("200010 9999", 2020, 1, 2, 99.0),      # malformed key matches nothing
    ], schemas.TYPED_OBSERVATIONS)
    got = {(r.year, r.country): r.maxTemp
           for r in weather_ops.yearly_maxima(readings, stations).collect()}
    assert got[(None, "NO")] == 5.0
    assert got[(2020, "NO")] is None
    assert math.isnan(got[(2020, "US")])
    assert len(got) == 3


def test_station_duplicates_and_unmatched(spark):
    stations = station_ops.parse_stations(lines(spark, STATION_LINES + [STATION_LINES[3]]))
    dups = {tuple(r) for r in station_ops.station_duplicates(stations).collect()}
    assert dups == {("300010 99999", 2, 2), ("100010 99999", 2, 1)}
    obs = obs_ops.parse_observations(lines(spark, OBSERVATION_LINES))
    unmatched = {tuple(r) for r in weather_ops.unmatched_observations(obs, stations).collect()}
    assert unmatched == {("900010 99999", 1), ("A00010 99999", 1)}


def test_typed_readings_round_trip_every_format(spark, data_root, scratch_dir):
    readings = weather_jobs.read_typed_observations(spark, f"{data_root}/sf0.001")
    expected = sorted(map(repr, readings.collect()))
    for fmt in ("csv", "json", "orc", "parquet"):
        path = f"{scratch_dir}/weather_readings.{fmt}"
        sinks.write_table(readings, path, fmt)
        back = weather_jobs.read_typed_observations(spark, scratch_dir, fmt)
        assert sorted(map(repr, back.collect())) == expected, fmt


def test_csv_sink_fails_when_target_exists(spark, data_root, scratch_dir):
    spark.createDataFrame([("earlier output",)], "value string").write.text(f"{scratch_dir}/maxima")
    with pytest.raises(Exception, match="already exists"):
        weather_jobs.yearly_max_dataset(spark, f"{data_root}/sf0.001", out_dir=scratch_dir)
    assert spark.read.text(f"{scratch_dir}/maxima").collect()[0].value == "earlier output"


def test_text_sink_writes_one_sorted_file(spark, data_root, scratch_dir):
    got = [r.line for r in weather_jobs.yearly_max_text(
        spark, f"{data_root}/sf0.01", out_dir=scratch_dir).collect()]
    written = spark.read.text(f"{scratch_dir}/maxima")
    assert len(written.inputFiles()) == 1
    keys = [(int(line.split(",")[0]), line) for line in got]
    assert [k for k, _ in keys] == sorted(k for k, _ in keys)
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert quarantine.count() > 0


def test_one_pass_quarantine_keeps_every_bad_line(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    weather_jobs.yearly_max_dataset(spark, folder, out_dir=scratch_dir)
    written = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    direct = weather_jobs.observation_line_errors(spark, folder).collect()
    assert as_multiset(written) == as_multiset(direct)
    assert len(written) > 0


def test_csv_maxima_file_keeps_values_as_they_are(spark, data_root, scratch_dir):
    rows = weather_jobs.yearly_max_sql(spark, f"{data_root}/sf0.01", out_dir=scratch_dir).collect()
    written = spark.read.text(f"{scratch_dir}/maxima")
    assert len(written.inputFiles()) == 1
    lines = {r.value for r in written.collect()}
    assert len(lines) == len(rows)
    blank = [r for r in rows if r.country.strip() == "" and r.country != ""]
    for r in blank:
        assert f"{r.year},{r.country},{r.maxTemp}" in lines
    assert all(not line.startswith("year") for line in lines)


def test_typed_maxima_and_fields_in_every_format(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.01"
    readings = weather_jobs.read_typed_observations(spark, folder)
    stations = spark.read.parquet(f"{folder}/station_lines.parquet")
    stations.write.parquet(f"{scratch_dir}/station_lines.parquet")
    expected = collections.Counter(
        map(repr, weather_jobs.yearly_max_typed(spark, folder).collect()))
    for fmt in ("csv", "json", "orc"):
        sinks.write_table(readings, f"{scratch_dir}/weather_readings.{fmt}", fmt)
        got = weather_jobs.yearly_max_typed(spark, scratch_dir, fmt=fmt,
                                            out_dir=f"{scratch_dir}/out-{fmt}")
        assert collections.Counter(map(repr, got.collect())) == expected, fmt
        fields = weather_jobs.observation_fields(spark, folder, out_dir=f"{scratch_dir}/f-{fmt}",
                                                 out_fmt=fmt)
        assert collections.Counter(map(repr, fields.collect())) == collections.Counter(
            map(repr, weather_jobs.observation_fields(
                spark, folder, out_dir=f"{scratch_dir}/f-parquet-{fmt}").collect())), fmt


def test_plain_text_inputs_give_the_same_maxima(spark, data_root, scratch_dir):
    from tidewater.streaming import maxima as maxima_stream

    folder = f"{data_root}/sf0.01"
    for table in ("station_lines", "observation_lines"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.text(f"{scratch_dir}/{table}.text")
    expected = collections.Counter(r.line for r in weather_jobs.yearly_max_text(spark, folder)
                                   .collect())
    from_text = weather_jobs.yearly_max_text(spark, scratch_dir, fmt="text",
                                             out_dir=f"{scratch_dir}/out")
    assert collections.Counter(r.line for r in from_text.collect()) == expected
    streamed = maxima_stream.yearly_max_stream(spark, scratch_dir, fmt="text",
                                               out_dir=f"{scratch_dir}/stream")
    assert as_multiset(streamed.collect()) == as_multiset(
        weather_jobs.yearly_max_dataset(spark, folder).collect())


def test_sql_job_registers_the_observations_themselves(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    weather_jobs.yearly_max_sql(spark, folder, out_dir=scratch_dir + "/out")
    assert spark.table("observations").count() == \
        weather_jobs.parse_observations(spark, folder).count()


def test_existing_target_is_noticed_before_anything_is_written(spark, data_root, scratch_dir):
    import os

    os.makedirs(f"{scratch_dir}/maxima")
    for job in (weather_jobs.yearly_max_sql, weather_jobs.yearly_max_dataset,
                weather_jobs.yearly_max_text):
        with pytest.raises(FileExistsError, match="already exists"):
            job(spark, f"{data_root}/sf0.001", out_dir=scratch_dir)
    assert os.listdir(scratch_dir) == ["maxima"]
