"""Streaming maxima and incremental price loads: per-batch updates and restarts.

Each batch is a new file dropped into a watched folder; every run processes
what is available and stops, so each run after the first is a restart from
the checkpoint.  The observation lines are made up for the tests.
"""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from tests.test_weather_rules import STATION_LINES, lines, observation_line
from tests.conftest import as_multiset
from tidewater import schemas
from tidewater.operators import prices as price_ops
from tidewater.operators import stations as station_ops
from tidewater.plans import prices as price_jobs
from tidewater.sources import readers
from tidewater.streaming import maxima as maxima_stream
from tidewater.streaming import prices as price_stream

BATCHES = [
    [("100010 99999", "20160101", "50.0"), ("200010 99999", "20160101", "80.0")],
    [("100020 99999", "20160101", "40.0")],
    [("100010 99999", "19990101", "10.0"), ("900010 99999", "20160101", "99.0")],
    [("200010 99999", "20160101", "70.0"), ("100010 99999", "2016", "bad")],
]
EXPECTED_UPDATES = [
    {(2016, "NO", 50.0), (2016, "US", 80.0)},
    {(2016, "NO", 50.0)},
    {(1999, "NO", 10.0)},
    {(2016, "US", 80.0)},
]


def test_running_maxima_updates_and_restarts(spark, scratch_dir):
    source, out = f"{scratch_dir}/incoming", f"{scratch_dir}/out"
    stations = station_ops.parse_stations(lines(spark, STATION_LINES))
    for number, batch in enumerate(BATCHES):
        values = [observation_line(k, d, t) for k, d, t in batch]
        lines(spark, values).coalesce(1).write.parquet(f"{source}/batch-{number}")
        stream = spark.readStream.schema(schemas.LINES).option("recursiveFileLookup", "true") \
            .parquet(source)
        maxima_stream.start(spark, stream, stations, out).awaitTermination()
    updates = maxima_stream.batch_updates(spark, out)
    for number, expected in enumerate(EXPECTED_UPDATES):
        got = {(r.year, r.country, r.maxTemp)
               for r in updates.where(F.col("batchId") == number).collect()}
        assert got == expected, number
    final = {tuple(r) for r in maxima_stream.latest_maxima(spark, out).collect()}
    assert final == {(2016, "NO", 50.0), (2016, "US", 80.0), (1999, "NO", 10.0)}
    quarantine = maxima_stream.quarantined_lines(spark, out).collect()
    assert [(r.batchId, r.reason) for r in quarantine] == [(3, "short")]


def test_incremental_load_equals_batch_load_across_restarts(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    quotes = spark.read.schema(schemas.PRICE_QUOTES).parquet(f"{folder}/price_quotes.parquet")
    parts = quotes.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)
    source, out = f"{scratch_dir}/incoming", f"{scratch_dir}/out"
    exchanges = readers.read_exchanges(spark, f"{folder}/exchanges.parquet")
    id_map = readers.read_external_ids(spark, f"{folder}/external_ids.parquet")
    for number, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{source}/part-{number}")
        stream = readers.with_price_date(
            spark.readStream.schema(schemas.PRICE_QUOTES).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 1).parquet(source))
        price_stream.start(spark, stream, exchanges, id_map, out).awaitTermination()
    got = spark.read.parquet(f"{out}/security_prices").collect()
    expected = price_ops.load_prices(readers.with_price_date(quotes), exchanges, id_map).collect()
    assert as_multiset(got) == as_multiset(expected)
    assert len(got) > 0


def test_load_prices_replaces_output_and_bounds_files(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    first = price_jobs.load_prices(spark, folder, out_dir=scratch_dir, max_files=3).count()
    again = price_jobs.load_prices(spark, folder, out_dir=scratch_dir, max_files=3)
    assert again.count() == first
    assert len(again.inputFiles()) <= 3


def test_replayed_batch_counts_once(spark, scratch_dir):
    stations = station_ops.parse_stations(lines(spark, STATION_LINES))
    batch = lines(spark, [observation_line("100010 99999", "20160101", "50.0"),
                          observation_line("200010 99999", "20160101", "80.0")])
    maxima_stream.fold_lines(stations, scratch_dir)(batch, 0)
    # The same batch again after a restart, as after a failure before its checkpoint.
    handle = maxima_stream.fold_lines(stations, scratch_dir)
    handle(batch, 0)
    handle(lines(spark, [observation_line("100020 99999", "20160101", "60.0")]), 1)
    updates = maxima_stream.batch_updates(spark, scratch_dir)
    assert sorted(tuple(r) for r in updates.collect()) == [
        (0, 2016, "NO", 50.0), (0, 2016, "US", 80.0), (1, 2016, "NO", 60.0)]
    final = sorted(tuple(r) for r in
                   maxima_stream.latest_maxima(spark, scratch_dir).collect())
    assert final == [(2016, "NO", 60.0), (2016, "US", 80.0)]


def _fold(spark, scratch_dir, batch_id, *readings):
    stations = station_ops.parse_stations(lines(spark, STATION_LINES))
    maxima_stream.fold_lines(stations, scratch_dir)(
        lines(spark, [observation_line(key, "20160101", value) for key, value in readings]),
        batch_id)


def test_half_written_attempt_is_never_read(spark, scratch_dir):
    _fold(spark, scratch_dir, 0, ("100010 99999", "50.0"), ("200010 99999", "80.0"))
    # What a failed attempt left: one group of two, first by name, without a commit record.
    spark.createDataFrame([(2016, "NO", 50.0)], schemas.MAXIMA).write.parquet(
        f"{scratch_dir}/maxima/batchId=0/attempt=a0")
    _fold(spark, scratch_dir, 1, ("100020 99999", "60.0"))
    final = sorted(tuple(r) for r in
                   maxima_stream.latest_maxima(spark, scratch_dir).collect())
    assert final == [(2016, "NO", 60.0), (2016, "US", 80.0)]


def test_missing_previous_version_is_an_error(spark, scratch_dir):
    _fold(spark, scratch_dir, 0, ("100010 99999", "50.0"))
    with pytest.raises(RuntimeError, match="batch 1 .* is missing"):
        _fold(spark, scratch_dir, 2, ("200010 99999", "80.0"))
    assert maxima_stream.latest_maxima(spark, scratch_dir).count() == 1


def test_stream_quarantine_equals_batch_quarantine(spark, data_root, scratch_dir):
    from tidewater.plans import weather as weather_jobs

    folder = f"{data_root}/odd"
    maxima_stream.yearly_max_stream(spark, folder, out_dir=scratch_dir)
    streamed = maxima_stream.quarantined_lines(spark, scratch_dir)
    batch = weather_jobs.observation_line_errors(spark, folder)
    assert collections.Counter((r.line, r.reason) for r in streamed.collect()) == \
        as_multiset(batch.collect())
