"""Weather jobs over a data folder: parse, join, maxima, sinks and reports.

Each function takes the session and the folder holding the tables
(``station_lines``, ``observation_lines``, ``weather_readings``) and returns a
DataFrame.  Jobs that write a sink take an ``out_dir``; by default they use a
fresh folder under the session's shared folder (``spark.checkpoint.dir``), so
a run never touches earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import observations as obs_ops
from tidewater.operators import stations as station_ops
from tidewater.operators import weather as weather_ops
from tidewater.session import run_dir, shared_dir
from tidewater.sources import readers, sinks


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)


def stations(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Station data lines as (stationName, country)."""
    return station_ops.parse_stations(readers.read_station_lines(spark, data_dir, fmt))


def parse_stations(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return stations(spark, data_dir, fmt)


def parse_observations(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                       header_rule: str = obs_ops.PREFIX) -> DataFrame:
    """Good observation lines as (stationName, year, temperature)."""
    lines = readers.read_observation_lines(spark, data_dir, fmt)
    return obs_ops.parse_observations(lines, header_rule)


def parse_observations_anywhere(spark: SparkSession, data_dir: str,
                                fmt: str = "parquet") -> DataFrame:
    """Observations with the stricter rule: any line containing STN--- is a header."""
    return parse_observations(spark, data_dir, fmt, obs_ops.ANYWHERE)


def quarantine_bad_lines(spark: SparkSession, data_dir: str, path: str, fmt: str = "parquet",
                         header_rule: str = obs_ops.PREFIX, out_fmt: str = "parquet") -> None:
    """Write the bad observation lines, with their reasons, to a quarantine table."""
    lines = readers.read_observation_lines(spark, data_dir, fmt)
    sinks.write_table(obs_ops.observation_line_errors(lines, header_rule), path, out_fmt)


def observation_line_errors(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                            out_dir: str | None = None) -> DataFrame:
    """Quarantine bad observation lines as (line, reason) and return the quarantine table."""
    path = f"{_out(spark, out_dir, 'observation_line_errors')}/quarantine"
    quarantine_bad_lines(spark, data_dir, path, fmt)
    return spark.read.parquet(path)


def observation_fields(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                       out_dir: str | None = None, out_fmt: str = "parquet") -> DataFrame:
    """Convert observation lines to the typed layout, store it in ``out_fmt`` and return it.

    The stored table reads back with ``read_typed_observations``.
    """
    path = f"{_out(spark, out_dir, 'observation_fields')}/weather_readings.{out_fmt}"
    lines = readers.read_observation_lines(spark, data_dir, fmt)
    sinks.write_table(obs_ops.observation_fields(lines), path, out_fmt)
    return readers.read_typed_observations(spark, path, out_fmt)


def read_typed_observations(spark: SparkSession, data_dir: str,
                            fmt: str = "parquet") -> DataFrame:
    return readers.read_typed_observations(
        spark, readers.table_path(data_dir, "weather_readings", fmt), fmt)


def station_join(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return weather_ops.station_join(parse_observations(spark, data_dir, fmt),
                                    stations(spark, data_dir, fmt))


def unmatched_observations(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return weather_ops.unmatched_observations(parse_observations(spark, data_dir, fmt),
                                              stations(spark, data_dir, fmt))


def station_duplicates(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return station_ops.station_duplicates(stations(spark, data_dir, fmt))


def station_yearly_max(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Largest temperature per (stationName, year) over good observation lines,
    for every station key, listed or not: the drill-down behind the yearly maxima."""
    return weather_ops.station_year_maxima(parse_observations(spark, data_dir, fmt)).select(
        "stationName", "year", F.col("stationMax").alias("maxTemp"))


def station_maxima_and_quarantine(spark: SparkSession, data_dir: str, out: str,
                                  fmt: str = "parquet",
                                  header_rule: str = obs_ops.PREFIX) -> DataFrame:
    """Scan the observation lines once: write the bad lines to ``<out>/quarantine``
    and return the per-(stationName, year) maxima of the good ones.

    The one-pass summary is checkpointed to the shared folder, so both outputs
    come from it and the (large) lines are read a single time.
    """
    shared_dir(spark)
    lines = readers.read_observation_lines(spark, data_dir, fmt)
    summary = obs_ops.line_summary(lines, header_rule).checkpoint(eager=True)
    sinks.write_table(obs_ops.summary_line_errors(summary), f"{out}/quarantine")
    return obs_ops.summary_station_maxima(summary)


def station_year_coverage(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Readings and 9999.9 placeholders per (stationName, year) of good observation lines."""
    return weather_ops.station_year_coverage(parse_observations(spark, data_dir, fmt))


def _text_maxima(spark: SparkSession, data_dir: str, header_rule: str, out_dir: str | None,
                 job: str, fmt: str) -> DataFrame:
    out = _out(spark, out_dir, job)
    sinks.require_absent(spark, f"{out}/maxima")
    per_station = station_maxima_and_quarantine(spark, data_dir, out, fmt, header_rule)
    maxima = weather_ops.yearly_maxima_of_stations(per_station, stations(spark, data_dir, fmt))
    lines_path = f"{out}/maxima"
    sinks.write_single_text(weather_ops.maxima_line(maxima).select("line", "year", "country"),
                            lines_path, order_by=("year", "country"))
    return spark.read.text(lines_path).select(F.col("value").alias("line"))


def yearly_max_text(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                    out_dir: str | None = None) -> DataFrame:
    """Yearly maxima written as sorted ``year,country,max`` lines in one text file.

    Bad observation lines go to ``<out>/quarantine``; the lines to ``<out>/maxima``.
    Returns the written lines.
    """
    return _text_maxima(spark, data_dir, obs_ops.PREFIX, out_dir, "yearly_max_text", fmt)


def yearly_max_text_anywhere(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                             out_dir: str | None = None) -> DataFrame:
    """As ``yearly_max_text`` with the stricter header rule."""
    return _text_maxima(spark, data_dir, obs_ops.ANYWHERE, out_dir,
                        "yearly_max_text_anywhere", fmt)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _finish_csv(rows: DataFrame, out: str, order_by=()) -> DataFrame:
    """Materialise the (small) maxima once, write them as one CSV file, return them.

    The returned frame is the reliable checkpoint, so callers do not recompute
    the job, and nulls and empty strings keep their identity (CSV conflates them).
    """
    shared_dir(spark_of(rows))
    saved = rows.checkpoint(eager=True)
    sinks.write_single_csv(saved, f"{out}/maxima", order_by)
    return saved


def yearly_max_sql(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                   out_dir: str | None = None) -> DataFrame:
    """Yearly maxima through SQL over the views ``observations`` and ``stations``,
    written as headerless CSV in one file (fails if the target exists)."""
    out = _out(spark, out_dir, "yearly_max_sql")
    sinks.require_absent(spark, f"{out}/maxima")
    sinks.write_table(observation_line_errors(spark, data_dir, fmt), f"{out}/quarantine")
    maxima = weather_ops.yearly_maxima_sql(spark, parse_observations(spark, data_dir, fmt),
                                           stations(spark, data_dir, fmt))
    return _finish_csv(maxima, out)


def yearly_max_dataset(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                       out_dir: str | None = None) -> DataFrame:
    """Yearly maxima through DataFrame operations, written as headerless CSV in one file."""
    out = _out(spark, out_dir, "yearly_max_dataset")
    sinks.require_absent(spark, f"{out}/maxima")
    per_station = station_maxima_and_quarantine(spark, data_dir, out, fmt)
    maxima = weather_ops.yearly_maxima_of_stations(per_station, stations(spark, data_dir, fmt))
    return _finish_csv(maxima, out)


def yearly_max_typed(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                     out_dir: str | None = None, station_fmt: str = "parquet") -> DataFrame:
    """Yearly maxima from typed readings in format ``fmt``, sorted by year (nulls
    first) and country, written as headerless CSV in one file."""
    out = _out(spark, out_dir, "yearly_max_typed")
    sinks.require_absent(spark, f"{out}/maxima")
    readings = read_typed_observations(spark, data_dir, fmt)
    maxima = weather_ops.yearly_maxima(readings, stations(spark, data_dir, station_fmt))
    ordered = maxima.orderBy(F.col("year").asc_nulls_first(), F.col("country").asc_nulls_first())
    return _finish_csv(ordered, out, order_by=(F.col("year").asc_nulls_first(),
                                               F.col("country").asc_nulls_first()))


# Reference SQL (DuckDB dialect) over the raw tables, stating what each query returns.

PARSED_STATIONS_SQL = """
SELECT substring(value, 1, 12) AS stationName, substring(value, 44, 2) AS country
FROM station_lines
WHERE regexp_matches(value, '^[0-9]')
"""

_CLASSIFIED_LINES_SQL = """
SELECT value,
       CASE WHEN length(value) < 30 THEN 'short'
            WHEN NOT regexp_full_match(trim(substring(value, 15, 4)), '[+-]?[0-9]+') THEN 'year'
            WHEN NOT regexp_full_match(trim(substring(value, 25, 6)), '[+-]?[0-9]+(\\.[0-9]+)?')
                 THEN 'temperature'
       END AS problem
FROM observation_lines
WHERE {header_test}
"""

_PREFIX_TEST = "NOT starts_with(value, 'STN---')"
_ANYWHERE_TEST = "NOT contains(value, 'STN---')"

_GOOD_OBSERVATIONS_SQL = """
SELECT substring(value, 1, 12) AS stationName,
       CAST(trim(substring(value, 15, 4)) AS INTEGER) AS year,
       CAST(trim(substring(value, 25, 6)) AS DOUBLE) AS temperature
FROM ({classified}) c
WHERE problem IS NULL
"""

PARSED_OBSERVATIONS_SQL = _GOOD_OBSERVATIONS_SQL.format(
    classified=_CLASSIFIED_LINES_SQL.format(header_test=_PREFIX_TEST))
PARSED_OBSERVATIONS_ANYWHERE_SQL = _GOOD_OBSERVATIONS_SQL.format(
    classified=_CLASSIFIED_LINES_SQL.format(header_test=_ANYWHERE_TEST))

CLASSIFIED_LINES_SQL = _CLASSIFIED_LINES_SQL.format(header_test=_PREFIX_TEST)

BAD_OBSERVATION_LINES_SQL = f"""
SELECT value AS line, problem AS reason
FROM ({_CLASSIFIED_LINES_SQL.format(header_test=_PREFIX_TEST)}) c
WHERE problem IS NOT NULL
"""

TYPED_OBSERVATION_FIELDS_SQL = f"""
SELECT substring(value, 1, 12) AS stationName,
       CAST(trim(substring(value, 15, 4)) AS INTEGER) AS year,
       CASE WHEN regexp_full_match(trim(substring(value, 19, 2)), '[+-]?[0-9]+')
            THEN CAST(trim(substring(value, 19, 2)) AS INTEGER) END AS month,
       CASE WHEN regexp_full_match(trim(substring(value, 21, 2)), '[+-]?[0-9]+')
            THEN CAST(trim(substring(value, 21, 2)) AS INTEGER) END AS day,
       CAST(trim(substring(value, 25, 6)) AS DOUBLE) AS temperature
FROM ({_CLASSIFIED_LINES_SQL.format(header_test=_PREFIX_TEST)}) c
WHERE problem IS NULL
"""

TYPED_OBSERVATIONS_SQL = """
SELECT stationName, year, month, day, temperature FROM weather_readings
"""

STATION_JOIN_SQL = f"""
SELECT o.stationName, o.year, o.temperature, s.country
FROM ({PARSED_OBSERVATIONS_SQL}) o JOIN ({PARSED_STATIONS_SQL}) s ON o.stationName = s.stationName
"""

STATION_YEARLY_MAXIMA_SQL = f"""
SELECT stationName, year, max(temperature) AS maxTemp
FROM ({PARSED_OBSERVATIONS_SQL}) o
GROUP BY stationName, year
"""

STATION_YEAR_COVERAGE_SQL = f"""
SELECT stationName, year, count(*) AS readings,
       CAST(sum(CASE WHEN temperature = 9999.9 THEN 1 ELSE 0 END) AS BIGINT) AS placeholders,
       max(CASE WHEN temperature <> 9999.9 THEN temperature END) AS maxWithoutPlaceholder
FROM ({PARSED_OBSERVATIONS_SQL}) o
GROUP BY stationName, year
"""

UNMATCHED_OBSERVATIONS_SQL = f"""
SELECT o.stationName, count(*) AS observations
FROM ({PARSED_OBSERVATIONS_SQL}) o
WHERE NOT EXISTS (SELECT 1 FROM ({PARSED_STATIONS_SQL}) s WHERE s.stationName = o.stationName)
GROUP BY o.stationName
"""

STATION_DUPLICATES_SQL = f"""
SELECT stationName, count(*) AS listings, count(DISTINCT country) AS countries
FROM ({PARSED_STATIONS_SQL}) s
GROUP BY stationName
HAVING count(*) >= 2
"""

_MAXIMA_SQL = """
SELECT o.year AS year, s.country AS country, max(o.temperature) AS maxTemp
FROM ({observations}) o JOIN ({stations}) s ON o.stationName = s.stationName
GROUP BY o.year, s.country
"""

YEARLY_MAXIMA_SQL = _MAXIMA_SQL.format(observations=PARSED_OBSERVATIONS_SQL,
                                       stations=PARSED_STATIONS_SQL)

YEARLY_MAXIMA_TYPED_SQL = _MAXIMA_SQL.format(observations=TYPED_OBSERVATIONS_SQL,
                                             stations=PARSED_STATIONS_SQL)

_MAXIMA_LINES_SQL = """
SELECT concat_ws(',', CAST(year AS VARCHAR), trim(country), printf('%.1f', maxTemp)) AS line
FROM ({maxima}) m
"""

YEARLY_MAXIMA_LINES_SQL = _MAXIMA_LINES_SQL.format(maxima=YEARLY_MAXIMA_SQL)

YEARLY_MAXIMA_LINES_ANYWHERE_SQL = _MAXIMA_LINES_SQL.format(maxima=_MAXIMA_SQL.format(
    observations=PARSED_OBSERVATIONS_ANYWHERE_SQL, stations=PARSED_STATIONS_SQL))
