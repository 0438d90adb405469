"""A live board of all weather stations, kept while observation lines arrive.

The board has one row per station: how many readings it sent, the latest one and its
record high.  All of these can be merged from parts, so a batch is reduced to its own
small board first and then merged with the stored one.  A late line counts like any
other, no station is ever dropped, and neither the order of lines nor their batches
matter.  The board is the stream's only state; it has as many rows as there are stations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions.dates import parse_compact_date
from tidewater.functions.text import decimal_or_null, field, trimmed_field
from tidewater.operators import observations as obs_ops
from tidewater.plans.weather import CLASSIFIED_LINES_SQL
from tidewater.session import run_dir
from tidewater.streaming import batches, maxima


def dated_readings(lines: DataFrame) -> DataFrame:
    """Good observation lines with a real date and a temperature, as
    (stationName, date, temperature); repeats are kept."""
    value = F.col("value")
    # Adding zero turns -0.0 into 0.0, so that equal temperatures are written alike.
    temperature = decimal_or_null(trimmed_field(value, schemas.OBSERVATION_TEMPERATURE)) + F.lit(0.0)
    return (obs_ops.data_lines(lines).where(F.col("problem").isNull())
            .select(field(value, schemas.OBSERVATION_KEY).alias("stationName"),
                    parse_compact_date(field(value, schemas.OBSERVATION_DATE)).alias("date"),
                    temperature.alias("temperature"))
            .where(F.col("date").isNotNull()
                   & (F.col("temperature") != schemas.MISSING_TEMPERATURE)))


def merge_boards(rows: DataFrame) -> DataFrame:
    """One row per station from any number of partial boards."""
    sooner = F.datediff(F.lit(schemas.OPEN_END), "recordDate")
    return (rows.groupBy("stationName")
            .agg(F.sum("readings").alias("readings"),
                 F.max(F.struct("lastDate", "lastTemp")).alias("last"),
                 F.max(F.struct("recordTemp", sooner.alias("sooner"), "recordDate"))
                 .alias("record"))
            .select("stationName", "readings", "last.*", "record.recordTemp", "record.recordDate"))


def partial_board(readings: DataFrame) -> DataFrame:
    """Readings as rows to merge, one per station and temperature.

    This first step is combined map-side in a hash table, which keeps a station with very
    many readings small wherever they are.
    """
    return (readings.groupBy("stationName", "temperature")
            .agg(F.count("*").alias("readings"), F.max("date").alias("lastDate"),
                 F.min("date").alias("recordDate"))
            .select("stationName", "readings", "lastDate", F.col("temperature").alias("lastTemp"),
                    F.col("temperature").alias("recordTemp"), "recordDate"))


def fold_board(out_dir: str):
    """A ``foreachBatch`` function that merges a batch of lines into the stored board."""
    board = batches.RunningTable(out_dir, "board", schemas.STATION_BOARD)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = partial_board(dated_readings(batch))
        board.replace(batches.Attempt(spark, out_dir, batch_id),
                      merge_boards(board.before(spark, batch_id).unionByName(arrived)))
    return handle


def latest_board(spark: SparkSession, out_dir: str) -> DataFrame:
    """The board after the newest batch; it may be read while the stream runs."""
    return batches.read_latest(spark, out_dir, "board", schemas.STATION_BOARD)


def live_station_board(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                       out_dir: str | None = None, every: str | None = None,
                       stopped: Callable[[], bool] | None = None) -> DataFrame:
    """Keep the station board over the stream of observation lines and return it.

    Handles the lines available now or, with ``stopped``, goes on with a batch ``every``
    so often until that returns true.  Start again with the same ``out_dir`` to resume.
    """
    out = out_dir.rstrip("/") if out_dir else run_dir(spark, "live_station_board")
    query = maxima.start_folding(maxima.observation_stream(spark, data_dir, fmt), fold_board(out),
                                 out, available_now=stopped is None, processing_time=every)
    if stopped:
        batches.run_until_stopped(query, stopped)
    else:
        query.awaitTermination()
    return latest_board(spark, out)


# Reference SQL (DuckDB dialect): the board after all lines.
STATION_BOARD_SQL = f"""
WITH dated AS (
    SELECT substring(value, 1, 12) AS stationName,
           CAST(try_strptime(substring(value, 15, 8), '%Y%m%d') AS DATE) AS date,
           CAST(trim(substring(value, 25, 6)) AS DOUBLE) AS temperature
    FROM ({CLASSIFIED_LINES_SQL}) c
    WHERE problem IS NULL AND regexp_full_match(substring(value, 15, 8), '[0-9]{{8}}')
          AND substring(value, 15, 4) <> '0000'),
usable AS (SELECT * FROM dated WHERE date IS NOT NULL AND temperature <> 9999.9),
ends AS (
    SELECT stationName, count(*) AS readings, max(date) AS lastDate,
           max(temperature) AS recordTemp
    FROM usable GROUP BY stationName)
SELECT e.stationName, any_value(readings) AS readings, lastDate,
       max(temperature) FILTER (date = lastDate) AS lastTemp, recordTemp,
       min(date) FILTER (temperature = recordTemp) AS recordDate
FROM ends e JOIN usable u ON e.stationName = u.stationName
GROUP BY e.stationName, lastDate, recordTemp
"""
