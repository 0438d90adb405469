"""Running yearly maxima over observation lines arriving as a stream.

One streaming query reads the lines; ``foreachBatch`` handles each
micro-batch with the batch operators, reading the batch once:

1. the one-pass line summary (per-(station, year) maxima of the good lines,
   the bad lines one per row) is stored for the batch; the bad lines in it are
   the batch's quarantine;
2. its per-station maxima are joined to the static station list, reduced per
   (year, country) and merged with the previous maxima (the larger value wins,
   as maxima only grow).  The rows it changes are the batch's update rows:
   every group the batch touched, with its current maximum.

The maxima table itself is the state: it is bounded by years x countries, years
are ordinary keys, no reading is ever late and no watermark is needed.  Each batch
writes a new version of it, built only from the previous one and the batch; see
``streaming.batches`` for how batches are stored so that each counts exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import observations as obs_ops
from tidewater.operators import stations as station_ops
from tidewater.session import run_dir
from tidewater.sources import readers
from tidewater.streaming import batches

GROUP = ["year", "country"]


def latest_maxima(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of the maxima table (empty if none exists)."""
    return batches.read_latest(spark, out_dir, "maxima", schemas.MAXIMA)


def batch_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every batch's update rows, with ``batchId``."""
    return (batches.read_all(spark, out_dir, "updates", schemas.MAXIMA)
            .select("batchId", *schemas.MAXIMA.fieldNames()))


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every batch's bad lines as (batchId, line, reason)."""
    summaries = batches.read_all(spark, out_dir, "summaries", schemas.LINE_SUMMARY)
    return summaries.where(F.col("reason").isNotNull()).select("batchId", "line", "reason")


def fold_lines(stations: DataFrame, out_dir: str, header_rule: str = obs_ops.PREFIX):
    """A ``foreachBatch`` function for a stream of raw lines (see the module notes)."""
    maxima = batches.RunningTable(out_dir, "maxima", schemas.MAXIMA)
    same = (F.col("p.year").eqNullSafe(F.col("u.year")) & (F.col("p.country") == F.col("u.country")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = batches.Attempt(spark, out_dir, batch_id)
        summary = attempt.write("summaries", obs_ops.line_summary(batch, header_rule))
        touched = (obs_ops.summary_station_maxima(summary).join(stations, "stationName", "inner")
                   .groupBy(*GROUP).agg(F.max("stationMax").alias("maxTemp")))
        previous = maxima.before(spark, batch_id)
        updates = attempt.write("updates", (
            touched.alias("u").join(previous.alias("p"), same, "left")
            .select("u.year", "u.country", F.greatest("u.maxTemp", "p.maxTemp").alias("maxTemp"))))
        kept = previous.alias("p").join(updates.alias("u"), same, "left_anti")
        maxima.replace(attempt, kept.unionByName(updates))
    return handle


def stored_stations(spark: SparkSession, stations: DataFrame, out_dir: str) -> DataFrame:
    """The distinct (stationName, country) pairs, stored once per start.

    Every micro-batch joins to this small table instead of parsing the station
    list again; repeated station lines cannot change a maximum.
    """
    path = f"{out_dir}/stations/{uuid.uuid4().hex}"
    stations.select("stationName", "country").distinct().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def start(spark: SparkSession, lines: DataFrame, stations: DataFrame, out_dir: str,
          header_rule: str = obs_ops.PREFIX, available_now: bool = True,
          processing_time: str | None = None):
    """Start the maxima query over a stream of lines; returns its handle.

    ``out_dir`` holds the batches' outputs, the stored station pairs and the
    checkpoint; start again with the same ``out_dir`` to resume.
    """
    fold = fold_lines(stored_stations(spark, stations, out_dir), out_dir, header_rule)
    return start_folding(lines, fold, out_dir, available_now, processing_time)


def start_folding(lines: DataFrame, fold: Callable[[DataFrame, int], None], out_dir: str,
                  available_now: bool = True, processing_time: str | None = None):
    """Start a query that hands every micro-batch of ``lines`` to ``fold``.

    It handles what is available now and ends, or goes on until it is stopped, with a
    batch every ``processing_time`` if that is given.
    """
    writer = (lines.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
              .foreachBatch(fold))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def line_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of text lines from the files arriving under ``path``.

    ``path`` may also be a single file, which is then read as one batch.
    """
    folder, name = readers.stream_location(spark, path, schemas.LINES, fmt)
    reader = spark.readStream
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return reader.text(folder)
    return reader.schema(schemas.LINES).format(fmt).load(folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A stream of lines from a TCP text server, for live feeds.

    A socket cannot replay what it sent, so after a restart the lines that were
    in flight are lost; use a file source when exactly-once results matter.
    """
    return (spark.readStream.format("socket")
            .option("host", host).option("port", port).load())


def observation_stream(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The observation lines of a data folder as a stream."""
    return line_stream(spark, readers.table_path(data_dir, "observation_lines", fmt), fmt,
                       max_files_per_trigger)


def run_maxima(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet",
               every: str | None = None, stopped: Callable[[], bool] | None = None) -> None:
    """Fold the observation lines into the maxima: those available now or, with
    ``stopped``, also those that arrive until it returns true."""
    stations = station_ops.parse_stations(readers.read_station_lines(spark, data_dir, fmt))
    query = start(spark, observation_stream(spark, data_dir, fmt), stations, out_dir,
                  available_now=stopped is None, processing_time=every)
    if stopped:
        batches.run_until_stopped(query, stopped)
    else:
        query.awaitTermination()


def yearly_max_stream(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                      out_dir: str | None = None, every: str | None = None,
                      stopped: Callable[[], bool] | None = None) -> DataFrame:
    """Run the maxima stream over the observation lines and return the maxima table."""
    out = out_dir.rstrip("/") if out_dir else run_dir(spark, "yearly_max_stream")
    run_maxima(spark, data_dir, out, fmt, every, stopped)
    return latest_maxima(spark, out)


def yearly_max_stream_updates(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                              out_dir: str | None = None, every: str | None = None,
                              stopped: Callable[[], bool] | None = None) -> DataFrame:
    """Run the maxima stream and return every batch's update rows with its batch id."""
    out = out_dir.rstrip("/") if out_dir else run_dir(spark, "yearly_max_stream_updates")
    run_maxima(spark, data_dir, out, fmt, every, stopped)
    return batch_updates(spark, out)
