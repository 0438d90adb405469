"""Incremental price loading: quotes arrive as a stream, security prices are appended.

A quote's result depends only on the quote and the static exchange list and
identifier map, so each micro-batch is resolved with a stateless stream-static
join against the resolution timeline.  The timeline is computed once per start
and stored, so micro-batches read it instead of recomputing it from the map.
The file sink and the checkpoint give exactly-once output across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater import schemas
from tidewater.operators import identifiers as id_ops
from tidewater.operators import prices as price_ops
from tidewater.session import run_dir
from tidewater.sources import readers


def quote_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Quotes arriving under ``path``, by the declared schema, with ``date2``.

    ``path`` may also be a single file, which is then read as one batch.
    """
    folder, name = readers.stream_location(spark, path, schemas.PRICE_QUOTES, fmt)
    reader = spark.readStream.schema(schemas.PRICE_QUOTES).format(fmt)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return readers.with_price_date(reader.load(folder))


def security_price_stream(quotes: DataFrame, exchanges: DataFrame,
                          timeline: DataFrame) -> DataFrame:
    """Streaming security prices from a stream of dated quotes."""
    attached = price_ops.attach_exchange(quotes, exchanges)
    slim = attached.select("secIdExternal", "externalIdTypeId", "country", "date2",
                           "exchangeId", *schemas.QUOTE_COLUMNS)
    return price_ops.security_prices(price_ops.resolve_with_revival(slim, None, timeline))


def start(spark: SparkSession, quotes: DataFrame, exchanges: DataFrame, id_map: DataFrame,
          out_dir: str, fmt: str = "parquet", available_now: bool = True,
          timeline: DataFrame | None = None):
    """Start appending security prices to ``<out_dir>/security_prices``.

    ``timeline`` may be a timeline stored earlier for the same identifier map;
    otherwise one is built and stored under ``out_dir`` for this start.
    """
    if timeline is None:
        timeline_path = f"{out_dir}/timelines/{uuid.uuid4().hex}"
        id_ops.compact_timeline(id_map).write.mode("errorifexists").parquet(timeline_path)
        timeline = spark.read.parquet(timeline_path)
    writer = (security_price_stream(quotes, exchanges, timeline).writeStream
              .outputMode("append")
              .format(fmt)
              .option("checkpointLocation", f"{out_dir}/checkpoints/security_prices")
              .option("path", f"{out_dir}/security_prices"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def load_prices_incremental(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                            out_dir: str | None = None,
                            max_files_per_trigger: int | None = None,
                            timeline: DataFrame | None = None) -> DataFrame:
    """Stream every quote available now into the security price table and return it."""
    out = out_dir.rstrip("/") if out_dir else run_dir(spark, "load_prices_incremental")
    quotes = quote_stream(spark, readers.table_path(data_dir, "price_quotes", fmt), fmt,
                          max_files_per_trigger)
    exchanges = readers.read_exchanges(spark, readers.table_path(data_dir, "exchanges", fmt), fmt)
    id_map = readers.read_external_ids(
        spark, readers.table_path(data_dir, "external_ids", fmt), fmt)
    start(spark, quotes, exchanges, id_map, out, fmt, timeline=timeline).awaitTermination()
    return spark.read.schema(schemas.SECURITY_PRICES).format(fmt).load(f"{out}/security_prices")
