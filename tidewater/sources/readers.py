"""Readers for every input table, always by a declared schema, never inferred.

A data folder holds one table per name, stored as ``<folder>/<name>.<format>``
(for example ``prices/price_quotes.parquet``).  Each reader also accepts an
explicit path.  The readers add only derived columns; values are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater import schemas
from tidewater.functions.dates import parse_bound_date, parse_price_date


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_declared(spark: SparkSession, path: str, schema: StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path`` in format ``fmt`` with ``schema``; no inference, no options."""
    return spark.read.schema(schema).format(fmt).load(path)


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row per text line in a ``value`` column.

    ``fmt="text"`` reads plain text files; any other format must hold a
    ``value`` string column (for example lines stored as Parquet).
    """
    if fmt == "text":
        return spark.read.text(path)
    return read_declared(spark, path, schemas.LINES, fmt)


def stream_location(spark: SparkSession, path: str, schema: StructType,
                    fmt: str = "parquet") -> tuple[str, str | None]:
    """Folder and file-name filter from which to stream the table at ``path``.

    A file stream source watches a folder.  A table stored as one file is
    streamed from its folder, filtered to that file name; a table stored as a
    folder of part files is streamed as it is.
    """
    files = spark.read.schema(schema).format(fmt).load(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return path.rstrip("/").rsplit("/", 1)[0], name
    return path, None


def read_station_lines(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_lines(spark, table_path(data_dir, "station_lines", fmt), fmt)


def read_observation_lines(spark: SparkSession, data_dir: str,
                           fmt: str = "parquet") -> DataFrame:
    return read_lines(spark, table_path(data_dir, "observation_lines", fmt), fmt)


def read_typed_observations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed daily readings: stationName, year, month, day, temperature."""
    return read_declared(spark, path, schemas.TYPED_OBSERVATIONS, fmt)


def read_prices(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Vendor quotes with ``date2``, the price date parsed leniently (null if bad)."""
    prices = read_declared(spark, path, schemas.PRICE_QUOTES, fmt)
    return with_price_date(prices)


def with_price_date(prices: DataFrame) -> DataFrame:
    return prices.withColumn("date2", parse_price_date(F.col("date")))


def read_external_ids(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Identifier map with both validity bounds parsed into ``startDate2``/``endDate2``."""
    id_map = read_declared(spark, path, schemas.EXTERNAL_IDS, fmt)
    return with_bound_dates(id_map)


def with_bound_dates(id_map: DataFrame) -> DataFrame:
    return id_map.withColumns({
        "startDate2": parse_bound_date(F.col("startDate")),
        "endDate2": parse_bound_date(F.col("endDate")),
    })


def read_exchanges(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_declared(spark, path, schemas.EXCHANGES, fmt)


def read_securities(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Securities table; loaded for completeness, no price result depends on it."""
    return read_declared(spark, path, schemas.SECURITIES, fmt)
