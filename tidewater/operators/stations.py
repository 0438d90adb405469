"""The fixed-width station list: data lines, keys and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions.text import field, starts_with_ascii_digit


def parse_stations(lines: DataFrame) -> DataFrame:
    """One (stationName, country) row per data line; repeats kept.

    A data line starts with an ASCII digit; the preamble, blank lines and keys
    starting with a letter or another digit script are skipped.  The country is
    untrimmed and keeps its case; a short line gives whatever part exists.
    """
    value = F.col("value")
    return (lines.where(starts_with_ascii_digit(value))
            .select(field(value, schemas.STATION_KEY).alias("stationName"),
                    field(value, schemas.STATION_COUNTRY).alias("country")))


def station_duplicates(stations: DataFrame) -> DataFrame:
    """Keys listed on two or more data lines, with line and distinct-country counts.

    A station list is not deduplicated, so each such key feeds every country it
    is listed under.  One aggregation; the partial count runs before the shuffle.
    """
    return (stations.groupBy("stationName")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.countDistinct("country").alias("countries"))
            .where(F.col("listings") >= 2))
