"""Observations joined to stations, and the yearly maxima per country.

The maxima never join raw observations: readings are first reduced to one
maximum per (station, year).  That aggregation combines map-side before its
shuffle, so a station holding a large share of all readings costs each task one
row per year, and the station join then works on a table the size of
stations x years instead of the observation volume.  Taking the maximum per
station first and then per country gives the same result as joining first,
because the join only copies a station's readings to each of its countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions.text import one_decimal


def station_join(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Each observation paired with every station line carrying the same key.

    Keys compare exactly (case and spaces matter); unknown stations vanish and a
    key listed twice gives two rows.  The planner broadcasts the station list
    when its measured size allows and shuffles both sides otherwise.
    """
    obs = observations.alias("o")
    st = stations.alias("s")
    return (obs.join(st, F.col("o.stationName") == F.col("s.stationName"), "inner")
            .select("o.stationName", "o.year", "o.temperature", "s.country"))


def station_year_maxima(observations: DataFrame) -> DataFrame:
    """Largest temperature per (stationName, year); nulls ignored, NaN largest."""
    return (observations.groupBy("stationName", "year")
            .agg(F.max("temperature").alias("stationMax")))


def yearly_maxima(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """(year, country, maxTemp): the largest temperature per year and untrimmed country.

    A station listed under two countries feeds both; repeated lines change
    nothing; a null year is its own group; a group with only null temperatures
    has a null maximum.
    """
    return yearly_maxima_of_stations(station_year_maxima(observations), stations)


def yearly_maxima_of_stations(per_station: DataFrame, stations: DataFrame) -> DataFrame:
    """Yearly maxima from per-(stationName, year) maxima in ``stationMax``."""
    per_station = per_station.alias("m")
    st = stations.alias("s")
    joined = per_station.join(st, F.col("m.stationName") == F.col("s.stationName"), "inner")
    return (joined.groupBy(F.col("m.year").alias("year"), F.col("s.country").alias("country"))
            .agg(F.max("m.stationMax").alias("maxTemp")))


# Spark SQL over the views ``observations`` and ``stations``: the largest reading per
# station and year first, then a comma join on the station key, grouped by year
# and country.
YEARLY_MAXIMA_SPARK_SQL = """
SELECT m.year AS year, s.country AS country, max(m.stationMax) AS maxTemp
FROM (SELECT stationName, year, max(temperature) AS stationMax
      FROM observations GROUP BY stationName, year) m, stations s
WHERE m.stationName = s.stationName
GROUP BY m.year, s.country
"""


def yearly_maxima_sql(spark: SparkSession, observations: DataFrame,
                      stations: DataFrame) -> DataFrame:
    """The same maxima through SQL over the session views ``observations`` and ``stations``."""
    observations.createOrReplaceTempView("observations")
    stations.createOrReplaceTempView("stations")
    return spark.sql(YEARLY_MAXIMA_SPARK_SQL)


def maxima_line(maxima: DataFrame) -> DataFrame:
    """Adds ``line``: year, comma, trimmed country, comma, maximum with one decimal.

    A blank country renders as nothing between the commas.
    """
    return maxima.withColumn("line", F.concat_ws(
        ",",
        F.coalesce(F.col("year").cast("string"), F.lit("")),
        F.trim(F.col("country")),
        F.coalesce(one_decimal("maxTemp"), F.lit("")),
    ))


def unmatched_observations(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station key that no station line carries: its count of observations.

    Counting first (combined map-side) keeps a hot key from reaching one task
    with all its rows; the anti join then sees one row per key.
    """
    counts = observations.groupBy("stationName").agg(F.count(F.lit(1)).alias("observations"))
    keys = stations.select("stationName")
    return counts.join(keys, "stationName", "left_anti")


def station_year_coverage(observations: DataFrame) -> DataFrame:
    """Per (stationName, year): readings, how many are the 9999.9 placeholder,
    and the largest temperature that is not the placeholder (null if none).

    The maxima jobs keep the placeholder as a value; this report shows where
    it decides a maximum.  One aggregation, combined map-side.
    """
    placeholder = F.col("temperature") == F.lit(schemas.MISSING_TEMPERATURE)
    return (observations.groupBy("stationName", "year")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum(F.when(placeholder, F.lit(1)).otherwise(F.lit(0))).cast("long")
                 .alias("placeholders"),
                 F.max(F.when(~placeholder, F.col("temperature"))).alias("maxWithoutPlaceholder")))
