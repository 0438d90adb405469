"""Fixed-width observation lines: headers, bad lines and typed fields.

Every line is exactly one of: a header, a bad data line (with the first test it
failed) or a good data line.  Parsing is one projection of built-in
expressions, so bad lines are set aside instead of failing the job, and the
same classification feeds the parsed rows, the quarantine and the typed layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions.text import (decimal_or_null, field, integer_or_null, is_decimal_text,
                                      is_integer_text, trimmed_field)

PREFIX = "prefix"      # a header starts with the marker
ANYWHERE = "anywhere"  # a header contains the marker anywhere
HEADER_RULES = (PREFIX, ANYWHERE)

SHORT = "short"
BAD_YEAR = "year"
BAD_TEMPERATURE = "temperature"


def is_header(line: Column, rule: str = PREFIX) -> Column:
    if rule == PREFIX:
        return line.startswith(schemas.HEADER_MARKER)
    if rule == ANYWHERE:
        return line.contains(schemas.HEADER_MARKER)
    raise ValueError(f"unknown header rule {rule!r}; use one of {HEADER_RULES}")


def line_problem(line: Column) -> Column:
    """First failed test of a data line: 'short', 'year', 'temperature', or null if good."""
    year_text = trimmed_field(line, schemas.OBSERVATION_YEAR)
    temperature_text = trimmed_field(line, schemas.OBSERVATION_TEMPERATURE)
    return (F.when(F.length(line) < schemas.OBSERVATION_MIN_LENGTH, F.lit(SHORT))
            .when(~is_integer_text(year_text), F.lit(BAD_YEAR))
            .when(~is_decimal_text(temperature_text), F.lit(BAD_TEMPERATURE)))


def data_lines(lines: DataFrame, header_rule: str = PREFIX) -> DataFrame:
    """Non-header lines with their ``problem`` (null for a good line)."""
    value = F.col("value")
    return (lines.where(~is_header(value, header_rule))
            .select(value, line_problem(value).alias("problem")))


def parse_observations(lines: DataFrame, header_rule: str = PREFIX) -> DataFrame:
    """Good data lines as (stationName, year, temperature); repeats kept.

    9999.9 is kept as a value and no unit is converted.
    """
    value = F.col("value")
    return (data_lines(lines, header_rule)
            .where(F.col("problem").isNull())
            .select(
                field(value, schemas.OBSERVATION_KEY).alias("stationName"),
                integer_or_null(trimmed_field(value, schemas.OBSERVATION_YEAR)).alias("year"),
                decimal_or_null(trimmed_field(value, schemas.OBSERVATION_TEMPERATURE))
                .alias("temperature"),
            ))


def observation_line_errors(lines: DataFrame, header_rule: str = PREFIX) -> DataFrame:
    """Bad data lines as (line, reason); with ``parse_observations`` they cover
    every non-header line exactly once."""
    return (data_lines(lines, header_rule)
            .where(F.col("problem").isNotNull())
            .select(F.col("value").alias("line"), F.col("problem").alias("reason")))


def observation_fields(lines: DataFrame, header_rule: str = PREFIX) -> DataFrame:
    """Good data lines in the typed layout (stationName, year, month, day, temperature).

    Month and day are null when their characters are not an integer.
    """
    value = F.col("value")
    return (data_lines(lines, header_rule)
            .where(F.col("problem").isNull())
            .select(
                field(value, schemas.OBSERVATION_KEY).alias("stationName"),
                integer_or_null(trimmed_field(value, schemas.OBSERVATION_YEAR)).alias("year"),
                integer_or_null(trimmed_field(value, schemas.OBSERVATION_MONTH)).alias("month"),
                integer_or_null(trimmed_field(value, schemas.OBSERVATION_DAY)).alias("day"),
                decimal_or_null(trimmed_field(value, schemas.OBSERVATION_TEMPERATURE))
                .alias("temperature"),
            ))


def line_summary(lines: DataFrame, header_rule: str = PREFIX) -> DataFrame:
    """One pass over the lines that keeps everything the maxima jobs need.

    Good lines are reduced to their largest temperature per (stationName,
    year), combined map-side; each bad line stays a row of its own (a per-row
    id keeps repeats apart, so nothing has to be expanded later).  The result
    is about stations x years plus the bad lines, small enough to store once and
    reuse for both the quarantine and the maxima without reading the lines again.
    Columns: stationName, year, line, reason, lineId, stationMax.
    """
    value = F.col("value")
    good = F.col("problem").isNull()
    keyed = data_lines(lines, header_rule).select(
        F.when(good, field(value, schemas.OBSERVATION_KEY)).alias("stationName"),
        F.when(good, integer_or_null(trimmed_field(value, schemas.OBSERVATION_YEAR))).alias("year"),
        F.when(~good, value).alias("line"),
        F.col("problem").alias("reason"),
        F.when(~good, F.monotonically_increasing_id()).alias("lineId"),
        F.when(good, decimal_or_null(trimmed_field(value, schemas.OBSERVATION_TEMPERATURE)))
        .alias("temperature"),
    )
    return (keyed.groupBy("stationName", "year", "line", "reason", "lineId")
            .agg(F.max("temperature").alias("stationMax")))


def summary_station_maxima(summary: DataFrame) -> DataFrame:
    """(stationName, year, stationMax) of the good lines in a ``line_summary``."""
    return summary.where(F.col("reason").isNull()).select("stationName", "year", "stationMax")


def summary_line_errors(summary: DataFrame) -> DataFrame:
    """(line, reason) of the bad lines in a ``line_summary``, one row per line."""
    return summary.where(F.col("reason").isNotNull()).select("line", "reason")


def heat_waves(days: DataFrame, threshold: float = 90.0, min_days: int = 3) -> DataFrame:
    """Runs of ``min_days`` or more consecutive days with a maximum of ``threshold`` or more.

    ``days`` has stationName, date and maximum.  Several rows of a station's day count as
    their largest maximum; rows with a null date or maximum are ignored.  Readings shrink
    map-side to one row per station and hot day before they are put in order.
    """
    hot = (days.where((F.col("maximum") >= threshold) & F.col("date").isNotNull())
           .groupBy("stationName", "date").agg(F.max("maximum").alias("maximum")))
    # Consecutive days keep the same distance to their running number.
    number = F.row_number().over(Window.partitionBy("stationName").orderBy("date"))
    peak = F.max(F.struct("maximum", (-F.unix_date("date")).alias("order"), "date"))
    return (hot.withColumn("run", F.unix_date("date") - number)
            .groupBy("stationName", "run")
            .agg(F.min("date").alias("firstDate"), F.max("date").alias("lastDate"),
                 F.count("*").alias("days"), peak.alias("peak"))
            .where(F.col("days") >= min_days)
            .select("stationName", "firstDate", "lastDate", "days",
                    F.col("peak.maximum").alias("peak"), F.col("peak.date").alias("peakDate")))
