"""Cut fixed-width lines into typed columns by a layout given as data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import decimal_or_null, field, integer_or_null


class FieldSpec(NamedTuple):
    """A column and the characters that hold it, both ends included, counted from 1."""

    name: str
    first: int
    last: int
    kind: str    # string, int, double or date


# Every field of a daily weather summary line.
DAILY_SUMMARY = (
    FieldSpec("stationName", 1, 12, "string"),
    FieldSpec("date", 15, 22, "date"),
    FieldSpec("temperature", 25, 30, "double"),
    FieldSpec("temperatureCount", 32, 33, "int"),
    FieldSpec("dewPoint", 36, 41, "double"),
    FieldSpec("dewPointCount", 43, 44, "int"),
    FieldSpec("seaPressure", 47, 52, "double"),
    FieldSpec("seaPressureCount", 54, 55, "int"),
    FieldSpec("stationPressure", 58, 63, "double"),
    FieldSpec("stationPressureCount", 65, 66, "int"),
    FieldSpec("visibility", 69, 73, "double"),
    FieldSpec("visibilityCount", 75, 76, "int"),
    FieldSpec("wind", 79, 83, "double"),
    FieldSpec("windCount", 85, 86, "int"),
    FieldSpec("topWind", 89, 93, "double"),
    FieldSpec("gust", 96, 100, "double"),
    FieldSpec("maximum", 103, 108, "double"),
    FieldSpec("maximumFlag", 109, 109, "string"),
    FieldSpec("minimum", 111, 116, "double"),
    FieldSpec("minimumFlag", 117, 117, "string"),
    FieldSpec("rain", 118, 122, "double"),
    FieldSpec("rainFlag", 123, 123, "string"),
    FieldSpec("snow", 125, 129, "double"),
    FieldSpec("events", 133, 138, "string"),
)


def cut_field(line: Column, spec: FieldSpec) -> Column:
    """One field of ``line``; what its type cannot hold becomes null.

    Strings stay untrimmed and end where the line ends.  A decimal field filled
    with nines and a point, such as 9999.9, marks a missing value and gives null.
    """
    width = spec.last - spec.first + 1
    text = field(line, (spec.first, width))
    if spec.kind == "string":
        return text
    if spec.kind == "int":
        return integer_or_null(F.trim(text))
    if spec.kind == "double":
        missing = (F.length(text) == width) & text.rlike(r"^9+\.9+\z")
        return F.when(~missing, decimal_or_null(F.trim(text)))
    if spec.kind == "date":
        year, month, day = (F.substring(text, *at).try_cast("int") for at in ((1, 4), (5, 2), (7, 2)))
        midnight = F.lit(0)
        return F.when(text.rlike(r"^[0-9]{8}\z"), F.try_make_timestamp_ntz(
            year, month, day, midnight, midnight, midnight).cast("date"))
    raise ValueError(f"unknown field type {spec.kind!r} of {spec.name}")


def cut_lines(lines: DataFrame, layout: tuple[FieldSpec, ...]) -> DataFrame:
    """One typed row per line in ``value``, with the columns of ``layout``."""
    return lines.select(*[cut_field(F.col("value"), spec).alias(spec.name) for spec in layout])
