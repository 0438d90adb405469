"""Column expressions for fixed-width text: slicing, number tests and formatting.

All of these are built-in Spark expressions, so they stay inside generated code.
Patterns end in ``\\z`` rather than ``$`` because Java's ``$`` also matches
before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign and ASCII digits, after trimming spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal field: optional sign, digits, then optionally a point and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A station data line starts with an ASCII digit.
DATA_LINE_PATTERN = r"^[0-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(line: Column | str, layout: tuple[int, int]) -> Column:
    """Characters ``layout = (first, length)`` of ``line``, counting from 1.

    A line that ends early gives whatever part of the field exists, possibly ''.
    """
    first, length = layout
    return F.substring(_col(line), first, length)


def trimmed_field(line: Column | str, layout: tuple[int, int]) -> Column:
    """The field with surrounding spaces removed."""
    return F.trim(field(line, layout))


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def integer_or_null(text: Column) -> Column:
    """The integer written in ``text``, or null when it is not an integer."""
    return F.when(is_integer_text(text), text.try_cast("int"))


def decimal_or_null(text: Column) -> Column:
    """The decimal number written in ``text``, or null when it is not one."""
    return F.when(is_decimal_text(text), text.try_cast("double"))


def starts_with_ascii_digit(line: Column | str) -> Column:
    return _col(line).rlike(DATA_LINE_PATTERN)


def one_decimal(value: Column | str) -> Column:
    """A number rendered with exactly one digit after the point (half up)."""
    return F.format_string("%.1f", _col(value))
