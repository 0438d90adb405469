"""Lenient, never-failing date parsing for vendor price dates and map bounds.

Vendors send dates in several shapes.  Both parsers return null instead of
raising, whatever the session's ANSI setting, because an unparsable date must
only make its row unresolvable, never fail the load.  Each parser runs one
regular expression per value; the fields are then cut with plain string
functions and assembled with ``try_make_timestamp_ntz``, which yields null for
an impossible date such as 2019-02-30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price dates: after trimming white space, a four-digit year, optionally
# followed by -month and then -day (one or two digits each); a full date may be
# followed by a space or 'T' and anything (a time of day).
PRICE_DATE_PATTERN = r"(?s)^[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[ T].*)?)?)?\z"
# Map bounds: year-month-day at the very start of the string; the rest is ignored.
BOUND_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
# Observation dates: exactly eight digits.
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
# White space removed around a price date.
WHITE_SPACE = " \t\n\r\f\u000b"


def _date_from_fields(text: Column) -> Column:
    """Date from 'yyyy[-m[-d]]' (fields already validated); missing parts mean 1."""
    parts = F.split(text, "-")
    year = F.get(parts, 0).try_cast("int")
    month = F.coalesce(F.get(parts, 1).try_cast("int"), F.lit(1))
    day = F.coalesce(F.get(parts, 2).try_cast("int"), F.lit(1))
    midnight = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, midnight, midnight, midnight).cast("date")


def strip_white_space(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_price_date(text: Column) -> Column:
    """Parse a vendor price date; missing month or day mean 1; else null."""
    s = strip_white_space(text)
    day_part = F.substring_index(F.substring_index(s, " ", 1), "T", 1)
    return F.when(s.rlike(PRICE_DATE_PATTERN), _date_from_fields(day_part))


def parse_bound_date(text: Column) -> Column:
    """Parse a validity bound from the start of its string; else null."""
    prefix = F.regexp_extract(text, BOUND_DATE_PATTERN, 0)
    return F.when(prefix != "", _date_from_fields(prefix))


def parse_compact_date(text: Column) -> Column:
    """Parse a date written as yyyymmdd; null unless it is a real date."""
    year, month, day = (F.substring(text, first, length).try_cast("int")
                        for first, length in ((1, 4), (5, 2), (7, 2)))
    midnight = F.lit(0)
    return F.when(text.rlike(COMPACT_DATE_PATTERN) & (year > 0), F.try_make_timestamp_ntz(
        year, month, day, midnight, midnight, midnight).cast("date"))


def date_problem(text: Column, parsed: Column) -> Column:
    """'missing' for a null string, 'unparsable' when it gave no date, else null."""
    return (F.when(text.isNull(), F.lit("missing"))
            .when(parsed.isNull(), F.lit("unparsable")))
