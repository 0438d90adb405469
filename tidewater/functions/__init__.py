"""Column-level building blocks: fixed-width text fields and lenient dates."""

from tidewater.functions.dates import date_problem, parse_bound_date, parse_price_date
from tidewater.functions.text import (decimal_or_null, field, integer_or_null, one_decimal,
                                      starts_with_ascii_digit, trimmed_field)

__all__ = [
    "date_problem", "parse_bound_date", "parse_price_date",
    "decimal_or_null", "field", "integer_or_null", "one_decimal",
    "starts_with_ascii_digit", "trimmed_field",
]
