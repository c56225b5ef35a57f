"""Column expressions: trimming, splitting, number and date parsing, rendering."""

from textmill.functions.dates import day_text, lenient_date, month_text
from textmill.functions.numbers import exact_decimal, finite_double, finite_float, int32, int64
from textmill.functions.render import counts_json, currency_text, mean_text
from textmill.functions.text import anchored, full_match, java_trim, split_fields

__all__ = [
    "anchored",
    "counts_json",
    "currency_text",
    "day_text",
    "exact_decimal",
    "finite_double",
    "finite_float",
    "full_match",
    "int32",
    "int64",
    "java_trim",
    "lenient_date",
    "mean_text",
    "month_text",
    "split_fields",
]
