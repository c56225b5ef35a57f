"""Number parsing guards.

Text fields hold numbers written by people and scripts, so every parse is
guarded by a pattern first and a ``try_cast`` second: the guard fixes which
spellings count as numbers, and the cast never raises, whatever the session's
ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmill.functions.text import java_trim

# An optional sign and ASCII digits, nothing else (no blanks, no decimal point).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# A plain or scientific decimal number, with blanks (characters up to U+0020)
# allowed around it.  NaN, Infinity, thousands separators and type suffixes
# are not numbers here.
DECIMAL_TEXT = r"\A[\x00-\x20]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[\x00-\x20]*\z"

# Exact decimal type used for money and its sums: 22 integer digits and 16 fraction digits.
MONEY_DECIMAL = "decimal(38,16)"


def int32(col: Column) -> Column:
    """The value as a 32-bit integer, or NULL unless it is a sign and digits within range."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("int"))


def int64(col: Column) -> Column:
    """The value as a 64-bit integer, or NULL unless it is a sign and digits within range."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("long"))


def is_decimal_text(col: Column) -> Column:
    """True when the value is spelled as a plain or scientific decimal number."""
    return col.rlike(DECIMAL_TEXT)


def finite_double(col: Column) -> Column:
    """The value as a finite double, or NULL when it is not a decimal number or overflows."""
    value = F.when(is_decimal_text(col), java_trim(col).try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def finite_float(col: Column) -> Column:
    """The value as a finite 32-bit float, or NULL when it is not a decimal number or overflows."""
    value = F.when(is_decimal_text(col), java_trim(col).try_cast("float"))
    return F.when(F.abs(value) < F.lit(float("inf")).cast("float"), value)


def exact_decimal(col: Column, decimal_type: str = MONEY_DECIMAL) -> Column:
    """The value as an exact decimal, or NULL when it is not a decimal number or does not fit."""
    return F.when(is_decimal_text(col), java_trim(col).try_cast(decimal_type))


def exact_amount(col: Column) -> Column:
    """An accepted line's amount as an exact decimal; one that does not fit stops the job and names its line.

    Expects the columns ``file`` and ``line_no`` beside it.  A missing amount
    would leave the sum but not the count, so none is ever left out.
    """
    where = F.concat(F.lit("the amount "), col, F.lit(" has too many digits for an exact sum: "), F.col("file"), F.lit(", line "), F.col("line_no").cast("string"))
    return F.coalesce(exact_decimal(col), F.raise_error(where).cast(MONEY_DECIMAL))
