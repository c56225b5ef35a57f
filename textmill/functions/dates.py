"""Lenient calendar dates.

Dates in the token and sales files are read the lenient way: three digit
groups ``y-m-d`` at the start of the text, with out-of-range months and days
rolling over, so ``2020-02-30`` is March 1st and month 13 is next January.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, month and day digit groups of at most 4, 2 and 2 digits at the start of the text.
LENIENT_YMD = r"\A[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}"


def lenient_date(text: Column) -> Column:
    """January 1 of year y, plus m-1 months, plus d-1 days; NULL when the text does not start with y-m-d."""
    head = F.regexp_extract(text, LENIENT_YMD, 0)
    parts = F.split(head, "-")
    year = parts.getItem(0).cast("int")
    month = parts.getItem(1).cast("int")
    day = parts.getItem(2).cast("int")
    rolled = F.date_add(F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1)
    return F.when(head != "", rolled)


def compact_date(text: Column) -> Column:
    """The date of a text of exactly eight digits ``yyyyMMdd``; NULL when it names no real day from year 1 on."""
    dashed = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(text.rlike(r"\A[0-9]{8}\z") & ~text.startswith("0000"), dashed.try_cast("date"))


def month_text(date: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(date, "yyyy-MM")


def day_text(date: Column) -> Column:
    """``yyyy-MM-dd`` of a date."""
    return F.date_format(date, "yyyy-MM-dd")
