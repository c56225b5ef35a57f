"""Runs of consecutive days, and the gaps between them.

Both take rows that were first reduced to one per key and day, so a key's
sequence is never longer than the calendar it spans, however many rows it had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_runs(df: DataFrame, keys: Sequence[str], day: str, *aggs: Column) -> DataFrame:
    """Longest runs of consecutive days per key: ``keys, first_day, last_day, n_days`` and any ``aggs`` over the run.

    ``df`` holds one row per key and day.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(day))
    # Within a run, day and place grow together.
    placed = df.withColumn("_run", F.unix_date(day) - place)
    runs = placed.groupBy(*keys, "_run").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("n_days"), *aggs)
    return runs.drop("_run")


def day_gaps(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Longest runs of absent days between two present ones: ``keys, first_day, last_day, n_days``.

    ``df`` holds one row per key and day.  Found from neighbouring days, without a calendar of all days.
    """
    following = F.lead(day).over(Window.partitionBy(*keys).orderBy(day))
    missing = df.select(*keys, day, following.alias("_next")).withColumn("n_days", F.datediff("_next", day).cast("long") - 1)
    return missing.filter(F.col("n_days") > 0).select(
        *keys, F.date_add(day, 1).alias("first_day"), F.date_sub("_next", 1).alias("last_day"), "n_days")
