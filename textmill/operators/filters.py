"""Row filters and labels used by the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import full_match


def filter_open_range(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Keep rows strictly inside every ``(low, high)`` bound; ``None`` leaves a side open."""
    cond = F.lit(True)
    for name, (low, high) in bounds.items():
        if low is not None:
            cond = cond & (F.col(name) > low)
        if high is not None:
            cond = cond & (F.col(name) < high)
    return df.filter(cond)


def drop_sentinel(df: DataFrame, col: str, sentinel: str) -> DataFrame:
    """Drop rows whose text is exactly the missing-value sentinel (other spellings stay)."""
    return df.filter(F.col(col) != F.lit(sentinel))


def filter_full_match(df: DataFrame, col: str, regex: str) -> DataFrame:
    """Keep rows whose value wholly matches a case-sensitive pattern."""
    return df.filter(full_match(F.col(col), regex))


def label_thresholds(df: DataFrame, col: str, low: float, high: float,
                     labels: tuple[str, str] = ("Hot Day", "Cold Day"), out_col: str = "label") -> DataFrame:
    """Label each value above ``high`` or below ``low`` and drop the values in between.

    One output row per input row that gets a label; duplicates are kept.
    """
    labelled = df.withColumn(out_col, F.when(F.col(col) > high, F.lit(labels[0])).when(F.col(col) < low, F.lit(labels[1])))
    return labelled.filter(F.col(out_col).isNotNull())
