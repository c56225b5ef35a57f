"""Bounded-memory summaries: heavy hitters and distinct counts.

Heavy hitters use mergeable Misra-Gries summaries.  Each task folds its rows
into at most ``k`` counters (exact counts of a batch are added, then every
counter is lowered by the ``(k+1)``-th largest and non-positive ones are
dropped), and the per-task summaries are summed with an ordinary Spark
aggregation.  Every estimate undercounts its key by at most ``N / (k+1)``
over all tasks together, where ``N`` is the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(k: int, key: str):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            summary = summary.add(batch[key].value_counts(), fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({key: summary.index.astype(object), "est": summary.values.astype("int64"), "total": False})
        count = pd.DataFrame({key: [None], "est": [rows], "total": [True]})
        yield pd.concat([out, count], ignore_index=True)

    return fold


def heavy_hitters(df: DataFrame, key: str, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Keys with at least ``support * N`` rows, with estimated counts within ``error * N``.

    Every key at or above ``support * N`` is reported; no key below
    ``(support - error / 2) * N`` is.  Memory per task is bounded by the
    number of counters, ``k = ceil(2 / error)``; the key column must hold no
    NULLs.
    """
    if not 0 < error < support <= 1:
        raise ValueError("heavy_hitters needs 0 < error < support <= 1")
    k = math.ceil(2 / error)
    slack = 1 / (k + 1)
    summaries = df.select(key).mapInPandas(_misra_gries(k, key), f"`{key}` string, est long, total boolean")
    merged = summaries.groupBy(key).agg(F.sum("est").alias("est"), F.max("total").alias("total"))
    # Each task's row count rides on a row flagged ``total``.  Both the count and the report
    # read ``merged`` through aggregate outputs only, so no filter is pushed below the
    # aggregation, both plans stay alike and the summaries are computed once.
    n = merged.agg(F.sum(F.when(F.col("total"), F.col("est")))).scalar()
    return merged.filter(~F.col("total") & (F.col("est") >= (support - slack) * n)).drop("total")


def approx_distinct(df: DataFrame, col: str, log_buckets: int = 14, out_col: str = "n_est") -> DataFrame:
    """One-row estimate of the number of distinct values, from a HyperLogLog sketch of ``2**log_buckets`` buckets.

    The relative standard error is about ``1 / sqrt(2**log_buckets)``: below 1% by default.
    """
    return df.agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(log_buckets))), F.lit(0)).alias(out_col))
