"""Grouped aggregations.

Each is a single ``groupBy().agg()``, so Spark combines partial results on
the map side before the shuffle: a hot key costs one partial row per task,
not one row per input line.  Money and integer sums are exact decimals, so
results do not depend on the order rows arrive in and never wrap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.functions.render import counts_json, currency_text, mean_text

Keys = str | Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by_key(df: DataFrame, keys: Keys, out_col: str = "n") -> DataFrame:
    """Rows per key, duplicates included."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(out_col))


def count_avg_by_key(df: DataFrame, keys: Keys, exact_value: str, count_col: str = "n", avg_col: str = "avg") -> DataFrame:
    """Row count and mean of an exact decimal column per key; the mean is a double."""
    total = F.sum(exact_value)
    n = F.count(F.lit(1))
    return df.groupBy(*_keys(keys)).agg(n.alias(count_col), (total.cast("double") / n).alias(avg_col))


def currency_sum_by_key(df: DataFrame, keys: Keys, exact_value: str, count_col: str | None = None) -> DataFrame:
    """Exact sum per key as ``total`` (double) and ``total_text`` (``#.00``, half-even)."""
    aggs: list[Column] = []
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    aggs.append(F.sum(exact_value).alias("_exact"))
    summed = df.groupBy(*_keys(keys)).agg(*aggs)
    return summed.select(
        *_keys(keys),
        *([count_col] if count_col else []),
        F.col("_exact").cast("double").alias("total"),
        currency_text(F.col("_exact")).alias("total_text"),
    )


def min_max_avg_by_key(df: DataFrame, keys: Keys, int_value: str) -> DataFrame:
    """Minimum, maximum, exact mean and ``#.00`` mean text of an integer column per key."""
    exact = F.col(int_value).cast("decimal(28,0)")
    summed = df.groupBy(*_keys(keys)).agg(
        F.min(int_value).alias("min"),
        F.max(int_value).alias("max"),
        F.sum(exact).alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
    )
    return summed.select(
        *_keys(keys),
        "min",
        "max",
        (F.col("_sum").cast("double") / F.col("_n")).alias("avg"),
        mean_text(F.col("_sum"), F.col("_n")).alias("avg_text"),
    )


def token_counts(df: DataFrame, keys: Keys, tokens: str, token_col: str = "token", count_col: str = "n") -> DataFrame:
    """Occurrences of every token per key, repeats within a row included (long form)."""
    exploded = df.select(*_keys(keys), F.explode(tokens).alias(token_col))
    return count_by_key(exploded, [*_keys(keys), token_col], count_col)


def token_histogram(df: DataFrame, keys: Keys, tokens: str, out_col: str = "counts_json") -> DataFrame:
    """Per key, a compact JSON object of token counts with keys sorted by code point.

    Tokens are counted per ``(key, token)`` before anything is collected, so
    memory follows the number of distinct tokens, not rows.  A key whose
    rows hold no tokens gets ``{}``.
    """
    ks = _keys(keys)
    exploded = df.select(*ks, F.explode_outer(tokens).alias("_token"))
    counted = exploded.groupBy(*ks, "_token").agg(F.count(F.lit(1)).alias("_n"))
    pair = F.when(F.col("_token").isNotNull(), F.struct(F.col("_token").alias("token"), F.col("_n").alias("n")))
    return counted.groupBy(*ks).agg(counts_json(F.collect_list(pair)).alias(out_col))
