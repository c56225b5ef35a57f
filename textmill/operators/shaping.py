"""Operators that shape raw lines into keyed tables: key and payload, month buckets, access-log requests, JSON histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.dates import lenient_date, month_text
from textmill.functions.numbers import int64
from textmill.functions.patterns import ACCESS_LOG, ACCESS_LOG_GROUPS, groups_matched, regex_groups
from textmill.functions.text import java_trim
from textmill.operators.parse import parse_once


def split_key_payload(df: DataFrame, col: str, sep: str = ",", key_col: str = "key", payload_col: str = "payload") -> DataFrame:
    """Cut ``col`` at the first ``sep`` (a literal): the trimmed key and the payload with all whitespace removed.

    Both are NULL on rows without a separator.
    """
    parts = F.split(F.col(col), _literal_regex(sep), 2)
    with_parts = df.withColumn("_kp", parts)
    has_sep = F.size("_kp") == 2
    return with_parts.withColumn(key_col, F.when(has_sep, java_trim(F.col("_kp")[0]))).withColumn(
        payload_col, F.when(has_sep, F.regexp_replace(F.col("_kp")[1], r"\s", ""))
    ).drop("_kp")


def bucket_by_month(df: DataFrame, col: str, out_col: str = "month") -> DataFrame:
    """``yyyy-MM`` of a leniently read ``y-m-d`` date text (out-of-range parts roll over); NULL when unreadable."""
    return df.withColumn(out_col, month_text(lenient_date(F.col(col))))


def _literal_regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def access_log_table(df: DataFrame, col: str = "line") -> DataFrame:
    """Common-log-format request lines as a table: ``host, time_text, method, path, bytes``.

    Lines that do not wholly match, including those whose byte count exceeds
    64 bits, are left out; other columns of ``df`` are kept.
    """
    n = len(ACCESS_LOG_GROUPS)
    parsed = parse_once(df, df.columns, {"_g": regex_groups(F.col(col), ACCESS_LOG, n)})
    matched = parsed.filter(groups_matched(F.col("_g"), F.col(col), n))
    fields = [F.col("_g")[i].alias(name) for i, name in enumerate(ACCESS_LOG_GROUPS[:4])]
    table = matched.select(*df.columns, *fields, int64(F.col("_g")[5]).alias("bytes"))
    return table.filter(F.col("bytes").isNotNull())


def histogram_json(df: DataFrame, counts: str, out_col: str = "counts_json") -> DataFrame:
    """Add a compact JSON rendering of a ``map<string, bigint>`` column, keys sorted by code point."""
    ordered = F.map_from_entries(F.array_sort(F.map_entries(F.col(counts))))
    return df.withColumn(out_col, F.to_json(ordered))
