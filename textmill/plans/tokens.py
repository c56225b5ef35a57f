"""Dated token lists: ``yyyy-MM-dd , TOKEN, TOKEN, ...``.

A line is cut at its first comma.  The key before it is a lenient date (out
of range months and days roll over); the payload after it has all
whitespace removed and is split on commas with trailing empty tokens
dropped, so an empty payload is the single token ``""`` and ``,,`` holds
none.  Token counts are computed per ``(period, token)`` before histograms
are collected, so memory follows the vocabulary, not the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions.dates import day_text, lenient_date, month_text
from textmill.functions.text import java_trim, split_fields
from textmill.operators.aggregates import count_by_key, token_counts, token_histogram
from textmill.operators.parse import parse_once
from textmill.operators.validate import accepted, rejected, validate_records
from textmill.sources.lines import one_row_per_line, read_named_lines

TABLE = "dated_token_lines"


def parse_dated_tokens(lines: DataFrame) -> DataFrame:
    """Cut lines into a lenient date and a token list, with a reject reason or NULL."""
    keep = ["file", "line_no", "line"]
    cut = parse_once(lines.select(*keep), keep, {"_parts": F.split(F.col("line"), ",", 2)})
    parsed = parse_once(cut, [*keep, "_parts"], {
        "date": lenient_date(java_trim(F.get("_parts", 0))),
        "_payload": F.regexp_replace(F.get("_parts", 1), r"\s", ""),
    })
    dated = parsed.select(
        *keep, "date",
        split_fields(F.col("_payload"), ",").alias("tokens"),
        (F.size("_parts") < 2).alias("_no_comma"),
    )
    return validate_records(dated, [
        ("no_separator", F.col("_no_comma")),
        ("bad_date", F.col("date").isNull()),
    ]).drop("_no_comma")


def dated_tokens(lines: DataFrame) -> DataFrame:
    """Accepted lines: ``file, line_no, date, tokens``, one row per line."""
    return one_row_per_line(accepted(parse_dated_tokens(lines)).select("file", "line_no", "date", "tokens"))


def dated_token_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be used, with reason ``no_separator`` or ``bad_date``."""
    return one_row_per_line(rejected(parse_dated_tokens(lines)).select("file", "line_no", "line", "reason"))


def monthly_token_counts(lines: DataFrame) -> DataFrame:
    """Per ``yyyy-MM`` month, token counts as compact JSON sorted by code point (``{}`` if none)."""
    by_month = dated_tokens(lines).select(month_text("date").alias("month"), "tokens")
    return token_histogram(by_month, "month", "tokens")


def daily_token_counts(lines: DataFrame) -> DataFrame:
    """Per ``yyyy-MM-dd`` day, token counts as compact JSON sorted by code point (``{}`` if none)."""
    by_day = dated_tokens(lines).select(day_text("date").alias("day"), "tokens")
    return token_histogram(by_day, "day", "tokens")


def monthly_token_rows(lines: DataFrame) -> DataFrame:
    """Token frequencies per month as a long table: ``month, token, n``."""
    by_month = dated_tokens(lines).select(month_text("date").alias("month"), "tokens")
    return token_counts(by_month, "month", "tokens")


def token_totals(lines: DataFrame) -> DataFrame:
    """Occurrences of each token over all accepted lines, and the number of months it appears in."""
    rows = monthly_token_rows(lines)
    return rows.groupBy("token").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_months"))


def token_associations(lines: DataFrame) -> DataFrame:
    """Pairs of different tokens that share a line: ``token_a, token_b, n_both, n_a, n_b, lift``.

    A token counts once per line, and ``token_a`` sorts before ``token_b``.
    ``lift`` says how many times more often the two meet than if tokens fell
    on lines by chance.  Pairs are combined on the map side, so what is
    shuffled follows the vocabulary, not the lines.
    """
    dated = dated_tokens(lines).select(F.array_sort(F.array_distinct("tokens")).alias("tokens"))
    n_lines = dated.agg(F.count(F.lit(1)).cast("double").alias("n")).scalar()
    firsts = dated.select("tokens", F.posexplode("tokens").alias("_at", "token_a"))
    later = F.slice("tokens", F.col("_at") + 2, F.size("tokens"))
    pairs = count_by_key(firsts.select("token_a", F.explode(later).alias("token_b")), ["token_a", "token_b"], "n_both")
    single = count_by_key(dated.select(F.explode("tokens").alias("token")), "token", "n")
    both = pairs.join(single.select(F.col("token").alias("token_a"), F.col("n").alias("n_a")), "token_a").join(
        single.select(F.col("token").alias("token_b"), F.col("n").alias("n_b")), "token_b")
    lift = F.col("n_both") * n_lines / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.select("token_a", "token_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def token_associations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`token_associations` over the dated token line table in ``tables_dir``."""
    return token_associations(read_named_lines(spark, tables_dir, TABLE))


def monthly_token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`monthly_token_counts` over the dated token line table in ``tables_dir``."""
    return monthly_token_counts(read_named_lines(spark, tables_dir, TABLE))


def daily_token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`daily_token_counts` over the dated token line table in ``tables_dir``."""
    return daily_token_counts(read_named_lines(spark, tables_dir, TABLE))


def monthly_token_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`monthly_token_rows` over the dated token line table in ``tables_dir``."""
    return monthly_token_rows(read_named_lines(spark, tables_dir, TABLE))


def token_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`token_totals` over the dated token line table in ``tables_dir``."""
    return token_totals(read_named_lines(spark, tables_dir, TABLE))


def dated_token_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`dated_token_rejects` over the dated token line table in ``tables_dir``."""
    return dated_token_rejects(read_named_lines(spark, tables_dir, TABLE))
