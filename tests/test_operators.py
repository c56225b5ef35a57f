"""Operators on small hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from textmill.operators.aggregates import (
    count_avg_by_key,
    count_by_key,
    currency_sum_by_key,
    min_max_avg_by_key,
    token_counts,
    token_histogram,
)
from textmill.operators.filters import drop_sentinel, filter_full_match, filter_open_range, label_thresholds
from textmill.operators.setops import union_inputs, unpivot_measures
from textmill.operators.validate import accepted, rejected, validate_records
from textmill.sources.delimited import PIPE, TWO_OR_MORE_BLANKS, scan_delimited


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_filter_open_range_is_strict(spark):
    df = spark.createDataFrame([(b, n) for b in (7999.0, 8000.0, 8000.5) for n in (1, 2, 14, 15)], "b double, n int")
    got = rows(filter_open_range(df, {"b": (8000, None), "n": (1, 15)}))
    assert sorted(got) == [(8000.5, 2), (8000.5, 14)]


def test_drop_sentinel_and_full_match(spark):
    df = spark.createDataFrame([("-9999.0",), ("-9999.00",), ("a",), ("ab",), (" a",)], "v string")
    assert rows(drop_sentinel(df, "v", "-9999.0")) == [(" a",), ("-9999.00",), ("a",), ("ab",)]
    assert rows(filter_full_match(df, "v", "a|b")) == [("a",)]


def test_label_thresholds_keeps_duplicates(spark):
    df = spark.createDataFrame([(x,) for x in (41.0, 41.0, 40.0, 10.0, 9.0)], "t float")
    assert rows(label_thresholds(df, "t", 10, 40)) == [(41.0, "Hot Day"), (41.0, "Hot Day"), (9.0, "Cold Day")]


def test_validate_records_gives_first_reason(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a int, b string")
    checked = validate_records(df, [("no_a", F.col("a").isNull()), ("no_b", F.col("b").isNull())])
    assert rows(accepted(checked).select("a")) == [(3,)]
    assert rows(rejected(checked).select("a", "reason")) == [(1, "no_b"), (None, "no_a")]


def test_union_inputs_and_unpivot(spark):
    a = spark.createDataFrame([("d1", "5")], "date string, x string")
    b = spark.createDataFrame([("d2", "6")], "day string, y string")
    unioned = union_inputs([(a, [F.col("date").alias("k"), F.col("x").alias("v")]),
                            (b, [F.col("day").alias("k"), F.col("y").alias("v")])])
    assert rows(unioned) == [("d1", "5"), ("d2", "6")]
    wide = spark.createDataFrame([("d", "1", "2")], "date string, hi string, lo string")
    long = unpivot_measures(wide, ["date"], {"max": F.col("hi"), "min": F.col("lo")}, value_col="text")
    assert rows(long) == [("d", "max", "1"), ("d", "min", "2")]


def test_scan_delimited_types_fields_by_position(spark):
    # Made-up lines for the test.
    lines = spark.createDataFrame([(" 1|Ann|x|+7|p|12.5|AUTO\t",), ("2|Bo",)], "line string")
    out = scan_delimited(lines, PIPE, {"key": (0, "string"), "nation": (3, "int"), "balance": (5, "double")})
    assert rows(out) == [("1", 7, 12.5), ("2", None, None)]
    odd = spark.createDataFrame([("1|a|b| 7|p|NaN",), ("2|a|b|2147483648|p| 1e1 ",)], "line string")
    assert rows(scan_delimited(odd, PIPE, {"nation": (3, "int"), "balance": (5, "double")})) == [(None, 10.0), (None, None)]
    sales = spark.createDataFrame([("d  t  Kids' Shoes  9.99",)], "line string")
    assert rows(scan_delimited(sales, TWO_OR_MORE_BLANKS, {"category": (2, "string")})) == [("Kids' Shoes",)]


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 1, "0.10"), ("a", 2, "0.15"), ("b", -1, "-0.50")], "k string, t int, m string")
    df = df.withColumn("m", F.col("m").cast("decimal(28,10)"))
    assert rows(count_by_key(df, "k")) == [("a", 2), ("b", 1)]
    assert rows(count_avg_by_key(df, "k", "m")) == [("a", 2, 0.125), ("b", 1, -0.5)]
    assert rows(currency_sum_by_key(df, "k", "m", count_col="n")) == [("a", 2, 0.25, ".25"), ("b", 1, -0.5, "-.50")]
    assert rows(min_max_avg_by_key(df, "k", "t")) == [("a", 1, 2, 1.5, "1.50"), ("b", -1, -1, -1.0, "-1.00")]


def test_token_histogram_and_counts(spark):
    df = spark.createDataFrame([("m", ["b", "a", "b"]), ("m", []), ("n", [])], "k string, toks array<string>")
    assert dict(token_histogram(df, "k", "toks").collect()) == {"m": '{"a":1,"b":2}', "n": "{}"}
    assert rows(token_counts(df, "k", "toks")) == [("m", "a", 1), ("m", "b", 2)]
