"""Scalar expressions: trimming, splitting, number and date parsing, rendering."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from textmill.functions import (
    counts_json,
    currency_text,
    exact_decimal,
    finite_double,
    finite_float,
    int32,
    java_trim,
    lenient_date,
    mean_text,
    split_fields,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_java_trim_strips_control_characters(spark):
    assert one_col(spark, ["\t a b \x01", "", "\x00x\x1f", "é "], java_trim) == ["a b", "", "x", "é"]


@pytest.mark.parametrize("text,sep,expected", [
    ("a,b,,", ",", ["a", "b"]),
    (",,", ",", []),
    (",", ",", []),
    ("", ",", [""]),
    ("abc", ",", ["abc"]),
    (",a", ",", ["", "a"]),
    ("a,,b", ",", ["a", "", "b"]),
    ("a  b\t\tc d", r"\s\s+", ["a", "b", "c d"]),
    ("2000 , 5 ,", r"\s*,\s*", ["2000", "5"]),
])
def test_split_fields_drops_trailing_empties(spark, text, sep, expected):
    assert one_col(spark, [text], lambda c: split_fields(c, sep)) == [expected]


def test_int32_accepts_sign_and_digits_in_range(spark):
    values = ["+3", "-7", "007", " 7", "", "x", "2.0", "2147483647", "-2147483648", "2147483648", "99999999999"]
    assert one_col(spark, values, int32) == [3, -7, 7, None, None, None, None, 2147483647, -2147483648, None, None]


def test_finite_double_rejects_special_spellings(spark):
    values = ["1e3", " 12.5 ", ".5", "5.", "NaN", "Infinity", "-", "1,234.50", "", "n/a", "1e400", "1.5d", "0x10"]
    assert one_col(spark, values, finite_double) == [1000.0, 12.5, 0.5, 5.0] + [None] * 9


def test_finite_float_compares_as_32_bit(spark):
    out = one_col(spark, ["40.1", "40.0", "40.000001", "9.9"], lambda c: finite_float(c) > 40)
    assert out == [True, False, False, False]


def test_exact_decimal_keeps_digits(spark):
    assert one_col(spark, ["12.345", "1e3", "NaN"], exact_decimal) == [Decimal("12.3450000000"), Decimal("1000.0000000000"), None]


@pytest.mark.parametrize("text,expected", [
    ("2020-02-30", "2020-03-01"),
    ("2020-13-01", "2021-01-01"),
    ("2019-3-7", "2019-03-07"),
    ("2019-00-10", "2018-12-10"),
    ("2019-03-00", "2019-02-28"),
    ("2019-06-15T10:00", "2019-06-15"),
    ("soon", None),
    ("06/01/2019", None),
    ("2019-06", None),
    ("", None),
    ("20190-01-01", None),
])
def test_lenient_date_rolls_over(spark, text, expected):
    out = one_col(spark, [text], lambda c: F.date_format(lenient_date(c), "yyyy-MM-dd"))
    assert out == [expected]


@pytest.mark.parametrize("value,expected", [
    ("0.5", ".50"), ("-0.5", "-.50"), ("0", ".00"), ("1234.5", "1234.50"),
    ("0.125", ".12"), ("0.135", ".14"), ("-0.004", "-.00"), ("2.675", "2.68"), ("1000000", "1000000.00"),
])
def test_currency_text_is_half_even_without_leading_zero(spark, value, expected):
    out = one_col(spark, [value], lambda c: currency_text(c.cast("decimal(28,10)")))
    assert out == [expected]


@pytest.mark.parametrize("total,count,expected", [
    (311, 4, "77.75"), (98, 3, "32.67"), (1, 2, ".50"), (-1, 3, "-.33"), (-1, 250, "-.00"),
    (1, 8, ".12"), (3, 8, ".38"), (0, 5, ".00"), (4294967294, 2, "2147483647.00"),
    (10**25 + 1, 8, "1250000000000000000000000.12"),
])
def test_mean_text_is_exact_half_even(spark, total, count, expected):
    df = spark.createDataFrame([(str(total), count)], "t string, n long")
    out = df.select(mean_text(F.col("t").cast("decimal(38,0)"), F.col("n"))).collect()[0][0]
    assert out == expected


def test_counts_json_sorts_by_code_point_and_escapes(spark):
    df = spark.createDataFrame([([("b", 1), ("a", 2), ("Ω", 1), ('x"y', 3), ("", 1), ("B", 5)],)],
                               "p array<struct<token:string,n:long>>")
    out = df.select(counts_json(F.col("p"))).collect()[0][0]
    assert out == '{"":1,"B":5,"a":2,"b":1,"x\\"y":3,"Ω":1}'
