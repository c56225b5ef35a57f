"""Scalar expressions against plain-Python rules on many generated strings, in one Spark job each."""

from __future__ import annotations

import random

import brute_force as bf
import pytest
from pyspark.sql import functions as F

from textmill.functions import finite_double, int32, java_trim, lenient_date, split_fields

ALPHABET = ["a", "b", "7", "0", "-", "+", ".", "e", ",", "|", " ", "\t", "é", "E", "9"]


def generated(seed: int, n: int = 3000, max_len: int = 12) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(max_len + 1))) for _ in range(n)]


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    return dict(df.select("i", expr(F.col("v")).alias("out")).collect())


@pytest.mark.parametrize("sep", [",", r"\|", r"\s*,\s*", r"\s\s+", r"\s+"])
def test_split_fields_matches_string_split(spark, sep):
    values = generated(sum(map(ord, sep)))
    got = evaluate(spark, values, lambda c: split_fields(c, sep))
    python_sep = sep.replace(r"\s", bf.JAVA_WS)
    assert all(got[i] == bf.jsplit(v, python_sep) for i, v in enumerate(values))


def test_java_trim_matches(spark):
    values = generated(1) + ["\x00x\x1f", " x"]
    got = evaluate(spark, values, java_trim)
    assert all(got[i] == bf.jtrim(v) for i, v in enumerate(values))


def test_int32_matches(spark):
    values = generated(2, max_len=6) + ["2147483647", "2147483648", "-2147483648", "-2147483649", "+0", "00012"]
    got = evaluate(spark, values, int32)
    assert all(got[i] == bf.int32(v) for i, v in enumerate(values))


def test_finite_double_matches(spark):
    values = generated(3, max_len=8) + ["1e308", "1e309", "-.5e-3", "5.", ".", "e5", "1e", " 1.5 "]
    got = evaluate(spark, values, finite_double)
    for i, v in enumerate(values):
        expected = bf.decimal_text(v)
        assert (got[i] is None) == (expected is None), v
        if expected is not None:
            assert got[i] == float(expected), v


def test_lenient_date_matches(spark):
    rng = random.Random(4)
    values = [f"{rng.randrange(1, 9990)}-{rng.randrange(0, 100)}-{rng.randrange(0, 100)}" for _ in range(2000)]
    values += ["0999-1-1x", "12-12-12", "2020-02-29", "2021-02-29", "9999-12-31", " 2020-01-01"]
    got = evaluate(spark, values, lambda c: F.date_format(lenient_date(java_trim(c)), "yyyy-MM-dd"))
    for i, v in enumerate(values):
        d = bf.lenient(v)
        assert got[i] == (None if d is None else f"{d.year:04d}-{d.month:02d}-{d.day:02d}"), v
