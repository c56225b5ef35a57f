"""Every job against a plain-Python version of its rules, on small and on odd tables."""

from __future__ import annotations

import brute_force as bf
import pytest
from compare import assert_same_rows
from conftest import data_dir
from pyspark.sql import functions as F

from textmill.plans import  weblogs
from textmill.sources.lines import read_named_lines

SIZES = ["sf0.01", "odd"]


@pytest.mark.parametrize("size", SIZES)
def test_hourly_request_counts(spark, size):
    tables = data_dir(size)
    out = weblogs.hourly_request_counts(read_named_lines(spark, tables, "access_log_lines"))
    actual = [tuple(r) for r in out.select(F.unix_seconds("hour"), "n_requests").collect()]
    import calendar
    expected = [(calendar.timegm(h.timetuple()), n) for h, n in bf.hourly_request_counts(tables)]
    assert_same_rows(actual, expected)
