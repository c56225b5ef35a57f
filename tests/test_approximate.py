"""Approximate operators hold their stated error bounds."""

from __future__ import annotations

import collections

import brute_force as bf
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from textmill.operators.sketches import heavy_hitters
from textmill.plans import temperatures, weblogs
from textmill.sources.lines import read_named_lines


def check_heavy_hitters(reported: dict, true: collections.Counter, support: float, error: float):
    n = sum(true.values())
    for key, count in true.items():
        if count >= support * n:
            assert key in reported, key
    for key, est in reported.items():
        assert true[key] >= 0.5 * support * n, key
        assert abs(est - true[key]) <= error * n, key


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_approx_host_request_counts(spark, size):
    tables = data_dir(size)
    out = weblogs.approx_host_request_counts(read_named_lines(spark, tables, "access_log_lines"))
    reported = {r.host: r.est_requests for r in out.collect()}
    check_heavy_hitters(reported, collections.Counter(dict(bf.host_request_counts(tables))), 0.001, 0.0001)


def test_heavy_hitters_with_few_counters_and_a_hot_key(spark):
    # One key holds a third of the rows; a long tail of rare keys fills the counters.
    rows = [("hot",)] * 30000 + [(f"k{i % 25000}",) for i in range(60000)] + [("warm",)] * 3000
    df = spark.createDataFrame(rows, "key string").repartition(6)
    reported = {r.key: r.est for r in heavy_hitters(df, "key", support=0.02, error=0.01).collect()}
    true = collections.Counter(r[0] for r in rows)
    check_heavy_hitters(reported, true, 0.02, 0.01)
    assert "hot" in reported and "warm" in reported


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_approx_distinct_hosts_within_three_percent(spark, size):
    tables = data_dir(size)
    est = weblogs.approx_distinct_hosts(read_named_lines(spark, tables, "access_log_lines")).collect()[0][0]
    exact = len(bf.host_request_counts(tables))
    assert abs(est - exact) <= 0.03 * exact


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_approx_temperature_quantiles_rank_error(spark, size):
    tables = data_dir(size)
    out = temperatures.approx_temperature_quantiles(read_named_lines(spark, tables, "temperature_lines"))
    readings = bf.temperature_readings(tables)
    got = {r.year: (r.p50, r.p90) for r in out.collect()}
    assert set(got) == set(readings)
    for year, values in readings.items():
        values = sorted(values)
        n = len(values)
        slack = max(1, 0.01 * n)
        for q, est in zip((0.5, 0.9), got[year]):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (year, est)
            assert min(abs(r - q * n) for r in ranks) <= slack + 1, (year, q, est)


def test_top_hosts_ranks_ties_by_host_bytes(spark):
    # Made-up request lines for the test.
    hosts = ["b", "a", "é", "c", "a", "b"]
    rows = [("f", i + 1, f'{h} - - [01/Jan/2024:00:00:01 +0000] "GET /x HTTP/1.1" 200 5') for i, h in enumerate(hosts)]
    rows.append(("f", 1, rows[0][2]))
    df = spark.createDataFrame(rows, "file string, line_no long, line string")
    out = [tuple(r) for r in weblogs.top_hosts(df, 3).collect()]
    assert out == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
    assert weblogs.top_hosts(df, 3).filter(F.col("host") == "é").count() == 0


def test_heavy_hitters_rejects_loose_bounds(spark):
    df = spark.createDataFrame([("a",)], "key string")
    with pytest.raises(ValueError):
        heavy_hitters(df, "key", support=0.001, error=0.001)
