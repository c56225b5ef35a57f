"""Data-quality reports against plain-Python counts."""

from __future__ import annotations

import collections

import brute_force as bf
import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from textmill.plans import quality

BRUTE_REJECTS = {
    "customer_lines": bf.customer_rejects,
    "store_sale_lines": bf.store_sale_rejects,
    "temperature_lines": bf.temperature_rejects,
    "weather_lines": bf.weather_rejects,
    "dated_token_lines": bf.dated_token_rejects,
    "access_log_lines": bf.access_log_rejects,
    "packed_lines": bf.packed_record_rejects,
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_reject_reason_counts(spark, size):
    tables = data_dir(size)
    expected = collections.Counter()
    for table, brute in BRUTE_REJECTS.items():
        for row in brute(tables):
            expected[(table, row[-1])] += 1
    got = {(r.source, r.reason): r.n_rejected for r in quality.reject_reason_counts(spark, tables).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_repeated_loads(spark, size):
    tables = data_dir(size)
    expected = set()
    for table in quality.LINE_TABLES:
        t = pq.read_table(f"{tables}/{table}.parquet", columns=["file", "line_no"]).to_pydict()
        copies = collections.Counter(zip(t["file"], t["line_no"]))
        files = collections.defaultdict(list)
        for (f, _), c in copies.items():
            files[f].append(c)
        expected |= {(table, f, len(cs), max(cs)) for f, cs in files.items() if max(cs) > 1}
    got = {tuple(r) for r in quality.repeated_loads(spark, tables).collect()}
    assert got == expected and got
