"""Streaming jobs: restarted on their checkpoint after a stop, they end where the batch jobs are."""

from __future__ import annotations

import os
import time

import pytest
from conftest import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from textmill.plans import  weblogs
from textmill.streaming import jobs
from textmill.streaming import lines as stream_lines
from textmill.streaming.lines import first_loads, read_line_stream, seen_files


def land(spark, tables, table, landing, parts=3):
    """Write the table's loads as arrivals in loaded_at order; returns the arrival folders in order."""
    lines = spark.read.parquet(os.path.join(tables, f"{table}.parquet"))
    copy = F.row_number().over(Window.partitionBy("file", "line_no").orderBy("loaded_at"))
    staged = lines.withColumn("copy", copy)
    loads = staged.select("file", "loaded_at", "copy").distinct()
    loads = loads.withColumn("arrival", F.ntile(parts).over(Window.orderBy("loaded_at", "file", "copy")))
    staged = staged.join(loads, ["file", "loaded_at", "copy"])
    folders = []
    for arrival in range(1, parts + 1):
        for copy_no in (1, 2, 3):
            part = staged.filter((F.col("arrival") == arrival) & (F.col("copy") == copy_no))
            folder = f"{landing}/a{arrival}-{copy_no}"
            part.select("file", "line_no", "line", "loaded_at").coalesce(1).write.parquet(folder)
            folders.append(folder)
    stamp_arrival_order(folders)
    return folders


def stamp_arrival_order(folders):
    """Give the landed files strictly increasing modification times, the order a file stream reads them in."""
    base = time.time() - 3600
    for i, folder in enumerate(folders):
        for name in sorted(os.listdir(folder)):
            os.utime(os.path.join(folder, name), (base + i, base + i))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def read_output(spark, name, out):
    if name in ("pattern_records", "access_log_records"):
        return jobs.read_batches(spark, out)
    if name == "host_request_counts":
        return jobs.read_host_request_counts(spark, out)
    if name == "monthly_token_counts":
        return jobs.read_monthly_token_counts(spark, out)
    if name == "category_sales":
        return jobs.read_category_sales(spark, out)
    if name == "hourly_host_requests":
        return jobs.read_hourly_host_requests(spark, out).groupBy("hour").agg(F.sum("n_requests").alias("n_requests"))
    if name == "hourly_server_errors":
        return jobs.read_hourly_server_errors(spark, out)
    return spark.read.parquet(out)


def test_access_log_quarantine_matches_rejects(spark, scratch_dir):
    tables = data_dir("odd")
    folders = land(spark, tables, "access_log_lines", f"{scratch_dir}/staged", parts=2)
    stream = read_line_stream(spark, f"{scratch_dir}/staged", 2)
    jobs.start_access_log_records(stream, f"{scratch_dir}/out", f"{scratch_dir}/q", f"{scratch_dir}/c",
                                  available_now=True).awaitTermination()
    expected = weblogs.access_log_rejects(spark.read.parquet(os.path.join(tables, "access_log_lines.parquet")))
    assert folders
    assert rows(jobs.read_batches(spark, f"{scratch_dir}/q").select(*expected.columns)) == rows(expected)


def test_hourly_requests_count_late_lines_and_open_hours(spark, scratch_dir):
    # Made-up request lines for the test: two hours of one host, then a late line for the first hour.
    def line(host, ts):
        return f'{host} - - [{ts} +0000] "GET /a HTTP/1.1" 200 1'
    first = [("f1", 1, line("h", "01/Jan/2024:00:10:00")), ("f1", 2, line("h", "01/Jan/2024:00:50:00"))]
    second = [("f2", 1, line("h", "01/Jan/2024:05:10:00"))]
    third = [("f3", 1, line("g", "01/Jan/2024:05:20:00"))]
    late = [("f4", 1, line("h", "01/Jan/2024:00:20:00"))]
    schema = "file string, line_no long, line string, loaded_at timestamp"
    landing = f"{scratch_dir}/landing"
    for i, batch in enumerate([first, second, third, late]):
        df = spark.createDataFrame([(*r, None) for r in batch], schema).withColumn("loaded_at", F.current_timestamp())
        df.coalesce(1).write.parquet(f"{landing}/a{i}")
    stamp_arrival_order([f"{landing}/a{i}" for i in range(4)])
    stream = read_line_stream(spark, landing, 1)
    jobs.start_hourly_host_requests(stream, f"{scratch_dir}/out", f"{scratch_dir}/c", available_now=True).awaitTermination()
    got = jobs.read_hourly_host_requests(spark, f"{scratch_dir}/out", lateness="1 hour")
    assert rows(got.select("host", F.hour("hour"), "n_requests", "closed")) == [("g", 5, 1, False), ("h", 0, 3, True), ("h", 5, 1, False)]


def test_compacted_additions_read_the_same(spark, scratch_dir):
    # Made-up additions for the test: per micro-batch, what it adds to each key.
    log = f"{scratch_dir}/log"
    for batch, added in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 2)], [("b", 4), ("c", 2)]]):
        spark.createDataFrame(added, "host string, n_requests long").write.parquet(f"{log}/batch={batch}")
    assert rows(jobs.read_host_request_counts(spark, log)) == [("a", 3), ("b", 5), ("c", 4)]
    jobs.compact_additions(spark, log, ["host"], f"{scratch_dir}/snap1")
    spark.createDataFrame([("a", 6), ("d", 1)], "host string, n_requests long").write.parquet(f"{log}/batch=4")
    after = rows(jobs.read_host_request_counts(spark, log, f"{scratch_dir}/snap1"))
    assert after == [("a", 9), ("b", 5), ("c", 4), ("d", 1)]
    jobs.compact_additions(spark, log, ["host"], f"{scratch_dir}/snap2", previous=f"{scratch_dir}/snap1")
    assert rows(jobs.read_host_request_counts(spark, log, f"{scratch_dir}/snap2")) == after


def test_ledger_has_one_row_per_file_and_ignores_its_own_replay(spark, scratch_dir, monkeypatch):
    # Made-up files for the test: "a" lands three times, once within one micro-batch.
    monkeypatch.setattr(stream_lines, "SUMMARY_EVERY", 2)
    ledger = f"{scratch_dir}/ledger"
    batches = [["a", "a", "b"], ["c"], ["a", "d"], ["e", "b"], ["f", "a", "c"]]
    for i, files in enumerate(batches):
        batch = spark.createDataFrame([(f, 1) for f in files], "file string, line_no long")
        first, again = (rows(first_loads(batch, ledger, i).select("file").distinct()) for _ in range(2))
        assert first == again == [(f,) for f in sorted(set(files) - {f for b in batches[:i] for f in b})]
    assert rows(seen_files(spark, ledger, 5)) == [(f,) for f in "abcdef"]


def test_an_amount_too_large_does_not_stop_the_stream(spark, scratch_dir):
    # Made-up sale lines for the test.
    lines = [("f", 1, f"2024-01-05  10:00  Port  Books  {'9' * 30}  Cash"), ("f", 2, "2024-01-05  10:00  Port  Books  2.50  Cash")]
    df = spark.createDataFrame(lines, "file string, line_no long, line string").withColumn("loaded_at", F.current_timestamp())
    df.coalesce(1).write.parquet(f"{scratch_dir}/landing/a")
    stream = read_line_stream(spark, f"{scratch_dir}/landing")
    jobs.start_category_sales(stream, f"{scratch_dir}/out", f"{scratch_dir}/q", f"{scratch_dir}/c", available_now=True).awaitTermination()
    assert rows(jobs.read_category_sales(spark, f"{scratch_dir}/out")) == [("Books", 2.5, "2.50")]
    assert rows(jobs.read_batches(spark, f"{scratch_dir}/q").select("line_no", "reason")) == [(1, "amount_too_large")]
