"""Raw text scans, multi-line records and the sorted text sink."""

from __future__ import annotations

import gzip
import getpass
import os

import pytest
from pyspark.sql import functions as F

from textmill.plans import customers
from textmill.reports import run_report
from textmill.sinks import UnsafeOutputPath, check_output_path, write_key_value_text
from textmill.sources.lines import scan_text_lines
from textmill.sources.records import scan_pattern_records


def write_bytes(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_scan_text_lines_numbers_lines_across_blocks(spark, scratch_dir):
    body = "".join(f"line {i} é\n" for i in range(1, 3001))
    write_bytes(f"{scratch_dir}/in/big.txt", body.encode())
    write_bytes(f"{scratch_dir}/in/crlf.txt", b"a\r\nb\r\n\r\nc")
    write_bytes(f"{scratch_dir}/in/cr.txt", b"x\ry")
    write_bytes(f"{scratch_dir}/in/empty.txt", b"")
    write_bytes(f"{scratch_dir}/in/zipped.txt.gz", gzip.compress(b"g1\ng2\n"))
    # A line longer than several splits: the splits inside it start no line.
    write_bytes(f"{scratch_dir}/in/long.txt", b"short\n" + b"x" * 20000 + b"\nafter\nend")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = scan_text_lines(spark, f"{scratch_dir}/in").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(os.path.basename(r.file), r.line_no): r.line for r in rows}
    expected = {("big.txt", i): f"line {i} é" for i in range(1, 3001)}
    expected.update({("crlf.txt", 1): "a", ("crlf.txt", 2): "b", ("crlf.txt", 3): "", ("crlf.txt", 4): "c"})
    expected.update({("cr.txt", 1): "x", ("cr.txt", 2): "y", ("zipped.txt.gz", 1): "g1", ("zipped.txt.gz", 2): "g2"})
    expected.update({("long.txt", 1): "short", ("long.txt", 2): "x" * 20000, ("long.txt", 3): "after", ("long.txt", 4): "end"})
    assert got == expected


TS = "Tue, 05 Mar 2024 10:22:33"
TS2 = "Wed, 06 Mar 2024 11:00:00"


def record_lines(spark, files):
    rows = [(name, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


EDGE_FILES = {
    "a": ["preamble", TS, "b1", "", TS2, TS, "see " + TS, TS],
    "b": [TS, "x" * 10, "Üñí", TS2, "y" * 4094],
    "c": ["only body", "more"],
    "d": [TS, TS2],
    "e": [TS, "y" * 4095, TS2, "z" * 3],
}


def records_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_pattern_records_edge_cases(spark):
    lines = record_lines(spark, EDGE_FILES)
    got = records_of(scan_pattern_records(lines))
    assert got == [
        ("a", 0, None, "preamble"),
        ("a", 1, TS, "b1\n"),
        ("a", 3, TS, "see " + TS),
        ("b", 1, TS, "x" * 10 + "\nÜñí"),
        ("b", 2, TS2, "y" * 4094),
        ("c", 0, None, "only body\nmore"),
        ("e", 1, TS, "y" * 4095),
        ("e", 2, TS2, "z" * 3),
    ]


def test_pattern_records_keep_header_and_max_bytes(spark):
    lines = record_lines(spark, EDGE_FILES)
    kept = dict(((f, k), r) for f, k, r in records_of(scan_pattern_records(lines, keep_header=True)))
    assert kept[("a", 0)] == "preamble"
    assert kept[("a", 1)] == TS + "\nb1\n"
    limited = {(f, k) for f, k, _, _ in records_of(scan_pattern_records(lines, max_bytes=4096))}
    assert ("b", 2) in limited and ("e", 1) not in limited and ("e", 2) in limited


@pytest.mark.parametrize("block_lines", [1, 2, 3, 7])
def test_pattern_records_do_not_depend_on_blocks(spark, block_lines):
    lines = record_lines(spark, EDGE_FILES)
    assert records_of(scan_pattern_records(lines, block_lines=block_lines)) == records_of(scan_pattern_records(lines))
    sized = scan_pattern_records(lines, max_bytes=4096, block_lines=block_lines)
    assert records_of(sized) == records_of(scan_pattern_records(lines, max_bytes=4096))


def test_pattern_records_ignore_copies_of_lines(spark):
    lines = record_lines(spark, EDGE_FILES)
    assert records_of(scan_pattern_records(lines.unionByName(lines))) == records_of(scan_pattern_records(lines))


def test_write_key_value_text_sorts_and_replaces(spark, scratch_dir):
    df = spark.createDataFrame([("9", 1), ("10", 2), ("é", 3), ("a", None)], "k string, v long")
    out = f"{scratch_dir}/out"
    write_key_value_text(df, out, ["k"], ["v"])
    write_key_value_text(df.filter(F.col("k") != "a"), out, ["k"], ["v"])
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == ["10\t2", "9\t1", "é\t3"]


def test_sink_refuses_to_overwrite_its_input(spark, scratch_dir):
    src = f"{scratch_dir}/lines.parquet"
    spark.createDataFrame([("f", 1, "1|n|a|3|p|9000|S")], "file string, line_no long, line string").write.parquet(src)
    lines = spark.read.parquet(src)
    result = customers.segment_balance(lines)
    for target in [src, f"{src}/inner", scratch_dir]:
        with pytest.raises(UnsafeOutputPath):
            write_key_value_text(result, target, ["segment"], ["n_customers", "avg_balance"], extra_inputs=[src])
    assert spark.read.parquet(src).count() == 1
    with pytest.raises(UnsafeOutputPath):
        write_key_value_text(result, src, ["segment"], ["n_customers", "avg_balance"])
    write_key_value_text(result, f"{scratch_dir}/report", ["segment"], ["n_customers", "avg_balance"], extra_inputs=[src])
    assert [r.value for r in spark.read.text(f"{scratch_dir}/report").collect()] == ["S\t1\t9000.0"]


def test_report_from_raw_text_files(spark, scratch_dir):
    # Made-up customer lines for the test, in the pipe-separated layout.
    write_bytes(f"{scratch_dir}/in/c1.txt", "1|Ann|x|2|p|9000.00|AUTO|c\n2|Bo|y|14|p|8000.00|AUTO|c\n".encode())
    write_bytes(f"{scratch_dir}/in/c2.txt", "3|Cy|z|7|p|9500.50|BUILD\n4|Di|w| 7|p|9999|AUTO\n".encode())
    out = f"{scratch_dir}/out"
    run_report(spark, "segment_balance", f"{scratch_dir}/in", out, input_format="text", single_file=True)
    assert [r.value for r in spark.read.text(out).collect()] == ["AUTO\t1\t9000.0", "BUILD\t1\t9500.5"]


def test_exclusive_running_sum_across_groups(spark):
    from textmill.operators.prefix import exclusive_running_sum

    rows = [("f", p, p % 3) for p in range(50)] + [("g", p, 1) for p in (0, 7, 8, 20)]
    df = spark.createDataFrame(rows, "file string, block long, n long")
    got = {(r.file, r.block): r.offset for r in exclusive_running_sum(df, "file", "block", "n", fanout=4).collect()}
    running = {}
    for key in ("f", "g"):
        total = 0
        for f, p, n in sorted(r for r in rows if r[0] == key):
            running[(f, p)] = total
            total += n
    assert got == running


@pytest.mark.parametrize("block_lines", [1, 3])
def test_pattern_records_with_many_blocks_per_group(spark, block_lines):
    from textmill.sources import records

    lines = record_lines(spark, EDGE_FILES)
    numbered = records.number_records(lines, block_lines=block_lines)
    expected = records.number_records(lines)
    assert records_of(numbered.select("file", "line_no", "record_no")) == records_of(expected.select("file", "line_no", "record_no"))


def test_pattern_records_from_raw_text_split_anywhere(spark, scratch_dir):
    from textmill.sources.records import scan_text_pattern_records

    body = []
    for i in range(200):
        body.append(f"Mon, {i % 28 + 1:02d} Jan 2024 10:00:00")
        body.extend(f"record {i} line {j} é" for j in range(i % 7))
    write_bytes(f"{scratch_dir}/logs/run.out", ("\r\n".join(["preamble"] + body) + "\r\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = records_of(scan_text_pattern_records(spark, f"{scratch_dir}/logs").select("record_no", "header", "body"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [(0, None, "preamble")] + [
        (i + 1, f"Mon, {i % 28 + 1:02d} Jan 2024 10:00:00", "\n".join(f"record {i} line {j} é" for j in range(i % 7)))
        for i in range(200) if i % 7]
    assert got == sorted(expected, key=lambda r: (r[0], r[1] or "", r[2]))


def test_report_command_line(spark, scratch_dir):
    import subprocess
    import sys

    # Made-up access log lines for the test.
    src = f"{scratch_dir}/lines.parquet"
    lines = ['b - - [01/Jan/2024:00:00:01 +0000] "GET /a HTTP/1.1" 200 1',
             'a - - [01/Jan/2024:00:00:02 +0000] "GET /b HTTP/1.1" 200 2',
             'b - - [01/Jan/2024:00:00:03 +0000] "GET /c HTTP/1.1" 200 3']
    spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)],
                          "file string, line_no long, line string").write.parquet(src)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    out = f"{scratch_dir}/hosts"
    command = [sys.executable, "-m", "textmill.reports", "host_request_counts", src, out, "--single-file",
               "--checkpoint-dir", f"{scratch_dir}/checkpoints"]
    subprocess.run(command, check=True, env=env, cwd=scratch_dir, capture_output=True, timeout=600)
    assert [r.value for r in spark.read.text(out).collect()] == ["a\t1", "b\t2"]
    refused = subprocess.run([*command[:4], src, src], env=env, cwd=scratch_dir, capture_output=True, timeout=600)
    assert refused.returncode != 0 and b"UnsafeOutputPath" in refused.stderr


def test_output_guard_resolves_spellings_of_one_folder():
    refused = [
        ("/data/my input", "file:///data/my%20input/part-0.parquet", "file:///"),
        ("/data/in", "hdfs://nn:8020/data/in", "hdfs://nn:8020"),
        ("s3://b/in/out", "s3a://b/in", "file:///"),
        ("in", f"hdfs://nn:8020/user/{getpass.getuser()}/in", "hdfs://nn:8020"),
        ("hdfs://nn/data/in", "hdfs://nn:8020/data/in", "hdfs://nn:8020"),
        ("hdfs:///data/in", "hdfs://nn:8020/data/in", "hdfs://nn:8020"),
        ("hdfs:/data/in", "hdfs://nn:8020/data/in", "hdfs://nn:8020"),
        ("hdfs://NN:8020/", "/data/in", "hdfs://nn:8020"),
        ("/data/in/../in/", "/data/in", "file:///"),
    ]
    for output, source, default_fs in refused:
        with pytest.raises(UnsafeOutputPath):
            check_output_path(output, [source], default_fs)
    check_output_path("/data/in", ["hdfs://nn:8020/data/in"], "file:///")
    check_output_path("s3a://b/out", ["s3a://b/in"], "file:///")
    check_output_path("hdfs://other/data/in", ["hdfs:///data/in"], "hdfs://nn:8020")
    check_output_path("/data/in2", ["/data/in"], "hdfs://nn:8020")


def test_single_file_output_is_sorted(spark, scratch_dir):
    rows = spark.range(5000).selectExpr("cast(id * 7919 % 5000 as string) as k", "id").repartition(7)
    write_key_value_text(rows, f"{scratch_dir}/one", ["k"], ["id"], single_file=True)
    written = [r.value.split("\t")[0] for r in spark.read.text(f"{scratch_dir}/one").collect()]
    assert written == sorted(written) and len(written) == 5000


def test_report_keeps_rejected_lines(spark, scratch_dir):
    # Made up for the test: one good reading and one that is not a number.
    lines = spark.createDataFrame([("a", 1, "1990,12"), ("a", 2, "1991,warm")], "file string, line_no long, line string")
    lines.selectExpr("*", "timestamp'2024-01-01' as loaded_at").write.parquet(f"{scratch_dir}/lines")
    run_report(spark, "yearly_temperature_stats", f"{scratch_dir}/lines", f"{scratch_dir}/out", quarantine_path=f"{scratch_dir}/bad")
    assert [r.line for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == ["1991,warm"]
    assert spark.read.text(f"{scratch_dir}/out").count() == 1
    with pytest.raises(UnsafeOutputPath):
        run_report(spark, "yearly_temperature_stats", f"{scratch_dir}/lines", f"{scratch_dir}/out", quarantine_path=f"{scratch_dir}/lines/bad")
