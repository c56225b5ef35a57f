"""Sessions, histories, spells and carried times on made-up lines that come in copies, ties and late files.

The lines are generated for the test from a few values each, so that equal
times, gaps of exactly the limit and returns to earlier values are frequent.
"""

from __future__ import annotations

import datetime as dt
import random

import brute_force as bf
import duckdb
import pytest
from pyspark.sql import functions as F

from textmill.operators.groups import linked_groups
from textmill.operators.prefix import exclusive_running_last
from textmill.plans import console, weblogs
from textmill.sinks import UnsafeOutputPath
from textmill.sources.lines import read_line_table


def request(rng):
    at = dt.datetime(2024, 3, 9, 22) + dt.timedelta(minutes=10 * rng.randrange(60), seconds=rng.choice([0, 0, 0, 1]))
    zone, shift = rng.choice([("+0000", 0), ("-0530", -330), ("+0200", 120)])
    local = at + dt.timedelta(minutes=shift)
    host = rng.choice(["crawler"] * 3 + ["h1", "h2", "é.example"])
    return f'{host} - - [{local:%d/%b/%Y:%H:%M:%S} {zone}] "GET /{rng.choice("abc")} HTTP/1.1" {rng.choice([200, 503])} {rng.randrange(99)}'


def busy_request(rng):
    at = dt.datetime(2024, 3, 9, 22, 58) + dt.timedelta(seconds=rng.choice([1, 20, 60]) * rng.randrange(12))
    return f'{rng.choice(["crawler", "crawler", "h1"])} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET /a HTTP/1.1" 200 1'


def namesake(rng):
    name, phone = rng.choice(["Ann Å", "ann  å", "Bo", "Cy", ""]), rng.choice(["11-22", "(11) 22", "33", "", *map(str, range(60, 90))])
    return f"{rng.randrange(60)}|{name}|{rng.choice(['', *(f'{i} Road' for i in range(30))])}|7|{phone}|5|AUTO"


def customer(rng):
    return f"{rng.choice(['1', '2', '02'])}|Ann|{rng.choice(['1 Road', 'Öst 2'])}|7|11|{rng.choice(['5', '5.0', '-0.0', '0'])}|AUTO{rng.choice(['', '|', '|c'])}"


def weather_line(rng):
    day = dt.date(2023, 12, 20) + dt.timedelta(days=rng.randrange(40))
    text = rng.choice([f"{day:%Y%m%d}"] * 8 + ["20230230", "00000101", "2023121"])
    return f"{rng.choice(['7', '8'])} {text} 1 2 3 {rng.choice(['45.5', '41', '20', '-9999.0', 'M'])} {rng.choice(['5', '9.9', '12', '-0.5'])}"


def sale(rng):
    day = dt.date(2024, 2, 20) + dt.timedelta(days=rng.randrange(25) ** 2 // 10)
    return f"{rng.choice([day, day, day, '2024-02-30', 'soon'])}  10:00  {rng.choice(['Café', 'Port'])}  Books  {rng.choice(['-1', '2.50', 'x'])}  Cash"


def console_line(rng):
    return rng.choice(["Tue, 05 Mar 2024 10:22:33", "Xyz,\t06 Mar 2024 00:00:00", "Tue, 31 Feb 2024 10:22:33", "Tue, 05 mar 2024 10:22:33",
                       "Tue, 05 Mar 12024 10:22:33", "", " \t", " task 17 took 3.5s", " task 9 took 4s", "é2 x", "done"] + ["idle"] * 6)


def token_line(rng):
    return rng.choice(["2024-01-05", "2024-01-06", "soon"]) + "," + ",".join(rng.choice(["A", "b", "é", "Z", ""]) for _ in range(rng.randrange(5)))


def packed_line(rng):
    return ";".join(",".join(rng.choice(v) for v in (["A", "B"], ["p", "q", ""], ["x", "y", " x"], ["p", "q", "r"])) for _ in range(rng.randrange(4)))


def write_lines(spark, folder, table, make, seed):
    """A line table of files that share load times, arrive out of order and are partly loaded twice."""
    rng = random.Random(seed)
    rows = []
    for f in rng.sample(range(40), 12):
        at = dt.datetime(2024, 1, 5) + dt.timedelta(days=rng.randrange(6))
        new = [(f"in/f{f}.txt", i + 1, make(rng), at) for i in range(rng.randrange(1, 60))]
        rows += new * rng.choice([1, 1, 2])
    spark.createDataFrame(rows, "file string, line_no long, line string, loaded_at timestamp").repartition(5).write.parquet(f"{folder}/{table}.parquet")


def test_half_an_hour_keeps_a_session_open(spark):
    # Made-up request lines: pauses of exactly 30 minutes, then of one second more.
    def line(n, at):
        return ("f", n, f'h - - [01/Jan/2024:{at} +0000] "GET /{n} HTTP/1.1" 200 1', None)
    lines = spark.createDataFrame([line(1, "00:29:59"), line(2, "00:59:59"), line(3, "01:30:00")],
                                  "file string, line_no long, line string, loaded_at timestamp")
    got = weblogs.host_sessions(lines).orderBy("started_at").select("n_requests", "entry_path", "exit_path").collect()
    assert [tuple(r) for r in got] == [(2, "/1", "/2"), (1, "/3", "/3")]


def test_times_are_carried_over_blocks(spark, scratch_dir):
    write_lines(spark, scratch_dir, "record_log_lines", console_line, 3)
    lines = read_line_table(spark, f"{scratch_dir}/record_log_lines.parquet")
    whole, cut = (sorted(map(tuple, console.message_times(lines, size).select("file", "line_no", F.col("at").cast("string")).fillna("").collect())) for size in (8192, 3))
    assert whole == cut and any(at for *_, at in whole)


@pytest.mark.parametrize("fanout", [1, 3, 100])
def test_running_last_value(spark, fanout):
    values = [None, "a", None, None, "b", None, "c", None]
    df = spark.createDataFrame([("k", i, v) for i, v in enumerate(values)] + [("other", 5, "x"), ("other", 9, None)], "k string, at long, v string")
    got = {(r.k, r.at): r.last for r in exclusive_running_last(df, "k", "at", "v", "last", fanout).collect()}
    want = {("k", i): next((v for v in reversed(values[:i]) if v), None) for i in range(len(values))}
    assert got == want | {("other", 5): None, ("other", 9): "x"}


def test_linked_groups_of_chains_and_stars(spark):
    rng = random.Random(9)
    links = [(f"{i:03}", f"{i + 1:03}") for i in range(40)] + [("500", str(i)) for i in range(501, 560)] + [("900", "900")]
    links += [(str(rng.randrange(600, 700)), str(rng.randrange(600, 700))) for _ in range(60)]
    groups = {n: {n} for pair in links for n in pair}
    for a, b in links:
        for n in (merged := groups[a] | groups[b]):
            groups[n] = merged
    got = {r.node: r.group for r in linked_groups(spark.createDataFrame(links, "a string, b string"), "a", "b").collect()}
    assert got == {n: min(g) for n, g in groups.items() if len(g) > 1}


def test_search_reads_only_the_words_folder(spark, scratch_dir):
    write_lines(spark, scratch_dir, "record_log_lines", console_line, 5)
    index = console.console_search_index(read_line_table(spark, f"{scratch_dir}/record_log_lines.parquet"))
    console.write_search_index(index, f"{scratch_dir}/index")
    found = console.search_console(spark, f"{scratch_dir}/index", "TASK")
    expected = index.filter("word = 'task'").orderBy(F.desc("weight"), "file", "record_no").collect()
    assert expected and [tuple(r) for r in found.collect()] == [tuple(r) for r in expected]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shelf" in plan and "EqualTo(word,task)" in plan
    with pytest.raises(UnsafeOutputPath):
        console.write_search_index(index, f"{scratch_dir}/record_log_lines.parquet/index", [f"{scratch_dir}/record_log_lines.parquet"])
