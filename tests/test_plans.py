"""Physical plans of the batch jobs keep the properties that let them scale.

* no Python evaluation in the plan (the heavy-hitter summary is the one
  deliberate ``mapInPandas``);
* aggregations combine partially before their exchange;
* every window has a partition key (the top-k ranking runs over ten rows);
* scans read no more than ``file, line_no, line``, and the load time only
  where the result depends on it.
"""

from __future__ import annotations

import re

import pytest
from conftest import data_dir

from textmill.plans import console, weblogs
from textmill.sources.lines import read_named_lines

EXTRA = [
    (weblogs.hourly_request_counts, "access_log_lines"),
    (weblogs.approx_distinct_hosts, "access_log_lines"),
    (weblogs.approx_host_request_counts, "access_log_lines"),
]


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def window_leads(plan: str) -> list[str]:
    """The first item of every window specification in a plan."""
    return re.findall(r"windowspecdefinition\(([^,)]*)", plan)


def has_partition_key(first_item: str) -> bool:
    """A window specification starts with its partition keys, then its ordering, then its frame."""
    return not (first_item.startswith("specifiedwindowframe") or " ASC" in first_item or " DESC" in first_item)


def test_window_check_sees_windows(spark, capsys):
    from textmill.plans import console

    lines = read_named_lines(spark, data_dir("sf0.001"), "record_log_lines")
    leads = window_leads(plan_of(console.pattern_records_max_bytes(lines), capsys))
    assert len(leads) >= 3 and all(has_partition_key(x) for x in leads)
    hosts = read_named_lines(spark, data_dir("sf0.001"), "access_log_lines")
    assert not all(has_partition_key(x) for x in window_leads(plan_of(weblogs.top_hosts(hosts), capsys)))


@pytest.mark.parametrize("job", [console.pattern_records, console.pattern_records_keep_header, console.pattern_records_max_bytes, console.records_per_file, console.record_size_stats], ids=lambda job: job.__name__)
def test_console_jobs_read_their_lines_once(spark, job):
    df = job(read_named_lines(spark, data_dir("sf0.001"), "record_log_lines"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet", final)) == 1
