"""HTTP access logs in common log format.

A line is a request only if the whole line matches
``HOST - - [TIME] "METHOD /PATH HTTP/x" STATUS BYTES``: lines with ``-`` for
bytes, a named user, no ``HTTP/`` part, a trailing referrer and agent, a
tab separator or a trailing space are not requests.  From the requests the
jobs count per host, path, method and UTC hour, group each host's requests
into sessions, rank the busiest hosts and estimate heavy hitters and the
number of distinct hosts in bounded memory.

A line is matched once (see :func:`textmill.functions.patterns.regex_groups`);
one host may send a large share of all requests, which the map-side partial
aggregation of every count absorbs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions.numbers import int64
from textmill.functions.patterns import (
    ACCESS_LOG,
    ACCESS_LOG_GROUPS,
    groups_matched,
    regex_groups,
    request_instant,
    utc_hour,
)
from textmill.operators.aggregates import count_by_key
from textmill.operators.parse import parse_once
from textmill.operators.sketches import approx_distinct, heavy_hitters
from textmill.sources.lines import one_row_per_line, read_named_lines

TABLE = "access_log_lines"
TOP_HOSTS = 10
SESSION_GAP_MINUTES = 30


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Add the request fields of matching lines: ``host, time_text, method, path, status, bytes``.

    Fields are NULL on lines that do not match; ``bytes`` is also NULL when
    it exceeds 64 bits.  ``matched`` tells the two apart.  The pattern runs
    once per line.
    """
    n = len(ACCESS_LOG_GROUPS)
    keep = ["file", "line_no", "line"]
    parsed = parse_once(lines.select(*keep), keep, {"_g": regex_groups(F.col("line"), ACCESS_LOG, n)})
    matched = groups_matched(F.col("_g"), F.col("line"), n)
    return parsed.select(
        *keep,
        matched.alias("matched"),
        *[F.when(matched, F.col("_g")[i]).alias(name) for i, name in enumerate(ACCESS_LOG_GROUPS[:5])],
        F.when(matched, int64(F.col("_g")[5])).alias("bytes"),
    )


def requests(lines: DataFrame, require_int64_bytes: bool = True) -> DataFrame:
    """Matching lines without the raw line: ``file, line_no, host, time_text, method, path, bytes``.

    The status stays out of this shape; :func:`status_request_counts` reads it from the parse.
    """
    parsed = parse_access_log(lines)
    ok = F.col("matched") & (F.col("bytes").isNotNull() if require_int64_bytes else F.lit(True))
    return parsed.filter(ok).drop("line", "matched", "status")


def access_log_records(lines: DataFrame) -> DataFrame:
    """Well-formed requests: ``file, line_no, host, time_text, method, path, bytes``."""
    return one_row_per_line(requests(lines))


def access_log_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not well-formed requests, with reason ``empty`` or ``no_match``."""
    parsed = parse_access_log(lines)
    bad = parsed.filter(~(F.col("matched") & F.col("bytes").isNotNull()))
    reason = F.when(F.col("line") == "", F.lit("empty")).otherwise(F.lit("no_match"))
    return one_row_per_line(bad.select("file", "line_no", "line", reason.alias("reason")))


def host_request_counts(lines: DataFrame) -> DataFrame:
    """Requests per client host: ``host, n_requests``."""
    hosts = one_row_per_line(requests(lines, require_int64_bytes=False).select("file", "line_no", "host"))
    return count_by_key(hosts, "host", "n_requests")


def path_request_counts(lines: DataFrame) -> DataFrame:
    """Requests per path as written (query string included, no decoding): ``path, n_requests``."""
    paths = one_row_per_line(requests(lines).select("file", "line_no", "path"))
    return count_by_key(paths, "path", "n_requests")


def method_request_counts(lines: DataFrame) -> DataFrame:
    """Requests per HTTP method as written: ``method, n_requests``."""
    methods = one_row_per_line(requests(lines).select("file", "line_no", "method"))
    return count_by_key(methods, "method", "n_requests")


def status_request_counts(lines: DataFrame) -> DataFrame:
    """Requests per HTTP status as written (``200``, ``304``, ...): ``status, n_requests``.

    Counts the lines :func:`access_log_records` keeps (whole-line match, bytes within 64 bits).
    """
    parsed = parse_access_log(lines).filter(F.col("matched") & F.col("bytes").isNotNull())
    statuses = one_row_per_line(parsed.select("file", "line_no", "status"))
    return count_by_key(statuses, "status", "n_requests")


def host_bytes_stats(lines: DataFrame) -> DataFrame:
    """Per host: request count, exact total bytes (decimal(38,0)) and mean bytes per request."""
    rows = one_row_per_line(requests(lines).select("file", "line_no", "host", "bytes"))
    summed = rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.col("bytes").cast("decimal(28,0)")).alias("total_bytes"),
    )
    return summed.select(
        "host", "n_requests",
        F.col("total_bytes").cast("decimal(38,0)").alias("total_bytes"),
        (F.col("total_bytes").cast("double") / F.col("n_requests")).alias("avg_bytes"),
    )


def hourly_request_counts(lines: DataFrame) -> DataFrame:
    """Requests per UTC hour of request time; lines whose time text is not in log format are left out."""
    rows = one_row_per_line(requests(lines).select("file", "line_no", request_instant(F.col("time_text")).alias("ts")))
    hours = rows.filter(F.col("ts").isNotNull()).select(utc_hour(F.col("ts")).alias("hour"))
    return count_by_key(hours, "hour", "n_requests")


def hourly_error_counts(lines: DataFrame) -> DataFrame:
    """Requests and those with a status from 500 to 599 per UTC hour: ``hour, n_requests, n_errors``."""
    parsed = parse_access_log(lines).filter(F.col("matched") & F.col("bytes").isNotNull())
    failed = F.col("status").rlike(r"\A5[0-9]{2}\z")
    timed = one_row_per_line(parsed.select("file", "line_no", request_instant(F.col("time_text")).alias("at"), failed.alias("failed")))
    hours = timed.filter(F.col("at").isNotNull()).groupBy(utc_hour(F.col("at")).alias("hour"))
    return hours.agg(F.count(F.lit(1)).alias("n_requests"), F.count(F.when(F.col("failed"), F.lit(1))).alias("n_errors"))


def with_error_share(hours: DataFrame) -> DataFrame:
    """Add ``error_share``, the part of an hour's requests that failed."""
    return hours.withColumn("error_share", F.col("n_errors") / F.col("n_requests"))


def hourly_server_errors(lines: DataFrame) -> DataFrame:
    """Server errors per UTC hour of request time: ``hour, n_requests, n_errors, error_share``."""
    return with_error_share(hourly_error_counts(lines))


def timed_requests(lines: DataFrame) -> DataFrame:
    """Requests with a valid time: ``file, line_no, host, path, bytes, at``, one row per line."""
    timed = requests(lines).select("file", "line_no", "host", "path", "bytes", request_instant(F.col("time_text")).alias("at"))
    return one_row_per_line(timed).filter(F.col("at").isNotNull())


def host_sessions(lines: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Visits per host: its requests in time order, cut wherever more than ``gap_minutes`` pass without one.

    Columns ``host, started_at, ended_at, n_requests, total_bytes, entry_path,
    exit_path``.  Requests of the same second go by file, then line number.
    Sessions cross files and load times.
    """
    return cut_by_gap(timed_requests(lines), gap_minutes * 60).select(
        "host", "started_at", "ended_at", "n_requests", "total_bytes",
        F.col("_first.path").alias("entry_path"), F.col("_last.path").alias("exit_path"),
    )


def cut_by_gap(timed: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions of :func:`timed_requests` rows, with their first and last request as ``_first`` and ``_last``.

    Requests within one slot of ``gap_seconds`` always share a session, so
    they are combined first, on the map side too.  What is then ordered per
    host is at most one row per slot: a host that sends a third of all
    requests costs as much as its time span, not its traffic.
    """
    slot = F.floor(F.unix_seconds("at") / gap_seconds)
    request = F.struct("at", "file", "line_no", "path")
    slots = timed.groupBy("host", slot.alias("_slot")).agg(
        F.min("at").alias("_from"), F.max("at").alias("_to"),
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("bytes").cast("decimal(28,0)")).alias("_bytes"),
        F.min(request).alias("_first"), F.max(request).alias("_last"),
    )
    in_order = Window.partitionBy("host").orderBy("_slot")
    pause = F.unix_seconds("_from") - F.unix_seconds(F.lag("_to").over(in_order))
    opened = slots.withColumn("_opens", F.coalesce((pause > gap_seconds).cast("long"), F.lit(1)))
    numbered = opened.withColumn("_session", F.sum("_opens").over(in_order))
    return numbered.groupBy("host", "_session").agg(
        F.min("_from").alias("started_at"), F.max("_to").alias("ended_at"),
        F.sum("_n").alias("n_requests"), F.sum("_bytes").cast("decimal(38,0)").alias("total_bytes"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
    )


def host_peak_minutes(lines: DataFrame, seconds: int = 60, block_seconds: int = 3600) -> DataFrame:
    """The most requests each host made within any 60 seconds, and when these began: ``host, peak_requests, peak_start``.

    A window opens at each request and holds all of the host's requests until
    ``seconds`` later, that instant left out; of equally full ones the earliest
    counts.  Requests are first counted per second.  Seconds are then laid out
    in blocks of time that also hold the start of the next block, so even a host
    that never pauses is many small groups.
    """
    per_second = timed_requests(lines).groupBy("host", F.unix_seconds("at").alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    own, reached = (F.floor((F.col("_at") - back) / block_seconds) for back in (0, seconds - 1))
    laid_out = per_second.select("host", "_at", "_n", own.alias("_own"), F.explode(F.array_distinct(F.array(own, reached))).alias("_block"))
    ahead = Window.partitionBy("host", "_block").orderBy("_at").rangeBetween(0, seconds - 1)
    windows = laid_out.withColumn("_held", F.sum("_n").over(ahead)).filter(F.col("_own") == F.col("_block"))
    fullest = windows.groupBy("host").agg(F.max(F.struct("_held", (-F.col("_at")).alias("_since"))).alias("_peak"))
    return fullest.select("host", F.col("_peak._held").alias("peak_requests"), F.timestamp_seconds(-F.col("_peak._since")).alias("peak_start"))


def top_hosts(lines: DataFrame, n: int = TOP_HOSTS) -> DataFrame:
    """The ``n`` hosts with the most requests, ties broken by host bytes: ``rank, host, n_requests``.

    Each task keeps only its own top ``n`` before the final merge.
    """
    order = [F.col("n_requests").desc(), F.col("host").asc()]
    top = host_request_counts(lines).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "host", "n_requests")


def approx_host_request_counts(lines: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Heavy-hitter hosts (at least ``support`` of all requests) with counts within ``error`` of all requests."""
    hosts = one_row_per_line(requests(lines, require_int64_bytes=False).select("file", "line_no", "host"))
    return heavy_hitters(hosts, "host", support, error).select("host", F.col("est").alias("est_requests"))


def approx_distinct_hosts(lines: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated number of distinct hosts with requests; repeated lines cannot change it, so no dedup is needed."""
    return approx_distinct(requests(lines, require_int64_bytes=False), "host", log_buckets, "n_hosts_est")


def host_request_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`host_request_counts` over the access log line table in ``tables_dir``."""
    return host_request_counts(read_named_lines(spark, tables_dir, TABLE))


def access_log_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`access_log_records` over the access log line table in ``tables_dir``."""
    return access_log_records(read_named_lines(spark, tables_dir, TABLE))


def access_log_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`access_log_rejects` over the access log line table in ``tables_dir``."""
    return access_log_rejects(read_named_lines(spark, tables_dir, TABLE))


def path_request_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`path_request_counts` over the access log line table in ``tables_dir``."""
    return path_request_counts(read_named_lines(spark, tables_dir, TABLE))


def method_request_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`method_request_counts` over the access log line table in ``tables_dir``."""
    return method_request_counts(read_named_lines(spark, tables_dir, TABLE))


def status_request_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`status_request_counts` over the access log line table in ``tables_dir``."""
    return status_request_counts(read_named_lines(spark, tables_dir, TABLE))


def host_bytes_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`host_bytes_stats` over the access log line table in ``tables_dir``."""
    return host_bytes_stats(read_named_lines(spark, tables_dir, TABLE))


def hourly_request_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`hourly_request_counts` over the access log line table in ``tables_dir``."""
    return hourly_request_counts(read_named_lines(spark, tables_dir, TABLE))


def host_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`host_sessions` over the access log line table in ``tables_dir``."""
    return host_sessions(read_named_lines(spark, tables_dir, TABLE))


def host_peak_minutes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`host_peak_minutes` over the access log line table in ``tables_dir``."""
    return host_peak_minutes(read_named_lines(spark, tables_dir, TABLE))


def top_hosts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`top_hosts` over the access log line table in ``tables_dir``."""
    return top_hosts(read_named_lines(spark, tables_dir, TABLE))


def approx_host_request_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`approx_host_request_counts` over the access log line table in ``tables_dir``."""
    return approx_host_request_counts(read_named_lines(spark, tables_dir, TABLE))


def approx_distinct_hosts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`approx_distinct_hosts` over the access log line table in ``tables_dir``."""
    return approx_distinct_hosts(read_named_lines(spark, tables_dir, TABLE))
