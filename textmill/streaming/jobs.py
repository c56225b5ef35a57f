"""Streaming versions of the text jobs.

Each ``start_*`` function takes a line stream (see
:func:`textmill.streaming.lines.read_line_stream`), an output location and a
checkpoint location, and starts a query that keeps its output current as
files land.  Every micro-batch takes the lines of files not seen before, runs
the batch job over them and writes what they add to a folder of its own:

* counts and sums (per host, hour, category, month) are written as additions,
  and the ``read_*`` functions add them up.  Writing costs what is new, not
  the size of the result, and no line or key is held in memory between
  micro-batches;
* rows (parsed requests, labels, records) are simply all folders together.

Progress lives in the checkpoint, with the ledger of files seen.  A query
restarted on the same checkpoint resumes after the last finished micro-batch,
and one that runs again replaces its folder, so nothing is lost or counted
twice.  A file counts once however late it lands.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textmill.functions.dates import month_text
from textmill.functions.patterns import utc_hour
from textmill.functions.render import counts_json, currency_text
from textmill.plans import sales, tokens, weather, weblogs
from textmill.sources.records import scan_pattern_records
from textmill.streaming.lines import first_loads

# Micro-batch outputs are written under <output>/batch=<id>.
BATCH_DIR = "batch"
LEDGER_DIR = "seen_files"
# Columns that are no additions: of these the largest value counts.
LARGEST = ("newest",)

Outputs = dict[str, Callable[[DataFrame], DataFrame]]


def _start(lines: DataFrame, name: str, outputs: Outputs, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write what each job of ``outputs`` makes of the new lines under its path, one folder per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = first_loads(batch, f"{checkpoint}/{LEDGER_DIR}", batch_id)
        for path, job in outputs.items():
            job(new).write.mode("overwrite").parquet(f"{path}/{BATCH_DIR}={batch_id}")

    writer = lines.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read an output written one folder per micro-batch, without the batch column."""
    return spark.read.parquet(path).drop(BATCH_DIR)


def read_totals(spark: SparkSession, path: str, keys: Sequence[str], snapshot: str | None = None) -> DataFrame:
    """Current values of an output of additions: the sum per key over all micro-batches.

    With a ``snapshot`` written by :func:`compact_additions`, only the
    folders after the snapshot's last micro-batch are read.
    """
    return _summed(_additions(spark, path, snapshot), keys).drop(BATCH_DIR)


def compact_additions(spark: SparkSession, path: str, keys: Sequence[str], snapshot: str, previous: str | None = None) -> None:
    """Write the sums per key, with the last micro-batch they hold, to ``snapshot``.

    ``previous`` is an earlier snapshot to start from.  Readers given the new
    snapshot skip every folder it covers, which can then be archived; nothing
    is deleted here.
    """
    summed = _summed(_additions(spark, path, previous), keys)
    last = summed.agg(F.max(BATCH_DIR)).scalar()
    summed.withColumn(BATCH_DIR, last).write.mode("overwrite").parquet(snapshot)


def _additions(spark: SparkSession, path: str, snapshot: str | None) -> DataFrame:
    log = spark.read.parquet(path)
    if snapshot is None:
        return log
    base = spark.read.parquet(snapshot)
    last = base.agg(F.max(BATCH_DIR)).scalar()
    return base.unionByName(log.filter(F.col(BATCH_DIR) > F.coalesce(last, F.lit(-1))))


def _summed(additions: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in additions.columns if c not in keys and c != BATCH_DIR]
    sums = [(F.max(c) if c in LARGEST else F.sum(c)).alias(c) for c in values]
    return additions.groupBy(*keys).agg(*sums, F.max(BATCH_DIR).alias(BATCH_DIR))


def start_host_request_counts(lines: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``host, n_requests`` at ``output`` current as log files land (read with :func:`read_host_request_counts`)."""
    return _start(lines, "host_request_counts", {output: weblogs.host_request_counts}, checkpoint, available_now)


def read_host_request_counts(spark: SparkSession, output: str, snapshot: str | None = None) -> DataFrame:
    """``host, n_requests`` as kept by :func:`start_host_request_counts`."""
    return read_totals(spark, output, ["host"], snapshot)


def start_access_log_records(lines: DataFrame, output: str, quarantine: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append parsed requests to ``output`` and rejected lines with their reason to ``quarantine``."""
    outputs = {output: weblogs.access_log_records, quarantine: weblogs.access_log_rejects}
    return _start(lines, "access_log_records", outputs, checkpoint, available_now)


def start_hot_cold_days(lines: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append ``date, label`` rows for every hot or cold reading (read with :func:`read_batches`)."""
    return _start(lines, "hot_cold_days", {output: weather.hot_cold_days}, checkpoint, available_now)


def monthly_token_additions(lines: DataFrame) -> DataFrame:
    """Token counts per ``(month, token)``; months with lines but no tokens carry a NULL token."""
    exploded = tokens.dated_tokens(lines).select(month_text("date").alias("month"), F.explode_outer("tokens").alias("token"))
    return exploded.groupBy("month", "token").agg(F.count(F.lit(1)).alias("n"))


def start_monthly_token_counts(lines: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep monthly token counts at ``output`` current; late files add to their month's counts.

    Read the histograms with :func:`read_monthly_token_counts`.
    """
    return _start(lines, "monthly_token_counts", {output: monthly_token_additions}, checkpoint, available_now)


def read_monthly_token_counts(spark: SparkSession, output: str, snapshot: str | None = None) -> DataFrame:
    """``month, counts_json`` as kept by :func:`start_monthly_token_counts`."""
    rows = read_totals(spark, output, ["month", "token"], snapshot)
    pair = F.when(F.col("token").isNotNull(), F.struct("token", "n"))
    return rows.groupBy("month").agg(counts_json(F.collect_list(pair)).alias("counts_json"))


def category_additions(lines: DataFrame) -> DataFrame:
    """Exact sale totals per category, without the lines that :func:`textmill.plans.sales.uncountable_sales` lists."""
    return sales.countable_sales(lines).groupBy("category").agg(F.sum("amount_exact").alias("exact"))


def start_category_sales(lines: DataFrame, output: str, quarantine: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep category totals at ``output`` current as sale files land (read with :func:`read_category_sales`).

    Unusable lines go to ``quarantine`` with their reason, those whose amount
    has too many digits for an exact sum among them, so that no single line
    can stop the stream.
    """
    outputs = {output: category_additions, quarantine: sales.uncountable_sales}
    return _start(lines, "category_sales", outputs, checkpoint, available_now)


def read_category_sales(spark: SparkSession, output: str, snapshot: str | None = None) -> DataFrame:
    """``category, total, total_text`` as kept by :func:`start_category_sales`."""
    totals = read_totals(spark, output, ["category"], snapshot)
    return totals.select("category", F.col("exact").cast("double").alias("total"), currency_text(F.col("exact")).alias("total_text"))


def start_pattern_records(lines: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append multi-line records of newly landed console files to ``output``.

    All lines of a file land together, so each micro-batch assembles the
    records of whole files.
    """
    return _start(lines, "pattern_records", {output: scan_pattern_records}, checkpoint, available_now)


def hourly_host_additions(lines: DataFrame) -> DataFrame:
    """Requests per host and UTC hour of request time, with the newest request of each."""
    hours = weblogs.timed_requests(lines).groupBy("host", utc_hour(F.col("at")).alias("hour"))
    return hours.agg(F.count(F.lit(1)).alias("n_requests"), F.max("at").alias("newest"))


def start_hourly_host_requests(lines: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep requests per host and hour at ``output`` current (read with :func:`read_hourly_host_requests`)."""
    return _start(lines, "hourly_host_requests", {output: hourly_host_additions}, checkpoint, available_now)


def read_hourly_host_requests(spark: SparkSession, output: str, snapshot: str | None = None,
                              lateness: str = "2 hours") -> DataFrame:
    """``host, hour, n_requests, closed`` as kept by :func:`start_hourly_host_requests`.

    An hour is closed once a request ``lateness`` or more past its end has been
    seen.  That is a mark only: requests that arrive later still count.
    """
    rows = read_totals(spark, output, ["host", "hour"], snapshot)
    newest = rows.agg(F.max("newest")).scalar()
    closed = F.col("hour") + F.expr(f"interval 1 hour + interval {lateness}") <= newest
    return rows.select("host", "hour", "n_requests", closed.alias("closed"))


def start_hourly_server_errors(lines: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Watch server errors per hour as log files land (read with :func:`read_hourly_server_errors`)."""
    return _start(lines, "hourly_server_errors", {output: weblogs.hourly_error_counts}, checkpoint, available_now)


def read_hourly_server_errors(spark: SparkSession, output: str, snapshot: str | None = None) -> DataFrame:
    """``hour, n_requests, n_errors, error_share`` as kept by :func:`start_hourly_server_errors`.

    An hour shows while it still grows and is corrected when late requests
    arrive; a request dated in the future changes only its own hour.
    """
    return weblogs.with_error_share(read_totals(spark, output, ["hour"], snapshot))
