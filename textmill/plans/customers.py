"""Customer extracts: pipe-separated ``key|name|address|nation|phone|balance|segment|comment``.

Lines are trimmed and split on ``|``; a usable line has at least seven
fields, an integer nation and a finite decimal balance.  From the accepted
lines the jobs build the typed customer table, per-segment and per-nation
statistics, the segment report of well-funded customers in nations 2 to 14,
and every customer's history over successive extracts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions.numbers import exact_amount, finite_double, int32
from textmill.operators.aggregates import count_avg_by_key, currency_sum_by_key
from textmill.operators.filters import filter_open_range
from textmill.operators.groups import linked_groups
from textmill.operators.validate import accepted, rejected, validate_records
from textmill.sources.delimited import PIPE, typed_fields, with_fields
from textmill.sources.lines import one_row_per_line, read_named_lines

TABLE = "customer_lines"
MIN_FIELDS = 7
DETAILS = ("name", "address", "nation", "phone", "balance", "segment", "comment")


def parse_customers(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split customer lines into fields, type nation and balance, and give each line a reject reason or NULL.

    ``keep`` names further columns of ``lines`` to carry along.
    """
    with_f = with_fields(lines.select("file", "line_no", "line", *keep), PIPE)
    typed = with_f.select(
        "file", "line_no", "line", *keep, "fields",
        *typed_fields({"nation": (3, "int"), "balance": (5, "double")}),
    )
    return validate_records(typed, [
        ("too_few_fields", F.size("fields") < MIN_FIELDS),
        ("bad_nation", F.col("nation").isNull()),
        ("bad_balance", F.col("balance").isNull()),
    ])


def customer_records(lines: DataFrame) -> DataFrame:
    """Typed customer table: one row per accepted line, fields by position.

    Copies are removed on the field texts, so a balance of ``-0.00`` stays ``-0.0``.
    """
    good = accepted(parse_customers(lines))
    names = ["cust_key", "name", "address", "nation", "phone", "balance", "segment", "comment"]
    texts = one_row_per_line(good.select("file", "line_no", *[F.get("fields", i).alias(n) for i, n in enumerate(names)]))
    return texts.withColumn("nation", int32(F.col("nation"))).withColumn("balance", finite_double(F.col("balance")))


def customer_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be used, untrimmed, with the first reason they fail."""
    bad = rejected(parse_customers(lines))
    return one_row_per_line(bad.select("file", "line_no", "line", "reason"))


def _accepted_balances(lines: DataFrame) -> DataFrame:
    good = accepted(parse_customers(lines))
    return one_row_per_line(good.select(
        "file", "line_no", "nation", "balance",
        exact_amount(F.get("fields", 5)).alias("balance_exact"),
        F.get("fields", 6).alias("segment"),
    ))


def segment_balance(lines: DataFrame, min_balance: float = 8000, nations: tuple[int, int] = (1, 15)) -> DataFrame:
    """Customers with balance above ``min_balance`` and nation strictly between the bounds, per segment.

    Columns ``segment, n_customers, avg_balance``; each accepted line counts,
    so a customer key on several lines counts each time.
    """
    kept = filter_open_range(_accepted_balances(lines), {"balance": (min_balance, None), "nation": nations})
    return count_avg_by_key(kept, "segment", "balance_exact", "n_customers", "avg_balance")


def nation_balance_stats(lines: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum balance per nation over every accepted line."""
    good = _accepted_balances(lines)
    return good.groupBy("nation").agg(
        F.count(F.lit(1)).alias("n_customers"),
        (F.sum("balance_exact").cast("double") / F.count(F.lit(1))).alias("avg_balance"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
    )


def segment_balance_totals(lines: DataFrame) -> DataFrame:
    """Exact total balance per segment over every accepted line, with ``#.00`` text."""
    return currency_sum_by_key(_accepted_balances(lines), "segment", "balance_exact")


def customer_history(lines: DataFrame) -> DataFrame:
    """Every customer's successive records over all extracts, each with the period in which it was the current one.

    Columns ``cust_key``, the details, ``valid_from`` and ``valid_to``, which is
    NULL for a customer's latest record.  Needs the load time of each line.  Of
    several lines for a customer in one load the last by file, then line
    number, counts; a record equal to the one before it opens no period.

    Repeated loads and repeated lines collapse in the first aggregation, so a
    key that stands on very many lines leaves at most one row per load.
    """
    good = accepted(parse_customers(lines, ["loaded_at"]))
    fields = {"name": F.get("fields", 1), "address": F.get("fields", 2), "nation": F.col("nation"), "phone": F.get("fields", 4),
              "balance": F.col("balance"), "segment": F.get("fields", 6), "comment": F.get("fields", 7)}
    row = F.struct("file", "line_no", *[fields[name].alias(name) for name in DETAILS])
    versions = good.select(F.get("fields", 0).alias("cust_key"), "loaded_at", row.alias("_row")).groupBy("cust_key", "loaded_at").agg(
        F.max("_row").alias("_row"))
    in_order = Window.partitionBy("cust_key").orderBy("loaded_at")
    before = versions.withColumn("_before", F.lag("_row").over(in_order))
    same = F.col("_before").isNotNull()
    for name in DETAILS:
        same = same & F.col(f"_row.{name}").eqNullSafe(F.col(f"_before.{name}"))
    changes = before.filter(~same).select("cust_key", "_row.*", F.col("loaded_at").alias("valid_from"))
    closed = F.lead("valid_from").over(Window.partitionBy("cust_key").orderBy("valid_from"))
    return changes.select("cust_key", *DETAILS, "valid_from", closed.alias("valid_to"))


def customer_identities(lines: DataFrame) -> DataFrame:
    """Customer keys that probably mean the same person: ``cust_key, group_key, n_customers``.

    Keys belong together, directly or through others, if their latest details
    have the same phone digits, or the same name and address but for case and
    white space.  ``group_key`` is the smallest key of the group.  Needs the load
    time of each line and the session's checkpoint folder.

    Each value links its customers to its smallest one, so a phone that very many
    share gives as many links as customers.
    """
    good = accepted(parse_customers(lines, ["loaded_at"]))
    details = F.struct("loaded_at", "file", "line_no", *[F.get("fields", i).alias(name) for name, i in (("name", 1), ("address", 2), ("phone", 4))])
    latest = good.groupBy(F.get("fields", 0).alias("cust_key")).agg(F.max(details).alias("_d")).select("cust_key", "_d.*")

    def plain(text: str) -> Column:
        return F.regexp_replace(F.lower(text), r"(?U)\s", "")

    digits = F.regexp_replace("phone", "[^0-9]", "")
    both = F.when((plain("name") != "") & (plain("address") != ""), F.concat_ws("|", F.lit("n"), plain("name"), plain("address")))
    values = F.array_compact(F.array(F.when(digits != "", F.concat(F.lit("p"), digits)), both))
    marked = latest.select("cust_key", values.alias("values")).checkpoint()
    held = marked.select("cust_key", F.explode("values").alias("value"))
    first = held.groupBy("value").agg(F.min("cust_key").alias("first"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    links = held.join(first, "value").select("cust_key", "first")
    grouped = marked.select("cust_key").join(linked_groups(links, "cust_key", "first"), F.col("cust_key") == F.col("node"), "left").select(
        "cust_key", F.coalesce("group", "cust_key").alias("group_key"))
    return grouped.join(grouped.groupBy("group_key").agg(F.count(F.lit(1)).alias("n_customers")), "group_key").select("cust_key", "group_key", "n_customers")


def customer_identities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`customer_identities` over the customer line table in ``tables_dir``."""
    return customer_identities(read_named_lines(spark, tables_dir, TABLE))


def customer_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`customer_history` over the customer line table in ``tables_dir``."""
    return customer_history(read_named_lines(spark, tables_dir, TABLE))


def segment_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`segment_balance` over the customer line table in ``tables_dir``."""
    return segment_balance(read_named_lines(spark, tables_dir, TABLE))


def customer_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`customer_records` over the customer line table in ``tables_dir``."""
    return customer_records(read_named_lines(spark, tables_dir, TABLE))


def customer_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`customer_rejects` over the customer line table in ``tables_dir``."""
    return customer_rejects(read_named_lines(spark, tables_dir, TABLE))


def nation_balance_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`nation_balance_stats` over the customer line table in ``tables_dir``."""
    return nation_balance_stats(read_named_lines(spark, tables_dir, TABLE))


def segment_balance_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`segment_balance_totals` over the customer line table in ``tables_dir``."""
    return segment_balance_totals(read_named_lines(spark, tables_dir, TABLE))
