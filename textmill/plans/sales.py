"""Point-of-sale lines: ``date  time  store  category  amount  payment``.

Fields are separated by two or more whitespace characters, so single spaces
belong to a value (``Kids' Shoes``).  A usable line has at least six fields
and a finite decimal amount; refunds are negative amounts.  Totals are exact
decimal sums rendered with the ``#.00`` pattern.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions.dates import lenient_date, month_text
from textmill.functions.numbers import exact_amount, exact_decimal, finite_double
from textmill.functions.render import currency_text
from textmill.operators.aggregates import currency_sum_by_key
from textmill.operators.runs import day_gaps
from textmill.operators.validate import REASON, accepted, rejected, validate_records
from textmill.sources.delimited import TWO_OR_MORE_BLANKS, typed_fields, with_fields
from textmill.sources.lines import one_row_per_line, read_named_lines

TABLE = "store_sale_lines"
MIN_FIELDS = 6


def parse_sales(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split sale lines into fields, type the amount, and give each line a reject reason or NULL.

    ``keep`` names further columns of ``lines`` to carry along.
    """
    with_f = with_fields(lines.select("file", "line_no", "line", *keep), TWO_OR_MORE_BLANKS)
    typed = with_f.select("*", *typed_fields({"amount": (4, "double")}))
    return validate_records(typed, [
        ("too_few_fields", F.size("fields") < MIN_FIELDS),
        ("bad_amount", F.col("amount").isNull()),
    ])


def _accepted_sales(lines: DataFrame) -> DataFrame:
    """Accepted lines narrowed to ``file, line_no, sale_date, store, category, payment, amount_exact``, one row per line."""
    good = accepted(parse_sales(lines))
    return one_row_per_line(_narrowed(good, exact_amount(F.get("fields", 4))))


def _narrowed(sales: DataFrame, exact: Column) -> DataFrame:
    return sales.select(
        "file", "line_no",
        F.get("fields", 0).alias("sale_date"),
        F.get("fields", 2).alias("store"),
        F.get("fields", 3).alias("category"),
        F.get("fields", 5).alias("payment"),
        exact.alias("amount_exact"),
    )


def countable_sales(lines: DataFrame) -> DataFrame:
    """Accepted lines whose amount fits an exact sum, one row per line; :func:`uncountable_sales` has all others."""
    exact = _narrowed(accepted(parse_sales(lines)), exact_decimal(F.get("fields", 4)))
    return one_row_per_line(exact.filter(F.col("amount_exact").isNotNull()))


def uncountable_sales(lines: DataFrame) -> DataFrame:
    """:func:`store_sale_rejects` and the lines whose amount has too many digits for an exact sum."""
    return _rejects_and(lines, exact_decimal(F.get("fields", 4)).isNull(), "amount_too_large")


def _rejects_and(lines: DataFrame, unusable: Column, reason: str) -> DataFrame:
    """Rejected lines, and accepted ones that a job cannot use for a ``reason`` of its own."""
    parsed = parse_sales(lines).withColumn(REASON, F.coalesce(REASON, F.when(unusable, F.lit(reason))))
    return one_row_per_line(rejected(parsed).select("file", "line_no", "line", REASON))


def store_sale_records(lines: DataFrame) -> DataFrame:
    """Typed sale table: one row per accepted line; dates and times are kept as written.

    Copies are removed on the field texts, so an amount of ``-0.00`` stays ``-0.0``.
    """
    good = accepted(parse_sales(lines))
    names = ["sale_date", "sale_time", "store", "category", "amount", "payment"]
    texts = one_row_per_line(good.select("file", "line_no", *[F.get("fields", i).alias(n) for i, n in enumerate(names)]))
    return texts.withColumn("amount", finite_double(F.col("amount")))


def store_sale_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be used, untrimmed, with the first reason they fail."""
    return one_row_per_line(rejected(parse_sales(lines)).select("file", "line_no", "line", "reason"))


def category_sales(lines: DataFrame) -> DataFrame:
    """Exact total amount per product category, refunds included: ``category, total, total_text``."""
    return currency_sum_by_key(_accepted_sales(lines), "category", "amount_exact")


def store_sales_totals(lines: DataFrame) -> DataFrame:
    """Exact total amount per store: ``store, total, total_text``."""
    return currency_sum_by_key(_accepted_sales(lines), "store", "amount_exact")


def category_payment_totals(lines: DataFrame) -> DataFrame:
    """Sale count and exact total per category and payment method."""
    return currency_sum_by_key(_accepted_sales(lines), ["category", "payment"], "amount_exact", count_col="n_sales")


def monthly_category_sales(lines: DataFrame) -> DataFrame:
    """Exact total per calendar month of the (leniently read) sale date and category.

    Lines whose date does not start with ``y-m-d`` digit groups are left out.
    """
    dated = _accepted_sales(lines).withColumn("month", month_text(lenient_date(F.col("sale_date"))))
    return currency_sum_by_key(dated.filter(F.col("month").isNotNull()), ["month", "category"], "amount_exact")


def sales_total_revisions(lines: DataFrame) -> DataFrame:
    """How late files change months already reported: each month's sales per category after every month of loading.

    Columns ``month, category, load_month, n_sales, change, total, total_text``:
    what that month of loading brought, and the total of all that was loaded by
    its end.  Needs the load time of each line.  Months are in UTC.
    """
    good = accepted(parse_sales(lines, ["loaded_at"]))
    loaded_on = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int"))
    sold = one_row_per_line(good.select(
        "file", "line_no", month_text(lenient_date(F.get("fields", 0))).alias("month"), F.get("fields", 3).alias("category"),
        month_text(loaded_on).alias("load_month"), exact_amount(F.get("fields", 4)).alias("amount_exact")))
    loads = sold.filter(F.col("month").isNotNull()).groupBy("month", "category", "load_month").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("amount_exact").alias("_change"))
    so_far = Window.partitionBy("month", "category").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    totals = loads.withColumn("_total", F.sum("_change").over(so_far))
    return totals.select("month", "category", "load_month", "n_sales", F.col("_change").cast("double").alias("change"),
                         F.col("_total").cast("double").alias("total"), currency_text(F.col("_total")).alias("total_text"))


def sales_total_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`sales_total_revisions` over the sale line table in ``tables_dir``."""
    return sales_total_revisions(read_named_lines(spark, tables_dir, TABLE))


def missing_sales_days(lines: DataFrame) -> DataFrame:
    """Days without any sale between two days with sales of the same store: ``store, first_day, last_day, n_days``.

    Refunds are sales too.  Lines whose date cannot be read are left out.
    Repeated lines change nothing, so they need no removal.
    """
    days = accepted(parse_sales(lines)).select(F.get("fields", 2).alias("store"), lenient_date(F.get("fields", 0)).alias("day"))
    return day_gaps(days.filter(F.col("day").isNotNull()).distinct(), ["store"], "day")


def dated_sale_rejects(lines: DataFrame) -> DataFrame:
    """:func:`store_sale_rejects` and the lines whose date cannot be read."""
    return _rejects_and(lines, lenient_date(F.get("fields", 0)).isNull(), "bad_date")


def missing_sales_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`missing_sales_days` over the sale line table in ``tables_dir``."""
    return missing_sales_days(read_named_lines(spark, tables_dir, TABLE))


def category_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`category_sales` over the sale line table in ``tables_dir``."""
    return category_sales(read_named_lines(spark, tables_dir, TABLE))


def store_sale_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`store_sale_records` over the sale line table in ``tables_dir``."""
    return store_sale_records(read_named_lines(spark, tables_dir, TABLE))


def store_sale_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`store_sale_rejects` over the sale line table in ``tables_dir``."""
    return store_sale_rejects(read_named_lines(spark, tables_dir, TABLE))


def store_sales_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`store_sales_totals` over the sale line table in ``tables_dir``."""
    return store_sales_totals(read_named_lines(spark, tables_dir, TABLE))


def category_payment_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`category_payment_totals` over the sale line table in ``tables_dir``."""
    return category_payment_totals(read_named_lines(spark, tables_dir, TABLE))


def monthly_category_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`monthly_category_sales` over the sale line table in ``tables_dir``."""
    return monthly_category_sales(read_named_lines(spark, tables_dir, TABLE))
