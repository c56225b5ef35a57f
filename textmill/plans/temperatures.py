"""Yearly temperature readings: ``year,temperature`` lines.

Lines are trimmed and split at commas with any surrounding whitespace.  The
year is a key kept exactly as written (it is never validated); the reading
must be an integer within 32-bit range.  Statistics use exact sums, so a
mean never wraps however many readings a year has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions.numbers import int32
from textmill.operators.aggregates import min_max_avg_by_key
from textmill.operators.validate import accepted, rejected, validate_records
from textmill.sources.delimited import PADDED_COMMA, with_fields
from textmill.sources.lines import one_row_per_line, read_named_lines

TABLE = "temperature_lines"
MIN_FIELDS = 2
# Relative rank accuracy of the approximate quantiles: 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def parse_temperatures(lines: DataFrame) -> DataFrame:
    """Split reading lines, type the temperature, and give each line a reject reason or NULL."""
    with_f = with_fields(lines.select("file", "line_no", "line"), PADDED_COMMA)
    typed = with_f.withColumn("temperature", int32(F.get("fields", 1)))
    return validate_records(typed, [
        ("too_few_fields", F.size("fields") < MIN_FIELDS),
        ("bad_temperature", F.col("temperature").isNull()),
    ])


def temperature_readings(lines: DataFrame) -> DataFrame:
    """One row per accepted line: ``file, line_no, year, temperature``."""
    good = accepted(parse_temperatures(lines))
    return one_row_per_line(good.select("file", "line_no", F.get("fields", 0).alias("year"), "temperature"))


def temperature_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be used, untrimmed, with the first reason they fail."""
    return one_row_per_line(rejected(parse_temperatures(lines)).select("file", "line_no", "line", "reason"))


def yearly_temperature_stats(lines: DataFrame) -> DataFrame:
    """Per year key: ``min_temp, max_temp``, the exact mean ``avg_temp`` and its ``#.00`` text ``avg_text``."""
    stats = min_max_avg_by_key(temperature_readings(lines), "year", "temperature")
    return stats.select(
        "year",
        F.col("min").alias("min_temp"),
        F.col("max").alias("max_temp"),
        F.col("avg").alias("avg_temp"),
        F.col("avg_text"),
    )


def yearly_temperature_report(lines: DataFrame) -> DataFrame:
    """Per year key, one text value ``MinMaxAvgWritable{min=…, max=…, avg=…}`` with a ``#.00`` mean."""
    stats = min_max_avg_by_key(temperature_readings(lines), "year", "temperature")
    summary = F.concat(
        F.lit("MinMaxAvgWritable{min="), F.col("min").cast("string"),
        F.lit(", max="), F.col("max").cast("string"),
        F.lit(", avg="), F.col("avg_text"), F.lit("}"),
    )
    return stats.select("year", summary.alias("summary"))


def approx_temperature_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile per year key, from mergeable per-task sketches."""
    readings = temperature_readings(lines)
    q = F.percentile_approx("temperature", [0.5, 0.9], accuracy)
    return readings.groupBy("year").agg(q.alias("_q")).select(
        "year", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def yearly_temperature_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`yearly_temperature_stats` over the reading line table in ``tables_dir``."""
    return yearly_temperature_stats(read_named_lines(spark, tables_dir, TABLE))


def yearly_temperature_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`yearly_temperature_report` over the reading line table in ``tables_dir``."""
    return yearly_temperature_report(read_named_lines(spark, tables_dir, TABLE))


def temperature_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`temperature_rejects` over the reading line table in ``tables_dir``."""
    return temperature_rejects(read_named_lines(spark, tables_dir, TABLE))


def approx_temperature_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`approx_temperature_quantiles` over the reading line table in ``tables_dir``."""
    return approx_temperature_quantiles(read_named_lines(spark, tables_dir, TABLE))
