"""Data-quality reports over all line tables.

Every job sets unusable lines aside with a reason; these reports sum the
quarantines of all inputs in one table and show which files the loader
delivered more than once.  Both are ordinary aggregations with map-side
combining, so a source or file that holds most of the rows stays cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.plans import customers, packed, sales, temperatures, tokens, weather, weblogs
from textmill.sources.lines import read_named_lines

# Line table and the job that quarantines its unusable lines (or records, for packed lines).
QUARANTINES = {
    "customer_lines": customers.customer_rejects,
    "store_sale_lines": sales.store_sale_rejects,
    "temperature_lines": temperatures.temperature_rejects,
    "weather_lines": weather.weather_rejects,
    "dated_token_lines": tokens.dated_token_rejects,
    "access_log_lines": weblogs.access_log_rejects,
    "packed_lines": packed.packed_record_rejects,
}

LINE_TABLES = (*QUARANTINES, "record_log_lines")


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per source table and reason: ``source, reason, n_rejected``."""
    parts = [
        reject(read_named_lines(spark, tables_dir, table)).select(F.lit(table).alias("source"), "reason")
        for table, reject in QUARANTINES.items()
    ]
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_rejected"))


def repeated_loads_of(lines: DataFrame) -> DataFrame:
    """Files of one line table whose lines arrived more than once: ``file, n_lines, n_loads``.

    ``n_loads`` is the largest number of copies of any of the file's lines.
    """
    copies = lines.groupBy("file", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    per_file = copies.groupBy("file").agg(F.count(F.lit(1)).alias("n_lines"), F.max("_copies").alias("n_loads"))
    return per_file.filter(F.col("n_loads") > 1)


def repeated_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once, over every line table: ``source, file, n_lines, n_loads``."""
    parts = [
        repeated_loads_of(spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")).select(
            F.lit(table).alias("source"), "file", "n_lines", "n_loads")
        for table in LINE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)
