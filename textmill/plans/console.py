"""Console output of batch runs, as multi-line records.

A console file is a sequence of records, each opened by a line that is
wholly a timestamp such as ``Tue, 05 Mar 2024 10:22:33``.  The jobs
assemble the records (optionally keeping the timestamp line, or skipping
oversized records), report records and sizes per file, and group the
messages by wording.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions.patterns import TIMESTAMP_LINE, header_instant
from textmill.functions.text import full_match
from textmill.operators.prefix import exclusive_running_last
from textmill.sinks import check_output_path
from textmill.sources.lines import one_row_per_line, read_named_lines
from textmill.sources.records import BLOCK_LINES, number_records, record_sizes, scan_pattern_records

TABLE = "record_log_lines"
MAX_RECORD_BYTES = 4096
# A word of the search index, and the number of folders that its words are spread over.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
INDEX_SHELVES = 64
# A whole run of non-blank characters that holds a digit; written so that long runs without one are read once.
WORD_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def pattern_records(lines: DataFrame) -> DataFrame:
    """Records ``file, record_no, header, body`` separated by whole-line timestamps."""
    return scan_pattern_records(lines, TIMESTAMP_LINE)


def pattern_records_keep_header(lines: DataFrame) -> DataFrame:
    """Records ``file, record_no, record`` with the timestamp line at the top of its record."""
    return scan_pattern_records(lines, TIMESTAMP_LINE, keep_header=True)


def pattern_records_max_bytes(lines: DataFrame, max_bytes: int = MAX_RECORD_BYTES) -> DataFrame:
    """Records whose body is under ``max_bytes`` bytes (UTF-8 plus one per line); others are skipped."""
    return scan_pattern_records(lines, TIMESTAMP_LINE, max_bytes=max_bytes)


def records_per_file(lines: DataFrame) -> DataFrame:
    """Per console file: records with a body, their body lines, and delimiter lines.

    One aggregation per record and one per file (both combined map-side);
    a file of delimiter lines only has records without a body and counts 0.
    """
    numbered = number_records(lines, TIMESTAMP_LINE)
    per_record = numbered.groupBy("file", "record_no").agg(
        F.count(F.when(~F.col("is_delimiter"), F.lit(1))).alias("n_body"),
        F.sum(F.col("is_delimiter").cast("long")).alias("n_delimiters"),
    )
    return per_record.groupBy("file").agg(
        F.count(F.when(F.col("n_body") > 0, F.lit(1))).alias("n_records"),
        F.sum("n_body").alias("n_body_lines"),
        F.sum("n_delimiters").alias("n_delimiters"),
    )


def record_size_stats(lines: DataFrame) -> DataFrame:
    """Per console file with records: smallest, largest and mean record size in bytes."""
    sizes = record_sizes(number_records(lines, TIMESTAMP_LINE))
    return sizes.groupBy("file").agg(
        F.min("bytes").alias("min_bytes"), F.max("bytes").alias("max_bytes"), F.avg("bytes").alias("avg_bytes")
    )


def message_times(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every line that is no timestamp line, with the time of the nearest timestamp line above it in its file.

    Columns ``file, line_no, line, at``; ``at`` is NULL where there is none
    above or where it is no valid time.  The time is carried down within
    blocks of lines, then from block to block, so a huge file is many tasks.
    """
    flagged = one_row_per_line(lines.select("file", "line_no", "line")).select(
        "file", "line_no", "line",
        F.coalesce(F.expr(f"(line_no - 1) div {int(block_lines)}"), F.lit(0)).alias("block"),
        # A struct, so that an invalid time still hides the times above it.
        F.when(full_match(F.col("line"), TIMESTAMP_LINE), F.struct(header_instant(F.col("line")).alias("at"))).alias("header"),
    )
    in_block = Window.partitionBy("file", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    local = flagged.withColumn("_local", F.last("header", ignorenulls=True).over(in_block))
    position = F.when(F.col("header").isNotNull(), F.col("line_no"))
    per_block = flagged.groupBy("file", "block").agg(F.max_by("header", position).alias("_last"))
    carried = exclusive_running_last(per_block, "file", "block", "_last", "_carried")
    messages = local.filter(F.col("header").isNull()).join(carried, ["file", "block"])
    return messages.select("file", "line_no", "line", F.coalesce("_local", "_carried")["at"].alias("at"))


def console_message_patterns(lines: DataFrame) -> DataFrame:
    """What the batch runs print, by wording: ``pattern, n_lines, n_files, first_seen, last_seen``.

    In a pattern every word that holds a digit is ``#``; the rest stays as
    written.  Blank lines and timestamp lines are no messages.
    """
    messages = message_times(lines).filter(F.col("line").rlike(r"\S"))
    masked = messages.select("file", "at", F.regexp_replace("line", WORD_WITH_DIGIT, "#").alias("pattern"))
    per_file = masked.groupBy("pattern", "file").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    return per_file.groupBy("pattern").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_files"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
    )


def console_search_index(lines: DataFrame) -> DataFrame:
    """For every word the records that hold it: ``word, file, record_no, n_hits, n_records, weight``.

    Words are runs of letters, marks and digits in lower case.  ``weight`` is the
    word's hits in the record times the logarithm of how rare the word is among
    all records, so a word that every record holds weighs nothing.  Words never
    cross lines, so no record is put together for this.
    """
    body = number_records(lines, TIMESTAMP_LINE).filter(~F.col("is_delimiter"))
    n_all = body.select("file", "record_no").distinct().agg(F.count(F.lit(1)).cast("double")).scalar()
    words = body.select("file", "record_no", F.explode(F.regexp_extract_all("line", F.lit(WORD), F.lit(0))).alias("word"))
    hits = words.groupBy(F.lower("word").alias("word"), "file", "record_no").agg(F.count(F.lit(1)).alias("n_hits"))
    held = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n_records"))
    weight = F.col("n_hits") * F.log(n_all / F.col("n_records"))
    return hits.join(held, "word").select("word", "file", "record_no", "n_hits", "n_records", weight.alias("weight"))


def _shelf(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_SHELVES)).cast("int")


def write_search_index(index: DataFrame, path: str, inputs: Sequence[str] = ()) -> None:
    """Store an index so that a search reads only the folder of its word, and there only the blocks near it.

    ``inputs`` are the paths that the index was made from; an output that overlaps one is refused.
    """
    check_output_path(path, [*index.inputFiles(), *inputs])
    shelved = index.withColumn("shelf", _shelf(F.col("word")))
    order = ["shelf", "word", "file", "record_no"]  # by range, so that a word of very many records is many tasks
    shelved.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy("shelf").parquet(path)


def search_console(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The records that hold ``word`` in an index at ``path``, most telling ones first."""
    shelf = spark.range(1).select(_shelf(F.lit(word.lower()))).first()[0]
    found = spark.read.parquet(path).filter((F.col("shelf") == shelf) & (F.col("word") == word.lower()))
    return found.drop("shelf").orderBy(F.desc("weight"), "file", "record_no")


def console_search_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`console_search_index` over the console line table in ``tables_dir``."""
    return console_search_index(read_named_lines(spark, tables_dir, TABLE))


def console_message_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`console_message_patterns` over the console line table in ``tables_dir``."""
    return console_message_patterns(read_named_lines(spark, tables_dir, TABLE))


def pattern_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`pattern_records` over the console line table in ``tables_dir``."""
    return pattern_records(read_named_lines(spark, tables_dir, TABLE))


def pattern_records_keep_header_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`pattern_records_keep_header` over the console line table in ``tables_dir``."""
    return pattern_records_keep_header(read_named_lines(spark, tables_dir, TABLE))


def pattern_records_max_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`pattern_records_max_bytes` over the console line table in ``tables_dir``."""
    return pattern_records_max_bytes(read_named_lines(spark, tables_dir, TABLE))


def records_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`records_per_file` over the console line table in ``tables_dir``."""
    return records_per_file(read_named_lines(spark, tables_dir, TABLE))


def record_size_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`record_size_stats` over the console line table in ``tables_dir``."""
    return record_size_stats(read_named_lines(spark, tables_dir, TABLE))
