"""Multi-line records separated by delimiter lines.

A line that wholly matches the delimiter pattern opens a new record and is
its header; the lines up to the next delimiter are its body.  Lines before a
file's first delimiter form record 0, which has no header.  Records without
body lines are dropped (a blank line is a body line), and records never span
files.

Numbering and assembly scale with the data, not with the largest file:

1. Lines are cut into blocks of ``block_lines`` consecutive line numbers.
   A running count of delimiters inside each block, plus the number of
   delimiters in the file's earlier blocks (a running sum over a table with
   one row per block, itself split in groups of blocks so that one huge file
   is not one task), gives every line its record number.
2. Body lines are joined per ``(block, record)`` into chunks, and chunks
   are joined per record in block order.  A record that spans many blocks
   never needs more than one block's lines in one group, and a size limit
   is applied to the chunks before any record text is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.functions.patterns import TIMESTAMP_LINE
from textmill.functions.text import full_match
from textmill.operators.prefix import exclusive_running_sum
from textmill.sources.lines import one_row_per_line, scan_text_lines

BLOCK_LINES = 8192


def number_records(lines: DataFrame, delimiter: str = TIMESTAMP_LINE, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Give every line its record number.

    Input ``file, line_no, line`` (copies of a line allowed); output one row
    per line with ``file, line_no, line, block, is_delimiter, record_no``.
    """
    flagged = one_row_per_line(lines.select("file", "line_no", "line")).select(
        "file", "line_no", "line",
        # Never NULL, so a join on it infers no extra filter and both uses of the lines plan alike.
        F.coalesce(F.expr(f"(line_no - 1) div {int(block_lines)}"), F.lit(0)).alias("block"),
        full_match(F.col("line"), delimiter).alias("is_delimiter"),
    )
    in_block = Window.partitionBy("file", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    delimiters = F.col("is_delimiter").cast("long")
    local = flagged.withColumn("_local", F.sum(delimiters).over(in_block))
    # Delimiters per block: a partial aggregation over the deduplicated lines (whose exchange
    # Spark reuses), so only one small row per block and task is shuffled.
    per_block = flagged.groupBy("file", "block").agg(F.sum(delimiters).alias("_n"))
    offsets = exclusive_running_sum(per_block, "file", "block", "_n", "_offset")
    return local.join(offsets, ["file", "block"]).select(
        "file", "line_no", "line", "block", "is_delimiter",
        (F.col("_offset") + F.col("_local")).cast("long").alias("record_no"),
    )


def _body_bytes(line: Column) -> Column:
    return F.octet_length(line) + 1


def record_chunks(numbered: DataFrame) -> DataFrame:
    """Join body lines per ``(file, block, record_no)``: ``header, text, n_body, bytes``."""
    body = ~F.col("is_delimiter")
    chunks = numbered.groupBy("file", "block", "record_no").agg(
        F.max(F.when(F.col("is_delimiter"), F.col("line"))).alias("header"),
        F.sort_array(F.collect_list(F.when(body, F.struct("line_no", "line")))).alias("_lines"),
        F.count(F.when(body, F.lit(1))).alias("n_body"),
        F.coalesce(F.sum(F.when(body, _body_bytes(F.col("line")))), F.lit(0)).alias("bytes"),
    )
    return chunks.select(
        "file", "block", "record_no", "header", "n_body", "bytes",
        F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("text"),
    )


def assemble_records(numbered: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Records with a body: ``file, record_no, header, body``.

    With ``max_bytes``, records whose body size (UTF-8 bytes plus one per
    line) is ``max_bytes`` or more are left out before their text is joined;
    the other records keep their numbers.  Sizes are summed without text, so an
    oversized record is never brought together.
    """
    if max_bytes is not None:
        small = record_sizes(numbered).filter(F.col("bytes") < max_bytes).select("file", "record_no")
        numbered = numbered.join(small, ["file", "record_no"], "left_semi")
    chunks = record_chunks(numbered)
    piece = F.when(F.col("n_body") > 0, F.struct("block", "text"))
    records = chunks.groupBy("file", "record_no").agg(
        F.max("header").alias("header"),
        F.sum("n_body").alias("_n_body"),
        F.sort_array(F.collect_list(piece)).alias("_pieces"),
    )
    return records.filter(F.col("_n_body") > 0).select(
        "file", "record_no", "header",
        F.array_join(F.transform("_pieces", lambda x: x["text"]), "\n").alias("body"),
    )


def scan_pattern_records(lines: DataFrame, delimiter: str = TIMESTAMP_LINE, keep_header: bool = False,
                         max_bytes: int | None = None, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Multi-line records from lines ``file, line_no, line``.

    Returns ``file, record_no, header, body``; with ``keep_header`` it
    returns ``file, record_no, record`` where the header line heads the body.
    """
    records = assemble_records(number_records(lines, delimiter, block_lines), max_bytes)
    if keep_header:
        return records.select("file", "record_no", F.concat_ws("\n", "header", "body").alias("record"))
    return records


def record_sizes(numbered: DataFrame) -> DataFrame:
    """Per record with a body: ``file, record_no, n_body, bytes`` (no text is built)."""
    body = numbered.filter(~F.col("is_delimiter"))
    return body.groupBy("file", "record_no").agg(
        F.count(F.lit(1)).alias("n_body"),
        F.sum(_body_bytes(F.col("line"))).alias("bytes"),
    )


def scan_text_pattern_records(spark: SparkSession, paths: str | Sequence[str], delimiter: str = TIMESTAMP_LINE, keep_header: bool = False,
                              max_bytes: int | None = None) -> DataFrame:
    """Multi-line records straight from raw text files (see :func:`textmill.sources.lines.scan_text_lines`)."""
    return scan_pattern_records(scan_text_lines(spark, paths), delimiter, keep_header, max_bytes)
