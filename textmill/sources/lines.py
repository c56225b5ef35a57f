"""Line sources.

Every job reads *lines*: one row per line of a text file, identified by
``(file, line_no)``.  Lines arrive either as a line table (Parquet with
``file, line_no, line, loaded_at``), or as raw text files that are numbered
here.  A file that was loaded more than once yields the same ``(file,
line_no)`` rows more than once; :func:`one_row_per_line` keeps one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_KEY = ("file", "line_no")
# Columns of a line table; declared so that reads need no schema inference.
LINE_TABLE_SCHEMA = "file string, line_no bigint, line string, loaded_at timestamp"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A line table stored as Parquet: ``file, line_no, line, loaded_at``."""
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_named_lines(spark: SparkSession, tables_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read the line table ``name`` from a folder of Parquet tables.

    ``spread`` deals its lines over the cluster first (see :func:`spread_lines`);
    turn it off for tables that are stored in many row groups already.
    """
    lines = read_line_table(spark, table_path(tables_dir, name))
    return spread_lines(lines) if spread else lines


def spread_lines(lines: DataFrame) -> DataFrame:
    """Hash-partition lines by ``(file, line_no)``.

    A table written as a few large row groups is read by a few tasks, which
    would then parse every line alone.  Spreading the lines costs one
    shuffle, and it is the partitioning :func:`one_row_per_line` needs
    anyway, so the later deduplication adds no second exchange.  Without it,
    lines are parsed where they are read and only the narrow parsed columns
    move.
    """
    return lines.repartition(*LINE_KEY)


def one_row_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per ``(file, line_no)``.

    Repeated loads of a file produce rows equal in every column, and every
    column a job derives from a line is a function of that line, so the
    copies are whole-row duplicates and ``distinct`` removes them.  It is a
    hash aggregation with a partial step before the shuffle: copies that sit
    in the same input split collapse before they move, and it reuses the
    ``(file, line_no)`` partitioning of :func:`spread_lines`.  Apply it
    after the rows have been narrowed to the columns a job needs.
    """
    return df.distinct()


def scan_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of text files: ``file, line_no, line``, numbered from 1 per file.

    Handles LF, CR and CRLF endings and compressed files.  Lines are numbered
    without moving them: each input split (a ``(file, block)``) is read in
    order by one task, where ``monotonically_increasing_id`` is contiguous,
    so a line's position in its split is its id minus the split's smallest
    id.  Only a table with one row per split is aggregated: its line counts
    are summed over each file's earlier splits and joined back; Spark picks the
    join by that table's measured size.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    per_block = raw.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "file", "block", "first_seq", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    ).checkpoint()
    numbered = raw.join(offsets, ["file", "block"])
    line_no = F.col("offset") + (F.col("seq") - F.col("first_seq")) + 1
    return numbered.select("file", line_no.cast("long").alias("line_no"), "line")
