"""Line streams, and the ledger of files that a stream has read.

Files land in a folder as Parquet line files (``file, line_no, line,
loaded_at``), all lines of a source file together, in ``loaded_at`` order.
A source file that was loaded twice lands twice.  A stream therefore
remembers files, not lines: its ledger has one row per source file, however
many lines the file has and however late its copy lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "file string, line_no bigint, line string, loaded_at timestamp"
# Every so many micro-batches the ledger is summed up in one table, so that few folders need reading.
SUMMARY_EVERY = 50


def read_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of lines from Parquet line files landing under ``landing_dir`` (searched recursively)."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def seen_files(spark: SparkSession, ledger: str, batch_id: int) -> DataFrame:
    """The files that micro-batches before ``batch_id`` brought: one ``file`` column, one row each."""
    summed = batch_id // SUMMARY_EVERY * SUMMARY_EVERY
    paths = [f"{ledger}/before={summed}"] if summed else []
    paths += [f"{ledger}/batch={i}" for i in range(summed, batch_id)]
    return spark.read.schema("file string").parquet(*paths) if paths else spark.createDataFrame([], "file string")


def first_loads(batch: DataFrame, ledger: str, batch_id: int) -> DataFrame:
    """The lines of files that no earlier micro-batch brought; the ledger is brought up to date.

    Only earlier micro-batches count as seen, so one that is run again after
    a stop finds its own files new again.  Copies within one micro-batch
    stay; the jobs remove them.
    """
    spark = batch.sparkSession
    if batch_id and batch_id % SUMMARY_EVERY == 0:
        paths = [f"{ledger}/before={batch_id - SUMMARY_EVERY}"] if batch_id > SUMMARY_EVERY else []
        paths += [f"{ledger}/batch={i}" for i in range(batch_id - SUMMARY_EVERY, batch_id)]
        spark.read.schema("file string").parquet(*paths).write.mode("overwrite").parquet(f"{ledger}/before={batch_id}")
    seen = seen_files(spark, ledger, batch_id)
    new = batch.select("file").distinct().join(seen, "file", "left_anti")
    new.write.mode("overwrite").parquet(f"{ledger}/batch={batch_id}")
    return batch.join(seen, "file", "left_anti").select(*[F.col(c) for c in batch.columns])
