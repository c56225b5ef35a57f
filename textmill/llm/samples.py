"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, held_out_fold: int | None = None) -> DataFrame:
    """Columns `doc_id, text, label` of up to `rows` labelled documents, the same ones on every run.

    Of ids labelled twice the larger label counts; null ids and labels are left
    out.  With `held_out_fold`, documents whose crc32(doc_id) mod 5 is that fold
    are left out too.  The sampled ids are few by construction, so they are sent
    to the documents and no text is shuffled.
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    if held_out_fold is not None:
        known = known.filter(fold("doc_id") != held_out_fold)
    chosen = known.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fold(doc_id: str):
    """One of five folds, by the id's text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5
