"""Count the subword tokens of every text without moving any text.

Two tiers answer for a pre-token.  The first is a compact hash table with the
lengths of the corpus's frequent pre-tokens, broadcast once.  The second is a
cache in each worker: what the table lacks is encoded once per worker.
Whatever the table holds, the counts are those of the tokenizer itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.spans import flat_text, keep_until_other_work
from textmill.llm.subwords import SubwordEncoder


@lru_cache(1)
def encoder(tokenizer: str) -> SubwordEncoder:
    """This worker's encoder; it lives on between tasks that encode, and with it what it has learnt."""
    keep_until_other_work(encoder.cache_clear)
    return SubwordEncoder(tokenizer)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frequent_pretokens(docs: DataFrame, tokenizer: str, size: int = 1 << 16, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Hashes and lengths of the `size` most frequent pre-tokens.

    Each batch of rows names those that make up at least 1/size of its own
    pre-tokens, so it sends `size` rows at most, however large the corpus.
    """

    def heavy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, lengths, counts = encoder(tokenizer).heavy(batch.column(0), size)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(lengths, pa.int32()), pa.array(counts, pa.int64())], ["hash", "length", "n"])

    counted = docs.select(text).mapInArrow(heavy, "hash long, length int, n long").groupBy("hash", "length").agg(F.sum("n").alias("n"))
    top = counted.filter("length < 256").orderBy(F.desc("n"), "hash").limit(size).select("hash", "length").toArrow()
    return top["hash"].to_numpy().view(np.uint64), top["length"].to_numpy().astype(np.uint8)


def count_tokens(docs: DataFrame, tokenizer: str, max_tokens: int = 512, table_size: int = 1 << 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its id, UTF-8 bytes, subword tokens, and whether these exceed `max_tokens`.

    A null or empty text has 0 bytes and 0 tokens.  Null ids and repeated rows
    are kept as they are; other columns take no part.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pretokens(docs, tokenizer, table_size, text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        own.use_frequent(*frequent.value)
        for batch in batches:
            tokens = own.counts(batch.column(1))
            n_bytes = np.diff(flat_text(batch.column(1))[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(tokens, pa.int64()), pa.array(tokens > max_tokens)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and whether it exceeds a 512-token context."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
