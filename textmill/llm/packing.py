"""Pack tokenized documents into training sequences of even cost.

The cost of a sequence is linear in its tokens plus quadratic in the length of
each document piece, as attention stays within a piece.  Documents go, longest
first, to the sequence of lowest cost that still has room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.token_counts import encoder, tokenizer_file

#: Tokens that one task packs together: enough that the one unfilled sequence's worth of room is about 0.1 %.
BLOCK_TOKENS = 1 << 20
#: Attention's share of a piece's cost: a piece of this many tokens costs as much in attention as in the rest of the layer.
EVEN_LENGTH = 4096


def pack_lengths(lengths: np.ndarray, capacity: int, even_length: int = EVEN_LENGTH) -> tuple[np.ndarray, ...]:
    """Cut and place documents: arrays (document, start, length, sequence, offset), one entry per piece.

    A document longer than a sequence fills whole ones by itself first.  The
    remainders are placed by cost; one that fits nowhere whole is cut to fill
    the widest gaps.  All sequences together have less than one sequence of room.
    """
    whole = (lengths - 1) // capacity
    docs = np.repeat(np.arange(len(lengths)), whole)
    starts = (np.arange(len(docs)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    pieces = [(docs, starts, np.full(len(docs), capacity), np.arange(len(docs)), np.zeros(len(docs), np.int64))]
    rest = lengths - whole * capacity
    room = np.full(-(-int(rest.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    placed = []
    for doc in np.argsort(-rest, kind="stable").tolist():
        left, start = int(rest[doc]), int(whole[doc]) * capacity
        while left:
            fits = np.where(room >= left, cost, np.inf)
            at = int(fits.argmin())
            if fits[at] == np.inf:
                at = int(room.argmax())
            size = min(left, int(room[at]))
            placed.append((doc, start, size, len(docs) + at, capacity - int(room[at])))
            room[at] -= size
            cost[at] += size + size * size / even_length
            start, left = start + size, left - size
    if placed:
        pieces.append(tuple(np.array(placed, np.int64).T))
    return tuple(np.concatenate(x) for x in zip(*pieces, strict=True))


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence, and its ids.

    `ids` holds little-endian unsigned 32-bit ids.  Each document ends with
    `end_id`, so a null or empty text is that one token.  Repeated rows and null
    ids are packed like any others.  Every task packs its own rows in blocks of
    bounded size; nothing is shuffled, and a task that runs again gives the same
    sequences.
    """

    def packed(ids: list, lengths: list, flat: list, first: int) -> tuple[pa.RecordBatch, int]:
        sizes, tokens = np.concatenate(lengths), np.concatenate(flat).astype("<u4")
        at = np.cumsum(sizes) - sizes
        doc, start, length, sequence, offset = pack_lengths(sizes, capacity)
        raw = tokens.tobytes()  # slices of a view would keep the whole of it alive in Arrow
        begins = ((at[doc] + start) * 4).tolist()
        blobs = pa.array([raw[b : b + n] for b, n in zip(begins, (length * 4).tolist(), strict=True)], pa.binary())
        columns = [pa.concat_arrays(ids).take(pa.array(doc)), *(pa.array(x, pa.int64()) for x in (start, length, sizes[doc], first + sequence, offset)), blobs]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]), first + int(sequence.max()) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, following = encoder(tokenizer), TaskContext.get().partitionId() << 33
        ids, lengths, flat, tokens = [], [], [], 0
        for batch in batches:
            for row, stream, bounds in own.ids(batch.column(1)):
                ids.append(batch.column(0).slice(row, len(bounds) - 1))
                flat.append(np.insert(stream, bounds[1:], end_id))
                lengths.append(np.diff(bounds) + 1)
                tokens += len(flat[-1])
                if tokens >= BLOCK_TOKENS:
                    out, following = packed(ids, lengths, flat, following)
                    yield out
                    ids, lengths, flat, tokens = [], [], [], 0
        if tokens:
            yield packed(ids, lengths, flat, following)[0]

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(place, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
