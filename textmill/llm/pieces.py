"""SentencePiece encoding and decoding of whole columns with a batched Viterbi pass in numpy.

For a byte-pair model the best path isn't the one with the largest sum of scores
but the one that the merges lead to.  That path can still be found from left to
right: a prefix's last piece is the one that merging would keep next to the
piece before it.  So each step asks of all pieces that end at a position whether
they hold next to the best piece before them; exactly one does.  Words of equal
length take each step together, and words that a worker has met are remembered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from textmill.llm.spans import BASE, HashTable, mix
from textmill.llm.subwords import SubwordEncoder
from textmill.llm.token_counts import tokenizer_file

SPACE_MARK = 0x2581
NO_PIECE = np.iinfo(np.int64).min
#: Pairs of pieces whose verdict a worker remembers before it starts anew.
PAIRS = 1 << 20
#: Characters that one numpy pass encodes.
BATCH = 1 << 17


class PieceEncoder(SubwordEncoder):
    """Ids of texts as SentencePiece gives them for a byte-pair model with byte fallback and without normalization."""

    learn_at_once = 1 << 16

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        self.added, self.id_type, self.frequent = [], np.uint16 if count <= 1 << 16 else np.uint32, HashTable(1, np.uint8)
        self.bytes = np.full(256, -1)
        texts = [model.id_to_piece(k) for k in range(count)]
        plain = np.ones(count, bool)
        for k, piece in enumerate(texts):
            if model.is_byte(k):
                self.bytes[int(piece[3:5], 16)] = k
            if model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                plain[k] = False
        self.unknown = model.unk_id()
        self.outputs = [bytes([int(x[3:5], 16)]) if model.is_byte(k) else b"" if model.is_control(k) else x.replace("\u2581", " ").encode() for k, x in enumerate(texts)]
        self.sizes = np.array([len(x) for x in texts])
        self.rank = np.where(self.sizes > 1, -np.array([model.get_score(k) for k in range(count)]), -1.0)
        self.hashes = np.array([self._hash(np.array([*map(ord, x)])[None])[0, -1] for x in texts], np.uint64)
        ids = np.flatnonzero(plain)
        ids = ids[np.argsort(self.hashes[ids])]
        self.keys, self.ids_by_key = self.hashes[ids], ids
        self.longest = int(self.sizes[ids].max())
        self.powers = np.array([pow(BASE, k, 1 << 64) for k in range(self.longest + 1)], np.uint64)
        self.left, self.right = np.full(count, -1), np.full(count, -1)
        self._find_merges(texts, ids)
        self.pairs = HashTable(PAIRS, np.int8)
        self._forget()

    @staticmethod
    def _hash(codes: np.ndarray) -> np.ndarray:
        """Running hashes of each row of code points: column i covers the first i."""
        values = mix(codes.astype(np.uint64) + np.uint64(1))
        out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        for k in range(codes.shape[1]):
            out[:, k + 1] = out[:, k] * np.uint64(BASE) + values[:, k]
        return out

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.ids_by_key[at], -1)

    def _find_merges(self, texts: list[str], ids: np.ndarray) -> None:
        """The two pieces that each piece is merged from, shorter pieces first."""
        for size in range(2, self.longest + 1):
            own = ids[self.sizes[ids] == size]
            if not len(own):
                continue
            hashes = self._hash(np.array([[*map(ord, texts[k])] for k in own]))
            for cut in range(1, size):
                left, right = self._probe(hashes[:, cut]), self._probe(hashes[:, -1] - hashes[:, cut] * self.powers[size - cut])
                fits = np.flatnonzero((left >= 0) & (right >= 0) & (self.left[own] < 0))
                fits = fits[self._hold(left[fits], right[fits], self.rank[own[fits]])]
                self.left[own[fits]], self.right[own[fits]] = left[fits], right[fits]

    def _hold(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | float = np.inf) -> np.ndarray:
        """Whether merging leaves the pieces a and b side by side, up to merges of rank `limit`.

        Their own merges are undone from the last one back.  At each point the
        two pieces that then touch must have no merge that would have come first;
        on a tie the merge further left does.
        """
        a, b, limit = a.copy(), b.copy(), np.broadcast_to(np.asarray(limit, float), a.shape).copy()
        holds, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            joined = self._probe(self.hashes[x] * self.powers[np.minimum(self.sizes[y], self.longest)] + self.hashes[y])
            first = (joined >= 0) & (self.rank[joined] < limit[open_])
            holds[open_[first]] = False
            undo_a = (self.left[x] >= 0) & ((self.left[y] < 0) | (self.rank[x] > self.rank[y]))
            undo_b = (self.left[y] >= 0) & ~undo_a
            limit[open_] = np.where(undo_a, self.rank[x], np.where(undo_b, self.rank[y] + 0.5, 0))
            a[open_], b[open_] = np.where(undo_a, self.right[x], x), np.where(undo_b, self.left[y], y)
            open_ = open_[~first & (undo_a | undo_b)]
        return holds

    def _hold_known(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = mix((a.astype(np.uint64) << np.uint64(32)) + b.astype(np.uint64) + np.uint64(1))
        found = self.pairs.get(keys)
        new = np.flatnonzero(found < 0)
        if len(new):
            distinct, first = np.unique(keys[new], return_index=True)
            verdicts = self._hold(a[new[first]], b[new[first]])
            found[new] = verdicts[np.searchsorted(distinct, keys[new])]
            if self.pairs.size + len(distinct) > self.pairs.capacity:
                self.pairs.clear()
            if len(distinct) <= self.pairs.capacity:
                self.pairs.put(distinct, verdicts.astype(np.int8))
        return found == 1

    def viterbi(self, codes: np.ndarray) -> list[np.ndarray]:
        """Ids of words of one length, given as rows of code points."""
        count, length = codes.shape
        hashes = np.ascontiguousarray(self._hash(codes).T)
        last, back = np.full((length + 1, count), -1), np.zeros((length + 1, count), np.int64)
        for end in range(1, length + 1):
            longest = min(end, self.longest)
            before = end - 1 - np.arange(longest)
            pieces = self._probe(hashes[end] - hashes[before] * self.powers[1 : longest + 1, None])
            size, word = np.nonzero(pieces >= 0)
            previous = last[before[size], word]
            verdicts = np.zeros(pieces.shape, np.int8)
            verdicts[size, word] = 1
            pair = np.flatnonzero(previous >= 0)  # else at the start, or after a character without a piece
            size, word = size[pair], word[pair]
            verdicts[size, word] = self._hold_known(previous[pair], pieces[size, word])
            best = verdicts.argmax(0)  # where no piece holds, the character alone
            last[end], back[end] = pieces[best, np.arange(count)], best + 1
        rows, at = np.arange(count), np.full(count, length)
        steps = []
        while at.any():
            steps.append(np.where(at > 0, np.where(last[at, rows] >= 0, last[at, rows], -1 - np.minimum(codes[rows, at - 1], 0x10FFFF).astype(np.int64)), NO_PIECE))
            at = at - back[at, rows]
        path = np.stack(steps[::-1], 1)
        out = [row[row != NO_PIECE] for row in path]
        for k in np.flatnonzero(((path < 0) & (path != NO_PIECE)).any(1)):
            out[k] = np.array([x for piece in out[k].tolist() for x in ([piece] if piece >= 0 else self._fallback(-1 - piece))])
        return out

    def _fallback(self, code: int) -> list[int]:
        """A character without a piece is its UTF-8 bytes."""
        ids = [int(self.bytes[x]) for x in chr(code).encode("utf-8", "replace")]
        return ids if min(ids) >= 0 else [self.unknown]

    def _split(self, codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Blanks become marks, a text begins with one, and words begin at the first mark of a run."""
        full = np.flatnonzero(np.diff(at))
        codes = np.insert(np.where(codes == 0x20, np.uint32(SPACE_MARK), codes), at[full], np.uint32(SPACE_MARK))
        at = at + np.concatenate([[0], np.cumsum(np.diff(at) > 0)])
        starts = codes == SPACE_MARK
        starts[1:] &= codes[:-1] != SPACE_MARK
        starts[at[:-1][np.diff(at) > 0]] = True
        return codes, at, np.flatnonzero(starts)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(x) for x in words])
        out: list = [None] * len(words)
        for length in np.unique(lengths).tolist():
            same = np.flatnonzero(lengths == length)
            size = max(1, BATCH // length)
            for at in range(0, len(same), size):
                part = same[at : at + size].tolist()
                codes = np.frombuffer("".join(words[k] for k in part).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)
                for k, ids in zip(part, self.viterbi(codes), strict=True):
                    out[k] = ids
        ends = np.cumsum([len(x) for x in out])
        return np.concatenate(out), np.concatenate([[0], ends[:-1]]), ends

    def decode(self, ids: np.ndarray) -> str:
        """The text of a document's ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.outputs.__getitem__, ids.tolist())).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(1)
def piece_encoder(model: str) -> PieceEncoder:
    """This worker's encoder."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, ids: each row's SentencePiece ids.  A null or empty text has none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, flat, bounds in piece_encoder(model).ids(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(bounds) - 1), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))], ["doc_id", "ids"])

    return docs.select(doc_id, text).mapInArrow(encode, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Columns doc_id, ids, text: the text that each row's ids stand for.  Null or no ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [piece_encoder(model).decode(x.values.to_numpy()) if x.is_valid else "" for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids as a count and a checksum, and the checksum of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), F.crc32(F.array_join("ids", " ").cast("binary")).alias("ids_crc32"), F.octet_length("text").cast("long").alias("decoded_bytes"), F.sha1(F.col("text").cast("binary")).alias("decoded_sha1"))
