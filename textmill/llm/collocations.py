"""Mine phrases whose words go together, from counts of word runs in a parsed dictionary of text chunks.

Texts are cut where a word's hash says so, at the same places in every copy of a
passage, so a corpus that repeats itself becomes a short dictionary of chunks
with their frequencies (prefix-free parsing).  A chunk also holds the words that
runs starting in it need, but counts only its own starts: every run of words
lies whole in exactly one chunk.  All counting then works on distinct chunks,
weighted by how often they occur.

A phrase is no more frequent than its parts.  Longer runs are therefore counted
only where all their parts are frequent, which a bit set tells; a wrong bit costs
work, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.llm.components import stored
from textmill.llm.spans import WORD, find_spans, flat_text, hash_bytes, mix, passes

LONGEST = 4
#: One word in so many begins a new chunk.
TRIGGER = 16
#: Bits of one row of a bit set on its way to the driver.
PAGE_BITS = 1 << 15
#: Bits per frequent run of words, and the largest set: 128 MB.  A fuller set only lets more runs be counted.
BITS_EACH, MOST_BITS = 32, 1 << 30
PASS_BYTES = 1 << 22

_END = np.zeros(256, bool)
_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_INSIDE = ~_END
_INSIDE[[0x20, 0x09]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of UTF-8 bytes, which may overlap, as a string column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at])).cast(pa.string())


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, at in passes(batch.column(1)):
            starts, ends = find_spans(data, at, _INSIDE)
            if not len(starts):
                continue
            text = np.searchsorted(at, starts, "right") - 1
            stops = np.cumsum(_END[data])[starts]
            piece = np.ones(len(starts), bool)
            piece[1:] = (text[1:] != text[:-1]) | (stops[1:] != stops[:-1])
            first = np.flatnonzero(piece | (hash_bytes(data, starts, ends) % np.uint64(TRIGGER) == 0))
            after = np.append(first[1:], len(starts))
            pieces = np.append(np.flatnonzero(piece), len(starts))
            last = np.minimum(after + LONGEST - 1, pieces[np.searchsorted(pieces, first, "right")])
            # Words in lower case, each with one blank after it.
            places = np.concatenate([[0], np.cumsum(ends - starts + 1)])
            words = np.append(_LOWER[data], np.uint8(0x20))[np.arange(places[-1]) + np.repeat(starts - places[:-1], ends - starts + 1)]
            words[places[1:] - 1] = 0x20
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row + text[first])), pa.array((after - first).astype(np.int32)),
                slices(words, places[first], places[last] - 1)], ["lang", "starts", "chunk"])


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks of the texts: `lang, starts, chunk, n`, where word runs begin at the first `starts` words."""
    named = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = named.mapInArrow(_chunks, "lang string, starts int, chunk string")
    return chunks.groupBy("lang", "starts", "chunk").agg(F.count(F.lit(1)).alias("n"))


class BitSet:
    """A set of 64-bit keys that never misses a member and rarely holds another."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.mask = bits, np.uint64(8 * len(bits) - 1)

    @classmethod
    def of(cls, keys: DataFrame) -> BitSet:
        """The keys of a table with a `key` column; only pages of bits reach the driver."""
        size = min(MOST_BITS, max(PAGE_BITS, 1 << (BITS_EACH * keys.count()).bit_length()))
        place = F.col("key").bitwiseAND(size - 1)
        pages = keys.groupBy(F.floor(place / PAGE_BITS).alias("page")).agg(F.bitmap_construct_agg(place % PAGE_BITS).alias("bits"))
        bits = np.zeros(size // 8, np.uint8)
        for r in pages.toLocalIterator():
            bits[r.page * PAGE_BITS // 8 :][: PAGE_BITS // 8] = np.frombuffer(r.bits, np.uint8)
        return cls(bits)

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys & self.mask
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _word_runs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For runs of chunks: their bytes, word starts and ends, weights, chunk of each word, and per run length its keys and where it fits."""
    begins, weights = batch.column("starts").to_numpy(), batch.column("n").to_numpy()
    langs, lang_at = flat_text(batch.column("lang"))
    tongue = hash_bytes(langs, lang_at[:-1], lang_at[1:], lower=False)
    for row, data, at in passes(batch.column("chunk"), PASS_BYTES):
        starts, ends = find_spans(data, at, WORD)
        chunk = np.searchsorted(at, starts, "right") - 1
        first = np.searchsorted(starts, at)
        place = np.arange(len(starts))
        own = place - first[chunk] < begins[row + chunk]
        hashes = hash_bytes(data, starts, ends, lower=False)
        keys, fits = [mix(hashes + tongue[row + chunk])], [own]
        for size in range(2, LONGEST + 1):
            ahead = np.append(hashes[size - 1 :], np.zeros(min(size - 1, len(hashes)), np.uint64))
            keys.append(mix(keys[-1] * np.uint64(0x9E3779B97F4A7C15) + ahead))
            fits.append(own & (place + size <= first[chunk + 1]))
        # A later word's parts need not begin in this chunk, but lie in it.
        yield row, data, starts, ends, weights[row + chunk], chunk, keys, fits


def _later(values: np.ndarray, steps: int) -> np.ndarray:
    return np.append(values[steps:], np.zeros(min(steps, len(values)), values.dtype))


def _hashed_counts(dictionary: DataFrame, sizes: tuple[int, ...], known: BitSet | None, least: int) -> DataFrame:
    """Keys of word runs of the given sizes that occur `least` times or more, where all parts of the size of `known` are in it."""
    shared = dictionary.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, weights, _, keys, fits in _word_runs(batch):
                part = 1 if sizes[0] <= 2 else 2
                frequent = shared.value.has(keys[part - 1]) if shared.value else None
                found, counts = [], []
                for size in sizes:
                    there = fits[size - 1].copy()
                    if frequent is not None:
                        for step in range(size - part + 1):
                            there &= _later(frequent, step)
                    found.append(keys[size - 1][there])
                    counts.append(weights[there])
                unique, where = np.unique(np.concatenate(found), return_inverse=True)
                sums = np.zeros(len(unique), np.int64)
                np.add.at(sums, where, np.concatenate(counts))
                yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(sums)], ["key", "n"])

    counted = dictionary.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return stored(counted.filter(F.col("n") >= least).select("key"), "frequent_runs")


def frequent_phrases(dictionary: DataFrame, least: int) -> DataFrame:
    """Exact counts of the runs of 1 to LONGEST words that occur `least` times or more: `lang, phrase, size, f`."""
    words = BitSet.of(_hashed_counts(dictionary, (1,), None, least))
    pairs = BitSet.of(_hashed_counts(dictionary, (2,), words, least))
    longer = BitSet.of(_hashed_counts(dictionary, tuple(range(3, LONGEST + 1)), pairs, least))
    shared = dictionary.sparkSession.sparkContext.broadcast((words, pairs, *[longer] * (LONGEST - 2)))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, starts, ends, weights, chunk, keys, fits in _word_runs(batch):
                for size, known in enumerate(shared.value, 1):
                    at = np.flatnonzero(fits[size - 1] & known.has(keys[size - 1]))
                    if not len(at):
                        continue
                    _, one, where = np.unique(keys[size - 1][at], return_index=True, return_inverse=True)
                    sums = np.zeros(len(one), np.int64)
                    np.add.at(sums, where, weights[at])
                    at = at[one]
                    yield pa.RecordBatch.from_arrays([
                        batch.column("lang").take(pa.array(row + chunk[at])), slices(data, starts[at], ends[at + size - 1]),
                        pa.array(np.full(len(at), size, np.int32)), pa.array(sums)], ["lang", "phrase", "size", "f"])

    spelled = dictionary.mapInArrow(spell, "lang string, phrase string, size int, f long")
    return spelled.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).filter(F.col("f") >= least)


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2_000) -> DataFrame:
    """The `top` phrases of 2 to 4 words per language whose words go together: `lang, rank, phrase, a, l, r, n, score`.

    `docs` has the columns `lang` (null: `und`) and `text`; case of A-Z doesn't
    matter and phrases don't cross punctuation or lines.  A phrase occurs `a`
    times, `least` or more.  Cut in two where that speaks least for it, its parts
    occur `l` and `r` times, and `score` is 2,000,000 a / (l + r), rounded down.
    A phrase is left out if a longer one that holds it occurs `covered` percent as
    often or more.  `n` counts the language's words.
    """
    dictionary = stored(chunk_dictionary(docs), "chunks")
    counts = stored(frequent_phrases(dictionary, least), "phrases")
    candidates = counts.filter(F.col("size") > 1).select("lang", "phrase", "size", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    k = F.col("k")
    cuts = candidates.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right"))
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    score = F.expr("cast(a as decimal(20,0)) * cast(2000000 as decimal(7,0)) div (cast(l as decimal(20,0)) + r)")
    weakest = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), at -> struct(at, s))))")
    inner = candidates.filter(F.col("size") > 2).select("lang", "a", "words", F.inline(spans).alias("at", "s")).select(
        "lang", part(F.col("at"), F.col("s")).alias("phrase"), F.col("a").alias("longer"))
    holding = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    hidden = F.coalesce(100 * F.col("longer").cast("decimal(20,0)") >= covered * F.col("a").cast("decimal(20,0)"), F.lit(False))
    kept = weakest.join(holding, ["lang", "phrase"], "left").filter(~hidden)

    in_order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= top)
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("starts") * F.col("n")).alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of the documents by language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
