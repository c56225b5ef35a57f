"""Find stretches of a text that repeat themselves, whatever the length of what is repeated.

A *run* is a stretch of words in which every word equals the one a period
earlier, and which can't be made longer.  Periods are searched octave by octave
(1, 2-3, 4-7, ... words).  For each octave a text is laid out in overlapping
tiles of blocks as long as the octave's shortest period: a run of four periods
covers at least two whole blocks, so comparing block fingerprints finds it, and
counting the equal words at a block's two boundaries gives its exact ends.
Every tile is solved by itself.  The pieces it finds are then brought together
by text and period, and stitched where a tile's border cut a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.components import stored
from textmill.llm.spans import hash_bytes, mix, passes, span_hashes

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Comparisons of a block with a later place that one tile makes at a time.
TILE_CELLS = 1 << 18

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _primitive(finer: np.ndarray, starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Which words of `periods` words at `starts` are no repetition of a shorter one.

    `finer` has fingerprints of half the octave's shortest period; four of them
    cover what must repeat.
    """
    half = 1 << (int(periods[0]).bit_length() - 2)
    whole = np.ones(len(starts), bool)
    rest, divisor = periods.copy(), 2
    while len(on := np.flatnonzero(rest > 1)):
        # Beyond the largest root only primes are left.
        factor = rest[on] if divisor**2 > rest.max() else np.where(rest[on] % divisor == 0, divisor, 1)
        on, factor = on[factor > 1], factor[factor > 1]
        step = periods[on] // factor
        again = np.ones(len(on), bool)
        for piece in range(4):
            at = starts[on] + np.minimum(piece * half, periods[on] - step - half)
            again &= finer[at] == finer[at + step]
        whole[on[again]] = False
        rest[on] //= factor
        divisor += not len(on)
    return whole


def _boundary(words: np.ndarray, places: np.ndarray, periods: np.ndarray, limits: np.ndarray, size: int, step: int) -> np.ndarray:
    """How many words from each place on, in direction `step`, equal those a period later (fewer than `size`)."""
    at = places[:, None] + step * np.arange(size)
    inside = at + periods[:, None] < limits[:, None] if step > 0 else at >= limits[:, None]
    last = len(words) - 1
    equal = inside & (words[np.clip(at, 0, last)] == words[np.clip(at + periods[:, None], 0, last)])
    return np.where(equal.all(1), size, equal.argmin(1))


def run_pieces(words: np.ndarray, first: np.ndarray, tile_cells: int = TILE_CELLS) -> tuple[np.ndarray, ...]:
    """Pieces of runs in texts given as word hashes: (text, period, start, end) of places equal to those a period later.

    `first` has each text's first word and an end.  Pieces of one run touch; those
    that are surely too short to be a run of LEAST_PERIODS periods are left out.
    """
    sizes = np.diff(first)
    finer, level, size, out = words, words, 1, []
    while sizes.max(initial=0) >= max(LEAST_WORDS, LEAST_PERIODS * size):
        texts = np.flatnonzero(sizes >= max(LEAST_WORDS, LEAST_PERIODS * size))
        blocks = sizes[texts] // size
        text = np.repeat(texts, blocks)
        number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        begins, ends = first[text] + number * size, first[text + 1]
        step = max(2, tile_cells // size)
        for tile in range(0, len(text), step):
            low, high = max(0, tile - 1), min(len(text), tile + step + 1)
            at = begins[low:high]
            later = at[:, None] + np.arange(size, 2 * size)
            equal = level[np.minimum(later, len(words) - 1)] == level[at][:, None]
            equal &= later + size <= ends[low:high, None]
            # Whether a block and the one before it both match, one row more than blocks.
            linked = np.zeros((high - low + 1, size), bool)
            linked[1:-1] = equal[1:] & equal[:-1] & (number[low + 1 : high] > 0)[:, None]
            core = slice(tile - low, min(len(text), tile + step) - low)
            shift, block = np.nonzero((linked[:-1] | linked[1:])[core].T)
            if not len(shift):
                continue
            block += core.start
            opens = ~linked[block, shift] | (block == core.start)
            closes = ~linked[block + 1, shift] | (block == core.stop - 1)
            a, b, period = block[opens], block[closes], shift[opens] + size
            free = ~linked[a, period - size], ~linked[b + 1, period - size]
            start, end, of = at[a], at[b] + size, text[low:high][a]
            if size > 1:
                kept = _primitive(finer, start, period)
                start, end, of, period, free = start[kept], end[kept], of[kept], period[kept], (free[0][kept], free[1][kept])
            back, on = np.flatnonzero(free[0]), np.flatnonzero(free[1])
            start[back] -= _boundary(words, start[back] - 1, period[back], first[of[back]], size, -1)
            end[on] += _boundary(words, end[on], period[on], first[of[on] + 1], size, 1)
            kept = ~(free[0] & free[1]) | (end - start + period >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
            out.append((of[kept], period[kept], start[kept] - first[of[kept]], end[kept] - first[of[kept]]))
        finer, level = level, _joined(level, np.append(level[size:], np.zeros(min(size, len(level)), np.uint64)))
        size *= 2
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 4


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, at in passes(batch.column(1)):
            hashes, starts = span_hashes(data, at, lower=False)
            text, period, start, end = run_pieces(hashes, np.searchsorted(starts, at))
            order = np.argsort(text, kind="stable")
            pieces = pa.StructArray.from_arrays([pa.array(x[order]) for x in (period, start, end)], ["period", "start", "end"])
            offsets = pa.array(np.searchsorted(text[order], np.arange(len(at))), pa.int32())
            yield pa.RecordBatch.from_arrays([
                *(batch.column(i).slice(row, len(at) - 1) for i in (0, 1)), pa.array(hash_bytes(data, at[:-1], at[1:], lower=False).view(np.int64)),
                pa.ListArray.from_arrays(offsets, pieces)], ["doc_id", "text", "text_key", "pieces"])


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            words = (text or "").encode().split()
            if runs:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, [r["start"] + r["period"] for r in runs], 1)
                np.add.at(edges, [r["start"] + r["length"] for r in runs], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(texts, pa.string())], ["doc_id", "runs", "text"])


def stitched(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Runs from pieces `period, start, end` of the text that `keys` name: touching and repeated pieces of a period become one."""
    in_order = Window.partitionBy(*keys, "period").orderBy("start", "end")
    so_far = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    cut = pieces.withColumn("_new", F.coalesce((F.col("start") > so_far).cast("long"), F.lit(1)))
    numbered = cut.withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(*keys, "period", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")
    return runs.select(*keys, "start", length.alias("length"), "period").filter(
        F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Columns `doc_id, runs, text`: each text's runs of six words and four periods or more, and the text with each said once.

    Runs are (start, length, period) in words from 0, by start, then period.  In
    `text` the words are joined by one blank, without those that some run repeats.
    A null text is empty.  Every row gives one row, also for null or repeated ids.

    All tiles of a text together are many times as long as the text, so they
    stay in the task that reads it.  Only pieces of runs are shuffled, and the
    texts that have any.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = docs.select("doc_id", "text").mapInArrow(
        _pieces, f"doc_id {kind}, text string, text_key long, pieces array<struct<period:bigint,start:bigint,end:bigint>>")
    found = stored(scanned.filter(F.size("pieces") > 0), "run_pieces")
    runs = stitched(found.select("doc_id", "text_key", F.inline("pieces")), ["doc_id", "text_key"])
    per_text = runs.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_key") == F.col("b.text_key"))
    none = F.array().cast(RUNS)
    repeating = found.alias("a").join(per_text.alias("b"), same, "left").select("a.doc_id", "a.text", F.coalesce("b.runs", none).alias("runs"))
    plain = scanned.filter(F.size("pieces") == 0).select("doc_id", "text", none.alias("runs"))
    return plain.union(repeating).mapInArrow(_collapsed, f"doc_id {kind}, runs {RUNS}, text string")


def strongest(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the first one of equals; null without runs."""
    none = F.lit(None).cast(RUNS[len("array<"):-1])
    return F.aggregate(runs, none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
