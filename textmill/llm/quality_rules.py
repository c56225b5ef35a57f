"""Quality rules for documents: plain limits first, then boosted trees over document statistics.

The trees are learnt from quality labels.  More repetition, more symbols or
more copied lines can never raise a document's score, whatever the labels say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.boosting import Trees, fit_trees
from textmill.llm.samples import labelled_sample
from textmill.llm.spans import WORD, HashTable, find_spans, hash_bytes, mix, passes, row_sums, window_hashes

#: Statistics of a text, counted over all of it.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct_words", "n_bytes"]
#: What the trees see, and whether more of it may only raise (1) or lower (-1) the score.
FEATURES = {"log_words": 0, "chars_per_word": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1, "words_per_line": 0, "upper": 0, "digits": 0, "marks": 0, "distinct_words": 0}
WINDOW = 5


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS, _UPPER, _DIGITS = _bytes("#*$%&|<>"), _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789")
_MARKS, _LINE = _bytes("!?;:()[]{}\"'/\\@_=+~^"), ~_bytes("\n")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    table = HashTable(len(twice), np.int8)
    table.put(twice, np.ones(len(twice), np.int8))
    return table.get(keys, 0) == 1


def _own(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashes that also tell the rows apart."""
    rows = np.repeat(mix(np.arange(1, len(bounds), dtype=np.uint64)), np.diff(bounds))
    return np.maximum(mix(hashes ^ rows), np.uint64(1))


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Different hashes in each row."""
    _, first = np.unique(_own(hashes, bounds), return_index=True)
    return np.bincount(np.searchsorted(bounds, first, "right") - 1, minlength=len(bounds) - 1)


def text_counts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The COUNTS of the texts that begin at `at`, one row each.

    Words are runs without ASCII white space; word_chars counts their code
    points.  n_dup_lines: lines with a word that equal an earlier line.
    n_repeat_words: words in windows of five that the text has more than once.
    """
    starts, ends = find_spans(data, at, WORD)
    words, bounds = hash_bytes(data, starts, ends, lower=False), np.searchsorted(starts, at)
    windows, first, window_bounds = window_hashes(words, bounds, WINDOW)
    repeated = first[_repeated(_own(windows, window_bounds))]
    covered = np.bincount(repeated, minlength=len(words) + 1) - np.bincount(repeated + WINDOW, minlength=len(words) + 1)[: len(words) + 1]
    line_starts, line_ends = find_spans(data, at, _LINE)
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_bounds = np.searchsorted(line_starts, at)
    lines = np.diff(line_bounds)
    in_rows = lambda marked: row_sums(marked.astype(np.int64), at)
    return np.stack([
        np.diff(bounds), in_rows(WORD[data] & ((data & 0xC0) != 0x80)), in_rows(_SYMBOLS[data]),
        lines - _distinct(hash_bytes(data, line_starts, line_ends, lower=False), line_bounds),
        row_sums((np.cumsum(covered[:-1]) > 0).astype(np.int64), bounds), lines, in_rows(_UPPER[data]), in_rows(_DIGITS[data]), in_rows(_MARKS[data]),
        _distinct(words, bounds), np.diff(at)], 1)


def features(counts: np.ndarray) -> np.ndarray:
    """The FEATURES that follow from the COUNTS."""
    words, chars, symbols, dup_lines, repeats, lines, upper, digits, marks, distinct, _ = np.maximum(counts, 0).astype(np.float64).T
    per_word, per_char, per_line = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack([np.log1p(words), chars / per_word, symbols / per_char, dup_lines / per_line, repeats / per_word, words / per_line, upper / per_char, digits / per_char, marks / per_char, distinct / per_word**0.8], 1)


def breaks_limits(counts: np.ndarray) -> np.ndarray:
    """Fewer than 10 words, or more than a fifth of them in repeated windows."""
    return (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])


def train(sample: DataFrame) -> Trees:
    """Fit trees to the columns `text, label` of a bounded sample; without labels every text is good."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in passes(batch.column(0)):
                counts = text_counts(data, at)
                yield pa.RecordBatch.from_arrays([*map(pa.array, counts.T), batch.column(1).slice(row, len(at) - 1)], [*COUNTS, "label"])

    got = sample.select("text", "label").mapInArrow(count, ", ".join(f"{x} long" for x in COUNTS) + ", label int").toPandas()
    if got["label"].nunique() < 2:
        return Trees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 10.0 if got.empty or got["label"].iloc[0] else -10.0)
    return fit_trees(features(got[COUNTS].to_numpy()), got["label"].to_numpy(), np.array(list(FEATURES.values())))


def score_quality(docs: DataFrame, trees: Trees, threshold: float = 0.5) -> DataFrame:
    """One row per document: its id, the COUNTS, base_failed, quality (0 to 1) and kept.

    A null text counts as empty and fails the limits; repeated rows and null ids
    are judged like any others.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in passes(batch.column(1)):
                counts = text_counts(data, at)
                failed, quality = breaks_limits(counts), model.value.score(features(counts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(at) - 1), *map(pa.array, counts.T), *map(pa.array, (failed, quality, ~failed & (quality >= threshold)))], ["doc_id", *COUNTS, "base_failed", "quality", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, " + ", ".join(f"{x} long" for x in COUNTS) + ", base_failed boolean, quality double, kept boolean")


def document_quality(spark: SparkSession, tables_dir: str, sample_rows: int = 20_000) -> DataFrame:
    """The quality verdict on every document, learnt from up to `sample_rows` labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    trees = train(labelled_sample(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), "quality", sample_rows))
    return score_quality(docs, trees).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def keep_good(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """The documents that pass the limits and the trees, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(train(labelled_sample(docs, labels, "quality", sample_rows)))

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        verdicts = [np.zeros(0, bool)]
        for _, data, at in passes(texts):
            counts = text_counts(data, at)
            verdicts.append(~breaks_limits(counts) & (model.value.score(features(counts)) >= 0.5))
        return pa.array(np.concatenate(verdicts))

    return docs.filter(good("text"))
