"""Find toxic documents, and the sentences that make them so, from document labels alone.

Multiple-instance learning: each sentence gets its own probability, and a
document is toxic unless all its sentences are clean (noisy-or).  Only
documents have labels; fitting them tells which sentences are to blame.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.samples import fold, labelled_sample
from textmill.llm.spans import find_spans, hash_bytes, passes

#: Hashed features.
BUCKETS = 1 << 20
STEM_BYTES = 5
_WORD = np.zeros(256, bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_END = np.zeros(256, bool)
_END[[ord(c) for c in ".!?\n"]] = True


def sentence_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the texts that begin at `at`: (two buckets of each word, first word of each sentence, first byte of each sentence).

    Words are runs of letters and digits, lower-cased, and a run of one repeated
    word counts once.  One bucket is the word's, the other its stem's, so that
    unseen endings are known too.  A sentence ends at . ! ? or a line end; those
    without words are left out.
    """
    starts, ends = find_spans(data, at, _WORD)
    count = len(starts)
    both = hash_bytes(data, np.concatenate([starts, starts]), np.concatenate([ends, np.minimum(ends, starts + STEM_BYTES)]))
    new = np.ones(count, bool)
    new[1:] = both[1:count] != both[: count - 1]
    starts, hashes = starts[new], both.reshape(2, count).T[new]
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:] = _END[data]
    cuts[at] = True
    cuts = np.flatnonzero(cuts)
    first = np.searchsorted(starts, cuts)
    full = np.append(first[1:], len(starts)) > first
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int32), first[full], cuts[full]


def noisy_or(sentences: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The probability that any sentence of a document is toxic; a document without sentences is clean."""
    sums = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(sentences, 1 - 1e-12)))])
    return -np.expm1(np.minimum(sums[bounds[1:]] - sums[bounds[:-1]], 0))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(words: np.ndarray, first_words: np.ndarray, first_sentences: np.ndarray, labels: np.ndarray, rounds: int = 150, least: int = 5) -> np.ndarray:
    """Weights of the feature buckets, and the sentence bias at the end.

    first_words has the sentences' first words and an end; first_sentences the
    documents' first sentences and an end.  Features of fewer than `least`
    documents get no weight.
    """
    sentence_of = np.repeat(np.arange(len(first_words) - 1), np.diff(first_words))
    doc_of = np.repeat(np.arange(len(labels)), np.diff(first_sentences))
    sentence_of, words = np.repeat(sentence_of, 2), words.ravel()
    pairs = np.unique(doc_of[sentence_of].astype(np.int64) * BUCKETS + words)
    seen = np.bincount(pairs % BUCKETS, minlength=BUCKETS)
    toxic = np.bincount((pairs % BUCKETS)[labels[pairs // BUCKETS] == 1], minlength=BUCKETS)
    share = (labels.sum() + 1) / (len(labels) + 2)
    # Words no likelier in toxic documents than elsewhere can't be to blame.
    suspect = np.flatnonzero((seen >= least) & (toxic > 2 * share * seen + 1))
    column = np.full(BUCKETS, -1)
    column[suspect] = np.arange(len(suspect))
    kept = column[words] >= 0
    features, sentence = column[words[kept]], sentence_of[kept]
    weights, bias = np.zeros(len(suspect)), -11.0
    squares, bias_squares = np.full(len(suspect), 1e-6), 1e-6
    for _ in range(rounds):
        p = _sigmoid(np.bincount(sentence, weights[features], len(doc_of)) + bias)
        whole = np.maximum(noisy_or(p, first_sentences), 1e-9)
        slope = p * np.where(labels == 1, -(1 - whole) / whole, 1.0)[doc_of] / len(labels)
        step = np.bincount(features, slope[sentence], len(suspect)) + 1e-6 * weights
        squares += step**2
        bias_squares += slope.sum() ** 2
        weights -= 0.5 * step / np.sqrt(squares)
        bias -= 0.2 * slope.sum() / np.sqrt(bias_squares)
    out = np.zeros(BUCKETS + 1, np.float32)
    out[suspect], out[-1] = weights, bias
    return out


def train(sample: DataFrame) -> np.ndarray:
    """Fit on the columns `text, label` of a bounded sample; only word buckets travel."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in passes(batch.column(0)):
                words, first, where = sentence_words(data, at)
                sentences = np.searchsorted(where, at)
                ends = np.append(first, len(words))
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array(2 * ends[sentences], pa.int32()), pa.array(words.ravel())),
                    pa.ListArray.from_arrays(pa.array(sentences, pa.int32()), pa.array(np.diff(ends), pa.int32())),
                    batch.column(1).slice(row, len(at) - 1)], ["words", "sizes", "label"])

    got = sample.select("text", "label").mapInArrow(features, "words array<int>, sizes array<int>, label int").toArrow().combine_chunks()
    if not got.num_rows:
        return np.append(np.zeros(BUCKETS, np.float32), np.float32(-30))
    words, sizes = (pa.concat_arrays(got[x].chunks) for x in ("words", "sizes"))
    first_words = np.concatenate([[0], np.cumsum(sizes.flatten().to_numpy())])
    first_sentences = np.concatenate([[0], np.cumsum(sizes.value_lengths().to_numpy())])
    return fit(words.flatten().to_numpy().reshape(-1, 2), first_words, first_sentences, got["label"].to_numpy())


def _scores(column: pa.Array, weights: np.ndarray) -> Iterator[tuple]:
    """For runs of rows: (first row, their probabilities, bytes, row starts, sentence probabilities, sentence starts)."""
    for row, data, at in passes(column):
        words, first, where = sentence_words(data, at)
        sums = np.concatenate([[0.0], np.cumsum(weights[words].sum(1), dtype=np.float64)])
        ends = np.append(first, len(words))
        p = _sigmoid(sums[ends[1:]] - sums[ends[:-1]] + weights[-1])
        yield row, noisy_or(p, np.searchsorted(where, at)), data, at, p, where


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Columns `doc_id, score, offending`: the probability that a text is toxic, and its sentences of 0.5 or more.

    A null or empty text scores 0.  Every row gives one row.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, scores, data, at, p, where in _scores(batch.column(1), model.value):
                bad = np.flatnonzero(p >= 0.5)
                stops = np.append(where[1:], len(data))[bad]
                row_ends = at[np.searchsorted(at, where[bad], "right")]
                texts = [data[a:b].tobytes().decode("utf-8", "replace").strip() for a, b in zip(where[bad].tolist(), np.minimum(stops, row_ends).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(at) - 1), pa.array(scores),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(where[bad], at), pa.int32()), pa.array(texts, pa.string()))], ["doc_id", "score", "offending"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, offending array<string>")


def document_toxicity(spark: SparkSession, tables_dir: str, sample_rows: int = 5_000) -> DataFrame:
    """Toxicity of every document, learnt from up to `sample_rows` labelled ones outside fold 0."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sample = labelled_sample(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), "toxic", sample_rows, held_out_fold=0)
    scored = score_toxicity(docs, train(sample))
    return scored.select("doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def drop_toxic(docs: DataFrame, labels: DataFrame, sample_rows: int = 5_000) -> DataFrame:
    """The documents that aren't toxic, with all their columns; rows with the same null id or text are judged alike."""
    model = docs.sparkSession.sparkContext.broadcast(train(labelled_sample(docs, labels, "toxic", sample_rows)))

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(x for _, x, *_ in _scores(texts, model.value))]))

    return docs.filter(probability("text") < 0.5)
