"""Find secrets in texts: fixed patterns, and a linear-chain conditional random field that learns from them.

The patterns know keys by their form: `assign` (a value given to a name such as
`password`), `access` (cloud access keys) and `hex` (long hexadecimal runs).
The field tags each word as outside, beginning or inside a secret.  It is
trained on what the patterns find, but sees only a word's shape, the words and
signs around it and a summary of its text, so it also finds values that no
pattern describes.  These are spans of kind `tagged`.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.spans import find_spans, hash_bytes, mix, passes

KINDS = ("assign", "access", "hex", "tagged")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6

#: Tags of a word.
OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = 8
BUCKETS = 1 << 16
#: Text on either side of a place that is learnt from, in characters.
MARGIN = 150
#: How much likelier than outside a tagged secret must be, as a natural logarithm.
CAUTION = 3.0

_TOKEN = np.zeros(256, bool)
_TOKEN[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_", *range(0x80, 0x100)]] = True
_DIGIT = np.zeros(256, np.int32)
_DIGIT[[*b"0123456789"]] = 1
_UPPER = np.zeros(256, np.int32)
_UPPER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_NO_HEX = np.ones(256, np.int32)
_NO_HEX[[*b"0123456789abcdef"]] = 0
_LENGTHS = np.array([3, 6, 9, 13, 20, 32, 48])


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """What the patterns find, in order: (start, kind's number, end, where the secret value starts)."""
    low = text.lower()
    found = []
    if any(name in low for name in _NAMES):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found)


def summary(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One number for each text, from its length and its shares of digits and of signs that assign."""
    def share(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return np.digitize((sums[at[1:]] - sums[at[:-1]]) / np.maximum(np.diff(at), 1), [0.001, 0.01, 0.1])
    return share(_DIGIT[data]) * 16 + share((data == ord("=")) | (data == ord(":"))) * 4 + np.digitize(np.diff(at), [500, 5_000, 50_000])


def token_features(data: np.ndarray, at: np.ndarray, summaries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts that begin at `at`: (starts, ends, one bucket per feature and word)."""
    starts, ends = find_spans(data, at, _TOKEN)
    if not len(starts):
        return starts, ends, np.zeros((FEATURES, 0), np.int32)

    def count(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, np.int32), np.cumsum(marks, dtype=np.int32)])
        return sums[ends] - sums[starts]

    digit = _DIGIT[data]
    turns = np.zeros(len(data), np.int32)
    turns[1:] = digit[1:] != digit[:-1]
    digits, uppers, size = count(digit), count(_UPPER[data]), ends - starts
    shape = np.digitize(size, _LENGTHS) * 128 + np.minimum(count(turns), 7) * 16
    shape += np.where(digits == size, 3, np.minimum(digits, 2)) * 4 + (uppers > 1) * 2 + (count(_NO_HEX[data]) == 0)
    row = np.searchsorted(at, starts, "right") - 1
    words = hash_bytes(data, starts, ends)
    # The signs between a word and the next; a text's edge counts as a sign of its own.
    gap_starts, gap_ends = ends, np.append(starts[1:], len(data))
    last = np.append(row[1:] != row[:-1], True)
    gap_ends = np.where(last, gap_starts, np.minimum(gap_ends, gap_starts + 8))
    after = hash_bytes(data, gap_starts, gap_ends, lower=False)
    shape = shape.astype(np.uint64)

    def before(values: np.ndarray, steps: int) -> np.ndarray:
        out = np.zeros_like(values)
        out[steps:] = np.where(row[steps:] == row[:-steps], values[:-steps], 0)
        return out

    following = np.append(np.where(last[:-1], 0, shape[1:]), 0).astype(np.uint64)
    columns = [shape, before(shape + np.uint64(1), 1), following, before(words, 1), before(words, 2), before(after, 1), after,
               summaries[row].astype(np.uint64)]
    salted = [mix(c + np.uint64((i + 1) << 40)) & np.uint64(BUCKETS - 1) for i, c in enumerate(columns)]
    return starts, ends, np.stack(salted).astype(np.int32)


def best_tags(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best tag of every word (Viterbi), given each word's tag scores and the scores of moving between tags.

    `first` has the first word of each text and an end.  Before and after a text
    is outside.  A word whose lead for outside exceeds all that moves could make
    up for is outside on every best path, so chains are cut there, and what is
    left of all texts is decoded together, word by word.
    """
    around = moves[:, :, None] + moves[None, :, :]  # from, tag, to
    swing = (around - around[:, OUTSIDE : OUTSIDE + 1]).max()
    open_ = scores[:, OUTSIDE] - scores[:, 1:].max(1) <= swing
    tags = np.zeros(len(scores), np.int8)
    edge = np.zeros(len(scores) + 1, bool)
    edge[first] = True
    begins = np.flatnonzero(open_ & (edge[:-1] | ~np.concatenate([[False], open_[:-1]])))
    stops = np.flatnonzero(open_ & (edge[1:] | ~np.concatenate([open_[1:], [False]]))) + 1
    order = np.argsort(begins - stops, kind="stable")
    begins, sizes = begins[order], (stops - begins)[order]
    if not len(begins):
        return tags
    live = [int(np.searchsorted(-sizes, -step, "left")) for step in range(int(sizes[0]))]  # chains longer than `step`
    total, back = moves[OUTSIDE] + scores[begins], []
    for step in range(1, len(live)):
        ways = total[: live[step], :, None] + moves
        back.append(ways.argmax(1).astype(np.int8))
        total[: live[step]] = ways.max(1) + scores[begins[: live[step]] + step]
    tag = (total + moves[:, OUTSIDE]).argmax(1)
    for step in range(len(live) - 1, -1, -1):
        n = live[step]
        tags[begins[:n] + step] = tag[:n]
        if step:
            tag[:n] = back[step - 1][np.arange(n), tag[:n]]
    return tags


def fit(features: np.ndarray, tags: np.ndarray, first: np.ndarray, rounds: int = 80) -> tuple[np.ndarray, np.ndarray]:
    """Weights per bucket and tag, and per move between tags, that make the given tags of the texts likeliest.

    All texts go forward and backward together, padded to the longest.
    """
    sizes = np.diff(first)
    texts, longest = len(sizes), int(sizes.max(initial=1))
    where = np.full((texts, longest), -1)
    where[np.repeat(np.arange(texts), sizes), np.arange(len(tags)) - np.repeat(first[:-1], sizes)] = np.arange(len(tags))
    there = (where >= 0).T[:, :, None]
    used, columns = np.unique(features, return_inverse=True)
    columns = columns.reshape(features.shape)
    weights, moves = np.zeros((len(used), 3)), np.zeros((3, 3))
    squares, move_squares = np.full_like(weights, 1e-4), np.full_like(moves, 1e-4)
    known = np.eye(3)[tags]
    moved = np.zeros((3, 3))
    padded = np.where(where >= 0, np.append(tags, 0)[where], OUTSIDE)
    np.add.at(moved, (np.hstack([np.zeros((texts, 1), int), padded]).ravel(), np.hstack([padded, np.zeros((texts, 1), int)]).ravel()), 1)
    for _ in range(rounds):
        scores = weights[columns].sum(0)
        # A padded word is surely outside.
        emit = np.where(there, np.vstack([scores, np.zeros(3)])[where.T], [0, -1e9, -1e9])
        emit = np.exp(emit - emit.max(2, keepdims=True))
        step = np.exp(moves)
        forward, backward = np.empty_like(emit), np.empty_like(emit)
        state = np.tile(step[OUTSIDE], (texts, 1))
        for t in range(longest):
            state = state * emit[t]
            state /= state.sum(1, keepdims=True)
            forward[t] = state
            state = state @ step
        state = np.tile(step[:, OUTSIDE], (texts, 1))
        for t in range(longest - 1, -1, -1):
            backward[t] = state / state.sum(1, keepdims=True)
            state = (backward[t] * emit[t]) @ step.T
        chance = forward * backward
        chance /= chance.sum(2, keepdims=True)
        off = chance.transpose(1, 0, 2)[where >= 0] - known
        pair = forward[:-1, :, :, None] * step * (emit[1:] * backward[1:])[:, :, None, :]
        expected = (pair / pair.sum((2, 3), keepdims=True)).sum((0, 1))
        expected[OUTSIDE] += chance[0].sum(0)
        expected[:, OUTSIDE] += chance[-1].sum(0)
        slope = np.stack([sum(np.bincount(c, off[:, k], len(used)) for c in columns) for k in range(3)], 1) + 0.01 * weights
        move_slope = expected - moved + 0.01 * moves
        squares += slope**2
        move_squares += move_slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
        moves -= 0.5 * move_slope / np.sqrt(move_squares)
    out = np.zeros((BUCKETS, 3), np.float32)
    out[used] = weights
    return out, moves.astype(np.float32)


def _places(rows: int):
    """Windows around secrets and, one per text, around any place: each task's `rows` first ones by hash, of either sort."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bool, dict[int, tuple]] = {True: {}, False: {}}
        for batch in batches:
            for row, data, at in passes(batch.column(0)):
                files = summary(data, at).tolist()
                hashes = hash_bytes(data, at[:-1], at[1:])
                for i, text in enumerate(batch.column(0).slice(row, len(at) - 1).to_pylist()):
                    if not text:
                        continue
                    spans = pattern_spans(text)
                    for number, place in enumerate([int(hashes[i]) % len(text), *(s[3] for s in spans)]):
                        rank = int(mix(hashes[i : i + 1] + np.uint64(number))[0] >> np.uint64(1))
                        low, high = max(0, place - MARGIN), place + MARGIN
                        marks = [(max(v, low) - low, min(e, high) - low) for _, _, e, v in spans if v < high and e > low]
                        best[number > 0][rank] = (text[low:high], files[i], marks)
                for found in best.values():
                    for rank in sorted(found)[rows:]:
                        del found[rank]
        out = [(secret, rank, *place) for secret, found in best.items() for rank, place in found.items()]
        columns = list(zip(*out, strict=True)) or [[]] * 5
        types = [pa.bool_(), pa.int64(), pa.string(), pa.int32(), pa.list_(pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["secret", "rank", "text", "summary", "marks"])

    return pick


def train(docs: DataFrame, rows: int = 1_000) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field on short windows of text: up to `rows` around secrets of the patterns and as many around any place.

    Which windows are taken depends on the texts alone.  Without secrets nothing is tagged later.
    """
    found = docs.select("text").mapInArrow(_places(rows), "secret boolean, rank long, text string, summary int, marks array<array<int>>").distinct()
    windows = [r for secret in (True, False) for r in found.filter(F.col("secret") == secret).orderBy("rank", "text").limit(rows).collect()]
    if not any(r.secret for r in windows):
        return np.zeros((BUCKETS, 3), np.float32), np.full((3, 3), [0, -1e9, -1e9], np.float32)
    texts = [r.text for r in windows]
    _, data, at = next(passes(pa.array(texts), 1 << 40))
    starts, ends, features = token_features(data, at, np.array([r.summary for r in windows]))
    tags, first = np.zeros(len(starts), np.int64), np.searchsorted(starts, at)
    for i, r in enumerate(windows):
        for a, b in r.marks:
            low, high = (int(at[i]) + len(r.text[:x].encode()) for x in (a, b))
            inside = np.arange(np.searchsorted(ends, low, "right"), np.searchsorted(starts, high))
            tags[inside] = INSIDE
            tags[inside[:1]] = BEGIN
    return fit(features, tags, first)


def find_secrets(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Columns `doc_id, spans`: per text its secrets as (kind, start, end) in code points, end exclusive.

    Spans go by start, then by kind as in KINDS.  Tagged spans that touch one of
    the patterns' are left out.  A null or empty text has none.  Every row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, moves = shared.value
        for batch in batches:
            for row, data, at in passes(batch.column(1)):
                texts = [text or "" for text in batch.column(1).slice(row, len(at) - 1).to_pylist()]
                spans = [[s[:3] for s in pattern_spans(text)] for text in texts]
                starts, ends, features = token_features(data, at, summary(data, at))
                scores = np.zeros((features.shape[1], 3), np.float32)
                for column in features:
                    scores += weights[column]
                scores[:, OUTSIDE] += CAUTION
                tags = best_tags(scores, moves, np.searchsorted(starts, at))
                hit = np.flatnonzero(tags)
                text_of = np.searchsorted(at, starts[hit], "right") - 1
                opens = np.ones(len(hit), bool)
                opens[1:] = (tags[hit[1:]] == BEGIN) | (np.diff(hit) > 1) | (np.diff(text_of) > 0)
                bounds = [*np.flatnonzero(opens).tolist(), len(hit)]
                for a, b in itertools.pairwise(bounds):
                    i = int(text_of[a])
                    low, high = (len(data[at[i] : x].tobytes().decode()) for x in (starts[hit[a]], ends[hit[b - 1]]))
                    if all(high <= start or end <= low for start, _, end in spans[i]):
                        spans[i].append((low, 3, high))
                out = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(found)] for found in spans]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(at) - 1), pa.array(out, kind)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each pattern, a digest of these, and all spans as `kind:start:end`."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_secrets(docs, train(docs))
    by_pattern = F.filter("spans", lambda s: s["kind"] != "tagged")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in KINDS[:3]], F.sha2(_listed(by_pattern), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
