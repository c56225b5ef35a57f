"""Periodic runs against a search of every period, on small alphabets where runs overlap and nest."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from textmill.llm import periodic_runs
from textmill.llm.spans import mix


def all_runs(words):
    """Every run by trying every period; a stretch counts for its smallest one."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def repetitive(rng, parts=12, letters="ab"):
    words = []
    for _ in range(rng.randrange(parts)):
        unit = rng.choices(letters, k=rng.randrange(1, rng.choice([2, 4, 9, 40])))
        words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 200)]
        words += rng.choices(letters + "c", k=rng.randrange(3))
    return words


@pytest.mark.parametrize("cells", [1, 7, 1 << 18])
def test_pieces_cover_all_runs(cells):
    # Random words of two or three letters: runs of many periods, in one another and side by side.
    rng = random.Random(cells)
    texts = [repetitive(rng) for _ in range(60)]
    flat = mix(np.array([ord(w) for t in texts for w in t], np.uint64))
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    of, period, start, end = periodic_runs.run_pieces(flat, first, cells)
    for i, words in enumerate(texts):
        merged = []
        for p, s, e in sorted(zip(period[of == i].tolist(), start[of == i].tolist(), end[of == i].tolist(), strict=True)):
            if merged and merged[-1][0] == p and merged[-1][2] >= s:
                merged[-1][2] = max(merged[-1][2], e)
            else:
                merged.append([p, s, e])
        assert sorted((s, e - s + p, p) for p, s, e in merged if e - s + p >= max(6, 4 * p)) == all_runs(words), words


def test_texts_without_their_repetitions(spark):
    # Made-up texts for the test, some null, empty, repeated or under a null id.
    rng = random.Random(3)
    texts = [" ".join(repetitive(rng)) for _ in range(60)] + [None, "", " \n", "one", "x " * 9000, "A a " * 9 + "é\tb\n" * 20]
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    rows += [(None, texts[5], "fr"), (None, texts[6], "fr"), rows[7], rows[7], (7, texts[8], "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(4)
    got = periodic_runs.collapse_runs(df).select("*", periodic_runs.strongest(F.col("runs")).alias("best")).collect()
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = all_runs(words)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        want.append((str(doc_id), runs, collapsed(words, runs), best))
    assert sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.text, r.best and tuple(r.best)) for r in got) == sorted(want)


def test_no_texts(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
