"""Secrets: the patterns, the tagger's decoding against all paths, and values that no pattern describes."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest

from textmill.llm import secrets

WORDS = "the of river stone walked under bright seven night green paper about where".split()


def hexes(rng, size):
    return "".join(rng.choice("0123456789abcdef") for _ in range(size))


@pytest.fixture(scope="module")
def model(spark):
    # Made-up texts and keys for the test.
    rng = random.Random(5)
    texts = []
    for i in range(300):
        words = rng.choices(WORDS, k=40) + [str(rng.randrange(10**9)), f"{rng.choice(WORDS)}.7@mail.example"]
        rng.shuffle(words)
        if i % 3 == 0:
            words.insert(20, f'{rng.choice(["token", "secret", "api_key"])} = "{hexes(rng, rng.choice([20, 32, 40]))}"')
        texts.append((i, " ".join(words)))
    return secrets.train(spark.createDataFrame(texts, "doc_id long, text string"), rows=200)


def test_patterns():
    # Made-up keys for the test.
    access, run = "AKIA" + "Z9" * 8, "0a" * 12
    text = f'é Password: "abc123" token=short token : x {access} AKIAZ9 {run} {run[1:]} API-KEY=abcdefg apikey\'=\'abc.de='
    got = [(secrets.KINDS[k], text[a:b]) for a, k, b, _ in secrets.pattern_spans(text)]
    assert got == [("assign", 'Password: "abc123')] + [("access", access), ("hex", run), ("assign", "apikey'='abc.de=")]
    assert secrets.pattern_spans("secret:token:abcdef") == []  # the first match fails and takes the second name with it
    assert [k for _, k, *_ in secrets.pattern_spans(f"token={run}")] == [0, 2]


@pytest.mark.parametrize("seed", range(20))
def test_best_tags_equal_all_paths(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(0, 6, 8)
    first = np.concatenate([[0], np.cumsum(sizes)])
    scores, moves = rng.normal(size=(first[-1], 3)) * 3, rng.normal(size=(3, 3))
    scores[rng.random(first[-1]) < 0.3, 0] += 20
    got = secrets.best_tags(scores, moves, first)
    for a, b in itertools.pairwise(first):
        def total(path, a=a):
            around = [0, *path, 0]
            return sum(scores[a + i, t] for i, t in enumerate(path)) + sum(moves[x, y] for x, y in itertools.pairwise(around))
        if b > a:
            best = max(itertools.product(range(3), repeat=int(b - a)), key=total)
            assert total(got[a:b]) == pytest.approx(total(best))


def test_tags_what_no_pattern_describes(spark, model):
    # Made-up keys for the test: shorter than the patterns ask for, or with a name they don't know.
    rng = random.Random(6)
    texts = {1: f'river stone token = "{hexes(rng, 18).upper()}" walked under', 2: "the river of seven stone walked under 123456789",
             3: None, 4: "", 5: f'paper passkey = "{hexes(rng, 22)}" about where the night'}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in secrets.find_secrets(df, model).collect()}
    assert got[2] == got[3] == got[4] == []
    assert got[5] == [("tagged", texts[5].split('"')[1])]
    assert [k for k, _ in got[1]] == ["assign"]


def test_repeated_rows_null_ids_and_long_texts(spark, model):
    # Made-up keys for the test.
    long = "ñ stone " * 60_000 + "token=0123456789 " + "river " * 10
    df = spark.createDataFrame([(1, "x", long), (1, "x", long), (None, "y", "AKIA" + "Q" * 16)], "doc_id long, spans string, text string")
    got = sorted((str(r.doc_id), [tuple(s) for s in r.spans]) for r in secrets.find_secrets(df, model).collect())
    assert got == [("1", [("assign", 480_000, 480_016)])] * 2 + [("None", [("access", 0, 20)])]


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.find_secrets(none, secrets.train(none)).collect() == []
    clean = spark.createDataFrame([(1, "river 17 stone")], "doc_id long, text string")
    assert secrets.find_secrets(clean, secrets.train(clean)).first().spans == []


def test_every_document_has_its_digest(spark, tmp_path):
    # Made-up keys for the test.
    run = "0a" * 12
    spark.createDataFrame([(7, f"token={run} x", "en"), (8, None, "en")], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    a, b = sorted(secrets.document_secrets(spark, str(tmp_path)).collect())
    listed = "assign:0:30,hex:6:30"
    assert tuple(a) == (7, 1, 0, 1, hashlib.sha256(listed.encode()).hexdigest(), listed)
    assert tuple(b) == (8, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
