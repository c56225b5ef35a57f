"""Phrases against counts of every run of words, on made-up texts that repeat passages and nest phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from textmill.llm import collocations


def brute_force(rows, least, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and 100 * b >= covered * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items())
            if not inside:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_texts(seed):
    rng = random.Random(seed)
    words = ["of", "the", "New", "york", "city", "HALL", "é", "Éa", "x y", "über"]
    phrases = ["new York city hall", "of the", "é é é é é", "über\tthe"]
    passages = [" ".join(rng.choices(words + phrases, k=60)) for _ in range(5)]
    texts = []
    for i in range(150):
        text = "".join(rng.choice(words + phrases) + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "?", "\r"]) for _ in range(rng.randrange(30)))
        texts.append((i, text + rng.choice(["", *passages]), rng.choice(["en", "en", "fr", None, "und"])))
    return texts + [(1, None, "en"), (None, "", None), (2, " .\n", "xx"), texts[3], texts[3]]


@pytest.mark.parametrize(("seed", "trigger"), [(1, 16), (2, 2), (3, 1)])
def test_phrases_equal_brute_force(spark, monkeypatch, seed, trigger):
    monkeypatch.setattr(collocations, "_chunks", with_trigger(trigger))
    rows = made_up_texts(seed)
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'q' as phrase", "1 as n").repartition(3)
    for least, top in ((5, 2000), (12, 7)):
        got = sorted(tuple(r) for r in collocations.collocations(df, least=least, top=top).collect())
        assert got and got == brute_force(rows, least, 80, top)


def with_trigger(trigger):
    """Chunks cut more often, so that most word runs cross a cut."""
    chunks = collocations._chunks

    def cut(batches):
        before, collocations.TRIGGER = collocations.TRIGGER, trigger
        try:
            yield from chunks(batches)
        finally:
            collocations.TRIGGER = before

    return cut


def test_copies_share_chunks(spark):
    text = "one passage of a made up text that many copies hold without a single mark between its words " * 5
    df = spark.createDataFrame([("en", text)] * 50 + [("fr", text)], "lang string, text string")
    rows = collocations.chunk_dictionary(df).collect()
    assert {r.n for r in rows if r.lang == "en"} <= {50 * k for k in range(1, 6)}
    assert sum(r.starts * r.n for r in rows) == 51 * len(text.split())


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
