"""Every operator for language-model data against plain Python, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from textmill.llm import archives, attention, lm_scoring, near_duplicates, nearest_vectors, packing, pieces, quality_rules, similar_sets, subwords, token_counts, toxicity, url_filters
from textmill.llm.components import connected_components
from textmill.llm.spans import HashTable, flat_text
from textmill.llm.token_counts import tokenizer_file

BPE = tokenizer_file("byte_bpe_50k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "Don't they'll 's   x\r\n", "a<|endoftext|>b", "x" * 3000, "日本語 テキスト 12³ é!", "one two three four five six one two three four five", "line\nline\nother\nline"]


def texts(seed: int, count: int, words: int = 60) -> list[str]:
    """Made-up prose, with near copies of some texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    out = []
    for _ in range(count):
        if out and rng.random() < 0.4:
            copy = rng.choice(out).split(" ")
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(" ".join(copy))
        else:
            out.append(" ".join(rng.choices(vocabulary, k=rng.randint(3, words))))
    return out


def docs_df(spark, values: list):
    """Documents with ids in order, and a column whose name operators use inside."""
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(values)], "doc_id long, text string, score string, class int").repartition(3)


def test_token_counts_are_the_tokenizers(spark):
    values = ODD + texts(1, 40)
    tokenizer = Tokenizer.from_file(BPE)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs_df(spark, values), BPE).collect()}
    for i, text in enumerate(values):
        tokens = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), tokens, tokens > 512)


def test_token_counts_outlast_the_workers_memory(monkeypatch):
    """More distinct words than a worker remembers at once: it starts anew amid the texts."""
    monkeypatch.setattr(subwords, "CACHE_SIZE", 64)
    tokenizer, encoder = Tokenizer.from_file(BPE), subwords.SubwordEncoder(BPE)
    for value in texts(5, 40):
        assert encoder.counts(pa.array([value])).tolist() == [len(tokenizer.encode(value, add_special_tokens=False).ids)]


def test_packing_places_every_id_once(spark):
    values = ODD + texts(2, 60, 400)
    tokenizer = Tokenizer.from_file(BPE)
    rows = packing.pack(docs_df(spark, values), BPE, capacity=128).collect()
    for i, text in enumerate(values):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == list(itertools.accumulate([0, *(r.length for r in own)]))[:-1] and all(r.doc_tokens == len(ids) for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    total = sum(r.length for r in rows)
    assert len(sequences) * 128 - total < 128 * 3 + 3  # less than one sequence of room for each task


def test_toxicity_is_learnt_from_documents_and_found_in_sentences(spark):
    rng = random.Random(3)
    plain = texts(3, 300, 30)
    values, labels = [], []
    for i, text in enumerate(plain):
        bad = i % 3 == 0
        values.append(f"{text}. {'you ' + rng.choice(['grobble', 'snarfed', 'snarfing']) + ' thing' if bad else 'you nice thing'}. {text}")
        labels.append((i, int(bad)))
    docs = docs_df(spark, [*values, None, ""])
    weights = toxicity.train(docs.join(spark.createDataFrame(labels, "doc_id long, label int"), "doc_id"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, weights).collect()}
    assert sum((got[i].score >= 0.5) == bool(y) for i, y in labels) >= 295
    assert all("snarf" in s or "grobble" in s for r in got.values() for s in r.offending)
    assert got[300].score == got[301].score == 0


def test_quality_counts_match_plain_python(spark):
    values = ODD + texts(4, 40) + ["a b c d e " * 5, "## $$ x | y"]
    trees = quality_rules.train(docs_df(spark, []).selectExpr("text", "1 as label"))
    got = {r.doc_id: r for r in quality_rules.score_quality(docs_df(spark, values), trees).collect()}
    for i, text in enumerate(values):
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert got[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_trees_keep_their_directions():
    from textmill.llm.boosting import fit_trees

    rng = np.random.default_rng(5)
    x = rng.uniform(size=(3000, 2))
    y = ((x[:, 0] < 0.5) ^ (rng.uniform(size=3000) < 0.1) ^ ((x[:, 0] > 0.9) & (x[:, 1] > 0.5))).astype(int)
    trees = fit_trees(x, y, np.array([-1, 0]))
    grid = np.stack([np.tile(np.linspace(0, 1, 50), 5), np.repeat(np.linspace(0, 1, 5), 50)], 1)
    scores = trees.score(grid).reshape(5, 50)
    assert (np.diff(scores, axis=1) <= 1e-12).all() and ((trees.score(x) > 0.5) == y).mean() > 0.8


def test_near_duplicates_match_all_pairs(spark):
    values = ODD + texts(6, 250) + ["same five words are here now"] * 3
    sets = []
    for text in values:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    component = list(range(len(values)))
    for a, b in itertools.combinations(range(len(values)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_documents(docs_df(spark, values)).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in range(len(values))}
    assert len(set(component)) < len(values) - 30
    kept = near_duplicates.keep_one_of_each(docs_df(spark, values))
    assert {r.doc_id for r in kept.collect()} == set(component) and kept.columns == ["doc_id", "text", "score", "class"]


def test_each_of_many_near_copies_is_compared_a_few_times(spark, monkeypatch):
    """The work for a text doesn't grow with the number of its near copies, and a single text between two kinds still links them."""
    compared, exact = spark.sparkContext.accumulator(0), near_duplicates._exact_links

    def counting(rows):
        compared.add(len(rows))
        return exact(rows)

    monkeypatch.setattr(near_duplicates, "_exact_links", counting)
    kind = lambda low, new: " ".join([f"w{k}" for k in range(low)] + [f"{new}{k}" for k in range(low, 80)])
    values = [f"{kind(80, 'v')} x{k}" for k in range(2000)] + [kind(70, "v")] + [f"{kind(64, 'v')} x{k}" for k in range(300)] + [f"{kind(20, 'u')} x{k}" for k in range(200)]
    got = {r.doc_id: r.component_id for r in near_duplicates.similar_documents(docs_df(spark, values)).collect()}
    assert got == {k: 0 if k < 2301 else 2301 for k in range(len(values))}
    assert len(values) <= compared.value < 3 * len(values)


def test_sets_of_a_large_cluster_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rng, values = np.random.default_rng(7), [[f"w{k}" for k in range(60)]]
    for _ in range(90):  # each text replaces a stretch of words of an earlier one
        words, at, size = list(values[rng.integers(len(values))]), rng.integers(50), rng.integers(2, 7)
        words[at : at + size] = [f"v{x}" for x in rng.integers(10**6, size=size)]
        values.append(words)
    data, at = flat_text(pa.array([" ".join(x) for x in values]))
    sets, bounds = similar_sets.shingle_sets(data, at)
    classes = similar_sets.set_hashes(sets, bounds).view(np.int64).tolist()
    component = list(classes)
    shingles = [set(sets[a:b].tolist()) for a, b in itertools.pairwise(bounds.tolist())]
    for a, b in itertools.combinations(range(len(values)), 2):
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    clusters = spark.createDataFrame([(k, c, min(classes)) for k, c in enumerate(classes)], "doc_id long, class long, cluster long")
    found = near_duplicates._similar_classes(docs_df(spark, [" ".join(x) for x in values]).select("doc_id", "text"), clusters)
    got = {r.node: r.component for r in found.collect()}
    assert [got.get(c, c) for c in classes] == component and 3 < len(set(component)) < 80


def test_similar_sets_meet_in_a_quarter_of_their_shingles():
    rng = np.random.default_rng(4)
    for size in [*range(1, 40), 300]:
        first = rng.choice(2**60, size, replace=False).astype(np.uint64) + np.uint64(1)
        second = first[size // 4 :]
        common = HashTable(size)
        common.put(first[::2], rng.permutation(np.arange(len(first[::2]))) + 1)
        found, owner = similar_sets.prefixes(np.concatenate([np.sort(first), np.sort(second)]), np.array([0, size, size + len(second)]), common)
        assert set(found[owner == 0]) & set(found[owner == 1]) and len(found) <= (size + len(second)) / 4 + 2


def test_long_texts_are_told_apart_beside_a_short_one():
    """A shingle that texts of all lengths have doesn't link them."""
    rng = np.random.default_rng(5)
    sets = [rng.choice(2**60, size, replace=False).astype(np.uint64) for size in (5, 1000, 1000, 1300, 70)]
    sets.append(sets[1][:800])
    links = similar_sets.possible_links(np.array([len(x) for x in sets]), [similar_sets.parity_sketch(x) for x in sets])
    assert links.tolist() == [[1, 5]]


def test_copies_of_one_text_are_no_candidates():
    rows = pa.RecordBatch.from_arrays([pa.array([1, 1, 2, 2, 2]), pa.array([7, 7, 7, 7, 8])], ["shingle", "class"])
    assert [x["docs"] for batch in near_duplicates._shared(iter([rows, rows.slice(4)])) for x in batch.to_pylist()] == [[7, 8]]


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    near, far, other = "a b c d e f g h i j k l m n o p q r s t u v w x y z", "one two three four five six seven", "red green blue"
    rows = [(1, near), (1, near), (2, far), (2, near + " end"), (3, near), (3, None), (4, other), (4, far), (4, other.upper()), (5, near), (5, near), (None, near), (6, ""), (6, "")]
    docs = spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, class int").repartition(3)
    kept = near_duplicates.keep_one_of_each(docs)
    got = Counter((r.doc_id, r.text and r.text.lower()) for r in kept.collect())
    assert got == Counter([(1, near), (2, far), (3, None), (4, other), (None, near), (6, ""), (6, "")]) and kept.columns == docs.columns


@pytest.mark.parametrize("size", [3, 6, 7, 20])
def test_parts_of_a_common_signature_stay_linked(monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "GROUP", 4)
    keys, docs = [1, 1] + [2] * 9 + [3, 3, 3], [50, 51, *range(9), 60, 61, 62]
    batches = [pa.RecordBatch.from_arrays([pa.array(keys[k : k + size]), pa.array(docs[k : k + size])], ["signature", "doc_id"]) for k in range(0, len(keys), size)]
    found = [x for batch in near_duplicates._shared(iter(batches)) for x in batch.to_pylist()]
    assert [x["docs"] for x in found if x["whole"]] == [[50, 51], [60, 61, 62]]
    linked = {0}
    for part in (x["docs"] for x in found if not x["whole"]):
        assert linked & set(part)
        linked |= set(part)
    assert linked == set(range(9))


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (90, 95)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.Example.com/en/1?x", "https://www.example.com/en/", "http://x.net/es/1", "http://net/fr/", "http://x.net/de", "http://notnet/es/", "https://free-bets.example.org/a#b", None, "no scheme", "http://x.com", "http://spamless.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filters.judge_urls(pages, [("com", "/"), ("www.example.com", "/en/")], [("example.com", "/en/"), ("net", "/es/"), ("net", "/fr/")], url_filters.spam_hosts(pages))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert found == {
        0: ("a.example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/", "www.example.com/en/", "allow"), 2: ("x.net", "/es/1", "net/es/", "block"), 3: ("net", "/fr/", "net/fr/", "block"),
        4: ("x.net", "/de", None, "allow"), 5: ("notnet", "/es/", None, "allow"), 6: ("free-bets.example.org", "/a", None, "block"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("x.com", "", None, "allow"), 10: ("spamless.org", "/", None, "allow")}


def test_cascades_are_exact_over_their_universe(spark):
    rng = np.random.default_rng(8)
    keys = np.unique(rng.integers(1, 1 << 62, 60_000))
    rng.shuffle(keys)
    listed = keys[:20_000]
    small = url_filters.BITS_PER_KEY
    try:
        url_filters.BITS_PER_KEY = 2  # many mistakes, so many levels
        first = url_filters.Bloom(listed, 0)
        cascade = url_filters.finish(first, listed, keys[20_000:][first.has(keys[20_000:])])
        assert len(cascade.levels) > 2 and (cascade.has(keys) == (np.arange(len(keys)) < 20_000)).all()
    finally:
        url_filters.BITS_PER_KEY = small


def test_archives_give_back_their_pages(spark, scratch_dir):
    payloads = ["<p>é</p>", "same", None, "", "same", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "same"]
    pages = spark.createDataFrame([(i, f"http://b{i % 2}.org/ {i}", x) for i, x in enumerate(payloads)], "page_id long, url string, html string")
    archives.write_archives(pages, f"{scratch_dir}/warc", "2024-01-01T00:00:00Z")
    rows = archives.read_archives(spark, f"{scratch_dir}/warc").collect()
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    last = {x or "": i for i, x in enumerate(payloads)}
    for i, x in enumerate(payloads):
        raw = (x or "").encode()
        original = last[x or ""]
        assert got[i] == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "response" if original == i else "revisit", None if original == i else original)


def test_loser_tree_merges_runs():
    rng = random.Random(9)
    capture = lambda: (rng.choice("abc"), str(rng.randint(0, 3)), rng.randint(0, 50), 0, "", "", None, "f", rng.randint(0, 9), 1)
    for count in (0, 1, 2, 3, 7):
        runs = [sorted((capture() for _ in range(rng.randint(0, 12))), key=archives._order) for _ in range(count)]
        assert [archives._order(x) for x in archives.merge_runs(runs)] == sorted(archives._order(x) for run in runs for x in run)


def test_nearest_vectors_of_a_small_table_are_all_there(spark):
    rng = np.random.default_rng(10)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(5)]
    rows += [(50, rows[1][1]), (51, rows[1][1]), (52, None), (53, [0.0] * 8), (54, [math.nan] * 8), (55, [None] * 8), (None, rows[0][1])]
    got = nearest_vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0").collect()
    good = {i: np.array(v, float) for i, v in rows[:7]}
    for query in (0, 50):
        cosine = {i: float(good[query] @ v / np.linalg.norm(good[query]) / np.linalg.norm(v)) for i, v in good.items() if i != query}
        want = sorted(cosine, key=lambda i: (-round(cosine[i], 12), i))[:5]
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.vec_id for r in own] == want and all(abs(r.score - cosine[r.vec_id]) < 1e-12 for r in own)


@pytest.mark.parametrize("repeats", [2, 7])
def test_nearest_vectors_count_repeated_ids_once(spark, repeats):
    rng = np.random.default_rng(13)
    centre = rng.normal(size=8)
    vectors = {i: [centre + rng.normal(size=8) * 0.02 * (1 + i % 7)] * repeats for i in range(40)}
    for i in range(1, 6):  # an id with several different vectors
        vectors[i] = [centre + rng.normal(size=8) * 0.01 for _ in range(repeats)]
    rows = [(i, v.tolist()) for i, own in vectors.items() for v in own]
    got = nearest_vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0").collect()
    query = vectors[0][0]
    cosine = {i: max(float(query @ v / np.linalg.norm(query) / np.linalg.norm(v)) for v in own) for i, own in vectors.items() if i}
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank)] == sorted(cosine, key=lambda i: -cosine[i])[:5]


def test_pieces_are_sentencepieces(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    values = ODD + texts(11, 30) + ["  two   spaces ", "the thing is interesting\tand international"]
    got = {r.doc_id: r for r in pieces.decode_pieces(pieces.encode_pieces(docs_df(spark, values), model), model).collect()}
    for i, text in enumerate(values):
        assert got[i].ids == library.encode(text or "") and got[i].text == (text or "")


def test_language_model_scores(spark):
    values = ODD + texts(12, 100)
    docs = docs_df(spark, values)
    got = {r.doc_id: r for r in lm_scoring.score_texts(docs, BPE).collect()}
    tokens = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in values]
    counts = Counter(x for i, t in enumerate(tokens) if not got[i].held_out for x in t)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[x] > 0 for x in own), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_language_model_scores_do_not_depend_on_which_counts_are_joined(spark, monkeypatch):
    docs = docs_df(spark, ODD + texts(12, 100))
    want = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, BPE).collect()}
    monkeypatch.setattr(lm_scoring, "FREQUENT", 20)
    got = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, BPE).collect()}
    assert got == pytest.approx(want, rel=1e-9)


def trained(spark, values: list, **options):
    """The attention model of these texts."""
    encoded = lm_scoring.encode_words(docs_df(spark, values).selectExpr("xxhash64(doc_id, text) as seed", "text"), BPE)
    return lm_scoring.train_attention(encoded, lm_scoring.count_words_and_pairs(encoded, 50256).filter("pairs"), BPE, 50256, **options)


def test_language_model_scores_do_not_depend_on_how_rows_are_dealt(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TASK_WINDOWS", 16)
    docs = docs_df(spark, ODD + texts(16, 300))
    one, eight = ({r.doc_id: r.score for r in lm_scoring.score_texts(docs.repartition(n), BPE).collect()} for n in (1, 8))
    assert one == pytest.approx(eight, rel=1e-6)


def test_word_subwords_are_the_tokenizers():
    # Made-up words of letters, marks, spaces that are no blanks, unknown characters and an end mark's string.
    rng = random.Random(17)
    letters = [*"abcdeth'sllre've0123456789.,<|>_-!?\x00\x7f", "\x85", "\xa0", "\u3000", "é", "ß", "Ω", "中", "文", "😀", "\U000323af", "\ufffd"]
    words = ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(3000)] + ["<|endoftext|>", "a<|endoftext|>b", "ab" * 300, "a" * 39]
    encoder, library = lm_scoring.WordSubwords(BPE), Tokenizer.from_file(BPE)
    _, _, sums, subwords = next(encoder.streams(pa.array([" ".join(words)])))
    for word, a, b in zip(words, sums, sums[1:], strict=False):
        assert subwords[a:b].tolist() == library.encode(" " + word, add_special_tokens=False).ids
    encoder.tokenizer = None  # ordinary words don't need it, however many are new
    _, _, _, subwords = next(encoder.streams(pa.array(["Some new words, don't ask twice."])))
    assert subwords.tolist() == library.encode(" some new words, don't ask twice.", add_special_tokens=False).ids


def test_attention_changes_are_summed_by_input():
    rng = np.random.default_rng(18)
    ids = np.concatenate([rng.integers(0, attention.INPUTS, 500), rng.integers(0, 9, 500), np.repeat(77, attention.OFTEN), [4095]])
    changes = rng.normal(size=(len(ids), 5)).astype(np.float32)
    want = np.zeros((attention.INPUTS, 5))
    np.add.at(want, ids, changes)
    inputs, sums = attention._sums_by_input(ids, changes)
    assert sorted(inputs) == sorted(set(ids)) and np.allclose(sums, want[inputs], atol=1e-4)


def test_language_model_learns_from_all_documents(spark):
    values = texts(14, 80)
    tokenizer = Tokenizer.from_file(BPE)
    counts = np.zeros(tokenizer.get_vocab_size())
    for text in values:
        for word in WORD.findall(text):
            np.add.at(counts, tokenizer.encode(" " + word, add_special_tokens=False).ids, 1)
        counts[50256] += 1
    first, second = (trained(spark, own, first_windows=2) for own in (values, [*values[:-1], values[0]]))
    smooth = counts + 0.05
    assert np.allclose(first.own, np.log(smooth / np.bincount(first.classes, smooth)[first.classes]), atol=1e-5)
    assert not np.array_equal(first.spread, second.spread)


def test_language_model_attends_to_every_document(spark):
    # Made-up texts; swapping two words of one leaves all counts of words and of neighbours as they are.
    first, second = "a the a of a and a", "a of a the a and a"
    assert Counter(zip(first.split(), first.split()[1:])) == Counter(zip(second.split(), second.split()[1:]))

    def spread(changed: int | None) -> np.ndarray:
        rows = [(i, second if i == changed else first) for i in range(12)]
        encoded = lm_scoring.encode_words(spark.createDataFrame(rows, "id long, text string").selectExpr("xxhash64(id) as seed", "text"), BPE)
        return lm_scoring.train_attention(encoded, lm_scoring.count_words_and_pairs(encoded, 50256).filter("pairs"), BPE, 50256, first_windows=0).spread

    same = spread(None)
    assert np.array_equal(same, spread(None))
    assert not any(np.array_equal(same, spread(i)) for i in (0, 3, 7, 11))


def test_word_chances_add_up_to_one_at_most(spark):
    # Made-up texts whose words often begin alike, so that one word's subwords begin another's.
    rng = random.Random(15)
    known = ["the", "there", "theres", "a", "an", "and", "andante", "x", "xxxx", "xxxxxxxx", "1", "12", "123456"]
    values = [" ".join(rng.choices(known, k=rng.randrange(1, 30))) for _ in range(80)]
    model = trained(spark, values)
    for context in ("", "the", "a there an", values[0]):
        texts_ = [f"{context} {word}".strip() for word in known]
        _, bounds, sums, subwords = next(lm_scoring.word_subwords(BPE).streams(pa.array(texts_)))
        stream, first = lm_scoring.stream_of(subwords, sums[bounds], 50256)
        shift = np.repeat(np.arange(len(known)), np.diff(bounds))
        each, _ = lm_scoring.chances_by_parts(model, stream, first, sums[:-1] + shift, sums[1:] + shift, sums[bounds[1:]] + np.arange(len(known)))
        _, bounds, sums, subwords = next(lm_scoring.word_subwords(BPE).streams(pa.array([context])))
        _, end = lm_scoring.chances_by_parts(model, *lm_scoring.stream_of(subwords, sums[bounds], 50256), sums[:-1], sums[1:], sums[bounds[1:]])
        last_words = np.cumsum([len(t.split()) for t in texts_]) - 1
        assert 0.5 < each[last_words].sum() + end[0] <= 1 + 1e-4


def test_language_model_beats_word_counts_on_unseen_documents(spark):
    rows = lm_scoring.document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).filter("held_out").collect()
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert len(rows) > 100 and gain > 0.1  # log10 per word


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, None), (1, None), (None, "some words here")]], ids=["empty", "null", "repeated"])
def test_odd_tables(spark, rows):
    docs = spark.createDataFrame([(*r, "en", "s", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert token_counts.count_tokens(docs, BPE).count() == len(rows)
    assert packing.pack(docs, BPE).count() == len(rows)
    assert lm_scoring.score_texts(docs, BPE).count() == len(rows)
    assert near_duplicates.similar_documents(docs).count() == len(rows)
    assert near_duplicates.keep_one_of_each(docs).count() == len(rows)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == len(rows)
    assert quality_rules.keep_good(docs, labels).columns == docs.columns
    vectors = docs.selectExpr("doc_id as vec_id", "cast(null as array<float>) as embedding")
    assert nearest_vectors.nearest_vectors(vectors, "vec_id % 50 = 0").count() == 0


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert docs.columns == columns
        docs = stage(spark, docs, tables)
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept and len(kept) > 100
