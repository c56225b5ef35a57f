"""Score texts with a language model learnt from the corpus.

A word's probability mixes three views: what a self-attention model over its
subwords gives it after the text before it, its share of the words so far in its
own document, and its smoothed share of all words in the corpus, in which all
unknown words count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.attention import FITTED, STEP, WINDOW, AttentionModel, Fitting, from_counts
from textmill.llm.byte_pairs import BytePairs
from textmill.llm.components import stored
from textmill.llm.samples import fold
from textmill.llm.spans import HashTable, free_memory, hash_spans, keep_until_other_work, mix
from textmill.llm.subwords import SubwordEncoder, pretoken_starts
from textmill.llm.token_counts import tokenizer_file

#: At most so many frequent words have their counts sent to every worker; the counts of all others are joined by a shuffle.
FREQUENT = 1 << 19
#: Windows that the attention is first fitted to (about; all in a small corpus), before it is refined on all.
FIRST_WINDOWS = 1 << 17
#: How the attention is refined: the size of a step, and the windows that it learns from.
RATE, BLOCK = 0.002, 512
#: Windows that one task refines the attention on (about); the mean of what the tasks reach is the model.
TASK_WINDOWS = 1 << 18
#: Subwords of a text that go to one task together, and windows that are laid out at once there.
SPAN, PASS_WINDOWS = 16 * STEP, 1 << 14
#: Subwords that one numpy pass works on; a longer text is a pass of its own.
PASS_SUBWORDS = 1 << 18
#: Characters beyond which a word is encoded by the tokenizer itself.
LONG_WORD = 40
#: How byte-level vocabularies write a blank, with which the first subword of each word begins.
BLANK = "\u0120"
#: Shares of the attention model, the document so far and the corpus.
BY_PARTS, BY_DOCUMENT, BY_CORPUS = 0.42, 0.17, 0.41


class WordSubwords(SubwordEncoder):
    """Subwords of lower-cased words, each taken with one blank before it."""

    def __init__(self, path: str):
        super().__init__(path)
        self.merges = BytePairs(self.tokenizer)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As the tokenizer gives them; it is asked only for long words and those with special strings or unknown characters."""
        text, sizes = "".join(words), np.array([len(x) for x in words])
        at = np.concatenate([[0], np.cumsum(sizes)])
        asked = np.union1d(self._special(text, at), np.flatnonzero(sizes > LONG_WORD)).astype(np.int64)
        if len(asked):
            own = super()._encode([words[i] for i in asked])
            words = words.copy()
            for i in asked:
                words[i] = " "
            text, at = "".join(words), np.concatenate([[0], np.cumsum([len(x) for x in words])])
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts, data = pretoken_starts(codes, at), np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        if len(data) != len(codes):
            places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            starts, at = places[starts], places[at]
        stream, begins = self.merges.merge(data, starts)
        bounds = np.searchsorted(begins, at)
        begins, ends = bounds[:-1].copy(), bounds[1:].copy()
        if len(asked):
            begins[asked], ends[asked] = own[1] + len(stream), own[2] + len(stream)
            stream = np.concatenate([stream, own[0]])
        return stream, begins, ends

    def _split(self, codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        blank = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        new = ~blank
        new[1:] &= blank[:-1]
        cuts = at[:-1][np.diff(at) > 0]
        new[cuts] = ~blank[cuts]
        kept, starts = np.flatnonzero(~blank), np.flatnonzero(new)
        places = np.searchsorted(kept, starts)
        codes = codes[kept]
        codes = np.insert(codes + np.where((codes >= 65) & (codes <= 90), np.uint32(32), np.uint32(0)), places, np.uint32(0x20))
        return codes, np.searchsorted(kept, at) + np.searchsorted(starts, at), places + np.arange(len(places))

    def streams(self, column: pa.Array) -> Iterator[tuple]:
        """For runs of rows: (first row, where rows' words begin, where words' subwords do, the subwords)."""
        for row, bounds, hashes, text, starts, ends, _ in self._pieces(column):
            rows = self._rows(hashes, text, starts, ends)
            lengths = self.lengths[rows].astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(lengths)])
            yield row, bounds, sums, self.pool[np.arange(sums[-1]) + np.repeat(self.first[rows] - sums[:-1], lengths)].astype(np.int64)


@lru_cache(1)
def word_subwords(tokenizer: str) -> WordSubwords:
    """This worker's encoder."""
    keep_until_other_work(word_subwords.cache_clear)
    return WordSubwords(tokenizer)


def stream_of(subwords: np.ndarray, begins: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents end to end with an end mark before each and after the last, and where each position's document begins."""
    stream = np.append(np.insert(subwords, begins[:-1], end_id), end_id)
    starts = begins[:-1] + np.arange(len(begins) - 1)
    return stream, np.append(np.repeat(starts, np.diff(np.append(starts, len(stream) - 1))), len(stream) - 1)


def chances_by_parts(model: AttentionModel, stream: np.ndarray, first: np.ndarray, begins: np.ndarray, ends: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The attention model's chance of each word, and of each text's end, given that a word begins or the text ends there.

    begins and ends are the stream's positions before a word's first subword and
    at its last one, last those before the end marks.  A word is complete only if
    another begins after it, or the text ends: with that, the chances of all
    words and the end add up to 1 at most.
    """
    each, opens = model.log_probabilities(stream, first)
    sums = np.concatenate([[0.0], np.cumsum(each, dtype=np.float64)])
    return np.exp(sums[ends] - sums[begins] + opens[ends] - opens[begins]), np.exp(sums[last + 1] - sums[last] - opens[last])


def earlier_share(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each word's share of the words before it in its document."""
    position = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    own = words ^ mix(np.repeat(np.arange(1, len(bounds), dtype=np.uint64), np.diff(bounds)))
    order = np.argsort(own, kind="stable")
    new = np.append(True, own[order][1:] != own[order][:-1])[: len(order)]
    starts = np.flatnonzero(new)
    earlier = np.empty(len(words))
    earlier[order] = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
    return earlier / np.maximum(position, 1)


def encode_words(docs: DataFrame, tokenizer: str) -> DataFrame:
    """`docs` with its column text replaced by ids: the subwords of its lower-cased words, 4 bytes each.

    Each word's first subword is stored as its complement, a negative number.
    """
    others = [x for x in docs.columns if x != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, sums, subwords in word_subwords(tokenizer).streams(batch.column("text")):
                ids = subwords.astype(np.int32)
                ids[sums[:-1]] = ~ids[sums[:-1]]
                ids = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((4 * sums[bounds]).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([*(batch.column(x).slice(row, len(ids)) for x in others), ids], [*others, "ids"])

    return docs.mapInArrow(encode, ", ".join([*(f"{x} {docs.schema[x].dataType.simpleString()}" for x in others), "ids binary"]))


def word_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """From encoded texts, for runs of rows: (first row, where rows' words begin, where words' subwords do, the subwords)."""
    free_memory()
    _, offsets, data = column.cast(pa.large_binary()).buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] // 4
    flat = np.frombuffer(data, np.int32) if data else np.zeros(0, np.int32)
    row, rows = 0, len(column)
    while row < rows:
        last = max(row + 1, int(np.searchsorted(at, at[row] + PASS_SUBWORDS, "right")) - 1)
        ids = flat[at[row] : at[last]].astype(np.int64)
        begins = np.flatnonzero(ids < 0)
        ids[begins] = ~ids[begins]
        yield row, np.searchsorted(begins, at[row : last + 1] - at[row]), np.append(begins, len(ids)), ids
        row = last


def word_hashes(subwords: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """One hash for each word, by its subwords."""
    return hash_spans(mix(subwords.astype(np.uint64) + np.uint64(1)), sums[:-1], sums[1:])


def count_words_and_pairs(texts: DataFrame, end_id: int) -> DataFrame:
    """How often encoded texts have each word and each pair of subwords: columns pairs (boolean), key, n.

    A word's key is its hash; a pair's the first subword x 2^32 + the next, with an
    end mark around each text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            none = np.zeros(0, np.int64), np.zeros(0, np.int64)
            words, pairs = [none], [none]
            for _, bounds, sums, subwords in word_runs(batch.column(0)):
                stream, _ = stream_of(subwords, sums[bounds], end_id)
                words.append(np.unique(word_hashes(subwords, sums).view(np.int64), return_counts=True))
                pairs.append(np.unique(stream[:-1] << 32 | stream[1:], return_counts=True))
            for is_pair, counted in ((False, words), (True, pairs)):
                found, times = map(np.concatenate, zip(*counted, strict=True))
                keys, place = np.unique(found, return_inverse=True)
                n = np.bincount(place, times, len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_pair)), pa.array(keys), pa.array(n)], ["pairs", "key", "n"])

    return texts.select("ids").mapInArrow(count, "pairs boolean, key long, n long").groupBy("pairs", "key").agg(F.sum("n").alias("n"))


def choose_spans(texts: DataFrame, share: float, end_id: int) -> DataFrame:
    """About this share of the spans of encoded texts, all from 1 on: columns place (their random order), opens, size, ids.

    A span is up to SPAN subwords to predict, with those just before them; opens
    tells that it begins its text, and ids has 3 bytes for each subword.  Which ones are chosen depends on the column
    seed and on where they lie in their text, not on how rows are dealt over tasks.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch.column(0).to_numpy().view(np.uint64)
            for row, bounds, sums, subwords in word_runs(batch.column(1)):
                begins = sums[bounds]
                stream, _ = stream_of(subwords, begins, end_id)
                sizes = np.diff(begins) + 1  # the end is predicted too
                counts = -(-sizes // SPAN)
                owner = np.repeat(np.arange(len(sizes)), counts)
                before = SPAN * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
                place = mix(seeds[row + owner] ^ mix(before + 1)) >> np.uint64(11)
                chosen = np.flatnonzero(place < share * 2**53)
                owner, before, place = owner[chosen], before[chosen], place[chosen]
                size = np.minimum(sizes[owner] - before, SPAN)
                lead = np.where(before > 0, WINDOW - STEP, 0)
                at = np.concatenate([[0], np.cumsum(lead + size + 1)])
                ids = stream[np.arange(at[-1]) + np.repeat(begins[owner] + owner + before - lead - at[:-1], np.diff(at))].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(place.astype(np.int64)), pa.array(before == 0), pa.array(size.astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((3 * at).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 4)[:, :3]))])], ["place", "opens", "size", "ids"])

    return texts.select("seed", "ids").mapInArrow(choose, "place long, opens boolean, size int, ids binary")


def _fit(model: AttentionModel, spans: pa.Table, **options) -> tuple[Fitting, int]:
    """Fit the attention to all windows of some spans, in random order; also how many there are."""
    fitting, spans = Fitting(model, **options), spans.sort_by("place").combine_chunks()
    if not spans.num_rows:
        return fitting, 0
    place, opens, size = (spans[x].to_numpy() for x in ("place", "opens", "size"))
    data = np.frombuffer(b"".join(spans["ids"].to_pylist()), np.uint8).reshape(-1, 3)
    stream = np.pad(data, ((0, 0), (0, 1))).view(np.int32).ravel()
    lead = np.where(opens, 0, WINDOW - STEP)
    lengths = lead + size + 1
    counts = -(-size // STEP)
    owner = np.repeat(np.arange(len(size)), counts)
    before = STEP * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    order = np.argsort(mix(place[owner].astype(np.uint64) ^ mix(before + 1)), kind="stable")
    owner, before = owner[order], before[order]
    at = (np.cumsum(lengths) - lengths + lead)[owner] + before
    begins, sizes = np.where(opens[owner] & (before == 0), WINDOW - STEP, 0), np.minimum(size[owner] - before, STEP)
    for low in range(0, len(at), PASS_WINDOWS):
        here = slice(low, low + PASS_WINDOWS)
        fitting.fit(stream[np.clip(at[here, None] + np.arange(STEP - WINDOW, STEP + 1), 0, len(stream) - 1)], begins[here], sizes[here])
    return fitting, len(at)


def train_attention(texts: DataFrame, pairs: DataFrame, tokenizer: str, end_id: int, first_windows: int = FIRST_WINDOWS) -> AttentionModel:
    """Train on encoded texts (columns seed, ids), given how often they have each pair of subwords (key, n).

    The attention is first fitted to about `first_windows` windows.  From there
    tasks refine it on all windows, each on a share of its own, and the mean of
    what they reach is the model.  It does not depend on how rows are dealt over
    tasks.
    """

    def follow(last: np.ndarray, following: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pair = batch.column(0).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(last[pair >> 32] * shape[1] + following[pair & 0xFFFFFFFF]), batch.column(1)], ["place", "n"])

        got = pairs.select("key", "n").mapInArrow(group, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        out = np.zeros(shape[0] * shape[1], np.int64)
        out[got["place"].to_numpy()] = got["n"].to_numpy()
        return out.reshape(shape)

    vocabulary = word_subwords(tokenizer).tokenizer
    begins_word = np.array([vocabulary.id_to_token(i).startswith(BLANK) for i in range(vocabulary.get_vocab_size())])
    begins_word[end_id] = True
    total = (pairs.agg(F.sum("n")).first()[0] or 0) / STEP
    start = _fit(from_counts(begins_word, follow), choose_spans(texts, first_windows / max(total, 1), end_id).toArrow())[0].model
    common = texts.sparkSession.sparkContext.broadcast(start)

    def refine(spans: pa.Table) -> pa.Table:
        fitting, windows = _fit(common.value, spans, rate=RATE, block=BLOCK)
        flat = np.concatenate([fitting.tables[x].ravel() for x in FITTED]).astype(float)
        return pa.table([np.arange(len(flat) + 1), np.append(flat, 1) * windows], ["place", "value"])

    tasks = int(total / TASK_WINDOWS) + 1
    dealt = choose_spans(texts, 1, end_id).withColumn("task", F.col("place") % tasks).repartition(tasks, "task")
    means = dealt.groupBy("task").applyInArrow(lambda windows: refine(windows), "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")["value"].to_numpy()
    if not len(means):
        return start
    cuts = np.cumsum([getattr(start, x).size for x in FITTED])
    return replace(start, **{x: (part / means[-1]).astype(np.float32).reshape(getattr(start, x).shape) for x, part in zip(FITTED, np.split(means[:-1], cuts[:-1]), strict=True)})


def frequent_words(counts: DataFrame) -> pa.Table:
    """The most frequent of the words (columns word, n): all above a count that at most FREQUENT words exceed."""
    step = F.floor(4 * F.log2("n"))
    left, least = FREQUENT, None
    for at, words in counts.groupBy(step).count().orderBy(F.desc(step)).toLocalIterator():
        left -= words
        if left < 0:
            break
        least = at
    return counts.filter(step >= least if least is not None else F.lit(False)).toArrow()


def score_texts(docs: DataFrame, tokenizer: str, held_out_fold: int = 1, end_id: int = 50256) -> DataFrame:
    """One row per row of `docs`: how likely its text is, learnt from documents outside one fold.

    n_tokens counts words and one end; n_known those that the training texts
    have; train_tokens all tokens of these.  base_score sums
    log10((c + 0.5) / (N + 0.5 (V + 1))) over the tokens; score is the model's
    log10 probability.  A null or empty text is just its end.  A row without an
    id is scored and learnt from like any other.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce(fold("doc_id") == held_out_fold, F.lit(False)).alias("held_out"), F.xxhash64("doc_id", "text").alias("seed"), "text")
    texts = stored(encode_words(docs, tokenizer), "subwords")
    training = texts.filter(~F.col("held_out"))
    counted = stored(count_words_and_pairs(training, end_id), "counts")
    counts, pairs = counted.filter("not pairs").select(F.col("key").alias("word"), "n"), counted.filter("pairs")
    ends = training.count()
    n, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    total, distinct = n + ends, distinct + (ends > 0)
    top = frequent_words(counts)
    known = spark.sparkContext.broadcast((top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(), train_attention(training, pairs, tokenizer, end_id)))
    smooth = total + 0.5 * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, often, model = known.value
        frequent = HashTable(len(words) + 1, np.int64)
        frequent.put(words, often)
        following = TaskContext.get().partitionId() << 33
        for batch in batches:
            for row, bounds, sums, subwords in word_runs(batch.column(2)):
                size = len(bounds) - 1
                stream, first = stream_of(subwords, sums[bounds], end_id)
                hashes = word_hashes(subwords, sums)
                count = frequent.get(hashes, 0)
                shift = np.repeat(np.arange(size), np.diff(bounds))  # end marks before a word's document
                last = sums[bounds[1:]] + np.arange(size)
                by_parts, by_end = chances_by_parts(model, stream, first, sums[:-1] + shift, sums[1:] + shift, last)
                others = BY_PARTS * by_parts + BY_DOCUMENT * earlier_share(hashes, bounds)
                each = np.concatenate([[0.0], np.cumsum(np.where(count > 0, np.log10(others + BY_CORPUS * (count + 0.5) / smooth), 0))])
                end = np.log10(BY_PARTS * by_end + BY_CORPUS * (ends + 0.5) / smooth)
                base = np.concatenate([[0.0], np.cumsum(np.where(count > 0, np.log10(count + 0.5), 0))])
                rare = np.flatnonzero(count == 0)  # their counts are still to come
                waiting = pa.StructArray.from_arrays([pa.array(hashes[rare].view(np.int64)), pa.array(others[rare].astype(np.float64))], ["word", "others"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(following + np.arange(size)), *(batch.column(k).slice(row, size) for k in (0, 1)), pa.array(np.diff(bounds) + 1),
                    pa.array(np.diff(np.concatenate([[0], np.cumsum(count > 0)])[bounds])), pa.array(base[bounds[1:]] - base[bounds[:-1]]), pa.array(each[bounds[1:]] - each[bounds[:-1]] + end),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()), waiting)],
                    ["row", "doc_id", "held_out", "n_tokens", "known", "base", "score", "rare"])
                following += size

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(texts.select("doc_id", "held_out", "ids").mapInArrow(score, f"row long, doc_id {kind}, held_out boolean, n_tokens long, known long, base double, score double, rare array<struct<word: long, others: double>>"), "scores")
    times = F.coalesce("n", F.lit(0)) + F.lit(0.5).cast("double")
    rare = scored.select("row", F.inline("rare")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(times)).alias("rare_base"), F.sum(F.log10(F.col("others") + times * F.lit(float(BY_CORPUS / smooth)))).alias("rare_score"))
    known_end = 1 if ends else 0
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + F.lit(float(np.log10(ends + 0.5))) - F.col("n_tokens") * F.lit(float(np.log10(smooth)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0)) + known_end).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model learnt from four fifths of them."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
