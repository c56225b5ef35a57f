"""Byte-level BPE over whole columns: pre-tokens are found and hashed in numpy, and each distinct one is encoded once.

The pre-token pattern is the one of byte-level BPE vocabularies: a contraction
('s 't 're 've 'm 'll 'd); letters, digits or other marks with one space before
them at most; white space.  Encoding one pre-token does not depend on its
neighbours, so a worker remembers what the tokenizer gave for it.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from textmill.llm.spans import PASS_BYTES, HashTable, hash_spans, mix, passes

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks share the cores already

LETTER, DIGIT, SPACE, OTHER, UNASSIGNED = 0, 1, 2, 3, 4
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Distinct pre-tokens that a worker remembers before it starts anew.
CACHE_SIZE = 1 << 19


@lru_cache(1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """The class of every code point, and a random-looking 64-bit value for each."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    categories = np.array([unicodedata.category(chr(c)) for c in range(0x110000)])
    majors = categories.astype("U1")
    kinds[majors == "L"] = LETTER
    kinds[majors == "N"] = DIGIT
    kinds[categories == "Cn"] = UNASSIGNED
    kinds[WHITE_SPACE] = SPACE
    return kinds, mix(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def code_points(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes, and where rows begin among them."""
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) != len(data):
        at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
    return codes, at


def pretoken_starts(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in the code points of rows that begin at `at`."""
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kinds = _characters()[0][codes]
    first = np.zeros(n + 1, bool)
    first[at] = True  # row starts, and the end
    before = np.empty(n, np.uint8)
    before[0], before[1:] = 255, kinds[:-1]
    before[first[:-1]] = 255
    after_blank = np.zeros(n, bool)
    after_blank[1:] = codes[:-1] == 0x20
    after_blank[first[:-1]] = False
    starts = (kinds != before) & ~(after_blank & (kinds != SPACE))
    # The last white space before a word parts from the run before it.
    followed = np.zeros(n, bool)
    followed[:-1] = kinds[1:] != SPACE
    followed &= ~first[1:]
    starts |= (kinds == SPACE) & followed
    # After a last white space that is no blank the word starts by itself, which the first rule has covered.
    quotes = np.flatnonzero((codes == 0x27) & (before != OTHER) & ~after_blank)
    if len(quotes):
        row_end = at[np.searchsorted(at, quotes, "right")]
        padded = np.concatenate([codes, [0, 0]])
        for suffix in CONTRACTIONS:
            fits = quotes + len(suffix) < row_end
            for k, letter in enumerate(suffix):
                fits &= padded[quotes + 1 + k] == ord(letter)
            here = quotes[fits]
            starts[here + 1] = False
            rest = here + 1 + len(suffix)
            starts[rest[rest < n]] = True
    return np.flatnonzero(starts)


class SubwordEncoder:
    """Subword ids or counts of whole texts, equal to the tokenizer's own without begin and end tokens.

    Texts that contain an added token's string (such as an end-of-text mark), or
    a character that this Python's Unicode tables don't know yet, go to the
    tokenizer whole.
    """

    #: Pre-tokens encoded by one call, which bounds what the tokenizer's results take.
    learn_at_once = 1 << 13

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.frequent = HashTable(1, np.uint8)
        (self.newline,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.id_type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def use_frequent(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        """Look these pre-tokens up before the worker's own cache when counting."""
        self.frequent = HashTable(len(hashes) + 1, np.uint8)
        self.frequent.put(hashes, lengths)

    def _forget(self, least: int = 0) -> None:
        capacity = max(CACHE_SIZE, least)
        self.cache = HashTable(capacity)
        self.pool, self.used = np.zeros(1 << 16, self.id_type), 0
        self.first, self.lengths = np.zeros(capacity, np.int64), np.zeros(capacity, np.int32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of pre-tokens in one array, and where each one's begin and end there."""
        # A line end between pre-tokens without white space inside keeps them apart, so one call encodes many.
        joined = np.array([not (w[-1].isspace() or w[0] in "\r\n") for w in words])
        plain, rest = ([w for w, fits in zip(words, joined, strict=True) if fits == kind] for kind in (True, False))
        parts = ["\n".join(plain[i : i + 512]) for i in range(0, len(plain), 512)] + rest
        stream = np.concatenate([[*x.ids, self.newline] for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)])
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        ends = np.flatnonzero(stream == self.newline)
        if len(ends) != len(words):  # a pre-token that holds the line end's id itself
            each = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            stream, order = np.concatenate([[*x, self.newline] for x in each]), np.arange(len(words))
            ends = np.cumsum([len(x) + 1 for x in each]) - 1
        back = np.argsort(order)
        return stream, np.concatenate([[0], ends[:-1] + 1])[back], ends[back]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode pre-tokens that are new to this worker and remember their ids."""
        stream, begins, ends = self._encode(words)
        if self.used + len(stream) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(self.used + 2 * len(stream), self.pool.dtype)])
        rows = self.cache.size + np.arange(len(words), dtype=np.int32)
        self.first[rows], self.lengths[rows] = self.used + begins, ends - begins
        self.pool[self.used : self.used + len(stream)] = stream
        self.used += len(stream)
        self.cache.put(hashes, rows)

    def _rows(self, hashes: np.ndarray, text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The cache row of each pre-token; new ones are encoded first."""
        rows = self.cache.get(hashes)
        new = np.flatnonzero(rows < 0)
        if len(new):
            distinct, where = np.unique(hashes[new], return_index=True)
            if self.cache.size + len(distinct) > self.cache.capacity:
                self._forget(len(np.unique(hashes)))
                return self._rows(hashes, text, starts, ends)
            where = new[where]
            for at in range(0, len(distinct), self.learn_at_once):
                part = slice(at, at + self.learn_at_once)
                self._learn(distinct[part], [text[a:b] for a, b in zip(starts[where[part]].tolist(), ends[where[part]].tolist(), strict=True)])
            rows[new] = self.cache.get(hashes[new])
        return rows

    def _split(self, codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The code points to encode, where rows begin among them, and where pre-tokens do."""
        return codes, at, pretoken_starts(codes, at)

    def _pieces(self, column: pa.Array):
        """(first row, row bounds among the pre-tokens, their hashes, text, starts, ends) for runs of rows."""
        for row, data, at in passes(column, PASS_BYTES, keep=True):
            codes, at = code_points(data, at)
            codes, at, starts = self._split(codes, at)
            text = codes.tobytes().decode("utf-32-le", "surrogatepass")
            ends = np.append(starts[1:], len(codes)) if len(starts) else starts
            yield row, np.searchsorted(starts, at), hash_spans(_characters()[1][codes], starts, ends), text, starts, ends, at

    def _special(self, text: str, at: np.ndarray) -> list[int]:
        """Rows that the tokenizer has to encode whole."""
        rows: set[int] = set()
        if not text.isascii():
            unknown = np.flatnonzero(_characters()[0][np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)] == UNASSIGNED)
            rows.update((np.searchsorted(at, unknown, "right") - 1).tolist())
        for added in self.added:
            found = text.find(added)
            while found >= 0:
                rows.add(int(np.searchsorted(at, found, "right")) - 1)
                found = text.find(added, found + 1)
        return sorted(rows)

    def counts(self, column: pa.Array) -> np.ndarray:
        """Subwords in each text."""
        out = np.zeros(len(column), np.int64)
        for row, bounds, hashes, text, starts, ends, at in self._pieces(column):
            lengths = self.frequent.get(hashes, 0).astype(np.int64)
            rare = np.flatnonzero(lengths == 0)
            rows = self._rows(hashes[rare], text, starts[rare], ends[rare])  # may start the cache anew, and with it self.lengths
            lengths[rare] = self.lengths[rows]
            sums = np.concatenate([[0], np.cumsum(lengths)])
            out[row : row + len(bounds) - 1] = sums[bounds[1:]] - sums[bounds[:-1]]
            for i in self._special(text, at):
                out[row + i] = len(self.tokenizer.encode(text[at[i] : at[i + 1]], add_special_tokens=False).ids)
        return out

    def heavy(self, column: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, lengths and counts of the pre-tokens that make up at least 1/parts of those in the column."""
        found, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        words: dict[int, str] = {}
        total = 0
        for _, _, hashes, text, starts, ends, _ in self._pieces(column):
            total += len(hashes)
            distinct, where, n = np.unique(hashes, return_index=True, return_counts=True)
            often = n >= max(2, len(hashes) / parts)
            words.update(zip(distinct[often].tolist(), (text[a:b] for a, b in zip(starts[where[often]].tolist(), ends[where[often]].tolist(), strict=True)), strict=True))
            found, back = np.unique(np.concatenate([found, distinct[often]]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([counts, n[often]]), len(found)).astype(np.int64)
        often = counts >= max(1, total / parts)
        found, counts = found[often], counts[often]
        lengths = [len(x.ids) for x in self.tokenizer.encode_batch_fast([words[h] for h in found.tolist()], add_special_tokens=False)]
        return found, np.array(lengths, np.int64), counts

    def ids(self, column: pa.Array):
        """For runs of rows: (first row, the ids of their texts end to end, where each row's ids begin)."""
        for row, bounds, hashes, text, starts, ends, at in self._pieces(column):
            rows = self._rows(hashes, text, starts, ends)
            lengths = self.lengths[rows].astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(lengths)])
            flat = self.pool[np.arange(sums[-1]) + np.repeat(self.first[rows] - sums[:-1], lengths)]
            bounds = sums[bounds]
            special = self._special(text, at)
            if special:
                parts = np.split(flat, bounds[1:-1])
                for i in special:
                    parts[i] = np.array(self.tokenizer.encode(text[at[i] : at[i + 1]], add_special_tokens=False).ids, flat.dtype)
                flat, bounds = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
            yield row, flat, bounds
