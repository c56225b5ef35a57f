"""Merge the bytes of many short words into subwords at once, in numpy.

Byte-pair encoding joins, again and again, the two neighbours in a word whose
merge was learnt first.  Words don't depend on each other, so each pass takes
one such step in every word that still has one.
"""

from __future__ import annotations

import json

import numpy as np
from tokenizers import Tokenizer

from textmill.llm.spans import HashTable

#: Factors that tell pairs of subwords apart by one 64-bit number.
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: A pair without a merge.
NEVER = np.int64(1 << 62)


def byte_marks() -> list[str]:
    """The characters by which byte-level vocabularies write the 256 bytes."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class BytePairs:
    """The merges of a byte-level vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        ids = tokenizer.get_vocab(with_added_tokens=False)
        merges = [x.split(" ") if isinstance(x, str) else x for x in json.loads(tokenizer.to_str())["model"]["merges"]]
        left, right, self.joined = (np.array(x, np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in merges), strict=True))
        self.ranks = HashTable(2 * len(merges))
        self.ranks.put(self._keys(left, right), np.arange(len(merges)))
        self.bytes = np.array([ids[x] for x in byte_marks()])
        self.first = self._order(np.repeat(self.bytes, 256), np.tile(self.bytes, 256))

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.view(np.uint64) + np.uint64(1)) * _LEFT + right.view(np.uint64) * _RIGHT

    def _order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair is merged, in the high 32 bits."""
        ranks = self.ranks.get(self._keys(left, right)).astype(np.int64)
        return np.where(ranks < 0, NEVER, ranks << 32)

    def merge(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The subwords of words that begin at `starts` in `data`, and the byte that each begins at.

        This takes as many passes as the longest word has merges.
        """
        size = len(data)
        ids, place = np.append(self.bytes[data], 0), np.arange(size + 1)
        after, before = place + 1, place - 1
        opens = np.zeros(size + 2, bool)  # where a word begins, or all end
        opens[starts] = opens[size:] = True
        order = np.full(size + 1, NEVER)
        order[: size - 1] = self.first[data[:-1].astype(np.int64) << 8 | data[1:]]
        order[:-1][opens[1:-1]] = NEVER
        order |= place  # of equal pairs the first one is merged first
        kept = np.ones(size, bool)
        while len(starts):
            least = np.minimum.reduceat(order, starts)  # a word without merges left adds nothing to the one before it
            some = least < NEVER
            starts, least = starts[some], least[some]
            at = least & 0xFFFFFFFF
            gone = after[at]
            following = after[gone]
            ids[at] = self.joined[least >> 32]
            kept[gone], order[gone] = False, NEVER
            after[at], before[following] = following, at
            order[at] = np.where(opens[following], NEVER, self._order(ids[at], ids[following])) | at
            inner = at[~opens[at]]
            previous = before[inner]
            order[previous] = self._order(ids[previous], ids[inner]) | previous
        begins = np.flatnonzero(kept)
        return ids[begins], begins
