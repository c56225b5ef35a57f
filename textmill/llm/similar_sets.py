"""Numpy work on word-shingle sets: the sets, the elements to compare first, parity sketches and exact similarities.

All limits below follow from one threshold: sets are similar when their
intersection is at least 3/4 of their union.  Sets of a and b elements that are
similar differ in at most (a + b) / 7 elements, and neither has more than 4/3 of
the other's elements.
"""

from __future__ import annotations

import numpy as np

from textmill.llm.spans import HashTable, mix, span_hashes, window_hashes

SHINGLE = 5


def shingle_sets(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct five-word shingles as sorted hashes, and where each set begins.

    Words are lower-cased runs without ASCII white space.  A text of one to four
    words is one shingle; one without words has none.
    """
    words, starts = span_hashes(data, at)
    bounds = np.searchsorted(starts, at)
    shingles, _, edges = window_hashes(words, bounds, SHINGLE)
    counts = np.diff(bounds)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        if len(short):
            whole = mix(sum((words[bounds[short] + k] * np.uint64(2 * k + 3) for k in range(size)), np.zeros(len(short), np.uint64)) + np.uint64(size))
            shingles = np.insert(shingles, edges[short], np.maximum(whole, np.uint64(1)))
            edges = edges + np.concatenate([[0], np.cumsum(counts == size)])
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[edges[:-1][np.diff(edges) > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[edges]


def set_hashes(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per set; equal sets get equal ones, and an empty set 0."""
    sizes = np.diff(bounds).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets), dtype=np.uint64)])
    return np.where(sizes > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes), np.uint64(0))


def prefixes(sets: np.ndarray, bounds: np.ndarray, common: HashTable) -> tuple[np.ndarray, np.ndarray]:
    """The first quarter of each set (one element more), and the set that each element belongs to.

    Elements are in order of their rank in `common` (0 if absent), then of hash.
    A set has at least 3/4 of its elements in common with a similar one, so the
    first element that both have is among these in both, whatever the ranks are.
    Ranking common elements last keeps sets apart that share little else.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rank = common.get(sets, 0).astype(np.int64)
    if rank.any():
        sets = sets[np.argsort(owner << 32 | rank, kind="stable")]
    wanted = np.where(sizes > 0, sizes - (3 * sizes + 3) // 4 + 1, 0)
    first = np.arange(len(sets)) - np.repeat(bounds[:-1], sizes) < np.repeat(wanted, sizes)
    return sets[first], owner[first]


def sketch_bits(size: int) -> int:
    """Bits of a set's sketch: a power of two, at least the set's size and 64."""
    return 1 << max(6, int(size - 1).bit_length())


def parity_sketch(elements: np.ndarray) -> bytes:
    """Each element flips one bit, so two sketches never differ in more bits than their sets in elements."""
    bits = sketch_bits(len(elements))
    return np.packbits(np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def possible_links(sizes: np.ndarray, sketches: list[bytes]) -> np.ndarray:
    """Pairs (two columns of positions) of sets that their sizes and sketches don't rule out as similar.

    Sketches of similar sets are equally long, or one is twice as long and is
    folded to the other's length, which keeps their bound.
    """
    lengths = np.array([len(x) for x in sketches])
    out = [np.zeros((0, 2), np.int64)]
    for least in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == least)
        among = np.append(own, np.flatnonzero(lengths == 2 * least))
        folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[k], np.uint8).reshape(-1, least), 0) for k in among.tolist()])
        folded, size = np.ascontiguousarray(folded).view(np.uint64), sizes[among]
        for i in range(min(len(own), len(among) - 1)):
            fits = np.flatnonzero(4 * np.minimum(size[i + 1 :], size[i]) >= 3 * np.maximum(size[i + 1 :], size[i])) + i + 1
            apart = np.bitwise_count(folded[fits] ^ folded[i]).sum(1, dtype=np.int64)
            near = among[fits[7 * apart <= size[fits] + size[i]]]
            out.append(np.stack([np.full(len(near), among[i]), near], 1))
    return np.concatenate(out)


def forest(count: int, pairs: np.ndarray) -> np.ndarray:
    """The pairs that join `count` nodes as all pairs do, and no more."""
    parent = list(range(count))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for k, (a, b) in enumerate(pairs.tolist()):
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
            kept.append(k)
    return pairs[kept]


def similar_pairs(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """All pairs of sets whose intersection is at least 3/4 of their union, counted exactly by matrix products."""
    sizes = np.array([len(x) for x in sets])
    elements, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    often = np.bincount(column, minlength=len(elements)) > 1
    rank = np.cumsum(often) - 1
    owner, column = owner[often[column]], rank[column[often[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(often.sum()), columns):
        a, b = np.searchsorted(column, [low, low + columns])
        block = np.zeros((len(sets), columns), np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        common += block @ block.T
    union = sizes[:, None] + sizes[None, :] - common
    return np.argwhere(np.triu(100 * common >= 75 * union, 1))
