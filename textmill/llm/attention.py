"""A small causal self-attention model over subword ids, trained and run in numpy.

The next subword's class depends on the last subword and on what attention
gathers from those before it; a subword's share of its class is its count's.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

#: Subwords in a window, half of them context only: each is scored once, with 16 to 31 before it.
WINDOW, STEP = 32, 16
INPUTS, CLASSES, SINGLE, WIDTH = 4096, 64, 40, 16
#: Windows that are worked on at once, so that what they need stays in the processor's cache.
PART = 128
#: Positions beyond which an input's changes are summed by themselves.
OFTEN = 32
#: The tables that are fitted step by step; the others come from counts.
FITTED = ("query", "key", "value", "distance", "spread")


def _exp(x: np.ndarray, most: float) -> None:
    """Replace x by e^x, with exponents above `most` lowered to it."""
    if x.max(initial=0) > most:
        np.minimum(x, most, out=x)
    np.exp(x, out=x)


@dataclass
class AttentionModel:
    """inputs and classes map subword ids; own holds log P(subword | its class).

    begins holds, for each class, the chance that its subword begins a word or is the end mark.
    query, key and value have a row for each input, direct the class logits that
    the last subword gives by itself, and spread turns gathered values to logits.
    """

    inputs: np.ndarray
    classes: np.ndarray
    own: np.ndarray
    begins: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    direct: np.ndarray
    spread: np.ndarray

    def attend(self, queries: np.ndarray, keys: np.ndarray, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Attention weights of the last STEP positions of each window, and what they gather.

        first holds, for each of them, the window's first position of the same
        document; what lies before it, and what comes later, is masked.
        """
        scores = np.matmul(queries, np.ascontiguousarray(keys.transpose(0, 2, 1)))
        scores += _LATER + self.distance[_BACK]
        cut = np.flatnonzero(first[:, -1] > 0)
        if len(cut):
            scores[cut] = np.where(np.arange(WINDOW) < first[cut][:, :, None], np.float32(-60), scores[cut])
        _exp(scores, 30)
        scores /= (scores.reshape(-1, WINDOW) @ np.ones(WINDOW, np.float32)).reshape(-1, STEP, 1)
        return scores, np.matmul(scores, values)

    def log_probabilities(self, subwords: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """At each position of a stream: ln P(next subword), and ln P(a word begins next, or the text ends).

        The first of them is 0 at the last position.

        A document's stream begins with the end mark; first[i] is where position
        i's document begins.
        """
        count, before = len(subwords), WINDOW - STEP
        # Every document begins a window of its own, so that its scores don't depend on what lies before it.
        begins = np.flatnonzero(first == np.arange(count))
        sizes = np.diff(np.append(begins, count))
        room = -(-sizes // STEP) * STEP
        starts = np.cumsum(room) - room
        places = np.arange(count) + np.repeat(starts - begins, sizes)
        ids, target = np.zeros(before + room.sum(), np.int64), np.zeros(room.sum(), np.int64)
        ids[before + places], target[places[:-1]] = self.inputs[subwords], self.classes[subwords[1:]]
        first = np.repeat(starts, room) + before
        out, opens = np.empty(len(target), np.float32), np.empty(len(target), np.float32)
        sums_of = np.stack([np.ones(CLASSES, np.float32), self.begins], 1)
        rows = np.concatenate([self.key, self.value, self.query, self.direct], 1)
        for at in range(0, len(out), 128 * STEP):
            size = min(128 * STEP, len(out) - at)
            here = slice(at, at + size)
            own = np.take(rows, ids[at : at + size + before], 0)
            around = sliding_window_view(own, WINDOW, 0)[::STEP].transpose(0, 2, 1)
            begins = np.maximum(first[here].reshape(-1, STEP) - np.arange(at, at + size, STEP)[:, None], 0)
            gathered = self.attend(own[before:, 2 * WIDTH : 3 * WIDTH].reshape(-1, STEP, WIDTH), around[:, :, :WIDTH], around[:, :, WIDTH : 2 * WIDTH], begins)[1]
            logits = gathered.reshape(-1, WIDTH) @ self.spread
            logits += own[before:, 3 * WIDTH :]
            chosen = logits[np.arange(size), target[here]]
            total, beginning = np.log(np.exp(logits, out=logits) @ sums_of).T
            out[here], opens[here] = chosen - total, beginning - total
        out = out[places]
        out[:-1] += self.own[subwords[1:]]
        out[-1] = 0
        return out, opens[places]


_BACK = np.clip(np.arange(STEP)[:, None] + WINDOW - STEP - np.arange(WINDOW), 0, WINDOW - 1)
_LATER = np.where(np.arange(WINDOW) > np.arange(STEP)[:, None] + WINDOW - STEP, -60, 0).astype(np.float32)


def _cluster(profiles: np.ndarray, weights: np.ndarray, count: int, rounds: int = 32) -> np.ndarray:
    """Group rows by direction (spherical k-means)."""
    unit = profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
    centres = unit[np.argsort(-weights, kind="stable")[:count]]
    for _ in range(rounds):
        near = (unit @ centres.T).argmax(1)
        centres = np.stack([np.bincount(near, weights * column, count) for column in unit.T], 1)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return near


def from_counts(begins_word: np.ndarray, follow: Callable[[np.ndarray, np.ndarray, tuple[int, int]], np.ndarray]) -> AttentionModel:
    """A model whose attention is still to be fitted.

    begins_word tells for each subword whether it begins a word or is the end mark.
    follow(last, following, shape) counts how often subwords follow each other,
    summed by the groups that the two arrays put them in.
    """
    vocabulary = len(begins_word)
    random, every = np.random.default_rng(3), np.arange(vocabulary)
    counts = follow(np.zeros(vocabulary, np.int64), every, (1, vocabulary))[0]
    common = np.argsort(-counts, kind="stable")
    inputs = np.full(vocabulary, INPUTS - 1)
    inputs[common[: INPUTS - 1]] = np.arange(min(INPUTS - 1, vocabulary))
    # The frequent subwords are classes by themselves; the others are grouped by what they follow.
    context, met = 256, common[SINGLE : np.count_nonzero(counts)]
    classes = np.full(vocabulary, CLASSES - 1)
    classes[common[:SINGLE]] = np.arange(SINGLE)
    if len(met) > CLASSES:
        pairs = follow(np.minimum(inputs, context - 1), every, (context, vocabulary))[:, met].T
        profiles = np.sqrt(pairs / np.maximum(pairs.sum(0), 1)).astype(np.float32)
        classes[met] = SINGLE + _cluster(profiles, counts[met].astype(np.float32), CLASSES - SINGLE)
    smooth = counts + 0.05
    in_class = np.bincount(classes, smooth, CLASSES)
    own = np.log(smooth / in_class[classes]).astype(np.float32)
    begins = (np.bincount(classes, smooth * begins_word, CLASSES) / np.maximum(in_class, 1e-9)).astype(np.float32)

    seen = follow(inputs, classes, (INPUTS, CLASSES))
    share = (seen.sum(0) + 1) / (seen.sum() + CLASSES)
    direct = np.log((seen + 10 * share) / (seen.sum(1, keepdims=True) + 10)).astype(np.float32)
    small = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    return AttentionModel(inputs, classes, own, begins, small(INPUTS, WIDTH), small(INPUTS, WIDTH), small(INPUTS, WIDTH), np.zeros(WINDOW, np.float32), direct, np.zeros((WIDTH, CLASSES), np.float32))


def _sums_by_input(ids: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inputs that occur among ids, and for each the sum of the rows of `changes` at its positions."""
    order = np.argsort(ids.astype(np.int16), kind="stable")
    ids = ids[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    counts = np.diff(np.append(starts, len(ids)))
    by_count = np.argsort(-counts, kind="stable")
    inputs, starts, counts = ids[starts[by_count]], starts[by_count], counts[by_count]
    sums = np.take(changes, order[starts], 0)
    often = int(np.count_nonzero(counts > OFTEN))
    for i, (start, count) in enumerate(zip(starts[:often].tolist(), counts[:often].tolist(), strict=True)):
        sums[i] = np.take(changes, order[start : start + count], 0).sum(0)
    # The others are added up side by side: first all second positions, then all third ones, and so on.
    for k in range(1, OFTEN):
        more = int(np.count_nonzero(counts > k))
        sums[often:more] += np.take(changes, order[starts[often:more] + k], 0)
    return inputs, sums


class Fitting:
    """Fits a copy of a model's attention to windows of documents."""

    def __init__(self, model: AttentionModel, rate: float = 0.01, block: int = 256):
        """rate is the size of a step, block how many windows one step learns from."""
        # Queries, keys and values lie side by side, so that one look-up gives all three.
        self.rows = np.concatenate([model.query, model.key, model.value], 1)
        self.tables = dict(zip(("query", "key", "value"), np.split(self.rows, 3, 1), strict=True)) | {"distance": model.distance.copy(), "spread": model.spread.copy()}
        self.model, self.rate, self.block, self.steps = replace(model, **self.tables), rate, block, 0
        self.moments = [(x, np.zeros_like(x), np.zeros_like(x)) for x in (self.rows, self.tables["distance"], self.tables["spread"])]

    def fit(self, windows: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> None:
        """Learn to predict the last STEP subwords of each window from those before them.

        A window holds WINDOW + 1 subwords.  begins tells where its document starts
        in it, and sizes how many of the subwords to predict belong to the document.
        """
        changes = np.zeros((self.block, WINDOW, 3 * WIDTH), np.float32)
        for at in range(0, len(windows), self.block):
            here = slice(at, at + self.block)
            ids, targets = np.take(self.model.inputs, windows[here, :-1]), np.take(self.model.classes, windows[here, WINDOW - STEP + 1 :])
            share = (np.arange(STEP) < sizes[here, None]) / np.float32(sizes[here].sum())
            parts = [slice(k, k + PART) for k in range(0, len(ids), PART)]
            distance, spread = map(sum, zip(*(self._slopes(ids[x], targets[x].ravel(), begins[here][x], share[x].reshape(-1, 1), changes[: len(ids)][x]) for x in parts), strict=True))
            self.steps += 1
            inputs, sums = _sums_by_input(ids.ravel(), changes[: len(ids)].reshape(-1, 3 * WIDTH))
            for moments, rows, change in zip(self.moments, (inputs, slice(None), slice(None)), (sums, np.bincount(_BACK.ravel(), distance.ravel(), WINDOW).astype(np.float32), spread), strict=True):
                self._step(*moments, rows, change)

    def _slopes(self, ids: np.ndarray, target: np.ndarray, begins: np.ndarray, share: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What some windows ask to change: by pair of positions, and in spread; for queries, keys and values it goes to `changes`."""
        model, asked, own = self.model, ids[:, WINDOW - STEP :], np.take(self.rows, ids, 0)
        queries, keys, values = own[:, WINDOW - STEP :, :WIDTH], own[:, :, WIDTH : 2 * WIDTH], own[:, :, 2 * WIDTH :]
        weights, gathered = model.attend(queries, keys, values, np.repeat(begins[:, None], STEP, 1))
        gathered = gathered.reshape(-1, WIDTH)
        p = gathered @ model.spread
        p += np.take(model.direct, asked.ravel(), 0)
        _exp(p, 60)
        p *= share / (p @ np.ones((CLASSES, 1), np.float32))
        p[np.arange(len(p)), target] -= share[:, 0]
        slope = p @ model.spread.T
        by_position = slope.reshape(-1, STEP, WIDTH)
        by_score = np.matmul(by_position, np.ascontiguousarray(values.transpose(0, 2, 1)))
        by_score -= np.einsum("ij,ij->i", slope, gathered).reshape(-1, STEP, 1)
        by_score *= weights
        np.matmul(by_score, keys, out=changes[:, WINDOW - STEP :, :WIDTH])
        np.matmul(by_score.transpose(0, 2, 1), queries, out=changes[:, :, WIDTH : 2 * WIDTH])
        np.matmul(weights.transpose(0, 2, 1), by_position, out=changes[:, :, 2 * WIDTH :])
        return by_score.sum(0), gathered.T @ p

    def _step(self, table: np.ndarray, mean: np.ndarray, square: np.ndarray, rows: np.ndarray | slice, change: np.ndarray) -> None:
        """Move a table against the running mean of its changes, of which only these rows have new ones."""
        mean *= 0.9
        mean[rows] += 0.1 * change
        square *= 0.99
        square[rows] += 0.01 * change**2
        scale = float(np.sqrt(1 - 0.99**self.steps))
        move = np.sqrt(square)
        move += 1e-8 * scale
        np.divide(mean, move, out=move)
        move *= self.rate * scale / (1 - 0.9**self.steps)
        table -= move
