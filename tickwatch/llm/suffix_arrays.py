"""Suffix arrays of byte strings by induced sorting, vectorized with numpy."""

from __future__ import annotations

import numpy as np

from tickwatch.llm.text_arrays import span_hashes


def _deal(found: np.ndarray, chars: np.ndarray, to: list[list[np.ndarray]]) -> None:
    """Append positions to the bucket of their character, keeping their order."""
    if len(found):
        order = np.argsort(chars, kind="stable")
        found, chars = found[order], chars[order]
        borders = np.r_[0, np.flatnonzero(chars[1:] != chars[:-1]) + 1, len(found)]
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            to[chars[a]].append(found[a:b])


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the order of those that start a rising stretch after a falling one.

    Suffixes that fall (are larger than the next one) follow from smaller
    suffixes in one pass up through the characters, those that rise from
    larger ones in one pass down. Each bucket is handled as whole arrays.
    """
    falls: list[list[np.ndarray]] = [[] for _ in range(256)]
    rises: list[list[np.ndarray]] = [[] for _ in range(256)]
    seeded: list[list[np.ndarray]] = [[] for _ in range(256)]
    _deal(seeds, text[seeds], seeded)
    falls[text[-1]].append(np.array([len(text) - 1]))

    def before(at: np.ndarray, wanted: bool, to: list[list[np.ndarray]]) -> None:
        previous = at[at > 0] - 1
        previous = previous[rising[previous] == wanted]
        _deal(previous, text[previous], to)

    for c in range(256):
        done = 0
        while done < len(falls[c]):  # a run of one character adds to its own bucket
            batch = _joined(falls[c][done:])
            done = len(falls[c])
            before(batch, False, falls)
        before(_joined(seeded[c]), False, falls)
    for c in range(255, -1, -1):
        done = 0
        while done < len(rises[c]):
            batch = _joined(rises[c][done:])
            done = len(rises[c])
            before(batch, True, rises)
        before(_joined(falls[c])[::-1], True, rises)
    return np.concatenate([x for c in range(256) for x in (_joined(falls[c]), _joined(rises[c])[::-1])])


def _order_by_doubling(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of numbers, comparing twice as many of them in each step."""
    rank, size, step = names.astype(np.int64), len(names), 1
    while True:
        following = np.zeros(size, np.int64)
        following[:-step or None] = rank[step:] + 1 if step < size else 0
        key = rank * (size + 1) + following
        order = np.argsort(key, kind="stable")
        new = np.zeros(size, np.int64)
        new[order] = np.cumsum(np.r_[0, key[order][1:] != key[order][:-1]])
        if new[order[-1]] == size - 1:
            return order
        rank, step = new, 2 * step


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array in lexicographic order.

    The stretches between leftmost rising positions are sorted by one induced
    pass and named; the string of names, at most half as long, gives the order
    of these positions, from which a second pass induces all others.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    ends = np.r_[np.flatnonzero(text[1:] != text[:-1]), n - 1]
    up = np.r_[text[ends[:-1]] < text[ends[:-1] + 1], False]
    rising = np.repeat(up, np.diff(np.r_[-1, ends]))
    lefts = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(lefts) > 1:
        order = _induce(text, rising, lefts)
        left = np.zeros(n, bool)
        left[lefts] = True
        order = order[left[order]]
        place = np.searchsorted(lefts, order)
        stretch_ends = np.r_[np.minimum(lefts[1:] + 1, n), n]
        keys = span_hashes(text, lefts, stretch_ends)
        keys[-1] += np.uint64(1)  # the last stretch ends with the text, like no other
        names = np.zeros(len(lefts), np.int64)
        names[place] = np.cumsum(np.r_[0, keys[place][1:] != keys[place][:-1]])
        lefts = lefts[_order_by_doubling(names)]
    return _induce(text, rising, lefts)


def long_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether its suffix shares ``length`` bytes with the suffix before it in order.

    Prefixes are compared in text order, eight bytes at a time, among those that are still equal.
    """
    n = len(text)
    before = np.full(n, n, np.int64)
    before[order[1:]] = order[:-1]
    alive = np.flatnonzero((before + length <= n) & (np.arange(n) + length <= n))
    padded = np.r_[text, np.zeros(8, np.uint8)]
    words = np.ndarray((n + 1,), np.uint64, padded, 0, (1,))
    steps = [*range(0, length - 7, 8), *([length - 8] if length % 8 and length > 8 else [])]
    for step in steps:
        alive = alive[words[alive + step] == words[before[alive] + step]]
    out = np.zeros(n, bool)
    out[alive] = True
    return out
