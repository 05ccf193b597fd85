"""Splitting text for byte-level BPE without regular expressions, and caching merged pieces.

The split rule is the usual one of byte-level BPE vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every code point has a class (letter, number, white space, other). Read as an
automaton, a code point either opens a new run (a constant transition function)
or continues the one before it (the identity). Such functions compose
associatively, so one running maximum gives the state at every position at
once; boundaries then follow from run starts and the neighbouring classes.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
#: Unicode's White_Space code points.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: An odd multiplier for rolling hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C1B
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """The class of every code point, by its Unicode general category."""
    of = {"L": LETTER, "N": NUMBER}
    table = np.array([of.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_kept_powers = lru_cache(maxsize=2)(_powers)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``n``; those that most texts need are kept."""
    return _kept_powers(base, 1 << 20)[:n] if n <= 1 << 20 else _powers(base, n)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``, whatever its place."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)), out=total[1:])
    mixed = (total[ends] - total[starts]) * powers(INVERSE, len(values) + 1)[starts]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pieces start in texts laid end to end.

    ``points`` are their code points; ``first`` marks the first one of each text.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = code_point_classes()[points]
    opens = first.copy()
    opens[1:] |= kind[1:] != kind[:-1]
    white = kind == SPACE
    # A run of white space gives up its last character when text follows it ...
    gives = np.zeros(n, bool)
    gives[:-1] = white[:-1] & ~white[1:] & ~first[1:]
    starts = opens | gives
    # ... and that character, if a plain blank, opens the piece that follows.
    starts[1:] &= ~(gives[:-1] & (points[:-1] == 32))
    quotes = np.flatnonzero(points == 39)
    if len(quotes):
        run = np.maximum.accumulate(np.where(opens, np.arange(n), 0))
        quotes = quotes[(run[quotes] == quotes) & starts[quotes]]
        after = [np.where(quotes + k < n, points[np.minimum(quotes + k, n - 1)], 0) for k in (1, 2)]
        for k in (1, 2):  # letters of the next text do not count
            cut = first[np.minimum(quotes + k, n - 1)]
            for x in after[k - 1 :]:
                x[cut] = 0
        size = np.isin(after[0], [ord(c) for c in "stmd"]).astype(np.int64)
        for pair in ("re", "ve", "ll"):
            size[(after[0] == ord(pair[0])) & (after[1] == ord(pair[1]))] = 2
        quotes, size = quotes[size > 0], size[size > 0]
        starts[quotes + 1] = False
        ends = quotes + 1 + size
        starts[ends[ends < n]] = True
    return np.flatnonzero(starts)


class PieceEncoder:
    """Token ids of texts, with the ids of recent pieces cached.

    ``merge`` gives the ids of one piece. The cache is a table of fixed size,
    addressed by a 64-bit hash of the piece, that keeps the latest piece of
    each slot; with a million pieces held, a lookup meets another piece's hash
    with a chance below 1e-12.
    """

    def __init__(self, merge: Callable[[str], list[int]], slot_bits: int = 20):
        self.merge, self.shift = merge, np.uint64(64 - slot_bits)
        self.keys = np.zeros(1 << slot_bits, np.uint64)
        self.places = np.zeros(1 << slot_bits, np.int64)
        self.sizes = np.zeros(1 << slot_bits, np.int32)
        self.room = 2 << slot_bits  # ids held before the cache starts anew
        self.pool, self.used = np.zeros(self.room, np.uint32), 0

    def _learn(self, keys: np.ndarray, merged: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, merged), np.int32, len(merged))
        ids = np.fromiter((i for m in merged for i in m), np.uint32, int(sizes.sum()))
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(len(ids), len(self.pool) // 2), np.uint32)])
        places = self.used + np.cumsum(sizes, dtype=np.int64) - sizes
        self.pool[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        slots = keys >> self.shift
        self.keys[slots], self.places[slots], self.sizes[slots] = keys, places, sizes
        return places, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if self.used > self.room:
            self.keys[:], self.used, self.pool = 0, 0, np.zeros(self.room, np.uint32)
        joined = "".join(texts)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        if not joined:
            return np.zeros(0, np.uint32), lengths
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text_ends = np.cumsum(lengths)
        first = np.zeros(len(points), bool)
        first[(text_ends - lengths)[lengths > 0]] = True
        starts = piece_starts(points, first)
        ends = np.append(starts[1:], len(points))
        keys = span_hashes(points, starts, ends)
        slots = keys >> self.shift
        places, sizes = self.places[slots], self.sizes[slots]
        missing = np.flatnonzero(self.keys[slots] != keys)
        if len(missing):
            new, at, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            spans = zip(starts[missing[at]].tolist(), ends[missing[at]].tolist())
            new_places, new_sizes = self._learn(new, [self.merge(joined[a:b]) for a, b in spans])
            places[missing], sizes[missing] = new_places[back], new_sizes[back]
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        ids = self.pool[np.repeat(places - total[:-1], sizes) + np.arange(total[-1])]
        bounds = total[np.searchsorted(starts, np.concatenate([[0], text_ends]))]
        return ids, np.diff(bounds)
