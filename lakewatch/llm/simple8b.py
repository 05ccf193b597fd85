"""Simple-8b: small integers packed into 64-bit words.

A word's top four bits select how many values it holds and how wide each is;
the other 60 bits hold them, the first value lowest. Values are coded in blocks
that start a new word, so any block can be read by itself. The last selector is
the escape: one value of up to 60 bits.
"""

from __future__ import annotations

import numpy as np

#: (values, bits of each) of selectors 1, 2, ...; selector 0 is not used.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
#: Values in a block.
BLOCK = 256


def block_sizes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of the blocks of consecutive lists, and how many blocks each list has."""
    blocks = -(-counts // BLOCK)
    sizes = np.full(int(blocks.sum()), BLOCK, np.int64)
    last = np.cumsum(blocks)[counts > 0] - 1
    sizes[last] = (counts - (blocks - 1) * BLOCK)[counts > 0]
    return sizes, blocks


def pack(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code lists of ``counts`` values laid end to end.

    Returns the words, the index of each block's first word, and how many blocks each list has.
    """
    n = len(values)
    sizes, blocks = block_sizes(counts)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    if not n:
        return np.zeros(0, np.uint64), starts, blocks
    if int(values.max()) >> 60:
        raise ValueError("a value needs more than 60 bits")
    place = np.arange(n)
    room = np.repeat(ends, sizes) - place  # values left in the block
    # Bits that each value needs; blocks stand 60 zeros apart, so that no word looks into the next block.
    padded = place + 60 * np.repeat(np.arange(len(sizes)), sizes)
    needs = np.zeros(n + 60 * len(sizes), np.uint8)
    needs[padded] = np.frexp(values.astype(np.float64))[1]
    selector = np.full(len(needs), len(LAYOUTS), np.uint8)
    widest, span = needs, 1  # of the next span values
    for s in range(len(LAYOUTS) - 1, 0, -1):
        count, bits = LAYOUTS[s - 1]
        widest = np.maximum(widest[: len(widest) - (count - span)], widest[count - span :])
        span = count
        np.copyto(selector[: len(widest)], s, where=widest <= bits)
    selector = selector[padded]
    taken = np.array([0, *(c for c, _ in LAYOUTS)])[selector]
    follows = place + np.minimum(taken, room)
    # All blocks advance together, a word at a time.
    opens, at, until = np.zeros(n, bool), starts, ends
    while len(at):
        opens[at] = True
        at = follows[at]
        more = at < until
        at, until = at[more], until[more]
    heads = np.flatnonzero(opens)
    words = selector[heads].astype(np.uint64) << np.uint64(60)
    for s, (count, bits) in enumerate(LAYOUTS, 1):
        own = np.flatnonzero(selector[heads] == s)
        held = np.minimum(count, room[heads[own]])
        for k in range(count if len(own) else 0):
            has = own[held > k]
            words[has] |= values[heads[has] + k].astype(np.uint64) << np.uint64(k * bits)
    return words, np.searchsorted(heads, starts), blocks


def unpack(words: np.ndarray, first_words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of consecutive blocks, by each one's first word and its number of values."""
    out = np.zeros(int(sizes.sum()), np.uint64)
    if not len(out):
        return out
    selector = (words >> np.uint64(60)).astype(np.int64)
    taken = np.array([0, *(c for c, _ in LAYOUTS)])[selector]
    total = np.cumsum(taken) - taken
    of = np.searchsorted(first_words, np.arange(len(words)), side="right") - 1
    ends = np.cumsum(sizes)
    place = total - total[first_words][of] + (ends - sizes)[of]
    until = ends[of]
    for s, (count, bits) in enumerate(LAYOUTS, 1):
        own = np.flatnonzero(selector == s)
        mask = np.uint64((1 << bits) - 1)
        for k in range(count if len(own) else 0):
            has = own[place[own] + k < until[own]]
            out[place[has] + k] = words[has] >> np.uint64(k * bits) & mask
    return out
