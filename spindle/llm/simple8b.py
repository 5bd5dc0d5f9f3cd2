"""Simple-8b: unsigned integers packed into 64-bit words, for arrays of token ids.

The top four bits of a word select how many values of which width fill the other
sixty. Values are packed in blocks of ``BLOCK``; the index of each block's first word
precedes the words, so blocks decode independently and all at once in NumPy.

Layout (little-endian): magic ``S8B1``, uint32 number of values, uint32 word index of
every block and of the end, then the words. Values of more than 60 bits are escaped:
selector 0, then the value itself as a whole word.
"""

from __future__ import annotations

import numpy as np

MAGIC = b"S8B1"
BLOCK = 240  # a multiple of most counts below, so that few words are padded
# Values per word and bits per value, by selector from 1 on.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12),
           (4, 15), (3, 20), (2, 30), (1, 60)]
ROW = BLOCK + LAYOUTS[0][0]  # a block and room for the padding of its last word


def _widths(values: np.ndarray) -> np.ndarray:
    high = (values >> np.uint64(32)).astype(np.float64)
    low = (values & np.uint64(0xFFFFFFFF)).astype(np.float64)
    return np.where(high > 0, np.frexp(high)[1] + 32, np.frexp(low)[1]).astype(np.uint8)


def pack(values: np.ndarray) -> bytes:
    """``values`` (any unsigned integers) in the layout above."""
    n = len(values)
    blocks = -(-n // BLOCK)
    padded = np.zeros((blocks, ROW), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:n] = values
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    widths, padded = _widths(padded.ravel()), padded.ravel()
    stops = np.arange(blocks) * ROW + BLOCK
    if n % BLOCK:
        stops[-1] += n % BLOCK - BLOCK
    at, block = np.arange(blocks) * ROW, np.arange(blocks)
    starts, selectors, owners = [], [], []
    while len(at):
        # the longest run from each block's position that some layout can hold
        selector = np.zeros(len(at), np.int64)
        fits, widest, seen = np.arange(len(at)), np.zeros(len(at), np.uint8), 0
        for code in range(len(LAYOUTS), 0, -1):
            count, bits = LAYOUTS[code - 1]
            for j in range(seen, count):
                widest = np.maximum(widest, widths[at[fits] + j])
            seen = count
            ok = widest <= bits
            fits, widest = fits[ok], widest[ok]
            if not len(fits):
                break
            selector[fits] = code
        starts.append(at)
        selectors.append(selector)
        owners.append(block)
        at = at + np.array([1] + [c for c, _ in LAYOUTS])[selector]
        open_ = at < stops[block]
        at, block = at[open_], block[open_]
    if not starts:
        return MAGIC + np.zeros(2, "<u4").tobytes()
    start, selector, owner = map(np.concatenate, (starts, selectors, owners))
    order = np.argsort(start, kind="stable")
    start, selector, owner = start[order], selector[order], owner[order]
    size = np.where(selector == 0, 2, 1)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    escaped = selector == 0
    words[place[escaped] + 1] = padded[start[escaped]]
    for code, (count, bits) in enumerate(LAYOUTS, 1):
        mine = np.flatnonzero(selector == code)
        if len(mine):
            word = np.full(len(mine), code << 60, np.uint64)
            for j in range(count):
                word |= padded[start[mine] + j] << np.uint64(j * bits)
            words[place[mine]] = word
    offsets = np.concatenate([place[np.searchsorted(owner, np.arange(blocks))], [len(words)]])
    return MAGIC + np.array([n], "<u4").tobytes() + offsets.astype("<u4").tobytes() + words.astype("<u8").tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The values of ``pack``'s bytes as uint64."""
    if data[:4] != MAGIC:
        raise ValueError("not a Simple-8b payload")
    n = int(np.frombuffer(data, "<u4", 1, 4)[0])
    blocks = -(-n // BLOCK)
    offsets = np.frombuffer(data, "<u4", blocks + 1, 8).astype(np.int64)
    words = np.frombuffer(data, "<u8", int(offsets[-1]), 8 + 4 * (blocks + 1))
    if not n:
        return np.empty(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = _escaped(selector)
    selector[raw] = 0
    counts = np.array([0] + [c for c, _ in LAYOUTS])[selector]
    counts[raw] = 1
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(blocks), np.diff(offsets))
    place = block * ROW + before - before[offsets[:-1]][block]
    out = np.zeros(blocks * ROW, np.uint64)
    out[place[raw]] = words[raw]
    for code, (count, bits) in enumerate(LAYOUTS, 1):
        mine = np.flatnonzero(selector == code)
        if len(mine):
            mask, word, at = np.uint64((1 << bits) - 1), words[mine], place[mine]
            for j in range(count - 1, -1, -1):
                out[at + j] = (word >> np.uint64(j * bits)) & mask
    return out.reshape(blocks, ROW)[:, :BLOCK].ravel()[:n]


def _escaped(selector: np.ndarray) -> np.ndarray:
    """Which words hold a raw value: each follows a word with selector 0 that is not raw."""
    raw = np.zeros(len(selector), bool)
    for i in np.flatnonzero(selector == 0):
        if not raw[i]:
            raw[i + 1] = True
    return raw
