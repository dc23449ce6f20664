"""Word-aligned coding of integers: each 64-bit word holds a 4-bit selector
and as many equally wide values as fit in the other 60 bits."""

from __future__ import annotations

import numpy as np

# Selector: (values in the word, bits of each). Selector 0 is the escape: the
# word after it holds one value of any size.
LAYOUT = {1: (60, 1), 2: (30, 2), 3: (20, 3), 4: (15, 4), 5: (12, 5), 6: (10, 6), 7: (8, 7),
          8: (7, 8), 9: (6, 10), 10: (5, 12), 11: (4, 15), 12: (3, 20), 13: (2, 30), 14: (1, 60)}
ESCAPE = 0


_SMALL = np.array([n.bit_length() for n in range(1 << 17)], dtype=np.uint8)


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    if int(values.max()) < len(_SMALL):
        return _SMALL[values.astype(np.int64)]
    powers = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))
    return np.searchsorted(powers, values, side="right").astype(np.uint8)


def encode(values: np.ndarray) -> np.ndarray:
    """The words of ``values`` (unsigned, up to 64 bits), each as full as the
    values that follow allow. The last word may be filled up with zeros, so
    the reader has to know how many values there are."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64)
    widest = np.concatenate([_widths(values), np.zeros(64, np.uint8)])
    escaped = widest[:n] > 60
    selector = np.full(n, 14, np.uint8)
    covered = 1
    for kind in range(13, 0, -1):
        count, bits = LAYOUT[kind]
        while covered < count:  # the maximum over ``count`` values, from that over fewer
            step = min(covered, count - covered)
            np.maximum(widest[:-step], widest[step:], out=widest[:-step])
            covered += step
        fits = widest[:n] <= bits
        if not fits.any():  # nor do more values of fewer bits
            break
        selector -= fits  # what fits this kind has fitted all before
    selector[escaped] = ESCAPE
    counts = np.array([1] + [LAYOUT[kind][0] for kind in range(1, 15)], np.uint8)[selector].tobytes()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += counts[at]
    starts = np.array(starts)
    kinds = selector[starts]
    place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(kinds == ESCAPE)[:-1]])
    words = np.zeros(len(starts) + int((kinds == ESCAPE).sum()), np.uint64)
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    for kind in np.unique(kinds):
        chosen = kinds == kind
        first, at = starts[chosen], place[chosen]
        if kind == ESCAPE:
            words[at + 1] = values[first]
            continue
        count, bits = LAYOUT[int(kind)]
        word = np.full(len(first), kind, np.uint64) << np.uint64(60)
        for k in range(count):
            word |= padded[first + k] << np.uint64(k * bits)
        words[at] = word
    return words


def decode(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values in ``words``."""
    words = np.asarray(words, dtype=np.uint64)
    kinds = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    if (kinds == ESCAPE).any():  # an escaped value's own top bits may look like a selector
        escapes, at = [], 0
        for position in np.flatnonzero(kinds == ESCAPE).tolist():
            if position >= at:
                escapes.append(position + 1)
                at = position + 2
        raw[escapes] = True
    counts = np.ones(16, np.int64)
    for kind, (count, _) in LAYOUT.items():
        counts[kind] = count
    sizes = np.where(raw, 1, np.where(kinds == ESCAPE, 0, counts[kinds]))
    starts = np.cumsum(sizes) - sizes
    values = np.zeros(int(sizes.sum()) if len(sizes) else 0, np.uint64)
    values[starts[raw]] = words[raw]
    for kind, (count, bits) in LAYOUT.items():
        chosen = (kinds == kind) & ~raw
        if chosen.any():
            first, word = starts[chosen], words[chosen]
            mask = np.uint64((1 << bits) - 1)
            for k in range(count):
                values[first + k] = word >> np.uint64(k * bits) & mask
    return values[:n]
