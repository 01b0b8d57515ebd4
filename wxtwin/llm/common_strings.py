"""Strings of a minimum length that occur more than once in some byte strings.

The suffixes of all strings are sorted, which gives their Burrows-Wheeler
transform.  In it the rows that begin with a string form an interval, and putting
a byte in front of the string maps the interval to another one.  Extending all
strings of one length at a time visits the borders between neighbouring suffixes
by the length of the prefix that the two have in common.  A border that is not
reached below the minimum length lies between two occurrences of a long string.
"""

from __future__ import annotations

import numpy as np

# Symbols of 9 bits that a first sort of the suffixes compares at once.
_PACKED = 7
# Intervals with more rows than this are extended byte by byte of the alphabet,
# smaller ones row by row.
_WIDE = 256


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All whole numbers of some ranges in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def sorted_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, in order of their first ``depth`` symbols at
    least.  A zero ends a string; such ends differ and are in order of place."""
    n = len(symbols)
    key = np.zeros(n, dtype=np.int64)
    padded = np.concatenate([symbols, np.zeros(_PACKED, dtype=symbols.dtype)]).astype(np.int64)
    inside = np.ones(n, dtype=bool)
    for i in range(_PACKED):
        key <<= 9
        key[inside] |= padded[i:i + n][inside]
        inside &= padded[i:i + n] > 0
    ends = np.flatnonzero(symbols == 0)
    string = np.searchsorted(ends, np.arange(n))
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(starts, np.diff(np.append(starts, n)))
    sizes = np.diff(np.append(starts, n))
    done = _PACKED
    while True:
        # Only suffixes whose place is still shared are sorted further.
        tied = sizes > 1
        if not tied.any() or done >= depth:
            return order
        rows = _ranges(starts[tied], sizes[tied])
        at = order[rows]
        after = at + done
        beyond = after > ends[string[at]]
        second = np.where(beyond, string[at], len(ends) + rank[np.minimum(after, n - 1)])
        key = rank[at] * (2 * n + 1) + second
        by = np.argsort(key)
        order[rows], key = at[by], key[by]
        new = np.append(True, key[1:] != key[:-1])
        starts = rows[new]
        sizes = np.diff(np.append(np.flatnonzero(new), len(rows)))
        rank[order[rows]] = np.repeat(starts, sizes)
        done *= 2


def repeated_starts(strings: list[bytes], length: int) -> np.ndarray:
    """Where in the joined strings, each followed by one more byte, a string of
    ``length`` bytes starts that also starts elsewhere; sorted."""
    text = np.frombuffer(b"\0".join([*strings, b""]), dtype=np.uint8).astype(np.uint16) + 1
    text[np.cumsum([len(s) + 1 for s in strings]) - 1] = 0
    n = len(text)
    order = sorted_suffixes(text, length + 1)
    before = text[order - 1]  # the transform; a string's first byte has an end before it
    by_symbol = np.argsort(before, kind="stable")
    keys = before[by_symbol].astype(np.int64) * (n + 1) + by_symbol
    moved = np.empty(n, dtype=np.int64)  # row of the suffix that is longer by the byte before
    moved[by_symbol] = np.arange(n)
    earlier = np.full(n, -1)  # last row above with the same byte before
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    earlier[by_symbol[1:][same]] = by_symbol[:-1][same]

    symbols, counts = np.unique(text[text > 0], return_counts=True)
    ends = np.flatnonzero(text == 0).size
    hi = np.concatenate([np.arange(ends) + 1, ends + np.cumsum(counts)])
    lo = np.append(0, hi[:-1])
    reached = np.zeros(n + 1, dtype=bool)
    reached[hi] = reached[0] = True
    for _ in range(1, length):
        wide = hi - lo > _WIDE
        rows = _ranges(lo[~wide], (hi - lo)[~wide])
        first, last = (np.repeat(x[~wide], (hi - lo)[~wide]) for x in (lo, hi))
        new = (earlier[rows] < first) & (before[rows] > 0)
        rows, last, many = rows[new], last[new], (last - first)[new] > 1
        small = moved[rows] + 1
        small[many] = np.searchsorted(keys, before[rows[many]].astype(np.int64) * (n + 1) + last[many])
        above, below = (np.searchsorted(keys, (symbols.astype(np.int64)[:, None] * (n + 1) + x[wide]).ravel())
                        for x in (lo, hi))
        lo = np.concatenate([moved[rows], above[above < below]])
        hi = np.concatenate([small, below[above < below]])
        fresh = ~reached[hi]
        lo, hi = lo[fresh], hi[fresh]
        if not len(hi):
            break
        reached[hi] = True
    long = np.flatnonzero(~reached[1:n]) + 1
    return np.unique(np.concatenate([order[long - 1], order[long]]))
