"""Words, lines and n-grams of many texts at once, as 64-bit hashes.

Words are runs of characters other than space and the control characters
U+0009 to U+000D.  All of these separators are single bytes in UTF-8, so a
batch of texts is cut and hashed as one byte array with numpy, without a
Python object per word.  Equality of hashes stands for equality of text:
with 64 bits, two different n-grams of one corpus of a billion agree with
probability of about 3 %, and within one document practically never.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = bytes([0x20, *range(0x09, 0x0E)])
# Bytes hashed in one step: bounds the temporary arrays, not the texts.
SLICE_BYTES = 1 << 18
CHUNK_BYTES = 2 << 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INV = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_M1, _M2 = _U(0xBF58476D1CE4E5B9), _U(0x94D049BB133111EB)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    h = (h ^ (h >> _U(30))) * _M1
    h = (h ^ (h >> _U(27))) * _M2
    return h ^ (h >> _U(31))


def _byte_codes(lower: bool) -> np.ndarray:
    b = np.arange(256, dtype=np.uint64)
    if lower:
        b[65:91] += _U(32)
    return mix(b + _U(1))


_CODES = {False: _byte_codes(False), True: _byte_codes(True)}
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1024)
        for name, base in (("up", _BASE), ("down", _BASE_INV)):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            _powers[name] = np.multiply.accumulate(p)
    return _powers["up"], _powers["down"]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """Hash of each byte span; spans are ordered and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    codes = _CODES[lower]
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + SLICE_BYTES, side="right")))
        part = data[first:ends[j - 1]]
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(codes[part] * up[:len(part)], out=sums[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((sums[e] - sums[s]) * down[s])
        i = j
    return out


class Texts:
    """Some whole texts as one byte array; ``offsets`` bound the texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.count = len(offsets) - 1

    def spans(self, separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each run free of separators, and per text the
        index of its first run (one more entry than texts)."""
        inside = np.ones(256, dtype=bool)
        inside[list(separators)] = False
        w = np.zeros(len(self.data) + 2, dtype=bool)
        w[1:-1] = inside[self.data]
        cut = np.zeros(len(self.data) + 1, dtype=bool)
        cut[self.offsets] = True
        starts = np.flatnonzero(w[1:-1] & (~w[:-2] | cut[:-1]))
        ends = np.flatnonzero(w[1:-1] & (~w[2:] | cut[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def words(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes, and per text the index of its first word."""
        starts, ends, first = self.spans(SEPARATORS)
        return hash_spans(self.data, starts, ends, lower), first

    def count_bytes(self, table: np.ndarray) -> np.ndarray:
        """Per text, the number of bytes for which ``table`` is true."""
        sums = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(table[self.data], out=sums[1:])
        return np.diff(sums[self.offsets])


def in_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a string array into groups of whole texts of at most ``size`` bytes
    (a longer text stands alone); yields the index of the first text too.
    Null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, bounds, values = texts.buffers()
    offsets = np.frombuffer(bounds, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values else np.empty(0, dtype=np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        j = min(j, n)
        yield i, Texts(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


def ngrams(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words that lie within one text, and the
    index of the text of each."""
    per_text = np.maximum(np.diff(first) - n + 1, 0)
    text = np.repeat(np.arange(len(per_text)), per_text)
    at = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + first[text]
    h = words[at]
    for k in range(1, n):
        h = mix(h * _BASE + words[at + k])
    return h, text
