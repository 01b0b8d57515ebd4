"""Packing documents into sequences of equal length along a Hilbert curve.

A document's tokens, hashed into a fixed number of dimensions and projected
to three, give a point; close points hold alike texts.  Documents are ordered
by the position of their point on a Hilbert curve through that space and laid
end to end in that order, so a sequence holds neighbours.  The line of tokens
is cut at every full sequence, and what is left at the end of a partition is
cut into sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxtwin.llm.tokenizers import word_encoder
from wxtwin.llm.words import in_chunks, mix

DIMENSIONS = 3
BITS = 16                  # per dimension, of the curve's grid
HASHED = 4096              # dimensions of the hashed document vector
SAMPLE_PER_PARTITION = 100
PARTITION_BYTES = 128 << 20

_PROJECTION = np.random.default_rng(0).normal(size=(HASHED, DIMENSIONS))


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with integer coordinates below
    ``2**bits`` (one row a point), all bits of which fit 63 bits."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    # From coordinates to the transposed index: undo, from the highest bit on,
    # the reflections and exchanges of axes of each level of the curve.
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            high = (x[i] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


def curve_keys(ids: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Order of documents on the curve from their token ids.  The low bits
    hash the document's id, so equal texts do not all share one key."""
    places = _PROJECTION[mix(ids.astype(np.uint64)) % np.uint64(HASHED)]
    sums = np.concatenate([np.zeros((1, DIMENSIONS)), np.cumsum(places, axis=0)])
    mean = np.diff(sums[bounds], axis=0) / np.maximum(np.diff(bounds), 1)[:, None]
    grid = np.minimum((np.tanh(4 * mean) + 1) / 2 * (1 << BITS), (1 << BITS) - 1)
    spare = 63 - DIMENSIONS * BITS
    return hilbert_key(grid) << spare | (mix(doc_ids.astype(np.uint64)) >> np.uint64(64 - spare)).astype(np.int64)


def _encoded(docs: DataFrame, vocabulary: str, end_id: int, bounds: np.ndarray | None) -> DataFrame:
    """``key``, and if partition bounds are given, the partition and the ids
    of every document with ``end_id`` at the end."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for b in batches:
            doc_ids = b.column("doc_id").cast(pa.int64())
            for i, t in in_chunks(b.column("text")):
                ids, at = encoder.encode(t)
                mine = doc_ids[i:i + t.count]
                keys = curve_keys(ids, at, mine.fill_null(0).to_numpy())
                columns = {"key": keys}
                if bounds is not None:
                    wide = encoder.tokenizer.get_vocab_size() > 1 << 16
                    ids = np.insert(ids, at[1:], end_id).astype("<u4" if wide else "<u2").tobytes()
                    width = 4 if wide else 2
                    at = (at + np.arange(len(at))) * width
                    columns |= {"part": np.searchsorted(bounds, keys).astype(np.int32), "doc_id": mine,
                                "width": np.full(t.count, width, dtype=np.int32),
                                "ids": pa.array([ids[s:e] for s, e in zip(at[:-1], at[1:])], pa.binary())}
                yield pa.RecordBatch.from_pydict(columns)
    return docs.select("doc_id", "text").mapInArrow(
        encode, "key long" if bounds is None else "key long, part int, doc_id long, width int, ids binary")


class _Line:
    """Cuts the documents of one partition into pieces of sequences."""

    def __init__(self, length: int, part: int):
        self.length, self.sequence, self.used = length, part << 32, 0
        self.open: list[tuple] = []       # pieces of the sequence being filled
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray, start: int = 0, total: int | None = None) -> None:
        total, at = len(ids) if total is None else total, 0
        while at < len(ids):
            n = min(self.length - self.used, len(ids) - at)
            self.open.append((self.sequence, self.used, doc_id, start + at, n, total, ids[at:at + n]))
            at, self.used = at + n, self.used + n
            if self.used == self.length:
                self.close()

    def close(self) -> None:
        self.done += self.open
        self.open, self.used, self.sequence = [], 0, self.sequence + 1

    def finish(self) -> None:
        """Lay what is left anew in sequences of powers of two."""
        left, rest, full = self.open, self.used, self.length
        self.open, self.used = [], 0
        for _, _, doc_id, start, n, total, ids in left:
            at = 0
            while at < n:
                if not self.used:
                    self.length = 1 << rest.bit_length() - 1
                take = min(self.length - self.used, n - at)
                self.add(doc_id, ids[at:at + take], start + at, total)
                at, rest = at + take, rest - take
        self.length = full

    def take(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        c = list(zip(*rows)) or [()] * 7
        return pa.RecordBatch.from_arrays(
            [*(pa.array(x, pa.int64()) for x in c[:6]),
             pa.array([i.astype("<u4").tobytes() for i in c[6]], pa.binary())],
            names=["sequence_id", "offset", "doc_id", "start", "length", "doc_tokens", "ids"])


def packed(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id`` and ``text``).

    ``vocabulary`` is the JSON text of a word-level BPE vocabulary; each
    document is followed by ``end_id``.  Returns one row per piece of a
    document: ``sequence_id``, ``offset`` in the sequence, ``doc_id``,
    ``start`` in the document, ``length``, ``doc_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers.  A null or empty text is the end
    id alone, a null ``doc_id`` stays null, repeated rows are packed each, and an empty table gives an
    empty one.  A text of any length is cut like others.

    There are as many partitions as the session shuffles into, and more where they
    would hold over ``PARTITION_BYTES`` of text.  Their bounds come from the keys of
    a sample of the documents, some for each partition; they only balance them.
    """
    spark = docs.sparkSession
    n, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil((size or 0) / PARTITION_BYTES))
    share = min(1.0, SAMPLE_PER_PARTITION * parts / max(1, n))
    keys = np.sort([r["key"] for r in _encoded(docs.sample(share, seed=0), vocabulary, end_id, None).collect()])
    bounds = keys[np.arange(1, parts) * len(keys) // parts] if len(keys) else keys

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line = None
        for b in batches:
            for part, doc_id, width, ids in zip(*(b.column(c).to_pylist() for c in ("part", "doc_id", "width")),
                                                b.column("ids")):
                line = line or _Line(length, part)
                line.add(doc_id, np.frombuffer(ids.as_buffer(), dtype=f"<u{width}"))
            if line:
                yield line.take()
        if line:
            line.finish()
            yield line.take()

    return (_encoded(docs, vocabulary, end_id, bounds).repartitionById(parts, F.col("part"))
            .sortWithinPartitions("key", "doc_id")
            .mapInArrow(cut, "sequence_id long, offset long, doc_id long, start long, length long, "
                             "doc_tokens long, ids binary"))
