"""Byte-level BPE through sentencepiece.

A byte-level vocabulary is a list of byte strings by rank, where merging the
pair with the lowest rank first gives the ids.  A sentencepiece BPE model
merges the pair with the highest score first.  So the vocabulary is written
as such a model directly: each byte string becomes a piece of one character
per byte, scored by its negative rank, and the normaliser is the identity.
Each match of the split pattern is encoded on its own.  Decoding maps pieces
back to their bytes.
"""

from __future__ import annotations

import base64
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxtwin.llm.byte_chars import TO_CHARACTERS

# The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens whose ids a worker process remembers; it starts afresh beyond
# that.  Longer ones are rare and are not kept.
MAX_KNOWN = 400_000
MAX_KNOWN_LENGTH = 64


def read_ranks(lines: str) -> list[bytes]:
    """Byte strings in order of rank from lines of base64 text and rank."""
    pairs = [line.split() for line in lines.splitlines() if line.strip()]
    ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in pairs)
    if [r for r, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without a gap")
    return [piece for _, piece in ranked]


def _field(number: int, kind: int, value: bytes) -> bytes:
    """A protocol buffer field; kind 2 is length-delimited."""
    return bytes([number << 3 | kind]) + (_varint(len(value)) if kind == 2 else b"") + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def sentencepiece_model(ranked: list[bytes]) -> bytes:
    """A serialized sentencepiece BPE model whose piece ids are the ranks.
    The unknown piece that every model needs comes last."""
    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, 2, _field(1, 2, text.encode()) + _field(2, 5, struct.pack("<f", score))
                      + _field(3, 0, _varint(kind)))
    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(p.decode("latin-1").translate(TO_CHARACTERS), -rank, normal)
              for rank, p in enumerate(ranked)]
    trainer = _field(3, 0, _varint(bpe)) + _varint(40 << 3) + _varint(len(ranked))
    normaliser = (_field(1, 2, b"identity") + _field(3, 0, b"\0") + _field(4, 0, b"\0")
                  + _field(5, 0, b"\0"))
    return (b"".join(pieces) + piece("<unk>", 0.0, unknown) + _field(2, 2, trainer)
            + _field(3, 2, normaliser))


class _Known(dict):
    """Ids of each pre-token, as 32-bit integers in a byte string, which takes
    much less memory than a list; a new one is encoded when asked for."""

    def __init__(self, model: bytes):
        super().__init__()
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, token: str) -> bytes:
        ids = np.array(self.encode(token.encode().decode("latin-1").translate(TO_CHARACTERS)),
                       dtype=np.int32).tobytes()
        if len(token) <= MAX_KNOWN_LENGTH:
            self[token] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for a vocabulary given by its ranks file."""

    def __init__(self, ranks: str):
        self.pieces = read_ranks(ranks)
        self.known = _Known(sentencepiece_model(self.pieces))
        self.split = regex.compile(PATTERN).findall

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers."""
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, self.split(text)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


@lru_cache(maxsize=1)
def byte_bpe(ranks: str) -> ByteBpe:
    """The worker process's encoder for a vocabulary (its file's text)."""
    return ByteBpe(ranks)


def encoded(text: F.Column, ranks: str) -> F.Column:
    """Column with the ids of a text; a null text is empty."""
    def encode(texts: pa.Array) -> pa.Array:
        bpe = byte_bpe(ranks)
        found = [bpe.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))
    return F.arrow_udf(encode, T.ArrayType(T.IntegerType())).asNondeterministic()(text)


def decoded(ids: F.Column, ranks: str) -> F.Column:
    """Column with the bytes that ids stand for; null for null."""
    def decode(rows: pa.Array) -> pa.Array:
        bpe = byte_bpe(ranks)
        return pa.array([bpe.decode(r.values.to_numpy().tolist()) if r.is_valid else None
                         for r in rows], pa.binary())
    return F.arrow_udf(decode, T.BinaryType()).asNondeterministic()(ids)
