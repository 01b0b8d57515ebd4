"""Conversations as token sequences with a loss mask.

Each turn is ``<|turn|>`` role ``<|text|>`` text ``<|end|>``.  The three marks
are reserved ids outside the vocabulary; roles and texts are encoded on their
own, so no token spans a mark.  The mask is the running sum of +1 where an
assistant's text begins and -1 where it ends.

A text may hold a control string, of this template or of another that reads
the text later.  It is escaped by a backslash after its first character:
``</s>`` becomes ``<\\/s>``, and one that is already so written gets one
backslash more, so the text can be restored exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxtwin.llm.byte_bpe import ByteBpe, byte_bpe, encoded

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKS = (TURN, TEXT, END)
# Control strings of chat templates.
CONTROL = (*MARKS, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>",
           "<|startoftext|>", "<|system|>", "<|user|>", "<|assistant|>")
_ESCAPE = "|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL)
_UNESCAPE = re.compile("|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in CONTROL))


def escaped(text: F.Column) -> F.Column:
    """Column with control strings in ``text`` escaped; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"(?={_ESCAPE})(.)", r"$1\\")


def unescaped(text: str) -> str:
    return _UNESCAPE.sub(lambda m: m[0][0] + m[0][2:], text)


def formatted(turns: DataFrame, ranks: str) -> DataFrame:
    """One sequence per conversation: ``conv_id``, ``ids`` and ``loss_mask``
    (1 where a token counts for the loss).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``ranks`` is
    the text of a byte-level vocabulary's ranks file.  Turns are ordered by
    ``turn``, null last, and equal ones by role and text; repeated rows are
    turns of their own.  A null role or text is empty.
    """
    first_mark = len(byte_bpe(ranks).pieces)
    segments = (turns.select("conv_id", "turn", "role", "text", escaped(F.col("role")).alias("r"),
                             escaped(F.col("text")).alias("t"))
                .select("conv_id", "turn", "role", "text", encoded(F.col("r"), ranks).alias("role_ids"),
                        encoded(F.col("t"), ranks).alias("text_ids")))

    def splice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(
            b.column("conv_id").to_pylist(), b.column("role").to_pylist(),
            b.column("role_ids"), b.column("text_ids")))
        turn, text, end = (np.array([first_mark + i], dtype=np.int32) for i in range(3))
        for conv_id, mine in groupby(rows, key=lambda r: r[0]):
            parts, steps, at = [], [], 0
            for _, role, role_ids, text_ids in mine:
                parts += [turn, role_ids.values.to_numpy(), text, text_ids.values.to_numpy(), end]
                begin = at + 2 + len(role_ids.values)
                at = begin + len(text_ids.values) + 1
                if role == "assistant":
                    steps.append((begin, at - 1))
            change = np.zeros(at + 1, dtype=np.int8)
            for begin, stop in steps:
                change[begin] += 1
                change[stop] -= 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id], pa.int64()), pa.array([np.concatenate(parts)], pa.list_(pa.int32())),
                 pa.array([np.cumsum(change[:-1], dtype=np.int8)], pa.list_(pa.int8()))],
                names=["conv_id", "ids", "loss_mask"])

    return (segments.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
            .select("conv_id", "role", "role_ids", "text_ids")
            .mapInArrow(splice, "conv_id long, ids array<int>, loss_mask array<tinyint>"))


def read_turns(ids: np.ndarray, bpe: ByteBpe) -> list[tuple[str, str]]:
    """Role and text of each turn of a sequence."""
    marks = np.flatnonzero(ids >= len(bpe.pieces))
    part = [unescaped(bpe.decode(ids[a + 1:b].tolist()).decode()) for a, b in zip(marks[:-1], marks[1:])]
    return list(zip(part[::3], part[1::3]))


def read_loss_text(ids: np.ndarray, mask: np.ndarray, bpe: ByteBpe) -> str:
    """The text whose tokens count for the loss."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
    return "".join(unescaped(bpe.decode(ids[a:b].tolist()).decode()) for a, b in zip(edge[::2], edge[1::2]))


def as_text(ids: np.ndarray, bpe: ByteBpe) -> str:
    """The sequence as text, marks included."""
    n = len(bpe.pieces)
    return b"".join(MARKS[i - n].encode() if i >= n else bpe.pieces[i] for i in ids.tolist()).decode()
