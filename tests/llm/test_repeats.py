"""Repeated strings against a table of all strings of the wanted length."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from wxtwin.llm import repeats
from wxtwin.llm.common_strings import repeated_starts


def plain_removal(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[j:j + length] for _, t in texts for j in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for j in range(len(t) - length + 1):
            if seen[t[j:j + length]] > 1:
                gone[j:j + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((i, len(t), sum(gone), runs, sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return Counter(out)


def test_repeated_starts():
    rng = random.Random(5)
    for _ in range(150):
        alphabet = rng.choice([b"a", b"ab", b"abc\0", bytes(range(256))])
        strings = [bytes(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(rng.randint(1, 6))]
        strings += [s[3:] for s in strings[:2]]
        length, places, begin = rng.choice([1, 2, 5, 8, 20]), defaultdict(list), 0
        for s in strings:
            for i in range(len(s) - length + 1):
                places[s[i:i + length]].append(begin + i)
            begin += len(s) + 1
        want = sorted(p for found in places.values() if len(found) > 1 for p in found)
        assert repeated_starts(strings, length).tolist() == want


@pytest.mark.parametrize("limit", [1_000_000, 60])
def test_small_texts(spark, scratch, monkeypatch, limit):
    """With the low limit, most anchors are crowded and cut anew."""
    monkeypatch.setattr(repeats, "MAX_ANCHOR_BYTES", limit)
    monkeypatch.setattr(repeats, "GROUP_BYTES", 300)
    monkeypatch.setattr(repeats, "MAX_PIECE", 7)
    rng = random.Random(limit)
    passage = "a passage that many of the made-up texts quote, é included"
    rows = [(0, None), (1, ""), (2, "short"), (3, "x" * 300), (4, passage), (5, passage), (None, passage), (5, "abc" * 50)]
    rows += [(10 + i, "".join(rng.choices("abcdefgh ", k=rng.randint(0, 50))) + passage[rng.randint(0, 20):rng.randint(30, 60)]
              + "".join(rng.choices("ab", k=rng.randint(0, 50)))) for i in range(60)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, data int")
    got = Counter(map(tuple, repeats.without_repeats(docs, scratch, length=20).collect()))
    assert got == plain_removal(rows, 20)


def test_stored_documents(spark, scratch, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert Counter(map(tuple, repeats.without_repeats(docs, scratch).collect())) == plain_removal(rows, 400)


def test_empty_table(spark, scratch):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0
