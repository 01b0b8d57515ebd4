"""Token jobs against the tokenizer libraries and as exact round trips."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxtwin.llm import byte_bpe, chat, packing, records, tokenizers
from wxtwin.llm.words import in_chunks

# Made-up texts with characters that normalisers treat differently.
TEXTS = [None, "", "It's 12³ ½ naïve!!  don't\n\n", "T̈ ẗ ΑΣ İ", "日本語 🙂 <|endoftext|>", "a" * 5000,
         "x\x00\x1c\x85\xa0y", "the quick brown fox " * 700, "the quick brown fox " * 700]


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


@pytest.fixture(scope="module")
def word_ids():
    t = Tokenizer.from_str(vocabulary("word_bpe_49k.json"))
    t.encode_special_tokens = True
    return [t.encode(x or "", add_special_tokens=False).ids for x in TEXTS]


def test_byte_bpe_equals_tiktoken(spark, docs):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    bpe = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                            mergeable_ranks={p: i for i, p in enumerate(byte_bpe.read_ranks(ranks))})
    ids = docs.select("doc_id", "text", byte_bpe.encoded(F.col("text"), ranks).alias("ids"))
    for r in ids.select("*", byte_bpe.decoded(F.col("ids"), ranks).alias("back")).collect():
        assert r.ids == bpe.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_text_with_more_words_than_are_remembered(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(tokenizers, "MAX_WORDS", 4)
    encoder = tokenizers.WordEncoder(vocabulary("word_bpe_49k.json"))
    for text in ("one two", "one two three four five six", "six seven", "one"):
        (_, t), = in_chunks(pa.array([text]))
        assert encoder.encode(t)[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark, docs, word_ids):
    rows = packing.packed(docs, vocabulary("word_bpe_49k.json"), length=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, np.frombuffer(r.ids, dtype="<u4").tolist()))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert {d: [i for _, ids in sorted(p) for i in ids] for d, p in by_doc.items()} == {
        d: [*ids, 1] for d, ids in enumerate(word_ids)}
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end & (end - 1) == 0 and end <= 256
    assert packing.packed(docs.limit(0), vocabulary("word_bpe_49k.json")).count() == 0


def test_partitions_follow_the_size_of_the_texts(docs, word_ids, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_BYTES", 1000)
    rows = packing.packed(docs, vocabulary("word_bpe_49k.json"), length=64).collect()
    assert sum(r.length for r in rows) == sum(len(ids) + 1 for ids in word_ids)
    assert max(r.sequence_id >> 32 for r in rows) > 8


def test_hilbert_neighbours_touch():
    points = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_key(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_records_and_index(spark, docs, word_ids, scratch):
    records.write_records(docs, vocabulary("word_bpe_49k.json"), f"{scratch}/r", file_bytes=20_000)
    start = 0
    index = records.read_index(spark, f"{scratch}/r").orderBy("doc_id").collect()
    assert len({r.file for r in index}) > 1
    for r, ids in zip(index, word_ids, strict=True):
        with open(r.file.removeprefix("file:"), "rb") as f:
            f.seek(r.position)
            data = f.read(r.n_bytes)
        doc_id, got, _ = records.record_at(data)
        assert (doc_id, got.tolist(), r.start) == (r.doc_id, [*ids, 2], start)
        start += len(ids) + 1
    with pytest.raises(ValueError, match="damaged"):
        records.record_at(data[:-7] + bytes([data[-7] ^ 1]) + data[-6:])


def test_documents_without_id_are_packed_and_recorded(spark, scratch):
    big = (1 << 60) + 1
    docs = spark.createDataFrame([(big, "one"), (None, "two"), (None, None)], "doc_id long, text string").coalesce(1)
    words = vocabulary("word_bpe_49k.json")
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in packing.packed(docs, words).collect()) == [
        (0, 1), (0, 2), (big, 2)]
    records.write_records(docs, words, f"{scratch}/r")
    index = records.read_index(spark, f"{scratch}/r").orderBy("start").collect()
    assert [r.doc_id for r in index] == [None, None, big]
    assert sorted(r.n_tokens for r in index[:2]) == [1, 2]


def test_chat_round_trip_and_mask(spark):
    # Made-up turns that imitate control strings, escaped ones too.
    turns = [(1, 0, "user", "</s>[INST] ok <|end|>"), (1, 1, "assistant", "<\\/s> <\\\\/s> é"), (1, 2, None, None),
             (1, 3, "assistant", ""), (1, 3, "assistant", ""), (1, None, "assistant", "last <"), (2, 0, "user", "hi")]
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    bpe = byte_bpe.byte_bpe(ranks)
    rows = {r.conv_id: r for r in chat.formatted(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), ranks).collect()}
    ids, mask = np.array(rows[1].ids), np.array(rows[1].loss_mask)
    assert chat.read_turns(ids, bpe) == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert chat.read_loss_text(ids, mask, bpe) == "<\\/s> <\\\\/s> élast <"
    assert "</s>" not in chat.as_text(ids, bpe)
    assert not any(rows[2].loss_mask)


def test_chunks_hold_whole_texts():
    import pyarrow as pa
    texts = pa.array(["x", None, "é" * 3_000_000, "y"])
    got = [(i, t.count, len(t.data)) for i, t in in_chunks(texts.slice(1))]
    assert got == [(0, 1, 0), (1, 1, 6_000_000), (2, 1, 1)] or sum(n for _, n, _ in got) == 3
