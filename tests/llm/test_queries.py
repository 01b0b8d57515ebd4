"""Digests and counts of the stored-table jobs, against plain Python and the
tokenizer libraries."""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.test_secrets import base_spans, made_up_texts
from tests.llm.test_text_counts import ODD, counted
from wxtwin.llm import byte_bpe, queries

TEXTS = [*ODD, "the quick brown fox " * 900, "It's 12³ naïve!!  don't\n\n", "</s> <|endoftext|>", *made_up_texts()[-60:]]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def hexdigest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    docs = [(3 * i + 1, t, "en" if i % 3 else None) for i, t in enumerate(TEXTS)]
    rng = np.random.default_rng(3)
    # Made-up vectors with ties, and rows that take no part.
    vectors = [(i, rng.integers(-3, 4, 8).astype("f4").tolist()) for i in range(160)]
    vectors[50] = (50, None)
    vectors[7] = (7, [None] + [1.0] * 7)
    vectors[8] = (8, [float("nan")] + [1.0] * 7)
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(d[0], 1) for d in docs[::2]], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    return root, {d[0]: d[1] for d in docs}, dict(vectors)


@pytest.fixture(scope="module")
def word_tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.encode_special_tokens = True
    return found


def test_document_quality(spark, tables):
    root, texts, _ = tables
    rows = queries.document_quality(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, *others = counted(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n_words, *others)
        assert r.base_failed == (n_words < 50 or 100 * r.n_repeat_words > 50 * n_words)
        assert not (r.base_failed and r.kept)


def test_byte_token_digests(spark, tables):
    root, texts, _ = tables
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
    bpe = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in queries.byte_token_digests(spark, root).collect():
        ids = bpe.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hexdigest(" ".join(map(str, ids))), hexdigest(texts[r.doc_id] or ""))


def test_packed_documents(spark, tables, word_tokenizer):
    root, texts, _ = tables
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, root).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert by_doc.keys() == texts.keys()
    for doc_id, pieces in by_doc.items():
        ids, at = [*word_tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), crc(ids[at:at + p.length]))
            at += p.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048


def test_token_records(spark, tables, word_tokenizer):
    root, texts, _ = tables
    at = 0
    for r in sorted(queries.token_records(spark, root).collect(), key=lambda r: r.doc_id):
        ids = [*word_tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), crc(ids))
        at += len(ids)


def test_nearest_vectors(spark, tables):
    root, _, vectors = tables
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items()
             if v and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, k, i, -s) for k, (s, i) in enumerate(scores[:5], 1)}
    rows = queries.nearest_vectors(spark, root).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in rows} == want and len(rows) == len(want)


def test_document_secrets(spark, tables):
    root, texts, _ = tables
    rows = queries.document_secrets(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = base_spans(texts[r.doc_id])
        assert r.base_sha256 == hexdigest(",".join(base))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in base) for k in ("assign", "access", "hex")]


def test_conversation_digests(spark):
    # Made-up chat turns with control strings, some escaped before.
    turns = [(1, 1, "assistant", "b</s>[INST] ok"), (1, 0, "user", "a"), (1, 2, "assistant", "<\\/s>é"), (2, 0, "user", None)]
    got = {r.conv_id: r for r in queries.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    loss = "b</s>[INST] ok<\\/s>é"
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, len(loss), hexdigest(loss))
    assert got[1].turns_sha256 == hexdigest("user\na\nassistant\nb</s>[INST] ok\nassistant\n<\\/s>é\n")
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (1, hexdigest("user\n\n"), 0)
