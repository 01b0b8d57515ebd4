"""Alignment of two tokenizers against a plain reading of the libraries' tokens."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from wxtwin.llm.alignment import token_alignment
from wxtwin.llm.byte_chars import byte_characters

# Made-up texts: control strings, characters the second model replaces, long runs.
TEXTS = [None, "", "the quick brown fox", "the quick brown fox", "It's  12³ ½ naïve!!\n\n  don't </s> <s>",
         "a▁b", "日本語 🙂 <|endoftext|> <0x41>", " lead and trail ", "x" * 3000, " " * 20_000 + "x", "x\x00\x1c\x85\xa0y",
         "the fox " * 900, "\n"]


def plain_measures(texts, first, second):
    a_model = Tokenizer.from_file(first)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=second)
    to_byte = {c: b for b, c in enumerate(byte_characters())}

    def ends(spelled):
        at, out = 0, []
        for s in spelled:
            at += len(s)
            out.append(at)
        return out

    rows, counts = [], Counter()
    for text in texts:
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(to_byte[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, b_model.id_to_piece(i)) for i in b)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            rows.append(None)
            continue
        ends_a, ends_b = ends(a_bytes), ends(b_bytes)
        links, groups, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            m, n = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:m])) + "|" + ",".join(map(str, b[j:n])))
            links.append((a[m - 1], b[n - 1]))
            i, j = m, n
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (r[0], r[1], len(r[2]), len(r[3]), sum(counts[x] == best[x[1]] for x in r[3]),
             sum(counts[x] for x in r[3]), sha256(";".join(r[2]).encode()).hexdigest()) for r in rows]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def aligned(spark, files, docs, work_dir):
    with open(files[0], encoding="utf-8") as first, open(files[1], "rb") as second:
        return token_alignment(docs, first.read(), second.read(), work_dir)


def test_measures_equal_a_plain_reading(spark, files, scratch):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, copies int")
    got = [tuple(r)[1:] for r in aligned(spark, files, docs, scratch).orderBy("doc_id").collect()]
    assert got == plain_measures(TEXTS, *files)


def test_rare_pairs_and_ids_that_repeat(spark, files, scratch, data_root, monkeypatch):
    monkeypatch.setattr("wxtwin.llm.alignment.FREQUENT_SHARE", 20)
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    rows = docs.collect()
    want = [(r.doc_id, *m) for r, m in zip(rows, plain_measures([r.text for r in rows], *files), strict=True)]
    got = [tuple(r) for r in aligned(spark, files, docs, scratch).collect()]
    assert Counter(got) == Counter(want)


def test_empty_table(spark, files, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert aligned(spark, files, docs, scratch).count() == 0
