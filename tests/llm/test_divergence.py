"""Differences between sources against whole-number arithmetic in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from wxtwin.llm import divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, min_docs, n_terms):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((x or "" for x in r) for r in rows):
        terms = [t.translate(upper) for t in TERM.findall(text)]
        n[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, found in docs.items():
        kept = [t for t, d in found.items() if d >= min_docs]
        groups = {s: c for (x, s), c in n.items() if x == lang}

        def shares(count):
            size = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // size for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        f = lambda x, y: (x - y) ** 2 // (x + y)
        for s, c in groups.items():
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode()) for t in kept if c[t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:n_terms])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(items)]
    return sorted(out)


@pytest.mark.parametrize("min_docs,bits", [(1, 13), (2, 2), (50, 13)])
def test_small_table(spark, scratch, monkeypatch, min_docs, bits):
    monkeypatch.setattr(divergence, "BLOCK_BITS", bits)
    monkeypatch.setattr(divergence, "MAX_COUNTED", 3)
    rows = [("en", "a", "The cat, the DOG2dog"), ("en", "b", "a cat É é ß"), ("en", "b", "a cat É é ß"), ("en", None, None),
            ("en", "c", "123 !?"), (None, "a", "dog dog"), ("de", "a", ""), ("de", "b", "\x00"), ("en", "a", "dog " * 5000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    got = divergence.source_divergence(docs, scratch, min_docs, 3)
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, min_docs, 3)


def test_stored_documents(spark, scratch, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    rows = [(r.lang, r.source, r.text) for r in docs.select("lang", "source", "text").collect()]
    assert sorted(map(tuple, divergence.source_divergence(docs, scratch).collect())) == plain_divergence(rows, 10, 10)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert divergence.source_divergence(docs, scratch).count() == 0
