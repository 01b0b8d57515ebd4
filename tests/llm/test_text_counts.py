"""Word hashing, quality rules and near duplicates against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxtwin.llm import jaccard, quality_rules
from wxtwin.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts with odd cases: null, empty, blanks, one word, repeats, non-ASCII.
ODD = [None, "", " \n\t", "one", "a b c a b c", "x\nx\n\nx\r\nX", "é ü 😀 #*$ é ü 😀", "a " * 300,
       "word " * 49 + "last", "\x00 \x1c\x85\xa0 b", "w" * 70_000]


def counted(text):
    text = text or ""
    words, seen, repeats = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    grams = list(zip(words, words[1:], words[2:]))
    n = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if n[g] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(covered))


def test_counts_match_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    got = docs.select("doc_id", quality_rules.text_counts(F.col("text")).alias("c")).collect()
    assert {r.doc_id: tuple(r.c)[:5] for r in got} == {i: counted(t) for i, t in enumerate(ODD)}


def test_binomial_bound():
    assert quality_rules.binomial_upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01)
    assert quality_rules.binomial_upper_bound(5, 5, 0.05) == 1.0
    # At the bound, so few errors have just the allowed probability.
    p = quality_rules.binomial_upper_bound(2, 50, 0.01)
    below = (1 - p) ** 50 + 50 * p * (1 - p) ** 49 + 1225 * p ** 2 * (1 - p) ** 48
    assert below == pytest.approx(0.01)


def test_rules_keep_clashing_columns_and_reject_junk(spark):
    rng = random.Random(1)
    words = ["w" + "".join(rng.choices("abcdefgh", k=6)) for _ in range(900)]
    # Made-up documents: every tenth is full of symbols.
    rows = [(i, " ".join(w + ("%%%" if i % 10 == 0 else "") for w in rng.sample(words, 80)),
             "en" if i % 2 else None, "mine") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(2000)], "doc_id long, quality int")
    out = quality_rules.judged(docs, labels)
    assert out.select("row.*").columns == docs.columns
    assert {r.row.doc_id for r in out.where("NOT kept").collect()} == set(range(0, 2000, 10))
    assert quality_rules.judged(docs.limit(0), labels).count() == 0


def components(nodes, edges):
    edges = [(a, b) for a, b in edges if a != b]
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("edges", [[(i, i + 1) for i in range(40)], [(7, 7)], [], [(9, 1), (9, 4), (1, 9), (2, 3)]])
def test_connected_components(spark, scratch, edges):
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), f"{scratch}/c").collect()
    assert {r.node: r.component for r in got} == components({n for a, b in edges if a != b for n in (a, b)}, edges)


def test_near_duplicates_match_all_pairs(spark, scratch):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    texts = list(ODD)
    for size in (6, 12, 40, 150, 400):
        for _ in range(4):
            base = rng.choices(words, k=size)
            for edits in (0, 0, 1, 1, 2, 3, size // 40, size // 25):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = rng.choice(words)
                texts.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
    sets = []
    for t in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
             if i < j and a and 100 * len(a & b) >= 85 * len(a | b)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = jaccard.near_duplicates(docs, f"{scratch}/near").collect()
    assert {r.doc_id: r.component_id for r in got} == components(range(len(texts)), links)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in enumerate(sets)}
    assert len({r.component_id for r in got}) < len(texts) - 40


def test_long_near_copies_are_compared_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(jaccard, "PART", 1000)
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    # Made-up near copies of a long text, and a text of its own.
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join([*words[:50 * i], "x", *words[50 * i:]]) for i in range(20)] + ["y " * 3 + "z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs, f"{scratch}/near").collect()}
    assert got == {i: 0 for i in range(20)} | {20: 20}
    distinct = spark.read.parquet(f"{scratch}/near/distinct").where("n_shingles > 1000")
    groups = distinct.select(F.col("set_id").alias("node"), F.lit(1).cast("long").alias("component"))
    tasks = (jaccard.dealt(docs, groups, distinct, 4).groupBy("low", "high", "part")
             .agg(F.sum(F.size("grams")).alias("n")).collect())
    assert max(r.n for r in tasks) < 4 * 1000


def test_chains_and_crowds_of_near_copies(spark, scratch, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 4)
    # Made-up texts: in the chain, only neighbours are similar enough; the crowd is one text with one change each.
    chain = [" ".join(f"c{k}" for k in range(12 * i, 12 * i + 200)) for i in range(30)]
    crowd = [" ".join(f"x{i}" if k == 5 * i else f"d{k}" for k in range(200)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(chain + crowd)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs, f"{scratch}/near").collect()}
    assert got == {i: 0 if i < 30 else 30 for i in range(70)}


def test_common_passages_do_not_connect_texts(spark, scratch, monkeypatch):
    compared = []
    whole = jaccard.dealt

    def dealt(docs, groups, distinct, n):
        compared.append(groups.count())
        return whole(docs, groups, distinct, n)
    monkeypatch.setattr(jaccard, "dealt", dealt)
    # Made-up texts: each holds two of thirty common passages, and two of them are near copies.
    passages = [" ".join(f"p{i}x{k}" for k in range(40)) for i in range(30)]
    texts = [" ".join([passages[i % 30], *(f"o{i}x{k}" for k in range(120)), passages[(i + 1) % 30]]) for i in range(90)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[7] + " end"])), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs, f"{scratch}/near").collect()}
    assert got == {i: i for i in range(90)} | {90: 7}
    assert compared[0] < 10


def test_overlaps_are_summed_over_fragments(monkeypatch):
    monkeypatch.setattr(jaccard, "FRAGMENT", 3)
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 40, size=15).astype(np.uint64)) for _ in range(7)]
    want = [[len(np.intersect1d(a, b)) for b in sets[3:]] for a in sets[:3]]
    assert jaccard.count_overlaps(sets[:3], sets[3:]).tolist() == want
