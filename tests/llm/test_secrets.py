"""Spans of secrets, and their redaction, against plain Python."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from wxtwin.llm import secret_scan

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
OTHERS = {"access": (re.compile("AKIA[A-Z0-9]+"), 20), "hex": (re.compile("[0-9a-f]+"), 24)}


def base_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 6]
    for order, (kind, (pattern, least)) in enumerate(OTHERS.items(), 1):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text or "") if len(m[0]) >= least]
    return [f"{kind}:{start}:{stop}" for start, _, kind, stop in sorted(found)]


def made_up_texts():
    """Credentials made up for the test, between odd characters."""
    rng = random.Random(4)
    parts = ["password", "Passwd", "TOKEN", "api_key", "apikey", "secret", "=", ":", " ", "  ", "\"", "'", "\n", "é", "😀",
             "\ufeff", "AKIA", "ABCDEFGHIJKLMNOP", "0123456789ab", "cdef", "x", "-", "a.b/c", "7Gk29sLqPz81MnbV3cXa0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    sums = "\n".join(f"{rng.getrandbits(256):064x}  file{i}" for i in range(700))
    return [*texts, texts[0], None, "", sums]


def test_spans_and_redaction_match_plain_python(spark, scratch):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs, f"{scratch}/s")
    rows = (docs.join(found, "doc_id")
            .select("doc_id", F.split(secret_scan.listed(F.col("spans")), ",").alias("spans"),
                    secret_scan.redacted(F.col("text"), F.col("spans"), "<>").alias("clean")).collect())
    assert len(rows) == len(texts)
    assert any(s.startswith("random") for r in rows for s in r.spans)
    for r in rows:
        text, base = texts[r.doc_id], base_spans(texts[r.doc_id])
        assert [s for s in r.spans if s and not s.startswith("random")] == base
        held = [tuple(map(int, s.split(":")[1:])) for s in r.spans if s]
        known = [tuple(map(int, s.split(":")[1:])) for s in base]
        for s in r.spans:
            if s.startswith("random"):
                start, stop = map(int, s.split(":")[1:])
                assert not any(a <= start and stop <= b for a, b in known)
        clean, at = "", 0
        for start, stop in held:
            if start >= at:
                clean += text[at:start] + "<>"
            at = max(at, stop)
        assert r.clean == (None if text is None else clean + text[at:])


def test_empty_table_has_no_secrets(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.find_secrets(docs, f"{scratch}/s").count() == 0
