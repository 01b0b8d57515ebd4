"""Quality rules whose cutoffs carry a guarantee.

Each rule rejects a document when one of its signals is above a cutoff.
Cutoffs are chosen on labelled documents so that, with a chosen
confidence, the share of good documents that all rules together reject is
at most ``max_false_rejection`` in every stratum (by default, language):

* the exact binomial (Clopper-Pearson) upper bound on the share of good
  documents above a cutoff must lie under the rule's part of that share;
* the error probability is divided by the number of rules and strata, and
  the cutoffs of one rule are tested from the mildest on until the first
  fails, which keeps the family-wise error without a further correction;
* among the cutoffs that pass, the one that separates bad from good
  labelled documents best is taken.  Where none passes (too few labels to
  prove anything), the rule stays off in that stratum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxtwin.llm.words import SEPARATORS, SLICE_BYTES, Texts, hash_spans, in_chunks, mix, ngrams

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper",
          "n_lines")
COUNTS_TYPE = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])


def _table(members: bytes) -> np.ndarray:
    t = np.zeros(256, dtype=bool)
    t[list(members)] = True
    return t


_IS_SYMBOL = _table(SYMBOLS)
_IS_UPPER = _table(bytes(range(65, 91)))
# First bytes of characters that are no separator: one for each code point.
_IS_WORD_CHAR = ~_table(SEPARATORS + bytes(range(0x80, 0xC0)))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs at least twice."""
    order = np.argsort(keys, kind="stable")
    s = keys[order]
    same = np.zeros(len(s) + 1, dtype=bool)
    same[1:-1] = s[1:] == s[:-1]
    out = np.empty(len(s), dtype=bool)
    out[order] = same[1:] | same[:-1]
    return out


def count_texts(t: Texts) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text."""
    starts, ends, first = t.spans(SEPARATORS)
    words = hash_spans(t.data, starts, ends, lower=False)
    tri, text = ngrams(words, first, 3)
    again = _repeated(mix(tri + mix(text.astype(np.uint64))))
    # A trigram starts at the index of its first word.
    at = np.flatnonzero(again)
    at = at - np.searchsorted(text, text[at]) + first[text[at]]
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    for k in range(3):
        covered[at + k + 1] = 1
    covered = np.cumsum(covered)

    l_start, l_end, l_first = t.spans(b"\n")
    has_word = np.searchsorted(starts, l_start) < np.searchsorted(starts, l_end)
    l_text = np.repeat(np.arange(t.count), np.diff(l_first))[has_word]
    lines = hash_spans(t.data, l_start[has_word], l_end[has_word], lower=False)
    distinct = np.unique(mix(lines + mix(l_text.astype(np.uint64))), return_index=True)[1]
    n_lines = np.bincount(l_text, minlength=t.count)
    return {
        "n_words": np.diff(first),
        "word_chars": t.count_bytes(_IS_WORD_CHAR),
        "n_symbols": t.count_bytes(_IS_SYMBOL),
        "n_dup_lines": n_lines - np.bincount(l_text[distinct], minlength=t.count),
        "n_repeat_words": np.diff(covered[first]),
        "n_upper": t.count_bytes(_IS_UPPER),
        "n_lines": n_lines,
    }


def _counts(texts: pa.Array) -> pa.Array:
    parts = [count_texts(t) for _, t in in_chunks(texts, SLICE_BYTES)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[c] for p in parts] or [np.empty(0)]).astype(np.int64))
         for c in COUNTS], names=list(COUNTS))


def text_counts(text) -> F.Column:
    """Struct column of ``COUNTS`` for a text column; a null text counts as
    empty, so every count is 0."""
    def counts(texts: pa.Array) -> pa.Array:
        return _counts(texts)
    return F.arrow_udf(counts, COUNTS_TYPE).asNondeterministic()(text)


def base_failed(c) -> F.Column:
    """Too short, or mostly repeated passages."""
    return (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])


@dataclass(frozen=True)
class Rule:
    """Reject when ``signal`` is above a cutoff; mildest cutoff first."""
    name: str
    numerator: str
    denominator: str
    cutoffs: tuple[float, ...]

    def signal(self, c) -> F.Column:
        return F.try_divide(c[self.numerator].cast("double"), c[self.denominator])


RULES = (
    Rule("symbols", "n_symbols", "word_chars", (0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03)),
    Rule("capitals", "n_upper", "word_chars", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2)),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3)),
    Rule("repeated_words", "n_repeat_words", "n_words", (0.45, 0.4, 0.35, 0.3, 0.25, 0.2)),
)


def binomial_upper_bound(errors: int, n: int, risk: float) -> float:
    """Exact upper confidence bound on a share, after ``errors`` in ``n``:
    the share at which so few errors have probability ``risk``."""
    if errors >= n:
        return 1.0
    k = np.arange(errors + 1)
    ways = np.concatenate([[0.0], np.cumsum(np.log(n - k[1:] + 1.0) - np.log(k[1:]))])
    lo, hi = errors / n, 1.0
    for _ in range(50):
        p = (lo + hi) / 2
        tail = np.exp(ways + k * np.log(p) + (n - k) * np.log1p(-p)).sum()
        lo, hi = (p, hi) if tail > risk else (lo, p)
    return hi


def choose_cutoffs(labelled: DataFrame, stratum: str, max_false_rejection: float = 0.05,
                   risk: float = 0.05, rules: tuple[Rule, ...] = RULES) -> dict[str, dict[str, float]]:
    """Cutoff of each rule in each stratum, as ``{stratum: {rule: cutoff}}``.

    ``labelled`` has the columns ``stratum`` (any name), ``counts`` and
    ``quality`` (1 good, 0 bad; others are ignored).  Only counts per
    stratum and cutoff reach the driver.  A null stratum is one of its own,
    under the key ``""``.
    """
    c = F.col("counts")
    tallies = [F.count_if((F.col("quality") == q) & (r.signal(c) > cut)).alias(f"{r.name}_{i}_{q}")
               for r in rules for i, cut in enumerate(r.cutoffs) for q in (0, 1)]
    rows = (labelled.groupBy(F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("s"))
            .agg(F.count_if(F.col("quality") == 1).alias("good"), *tallies).collect())
    out: dict[str, dict[str, float]] = {}
    for row in rows:
        out[row["s"]] = {}
        for r in rules:
            best = 0
            for i, cut in enumerate(r.cutoffs):
                good, bad = row[f"{r.name}_{i}_1"], row[f"{r.name}_{i}_0"]
                share = max_false_rejection / len(rules)
                if good >= share * row["good"] or binomial_upper_bound(
                        good, row["good"], risk / (len(rules) * len(rows))) > share:
                    break
                if bad - good > best:
                    best = bad - good
                    out[row["s"]][r.name] = cut
    return out


def judged(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
           stratum: str = "lang", **limits) -> DataFrame:
    """Apply the base limits and the rules to every document.

    Returns ``row`` (all columns of ``docs`` as they came, so their names
    cannot clash), ``counts``, ``base_failed`` and ``kept``.  ``labels`` has
    ``doc_id`` and ``quality``.  Cutoffs are chosen on labelled documents
    that pass the base limits.  A null or empty text fails the base limits.
    Repeated rows are judged alike, and an empty table gives an empty one.
    """
    quality = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
               .agg(F.min("quality").alias("quality")))
    held = (docs.select(F.col(doc_id).alias("doc_id"), F.col(stratum).alias("stratum"),
                        F.col(text).alias("text"))
            .select("doc_id", "stratum", text_counts(F.col("text")).alias("counts"))
            .where(~base_failed(F.col("counts"))))
    cutoffs = choose_cutoffs(held.join(quality, "doc_id"), "stratum", **limits)

    s = F.coalesce(F.col(f"row.`{stratum}`").cast("string"), F.lit(""))
    c = F.col("counts")
    rejected = F.lit(False)
    for value, chosen in sorted(cutoffs.items()):
        for r in RULES:
            if r.name in chosen:
                rejected = rejected | ((s == value)
                                       & F.coalesce(r.signal(c) > chosen[r.name], F.lit(False)))
    return (docs.select(F.struct(*[F.col(f"`{x}`") for x in docs.columns]).alias("row"),
                        text_counts(F.col(f"`{text}`")).alias("counts"))
            .select("row", "counts", base_failed(c).alias("base_failed"),
                    (~base_failed(c) & ~rejected).alias("kept")))
