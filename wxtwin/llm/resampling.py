"""Quality classifier by importance resampling.

Two generative models over hashed n-grams are fitted, one on documents
labelled good and one on all documents.  The log-likelihood ratio of a
document under the two is its importance weight: how much likelier it is in
the target text than in the raw text.  The documents to keep are a sample
without replacement in proportion to these weights, drawn as the ``k``
largest of log weight plus Gumbel noise.

The n-grams are runs of four bytes, hashed into a fixed number of buckets,
and for each word whether it repeats the word before it.  Each language has
its own pair of models (documents without a language count as one), so the
weights do not favour languages that happen to have many labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxtwin.llm.words import Texts, in_chunks

BUCKET_BITS = 14
BUCKETS = (1 << BUCKET_BITS) + 2     # the last two: word is new, word repeats

HELD = 256            # languages that a task counts before it sends their counts
# Labelled n-grams per bucket that give the target model half of its full share.
# Chance differences of thin labels then cost a document about one unit of log
# weight per 2000 n-grams at most.
ENOUGH = 64
UNIT = 1 << 20
# 4-grams worked out in one step: bounds the temporary arrays, not the texts.
STEP = 1 << 18


def _events(t: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket of every byte 4-gram with the offsets that bound each text's,
    and per text how many words are new and how many repeat the last.  The
    4-grams come in steps, and all words with the first of these."""
    words, first = t.words()
    same = np.zeros(len(words) + 1, dtype=np.int64)
    same[2:] = np.cumsum(words[1:] == words[:-1]) if len(words) else 0
    # A text's first word has no predecessor of its own.
    begins = np.minimum(first[:-1] + 1, first[1:])
    repeats = same[first[1:]] - same[begins]
    new = np.diff(first) - repeats
    del words, same
    for start in range(0, max(len(t.data) - 3, 1), STEP):
        d = t.data[start:start + STEP + 3].astype(np.uint32)
        grams = (d[:-3] | d[1:-2] << 8 | d[2:-1] << 16 | d[3:] << 24) * np.uint32(0x9E3779B1) \
            if len(d) > 3 else np.empty(0, dtype=np.uint32)
        buckets = (grams >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
        inside = np.ones(len(buckets), dtype=bool)
        for k in range(1, 4):        # 4-grams that run into the next text
            cut = t.offsets[1:-1] - start - k
            inside[cut[(cut >= 0) & (cut < len(inside))]] = False
        kept_before = np.concatenate([[0], np.cumsum(inside)])
        yield buckets[inside], kept_before[np.clip(t.offsets - start, 0, len(buckets))], new, repeats
        new = repeats = np.zeros(t.count, dtype=np.int64)


def bucket_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each bucket in each language, in all of ``docs`` and in
    the target documents; ``docs`` has ``text``, ``lang`` and ``target``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, np.ndarray] = {}

        def sent() -> Iterator[pa.RecordBatch]:
            for lang, n in held.items():
                at = np.flatnonzero(n[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[0, at]), pa.array(n[1, at])],
                    names=["lang", "bucket", "n_raw", "n_target"])
            held.clear()

        for b in batches:
            langs, target = b.column("lang").to_pylist(), b.column("target").to_pylist()
            for i, t in in_chunks(b.column("text"), STEP):
                for buckets, bounds, new, repeats in _events(t):
                    for k in range(t.count):
                        lang = langs[i + k]
                        if lang not in held:
                            if len(held) == HELD:
                                yield from sent()
                            held[lang] = np.zeros((2, BUCKETS), dtype=np.int64)
                        for n in held[lang][:1 + target[i + k]]:
                            np.add.at(n, buckets[bounds[k]:bounds[k + 1]], 1)
                            n[-2:] += new[k], repeats[k]
        yield from sent()
    return (docs.mapInArrow(count, "lang string, bucket long, n_raw long, n_target long")
            .groupBy("lang", "bucket").agg(F.sum("n_raw").alias("n_raw"), F.sum("n_target").alias("n_target")))


def log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the target and the raw model from their counts.  The
    target model is mixed with the raw one, half and half where labels abound,
    so an n-gram that the labelled documents happen to lack costs little.  The
    fewer n-grams are labelled, the closer it is to the raw one."""
    out = np.zeros(len(raw))
    for part in (slice(None, -2), slice(-2, None)):
        p = (raw[part] + 1) / (raw[part] + 1).sum()
        total = target[part].sum()
        if total:
            share = total / (total + ENOUGH * len(p)) / 2
            out[part] = np.log1p(share * (target[part] / total / p - 1))
    return out


def fit(docs: DataFrame, labels: DataFrame, max_target_docs: int = 20_000) -> dict[str | None, np.ndarray]:
    """Log ratios of the buckets for each language with documents labelled
    good, in whole units of 2**-20; they are 0 in all others.

    The raw models count all documents.  The target models count up to
    ``max_target_docs`` documents labelled good, taken in order of a hash of
    their id; that bound also makes their ids small enough to broadcast.
    """
    target = (labels.where("quality = 1").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_target_docs)
              .withColumn("target", F.lit(True)))

    def ratios(counts: pa.Table) -> pa.Table:
        n = np.zeros((2, BUCKETS))
        n[:, counts["bucket"].to_numpy()] = counts["n_raw"].to_numpy(), counts["n_target"].to_numpy()
        units = np.round(log_ratios(*n) * UNIT).astype("<i4")
        return pa.table({"lang": counts["lang"][:1], "units": pa.array([units.tobytes()], pa.binary())}
                        ).slice(0, int(n[1].any()))

    counts = bucket_counts(docs.select("doc_id", "text", "lang").join(F.broadcast(target), "doc_id", "left")
                           .select("text", "lang", F.coalesce("target", F.lit(False)).alias("target")))
    return {r["lang"]: np.frombuffer(r["units"], dtype="<i4")
            for r in counts.groupBy("lang").applyInArrow(ratios, "lang string, units binary").collect()}


def log_weight(text: F.Column, lang: F.Column, ratios: dict[str | None, np.ndarray]) -> F.Column:
    """Column with the log importance weight of a text; null for a null text
    and for one without words.  Sums are taken in whole units of 2**-20, so
    a weight does not depend on how rows are batched."""
    names = pa.array(list(ratios), pa.string())
    units = np.stack([*ratios.values(), np.zeros(BUCKETS, dtype="<i4")])

    def weigh(texts: pa.Array, langs: pa.Array) -> pa.Array:
        out = []
        at = pc.index_in(langs.cast(pa.string()), value_set=names).fill_null(len(names)).to_numpy()
        for i, t in in_chunks(texts, STEP):
            row = at[i:i + t.count]
            w, n_words = np.zeros((2, t.count), dtype=np.int64)
            for buckets, bounds, new, repeats in _events(t):
                sums = np.concatenate([[0], np.cumsum(units[np.repeat(row, np.diff(bounds)), buckets], dtype=np.int64)])
                w += np.diff(sums[bounds]) + new * units[row, -2] + repeats * units[row, -1]
                n_words += new + repeats
            out.append(pa.array(w / UNIT, mask=n_words == 0))
        return pa.concat_arrays(out) if out else pa.array([], pa.float64())
    return F.arrow_udf(weigh, T.DoubleType()).asNondeterministic()(text, lang)


def gumbel_key(weight: F.Column, doc_id: F.Column, seed: int = 0) -> F.Column:
    """Log weight plus Gumbel noise, in whole units of 2**-20.  The noise is
    a function of the id and the seed, so a repeated task draws it alike."""
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    return F.floor((weight - F.log(-F.log(u))) * UNIT)


def kth_largest(values: DataFrame, k: int) -> int | None:
    """The ``k``-th largest of the non-null long column ``value`` (None if
    there are fewer).  Each pass counts at most 2**16 ranges and goes on
    within the one that holds it, so no sort of all rows is needed."""
    lo, hi = values.agg(F.min("value"), F.max("value")).first()
    if lo is None or k < 1:
        return None
    while True:
        step = max(1, -(-(hi - lo + 1) >> 16))
        ranges = sorted(((r["r"], r["count"]) for r in
                         values.where(F.col("value").between(lo, hi))
                         .groupBy(F.expr(f"(value - {lo}L) div {step}L").alias("r")).count().collect()),
                        reverse=True)
        for r, n in ranges:
            if n >= k:
                break
            k -= n
        else:
            return None
        if step == 1:
            return lo + r
        lo, hi = lo + r * step, min(hi, lo + (r + 1) * step - 1)


def resample(docs: DataFrame, labels: DataFrame, work_dir: str, keep_docs: int | None = None,
             max_target_docs: int = 20_000, seed: int = 0) -> DataFrame:
    """Weigh all documents and draw ``keep_docs`` of them.

    By default that number is how many target documents the weights let
    expect: the sum, over all documents, of the probability that a document
    comes from the target model, given the share of good labels among them.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``.  Returns ``row`` (all columns of
    ``docs``), ``log_weight``, ``gumbel_key`` (in units of 2**-20) and
    ``kept``.  Documents without words, and null texts, have no weight and
    are not kept.  Documents whose keys tie with the last one drawn are all
    kept; an empty table gives an empty one.  Keys are stored under
    ``work_dir``, which must not exist.
    """
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    ratios = fit(docs, labels, max_target_docs)
    weighed = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                           log_weight(F.col("text"), F.col("lang"), ratios)
                           .alias("log_weight"))
               .withColumn("gumbel_key", gumbel_key(F.col("log_weight"), F.col("row.doc_id"), seed)))
    weighed.select("log_weight", F.col("gumbel_key").alias("value")).write.parquet(work_dir)
    drawn = docs.sparkSession.read.parquet(work_dir).where("value IS NOT NULL")
    if keep_docs is None:
        good = labels.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).first()
        prior = np.log((good[0] + 1) / (good[1] + 1))
        odds = F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), F.col("log_weight") + float(prior))))
        keep_docs = round(drawn.agg(F.sum(1 / (1 + odds))).first()[0] or 0)
    least = kth_largest(drawn, keep_docs)
    if least is None:
        least = -(1 << 63) if keep_docs else (1 << 63) - 1
    return weighed.withColumn("kept", F.coalesce(F.col("gumbel_key") >= F.lit(least), F.lit(False)))
