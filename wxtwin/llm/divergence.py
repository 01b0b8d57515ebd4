"""How far the vocabularies of the sources of a language differ.

The terms of a language are put in an order that brings those with equal counts
together.  In that order the column of a source has long runs of equal values,
above all of terms that it never uses, and is kept run by run.  Two sources are
compared over the runs that result where the boundaries of both are laid on top
of each other: one value per run times its length, instead of one per term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxtwin.operators.joins import broadcast_if_small

# A term is a run of ASCII letters and characters beyond ASCII.  All others
# become spaces, and only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
# Distinct terms that a task counts before it passes the counts on.
MAX_COUNTED = 300_000
# Terms of one piece of the columns, as a power of two.
BLOCK_BITS = 13

_COUNTS = "lang string, source string, term string, n long, docs long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, by language and source."""
    groups, size = defaultdict(lambda: (Counter(), Counter())), 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in groups.items():
            terms = pa.array(list(n), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang), len(n)), pa.repeat(pa.scalar(source), len(n)), terms,
                 pa.array(n.values(), pa.int64()), pa.array([docs[t] for t in n], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        groups.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text"))):
            terms = text.as_buffer().to_pybytes().translate(_TERM_BYTES).split()
            n, docs = groups[lang.as_py(), source.as_py()]
            size -= len(n)
            n.update(terms)
            docs.update(set(terms))
            size += len(n)
            if size > MAX_COUNTED:
                yield from counted()
                size = 0
    yield from counted()


def share(count: str, size: str) -> F.Column:
    """A smoothed share of a count, in billionths rounded down, plus one."""
    return F.expr(f"1 + 1000000000BD * ({count} + 2) div {size}")


def difference(p: str, q: str) -> F.Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _runs(points: pa.Array, absent: pa.Array, length: pa.Array) -> pa.Array:
    """Columns as runs: the end of each run and its value.  ``points`` are the
    places of a column that differ from ``absent``."""
    rows = []
    for row, rest, n in zip(points, absent.to_pylist(), length.to_pylist()):
        column = np.full(n, rest, dtype=np.int64)
        if row.is_valid:
            column[row.values.field("place").to_numpy()] = row.values.field("p").to_numpy()
        ends = np.flatnonzero(np.append(column[1:] != column[:-1], True)) + 1
        rows.append({"ends": ends, "p": column[ends - 1]})
    return pa.array(rows, pa.struct([("ends", pa.list_(pa.int32())), ("p", pa.list_(pa.int64()))]))


def _compare(left: pa.Array, right: pa.Array) -> pa.Array:
    """Summed difference of columns given as runs."""
    sums = []
    for a, b in zip(left, right):
        (ends_a, p_a), (ends_b, p_b) = ((x["ends"].values.to_numpy(), x["p"].values.to_numpy()) for x in (a, b))
        ends = np.union1d(ends_a, ends_b)
        p, q = p_a[np.searchsorted(ends_a, ends)], p_b[np.searchsorted(ends_b, ends)]
        sums.append(int(((p - q) ** 2 // (p + q) * np.diff(ends, prepend=0)).sum()))
    return pa.array(sums, pa.int64())


def source_divergence(docs: DataFrame, work_dir: str, min_docs: int = 10, n_terms: int = 10) -> DataFrame:
    """For every source of every language: all other sources by how far their
    use of terms differs (``part`` is ``pair``), and the ``n_terms`` terms that it
    most overuses against the language as a whole (``part`` is ``term``).

    A language keeps the terms found in at least ``min_docs`` of its documents.
    The ``value`` of a difference is the squared difference of two shares over
    their sum, in billionths, added up over all kept terms for a pair.  Ranks go
    by falling value, then by ``item``.

    Null texts, languages and sources count as empty ones.  A source without
    kept terms is compared all the same; in a language without any, all pairs
    have the value 0.  Repeated rows count each time, texts may have any length,
    other columns play no part, and an empty table gives an empty result.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(docs.mapInArrow(_count, _COUNTS).groupBy("lang", "source", "term")
                    .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "counts")
    # The pattern tells apart terms of one total that the sources share otherwise.
    kept = (counts.groupBy("lang", "term")
            .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"),
                 F.bit_xor(F.xxhash64("source", "n")).alias("pattern")).where(F.col("docs") >= min_docs))
    order = ("lang", "total", "pattern", "term")
    place = F.monotonically_increasing_id()
    kept = stored(kept.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("lang", "term", "total", place.alias("place")), "terms")
    kept = kept.select("lang", "term", "total", F.shiftright("place", BLOCK_BITS).alias("block"),
                       F.col("place").bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int").alias("place"))

    langs = kept.groupBy("lang").agg((F.sum("total") + 2 * F.count(F.lit(1))).alias("lang_size"),
                                     F.count(F.lit(1)).alias("n_kept"))
    found = counts.join(kept, ["lang", "term"])
    sizes = found.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = stored(docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
                     .join(langs, "lang", "left")
                     .select("lang", "source", "lang_size", (F.coalesce("n", F.lit(0)) + 2 * F.col("n_kept")).alias("size"))
                     .withColumn("absent", share("0", "size")), "sources")
    shares = stored(found.join(broadcast_if_small(sources), ["lang", "source"])
                    .select("lang", "source", "term", "block", "place", share("n", "size").alias("p"),
                            share("total", "lang_size").alias("q")), "shares")

    blocks = kept.groupBy("lang", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).cast("int").alias("length"))
    points = (shares.join(broadcast_if_small(blocks.select("lang", "block", "first")), ["lang", "block"])
              .groupBy("lang", "block", "source")
              .agg(F.collect_list(F.struct((F.col("place") - F.col("first")).alias("place"), "p")).alias("points")))
    runs = F.arrow_udf(_runs, "ends array<int>, p array<long>")("points", "absent", "length")
    columns = stored(sources.join(blocks, "lang").join(points, ["lang", "block", "source"], "left")
                     .select("lang", "block", "source", runs.alias("runs")), "columns")

    other = columns.select("lang", "block", F.col("source").alias("item"), F.col("runs").alias("other_runs"))
    sums = (columns.join(other, ["lang", "block"]).where("source < item")
            .select("lang", "source", "item", F.arrow_udf(_compare, "long")("runs", "other_runs").alias("value"))
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    sums = sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    pairs = (sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang")
             .where("source <> item").join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         difference("p", "q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= n_terms)))
