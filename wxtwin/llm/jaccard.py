"""Exact Jaccard self-join of documents on word n-grams, by vertical
partitioning.

All n-grams have one global order, that of their hashes.  Cutting the order
into fragments cuts every document's set into segments.

* **Candidates.**  Two sets with a similarity of at least the threshold
  differ in at most ``D`` n-grams, and each of these touches one fragment.
  With ``D + 1 + SPARE`` fragments at least ``1 + SPARE`` segments are
  equal, so documents only have to meet where a whole segment agrees.  A
  passage that many documents share rarely fills a segment alone, so common
  passages make few candidates.  ``D`` depends on the sizes, hence sets are
  classed by size, and every set also takes part in the next larger class.
* **Groups.**  Pairs that share enough segments for a link are connected; pairs
  that only share segments of many sets are connected through one of them.
* **Verification.**  Connected sets form a group.
  Groups are cut into blocks, and the order of n-grams into as many parts as
  keep a block's n-grams in one part few.  For each pair of blocks the overlaps
  of all their pairs are counted part by part and summed per pair.

Equal sets are reduced to one first, so copies cost nothing further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxtwin.llm.components import connected_components
from wxtwin.llm.words import SLICE_BYTES, in_chunks, mix, ngrams
from wxtwin.operators.joins import broadcast_if_small

PERCENT = 85          # least similarity, in percent
WORDS = 4             # words per n-gram
SPARE = 3             # equal segments beyond the one that must exist
PAIRED = 8            # sets with one segment, at most, whose pairs are counted
BLOCK = 256           # sets per block of a group
MEMBERS = 1_000_000   # ids of sets in groups, at most, that are broadcast
PART = 1 << 20        # n-grams of a block, about, that one task compares
FRAGMENT = 4096       # n-grams per fragment in verification

_U = np.uint64


class SizeClasses:
    """Classes of set sizes, each so narrow that linked sets lie in the same
    or in adjacent classes."""

    def __init__(self, percent: int):
        self.percent = percent
        starts = [1]
        while starts[-1] < 1 << 40:
            starts.append(starts[-1] * 100 // percent + 1)
        self.starts = np.array(starts)

    def of(self, size: int) -> int:
        return int(np.searchsorted(self.starts, size, side="right")) - 1

    def most_differences(self, total_size: int) -> int:
        """Of two linked sets with so many members together."""
        return (100 - self.percent) * total_size // (100 + self.percent)

    def fragments(self, size_class: int) -> int:
        d = self.most_differences(2 * (int(self.starts[size_class + 1]) - 1))
        return d + 1 + SPARE if d else 1


def document_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its n-grams; with fewer words
    the whole sequence is one n-gram, and without words there is none."""
    for _, t in in_chunks(texts, SLICE_BYTES):
        words, first = t.words(lower=True)
        grams, text = ngrams(words, first, n)
        bounds = np.searchsorted(text, np.arange(t.count + 1))
        for i in range(t.count):
            if bounds[i] < bounds[i + 1]:
                yield np.unique(grams[bounds[i]:bounds[i + 1]])
            elif first[i] < first[i + 1]:
                short = np.array([first[i + 1] - first[i]], dtype=np.uint64)
                for k in range(first[i], first[i + 1]):
                    short = mix(short + words[k:k + 1])
                yield short
            else:
                yield np.empty(0, dtype=np.uint64)


def _segments(s: np.ndarray, fragments: int) -> tuple[np.ndarray, np.ndarray]:
    """Fragment number and hash of each non-empty segment of a sorted set."""
    at = ((s >> _U(32)) * _U(fragments)) >> _U(32)
    begins = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return at[begins], np.add.reduceat(mix(s), begins)


def signatures(s: np.ndarray, classes: SizeClasses) -> tuple[np.ndarray, np.ndarray]:
    """What a set must share with any set it is linked to.

    Returns hashes, and for each how many hashes of its size class the set
    must share at least; that number is negative for the larger class.  Sets
    so small that linked ones are equal have no signature.
    """
    out, least = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]
    own = classes.of(len(s))
    for c in (own, own + 1):
        fragments = classes.fragments(c)
        sign = 1 if c == own else -1
        if fragments == 1:
            continue
        at, h = _segments(s, fragments)
        salt = mix(np.array([c], dtype=np.uint64))[0]
        out.append(mix(h + mix(at + salt)))
        partner = min(int(classes.starts[c + 1]) - 1, len(s) * 100 // classes.percent)
        equal = fragments - classes.most_differences(len(s) + partner)
        empty = fragments - len(at)
        if equal - empty < 1:
            # So many empty segments that only these may agree: any two linked
            # sets also share one of their first n-grams in the global order.
            prefix = len(s) - -(-len(s) * classes.percent // 100) + 1
            out.append(mix(s[:prefix] + salt))
            least.append(np.full(len(at) + prefix, sign))
        else:
            least.append(np.full(len(at), sign * (equal - empty)))
    return np.concatenate(out), np.concatenate(least)


def set_key(s: np.ndarray) -> int | None:
    """Identifier of a set by its members; None for the empty set."""
    return int(mix(mix(s).sum(keepdims=True) + _U(len(s)))[0]) >> 1 if len(s) else None


def dealt(docs: DataFrame, groups: DataFrame, distinct: DataFrame, n: int) -> DataFrame:
    """The sets of each group for comparison: a row for each set, pair of
    blocks (``low`` and ``high``) and part of the n-grams' order, with the
    n-grams ``grams`` in it and the ``size`` of the whole set.

    ``groups`` has ``node`` (a set's identifier) and ``component``,
    ``distinct`` has ``set_id``, ``node`` (a document with that set) and ``n_shingles``.
    """
    members = groups.select(F.col("node").alias("set_id"), F.col("component").alias("group")).join(distinct, "set_id")
    # Most documents are in no group; their texts stay where they are.
    grouped = broadcast_if_small(members.select("node"), MEMBERS)
    shape = (members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                          F.sum("n_shingles").alias("all"), F.max("n_shingles").alias("most"))
             .select("group", "blocks", F.ceil((F.col("all") / F.col("blocks") + F.col("most")) / PART)
                     .cast("int").alias("parts")))
    members = (members.join(shape, "group")
               .select("set_id", "node", "group", "blocks", "parts",
                       F.expr("int(pmod(xxhash64(set_id), blocks))").alias("block")))
    kept = ["set_id", "node", "group", "blocks", "block"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, part, size, pieces = [], [], [], []

            def sent() -> pa.RecordBatch:
                bounds = np.cumsum([0, *map(len, pieces)])
                grams = np.concatenate(pieces).view(np.int64)
                out = pa.RecordBatch.from_arrays(
                    [*(b.column(c).take(pa.array(rows)) for c in kept), pa.array(part, pa.int32()),
                     pa.array(size, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), grams)],
                    names=[*kept, "part", "size", "grams"])
                for x in (rows, part, size, pieces):
                    x.clear()
                return out

            waiting = 0
            set_ids, parts = b.column("set_id").to_pylist(), b.column("parts").to_pylist()
            for i, s in enumerate(document_sets(b.column("text"), n)):
                if set_key(s) != set_ids[i]:
                    continue         # another text under the same id
                starts = (np.arange(1, parts[i], dtype=np.uint64) << _U(32)) // _U(parts[i]) << _U(32)
                for k, piece in enumerate(np.split(s, np.searchsorted(s, starts))):
                    rows.append(i)
                    part.append(k)
                    size.append(len(s))
                    pieces.append(piece)
                    waiting += len(piece)
                    if waiting >= PART:
                        yield sent()
                        waiting = 0
            if rows:
                yield sent()
    return (docs.select(F.col("doc_id").alias("node"), "text").join(grouped, "node", "left_semi").join(members, "node")
            .select(*kept, "parts", "text")
            .mapInArrow(cut, "set_id long, node long, group long, blocks int, block int, part int, size long, "
                             "grams array<long>")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("set_id", "node", "group", "block", "part", "size", "grams",
                    F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


def _set_rows(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (null for an empty set) and the
    set's signatures, which only the first of equal sets in a batch lists."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(percent)
        for b in batches:
            size, ids, sigs, least, seen = [], [], [], [], set()
            for s in document_sets(b.column("text"), n):
                size.append(len(s))
                key = set_key(s)
                ids.append(key)
                if key is None or key in seen:
                    sigs.append(None)
                    least.append(None)
                else:
                    seen.add(key)
                    h, m = signatures(s, classes)
                    sigs.append(h.view(np.int64))
                    least.append(m.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").cast(pa.int64()), pa.array(size, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(sigs, pa.list_(pa.int64())), pa.array(least, pa.list_(pa.int32()))],
                names=["doc_id", "n_shingles", "set_id", "sigs", "least"])
    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_id long, sigs array<long>, least array<int>")


def count_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Common members of every pair of a left and a right set: the members'
    order is cut into fragments, and each fragment's counts are added."""
    members, column = np.unique(np.concatenate(left + right), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for lo in range(0, len(members), FRAGMENT):
        a, b = np.searchsorted(column, (lo, lo + FRAGMENT))
        part = np.zeros((len(left) + len(right), FRAGMENT), dtype=np.float32)
        part[row[a:b], column[a:b] - lo] = 1
        total += (part[:len(left)] @ part[len(left):].T).astype(np.int64)
    return total


def _overlaps(piece: pa.Table) -> pa.Table:
    """Common n-grams, in one part of their order, of every pair of sets of two
    blocks (or within one): a row with the sets' documents and sizes, in an
    order that is the same in all parts, and the counts."""
    order = np.argsort(piece.column("set_id").to_numpy(), kind="stable")
    nodes, size = piece.column("node").to_numpy()[order], piece.column("size").to_numpy()[order]
    first = (piece.column("block").to_numpy() == piece.column("low").to_numpy())[order]
    sets = piece.column("grams").combine_chunks()
    bounds, flat = sets.offsets.to_numpy(), sets.values.to_numpy().view(np.uint64)
    each = [flat[bounds[i]:bounds[i + 1]] for i in order]
    within = piece.column("low")[0] == piece.column("high")[0]
    lefts = np.flatnonzero(first)
    rights = lefts if within else np.flatnonzero(~first)
    both = count_overlaps([each[i] for i in lefts], [each[i] for i in rights]).astype(np.int32)
    columns = {k: piece.column(k)[:1] for k in ("group", "low", "high")}
    for k, v in (("left", nodes[lefts]), ("right", nodes[rights]), ("left_size", size[lefts]),
                 ("right_size", size[rights]), ("both", both.ravel())):
        columns[k] = pa.array([v])
    return pa.table(columns).slice(0, int(both.size > 0))


def _links(parts: Iterator[pa.RecordBatch], percent: int) -> pa.RecordBatch:
    """Links between two blocks (or within one) from their overlaps in all
    parts, as one link from each set to the smallest that it is connected to
    here."""
    both = 0
    for b in parts:
        for counts in b.column("both"):
            both = both + counts.values.to_numpy().astype(np.int64)
    left, right, left_size, right_size = (b.column(c)[0].values.to_numpy()
                                          for c in ("left", "right", "left_size", "right_size"))
    both = both.reshape(len(left), len(right))
    linked = 100 * both >= percent * (left_size[:, None] + right_size[None, :] - both)
    within = b.column("low")[0] == b.column("high")[0]
    nodes = left if within else np.concatenate([left, right])
    lefts = np.arange(len(left))
    rights = lefts if within else len(left) + np.arange(len(right))
    label = nodes.copy()
    none = np.iinfo(np.int64).max
    while True:
        new = label.copy()
        new[lefts] = np.minimum(new[lefts], np.where(linked, label[rights][None, :], none).min(axis=1))
        new[rights] = np.minimum(new[rights], np.where(linked, new[lefts][:, None], none).min(axis=0))
        if (new == label).all():
            break
        label = new
    moved = label != nodes
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(label[moved])], names=["a", "b"])


def near_duplicates(docs: DataFrame, work_dir: str, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked directly or through others.

    Two documents are linked when at least ``percent`` of the distinct word
    n-grams of both together occur in both.  Case of A-Z is ignored.  Returns
    one row per row of ``docs`` (``doc_id`` and ``text`` are read):
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the
    group.  A null text or one without words has no n-gram and is linked to
    nothing; an empty table gives an empty one.  Texts are compared whole,
    whatever their length.  Intermediate tables go to ``work_dir``, which must not exist.
    """
    spark = docs.sparkSession
    _set_rows(docs, n, percent).write.parquet(f"{work_dir}/sets")
    sets = spark.read.parquet(f"{work_dir}/sets")
    (sets.where("set_id IS NOT NULL").groupBy("set_id")
     .agg(F.min("doc_id").alias("node"), F.min("n_shingles").alias("n_shingles"))
     .write.parquet(f"{work_dir}/distinct"))
    distinct = spark.read.parquet(f"{work_dir}/distinct")

    shared = (sets.where("sigs IS NOT NULL")
              .select("set_id", F.explode(F.arrays_zip("sigs", "least")).alias("s"))
              .select(F.col("s.sigs").alias("sig"), F.col("s.least").alias("least"), "set_id"))
    _met(shared).distinct().write.parquet(f"{work_dir}/met")
    met = spark.read.parquet(f"{work_dir}/met")
    # Sets that share fewer segments than any link needs drop out, which may
    # leave others with too few; what a second pass leaves is verified.
    enough = F.count("*").over(Window.partitionBy("set_id", "least")) >= F.abs("least")
    for _ in range(2):
        met = _met(met.withColumn("enough", enough).where("enough").drop("enough"))
    _ranked(met).write.parquet(f"{work_dir}/ranked")
    groups = connected_components(_near(spark.read.parquet(f"{work_dir}/ranked")), f"{work_dir}/groups")

    def links(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _links(parts, percent)

    found = (dealt(docs, groups, distinct, n).groupBy("group", "low", "high", "part")
             .applyInArrow(_overlaps, "group long, low int, high int, left array<long>, right array<long>, "
                                      "left_size array<long>, right_size array<long>, both array<int>")
             .groupBy("group", "low", "high").applyInArrow(links, "a long, b long"))
    named = (distinct.join(connected_components(found, f"{work_dir}/links"), "node", "left")
             .select("set_id", F.coalesce("component", "node").alias("component_id")))
    return (sets.where("set_id IS NOT NULL").join(named, "set_id")
            .select("doc_id", "n_shingles", "component_id")
            .unionByName(sets.where("set_id IS NULL")
                         .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def _met(segments: DataFrame) -> DataFrame:
    """Rows whose signature occurs in at least two different sets."""
    w = Window.partitionBy("sig")
    return (segments.withColumn("lo", F.min("set_id").over(w)).withColumn("hi", F.max("set_id").over(w))
            .where("lo <> hi").drop("lo", "hi"))


def _ranked(met: DataFrame) -> DataFrame:
    """Signatures with the number of ``sets`` that have them, and for each set
    and size class their ``rank``, most frequent first, and how many are
    ``frequent``: in more than ``PAIRED`` sets."""
    own = Window.partitionBy("set_id", "least")
    return (met.withColumn("sets", F.count("*").over(Window.partitionBy("sig")))
            .withColumn("rank", F.row_number().over(own.orderBy(F.desc("sets"), F.desc("sig"))))
            .withColumn("frequent", F.count(F.when(F.col("sets") > PAIRED, 1)).over(own)))


def _near(ranked: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect any two sets which may be linked.

    Such sets share at least ``least`` signatures.  If one of these is not
    frequent, the pair is counted, and its frequent signatures may make up for
    what is missing.  Otherwise the rarest shared signature is frequent, and in
    both sets at least ``least - 1`` others come before it; the sets with such a
    signature are all connected to the first of them.
    """
    few = (ranked.where(F.col("sets") <= PAIRED).groupBy("sig")
           .agg(F.collect_list(F.struct("set_id", "least", "frequent")).alias("all"))
           .select(F.explode("all").alias("x"), "all").select("x", F.explode("all").alias("y"))
           .where("x.set_id < y.set_id and (x.least > 0 or y.least > 0)")
           .groupBy(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"),
                    F.greatest(F.abs("x.least"), F.abs("y.least")).alias("least"),
                    F.least("x.frequent", "y.frequent").alias("frequent"), F.expr("x.least > 0"), F.expr("y.least > 0"))
           .agg(F.count("*").alias("shared")).where("shared + frequent >= least").select("a", "b"))
    many = (ranked.where((F.col("sets") > PAIRED) & (F.col("rank") >= F.abs("least")))
            .select(F.min("set_id").over(Window.partitionBy("sig")).alias("a"), F.col("set_id").alias("b")))
    return few.unionByName(many)
