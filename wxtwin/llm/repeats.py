"""Long byte strings that repeat anywhere in the corpus.

A string of the wanted length is sent to the others that it might equal by an
anchor: of the hashes of all its runs of some bytes, the smallest.  Neighbouring
strings of a text mostly share their anchor, so a text falls into pieces of a few
hundred bytes.  Pieces whose anchor occurs once cannot repeat and go no further;
equal pieces are counted as one; the others are searched together by anchor.
Where too many different pieces share an anchor, as at the edge of a passage that
very many texts quote, they are cut anew by longer runs, down to whole strings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxtwin.llm.alignment import text_key
from wxtwin.llm.common_strings import repeated_starts
from wxtwin.llm.words import mix

# Lengths of the runs that give anchors, as shares of the wanted length.  The last
# makes every string its own anchor, so no more than one piece is left for each.
ANCHOR_SHARES = (0.32, 0.64, 0.96, 1)
# Different pieces that are searched together: about this many bytes, and at most
# so many with one anchor.
GROUP_BYTES = 1_000_000
MAX_ANCHOR_BYTES = 4_000_000
# Tasks that share the groups.  Searching takes long for the size of its input,
# by which Spark would otherwise join tasks.
MAX_TASKS = 20_000
# Strings of one piece, and of a long text in one step.
MAX_PIECE = 512
STEP = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_RUNS = "id struct<a:long,b:long>, at int, n int, anchor long, again boolean"
_SPANS = "a long, b long, start int, end int"


def anchors(data: np.ndarray, length: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``length`` bytes, the smallest hash of its runs of
    ``run`` bytes, and where the first run with this hash starts."""
    h, step, factor = _BYTE_CODES[data], 1, _BASE
    while 2 * step <= run:
        h = h[:-step] * np.uint64(factor) + h[step:]
        step, factor = 2 * step, factor * factor % (1 << 64)
    if run > step:
        h = h[:step - run] * np.uint64(factor) + h[run - step:]
    h, step, width = mix(h), 1, length - run + 1
    # The place in the low bits finds the run again, as minima are all that is kept.
    least = h & ~_PLACE | np.arange(len(h), dtype=np.uint64)
    while 2 * step <= width:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    if width > step:
        least = np.minimum(least[:step - width], least[width - step:])
    at = (least & _PLACE).astype(np.int64)
    return h[at].view(np.int64), at


def pieces(data: np.ndarray, length: int, run: int) -> Iterator[tuple[np.ndarray, ...]]:
    """First string, number of strings and anchor of each piece of a text, and
    whether the anchor occurs again inside the piece."""
    for begin in range(0, len(data) - length + 1, STEP):
        found, at = anchors(data[begin:begin + STEP + length - 1], length, run)
        new = np.append(True, found[1:] != found[:-1])
        since = np.arange(len(found)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        starts = np.flatnonzero(since % MAX_PIECE == 0)
        ends = np.append(starts[1:], len(found))
        yield begin + starts, ends - starts, found[starts], at[starts] != at[ends - 1]


def _pieces(length: int, run: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *p) for i, data in enumerate(batch["data"])
                     for p in pieces(np.frombuffer(data.as_buffer(), dtype=np.uint8), length, run)]
            if found:
                rows, starts, counts, keys, again = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(np.repeat(rows, [*map(len, starts)]))),
                     pa.array(np.concatenate(starts), pa.int32()), pa.array(np.concatenate(counts), pa.int32()),
                     pa.array(np.concatenate(keys)), pa.array(np.concatenate(again))], ["id", "at", "n", "anchor", "again"])
    return cut


def _search(length: int) -> Callable[[pa.Table], pa.Table]:
    def search(table: pa.Table) -> pa.Table:
        strings = table["piece"].to_pylist()
        begins = np.cumsum([0, *(len(s) + 1 for s in strings)])
        at = repeated_starts(strings, length)
        row = np.searchsorted(begins, at, side="right") - 1
        # Strings that start side by side cover one span.
        new = np.append(True, np.diff(at) > 1)[:len(at)]
        first, last = at[new], at[np.append(new[1:], True)[:len(at)]]
        begin = begins[row[new]]
        return pa.table({"a": table["a"].take(row[new]), "b": table["b"].take(row[new]),
                         "start": pa.array(first - begin, pa.int32()), "end": pa.array(last - begin + length, pa.int32())})
    return search


def _hash128(data: str) -> F.Column:
    return F.struct(F.xxhash64(data).alias("a"), F.xxhash64(F.lit(1), data).alias("b"))


def repeated_spans(strings: DataFrame, length: int, work_dir: str,
                   shares: tuple[float, ...] = ANCHOR_SHARES) -> DataFrame:
    """Spans covered by strings of ``length`` bytes that also start elsewhere.

    ``strings`` has ``id`` (a 128-bit key) and ``data``; rows with one id are the
    same string and count once.  Returns ``id``, ``data`` and ``spans``, which may
    overlap, for strings that have any.
    """
    spark = strings.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    run = max(1, round(shares[0] * length))
    runs = stored(strings.mapInArrow(_pieces(length, run), _RUNS).distinct(), "runs")
    shared = (runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("times"), F.max("again").alias("any_again"))
              .where("times > 1 or any_again").select("anchor"))
    marked = (runs.join(shared, "anchor").groupBy("id")
              .agg(F.collect_list(F.struct("at", "n", "anchor", "again")).alias("runs")))
    suspects = stored(strings.groupBy("id").agg(F.first("data").alias("data")).join(marked, "id"), "suspects")

    cut = F.transform("runs", lambda r: F.struct(
        r["at"].alias("at"), r["anchor"].alias("anchor"), r["again"].alias("again"),
        F.substr(F.col("data"), r["at"] + 1, r["n"] + (length - 1)).alias("piece")))
    places = suspects.select("id", F.explode(cut).alias("p")).select("id", "p.*")
    different = stored(places.groupBy("anchor", "piece")
                       .agg(F.count(F.lit(1)).alias("copies"), F.max("again").alias("again")), "pieces")
    different = different.withColumn("piece_id", _hash128("piece"))
    whole = different.where("copies > 1").select("piece_id.*", F.lit(0).alias("start"), F.length("piece").alias("end"))

    sizes = stored(different.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("any_again"),
                                                   F.sum(F.length("piece")).alias("size"))
                   .where("n > 1 or any_again"), "sizes")
    crowded = (F.col("size") > MAX_ANCHOR_BYTES) & F.lit(len(shares) > 1)
    total = sizes.where(~crowded).agg(F.sum("size")).first()[0] or 0
    n_groups = math.ceil(total / GROUP_BYTES) or 1
    group = F.pmod(F.xxhash64("anchor"), F.lit(n_groups))
    found = whole.unionByName(
        different.join(sizes.where(~crowded), "anchor").select(group.alias("group"), "piece_id.*", "piece")
        .repartition(min(n_groups, MAX_TASKS), "group").groupBy("group").applyInArrow(_search(length), _SPANS))
    if sizes.where(crowded).limit(1).count():
        rest = different.join(sizes.where(crowded), "anchor").select(F.col("piece_id").alias("id"), F.col("piece").alias("data"))
        found = found.unionByName(repeated_spans(rest, length, f"{work_dir}/finer", shares[1:])
                                  .select("id.*", F.explode("spans").alias("s")).select("a", "b", "s.*"))

    found = found.select(F.struct("a", "b").alias("piece_id"), "start", "end")
    spans = (places.select("id", "at", _hash128("piece").alias("piece_id")).join(found, "piece_id")
             .groupBy("id").agg(F.collect_list(F.struct((F.col("start") + F.col("at")).alias("start"),
                                                        (F.col("end") + F.col("at")).alias("end"))).alias("spans")))
    return suspects.select("id", "data").join(spans, "id")


def _removed(data: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(data, spans):
        text = np.frombuffer(text.as_buffer(), dtype=np.uint8)
        out = np.zeros(len(text) + 2, dtype=bool)
        for start, end in zip(*(found.values.field(c).to_pylist() for c in ("start", "end"))):
            out[start + 1:end + 1] = True
        rows.append({"n_removed": int(out.sum()), "n_spans": int((out[1:] & ~out[:-1]).sum()),
                     "kept": text[~out[1:-1]].tobytes()})
    return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def without_repeats(docs: DataFrame, work_dir: str, length: int = 400) -> DataFrame:
    """Documents without the bytes that lie in a string of ``length`` bytes which
    also starts anywhere else in the corpus, the same document included.

    Returns ``doc_id``, ``n_bytes`` of the text in UTF-8, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept_sha256``, the digest of what remains.
    All copies of a string go, the first one too; strings never cross documents.

    Null texts are empty.  Texts may have any length; shorter ones than ``length``
    stay as they are.  Repeated rows are copies of each other.  Null and repeated
    ids are kept, other columns play no part, an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = (docs.select("doc_id", text.alias("text")).select("doc_id", text_key().alias("id"), F.col("text").cast("binary").alias("data")))
    long = rows.where(F.length("data") >= length).select("id", "data")
    copied = long.groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("copied"))
    parts = (repeated_spans(long, length, work_dir)
             .select("id", F.arrow_udf(_removed, "n_removed long, n_spans long, kept binary")("data", "spans").alias("r"))
             .select("id", "r.n_removed", "r.n_spans", F.sha2("r.kept", 256).alias("kept_sha256")))
    n_bytes = F.length("data").cast("long")

    def either(whole: F.Column, part: str, none: F.Column) -> F.Column:
        return F.when(F.col("copied"), whole).otherwise(F.coalesce(part, none)).alias(part)

    return (rows.select("doc_id", "id", n_bytes.alias("n_bytes"), F.sha2("data", 256).alias("all_sha256"))
            .join(copied, "id", "left").join(parts, "id", "left")
            .select("doc_id", "n_bytes", either(F.col("n_bytes"), "n_removed", F.lit(0).cast("long")),
                    either(F.lit(1).cast("long"), "n_spans", F.lit(0).cast("long")),
                    either(F.lit(sha256(b"").hexdigest()), "kept_sha256", F.col("all_sha256"))))
