"""How two tokenizers cut the same texts.

Copies of a text are shuffled together first, so each distinct text is encoded
and aligned once, and what it adds to the counts of the corpus is weighted by
its number of copies.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxtwin.llm.byte_bpe import PATTERN
from wxtwin.llm.byte_chars import byte_characters

# A pair of ids is frequent if it holds at least this share of all links, so
# there are never more than 50,000 frequent pairs.
FREQUENT_SHARE = 50_000

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
# The fast encoder cannot split texts with much longer runs of white space.
LONG_SPACE = re.compile(r"\s{5000}")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
_ALIGNED = ("text_id long, text_key struct<a:long,b:long>, copies long, n_a long, n_b long, n_groups long, "
            "groups_sha256 string, pairs array<long>, times array<int>")


def byte_level_ranks(vocabulary: str) -> dict[bytes, int]:
    """Byte strings and ids of a byte-level BPE, given as the JSON text of the
    tokenizers library.  Its merges must be in the order of the ids, for then
    merging the lowest id first gives the same tokens."""
    model = json.loads(vocabulary)["model"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("merges must be in the order of the ids")
    to_byte = {c: b for b, c in enumerate(byte_characters())}
    return {bytes(map(to_byte.__getitem__, t)): i for t, i in model["vocab"].items() if to_byte.keys() >= set(t)}


def _written(n: int, end: str) -> np.ndarray:
    """Ids below ``n`` written out as bytes padded with zeros: row 0 with the
    comma that follows them inside a group, row 1 with the sign at its end."""
    width = len(str(n)) + 1
    return np.array([[f"{i}{sign}".encode() for i in range(n)] for sign in (",", end)],
                    dtype=f"S{width}").view(np.uint8).reshape(2, n, width)


class Aligner:
    """Aligns the tokens of a byte-level BPE (first) and of a sentencepiece
    model (second)."""

    def __init__(self, first: str, second: bytes):
        ranks = byte_level_ranks(first)
        self.fast_first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole_first = Tokenizer.from_str(first)
        self.whole_first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        self.lengths_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for piece, i in ranks.items():
            self.lengths_a[i] = len(piece)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.spelled_b = [bytes([int(b[1], 16)]) if (b := _BYTE_PIECE.fullmatch(p))
                          else p.replace("\u2581", " ").encode() for p in pieces]
        self.lengths_b = np.array([*map(len, self.spelled_b)], dtype=np.int64)
        width = max(len(self.lengths_a), len(self.lengths_b))
        self.written_a, self.written_b = _written(width, "|"), _written(width, ";")

    def encode_first(self, text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return self.whole_first.encode(text, add_special_tokens=False).ids
        return self.fast_first.encode_ordinary(text)

    def align(self, text: str) -> tuple | None:
        """Numbers of tokens of both kinds and of groups, digest of the groups,
        and the distinct linked pairs (first id times 2**32 plus second) with how
        often each occurs.  None if tokens of one kind do not spell the text."""
        data = f" {text}".encode()
        ids_b = self.second.encode(text)  # puts a space in front itself
        if b"".join(map(self.spelled_b.__getitem__, ids_b)) != data:
            return None
        a, b = np.array(self.encode_first(f" {text}")), np.array(ids_b)
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        is_end = np.zeros((2, len(data) + 1), dtype=bool)
        is_end[0, ends_a] = is_end[1, ends_b] = True
        last_a, last_b = is_end[1, ends_a], is_end[0, ends_b]

        # A group lists its first tokens before its second ones.
        stops_a, stops_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        before_a = np.concatenate([[0], stops_b])[np.cumsum(last_a) - last_a]
        before_b = stops_a[np.cumsum(last_b) - last_b]
        written = np.empty((len(a) + len(b), self.written_a.shape[2]), dtype=np.uint8)
        written[np.arange(len(a)) + before_a] = self.written_a[last_a.astype(int), a]
        written[np.arange(len(b)) + before_b] = self.written_b[last_b.astype(int), b]
        groups = written[written > 0][:-1]
        return (len(a), len(b), len(stops_a), sha256(groups).hexdigest(),
                *np.unique(a[last_a] << 32 | b[last_b], return_counts=True))


@lru_cache(maxsize=1)
def aligner(first: str, second: bytes) -> Aligner:
    """The worker process's aligner for two vocabularies (their files' contents)."""
    return Aligner(first, second)


def _align(first: str, second: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(first, second).align
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found = [align(t.as_py()) for t in part["text"]]
                keep = pa.array([x is not None for x in found])
                n_a, n_b, n_groups, digests, pairs, times = (
                    [x[k] for x in found if x is not None] for k in range(6))
                ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, kind), *x]).astype(kind)))
                         for x, kind in ((pairs, np.int64), (times, np.int32))]
                rest = part.drop_columns(["text"]).filter(keep)
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)),
                     pa.array(digests, pa.string()), *lists],
                    [*rest.schema.names, "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])
    return run


def text_key() -> F.Column:
    """128 bits that stand for the column ``text``."""
    return F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))


def token_alignment(docs: DataFrame, first: str, second: bytes, work_dir: str) -> DataFrame:
    """``doc_id`` of every document with measures of how a byte-level BPE (the
    text of its JSON file) and a sentencepiece model (the bytes of its file) cut
    a space followed by its text.

    Places where tokens of both kinds end cut the tokens into groups; the two
    tokens that end there are linked.  The count of an id pair is its number of
    links in the whole corpus.  ``n_best`` numbers the links whose pair has the
    highest count of all pairs with its second id, ties included; ``count_sum``
    adds up the counts of all links; ``groups_sha256`` is the digest of the
    groups.

    A null or empty text, and one that the tokens of either kind do not spell
    byte by byte, has zeros and an empty digest.  Texts may have any length.
    Repeated rows and repeated or null ids count and are returned row by row;
    other columns play no part; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = (docs.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
             .select(F.monotonically_increasing_id().alias("text_id"), text_key().alias("text_key"), "copies", "text"))
    texts.mapInArrow(_align(first, second), _ALIGNED).write.parquet(f"{work_dir}/aligned")
    aligned = spark.read.parquet(f"{work_dir}/aligned")

    links = aligned.select("text_id", "copies", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select(
        "text_id", "copies", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    counts = links.groupBy("pair").agg(F.sum(F.col("times") * F.col("copies")).alias("n"))
    second_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    counts.withColumn("second_id", second_id).write.parquet(f"{work_dir}/counts")
    counts = spark.read.parquet(f"{work_dir}/counts")
    best = counts.groupBy("second_id").agg(F.max("n").alias("most"))
    all_links = counts.agg(F.sum("n")).first()[0] or 0
    counts = counts.join(best, "second_id").select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"),
        (F.col("n") * FREQUENT_SHARE >= F.lit(all_links)).alias("frequent"))

    # Frequent pairs are few by definition, so they meet the links by broadcast;
    # the others are spread evenly and meet them in a shuffle.
    frequent = F.broadcast(counts.where("frequent").drop("frequent"))
    rare = links.join(frequent.select("pair"), "pair", "left_anti").join(counts.where("not frequent"), "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    per_text = (links.join(frequent, "pair").groupBy("text_id").agg(*sums)
                .unionByName(rare.groupBy("text_id").agg(*sums))
                .groupBy("text_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    measures = aligned.withColumn("n_links", F.col("n_groups")).join(per_text, "text_id").select(
        "text_key", *MEASURES, "n_best", "count_sum", "groups_sha256")
    return (docs.select("doc_id", text_key().alias("text_key")).join(measures, "text_key", "left")
            .select("doc_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in (*MEASURES, "n_best", "count_sum")],
                    F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))
