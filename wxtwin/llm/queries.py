"""The package's jobs over stored tables, each a function of the session and
the folder that holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxtwin.llm import (
    alignment, byte_bpe, chat, divergence, jaccard, main_text, packing, quality_rules, records, repeats,
    resampling, secret_scan, topk,
)
from wxtwin.llm.labelled_pages import labelled_pages
from wxtwin.plans.common import job_dir
from wxtwin.sources.tables import table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return (quality_rules.judged(_read(spark, tables_dir, "documents"),
                                 _read(spark, tables_dir, "labels"))
            .select("row.doc_id", *[f"counts.{c}" for c in quality_rules.COUNTS],
                    "base_failed", "kept"))


def document_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document for the text labelled good, and
    whether it is drawn."""
    return (resampling.resample(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"),
                                job_dir(spark, "importance"))
            .select("row.doc_id", "log_weight", F.col("gumbel_key") / resampling.UNIT, "kept")
            .toDF("doc_id", "log_weight", "gumbel_key", "kept"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-identical documents that each document belongs to."""
    return jaccard.near_duplicates(_read(spark, tables_dir, "documents"), job_dir(spark, "near-duplicates"))


def _vocabulary(name: str, tokenizer_dir: str | None) -> str:
    """Text of a vocabulary file; its folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as
    digests."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)
    ids = _read(spark, tables_dir, "documents").select(
        "doc_id", byte_bpe.encoded(F.col("text"), ranks).alias("ids"))
    return (ids.select("doc_id", "ids", byte_bpe.decoded(F.col("ids"), ranks).alias("decoded"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack_digests(_read(spark, tables_dir, "documents"), tokenizer_dir)


def pack_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    return (packing.packed(docs, _vocabulary("word_bpe_49k.json", tokenizer_dir))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))


def token_records(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as records and report what reading them back gives."""
    path = job_dir(spark, "records")
    records.write_records(_read(spark, tables_dir, "documents"),
                          _vocabulary("word_bpe_49k.json", tokenizer_dir), path)
    return (records.read_records(spark, path).select("file", "position", F.crc32("ids").alias("ids_crc32"))
            .join(records.read_index(spark, path), ["file", "position"])
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows with the largest inner product for every fiftieth vector."""
    rows = _read(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return topk.top_products(rows, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations and digest what can be read back from the ids."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)

    def digest(ids: pa.Array, masks: pa.Array) -> pa.Array:
        bpe = byte_bpe.byte_bpe(ranks)
        rows = []
        for row, mask in zip(ids, masks):
            row, mask = row.values.to_numpy(), mask.values.to_numpy()
            read = chat.read_turns(row, bpe)
            loss = chat.read_loss_text(row, mask, bpe)
            turns_hash = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in read).encode())
            rows.append({"n_turns": len(read), "turns_sha256": turns_hash.hexdigest(),
                         "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                         "formatted_chars": len(chat.as_text(row, bpe))})
        return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                         ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                                         ("formatted_chars", pa.int64())]))

    read_back = F.arrow_udf(digest, "n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long").asNondeterministic()
    return (chat.formatted(turns, ranks).select("conv_id", read_back("ids", "loss_mask").alias("d"))
            .select("conv_id", "d.*"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    field = main_text.train(labelled_pages())
    return (_read(spark, tables_dir, "pages")
            .select("page_id", "url", main_text.main_text(F.col("html"), field).alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document, with counts by pattern."""
    found = secret_scan.find_secrets(_read(spark, tables_dir, "documents"), job_dir(spark, "secrets"))

    def number(kind: int) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", *[number(i).alias(f"n_{k}") for i, k in enumerate(secret_scan.KINDS[:3])],
                        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"))


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level BPE and a sentencepiece model cut every document."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return alignment.token_alignment(_read(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json", tokenizer_dir),
                                     pieces, job_dir(spark, "alignment"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabularies of the sources of each language differ, and the
    terms that each source overuses."""
    return divergence.source_divergence(_read(spark, tables_dir, "documents"), job_dir(spark, "divergence"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its passages of 400 bytes or more that occur
    elsewhere too."""
    return repeats.without_repeats(_read(spark, tables_dir, "documents"), job_dir(spark, "repeats"))
