"""From stored documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before left and the folder of the stored tables, and returns
documents with the same columns; the last returns the pieces of the packed
sequences.  ``run`` applies them to the stored documents and keeps each
step's result as a table, so a stopped run loses one step at most.

Every step reads whole texts of any length, handles repeated rows one by one,
keeps columns that it does not know, and turns an empty table into an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxtwin.llm import jaccard, quality_rules, resampling, secret_scan
from wxtwin.llm.queries import pack_digests
from wxtwin.plans.common import job_dir
from wxtwin.sources.tables import table_path


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def keep_sound(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, as null and empty texts do."""
    return quality_rules.judged(docs, _labels(spark, tables_dir)).where("kept").select("row.*")


def keep_target_like(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents by how much they read like those labelled good; null and
    empty texts are not drawn."""
    drawn = resampling.resample(docs, _labels(spark, tables_dir), job_dir(spark, "importance"))
    return drawn.where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates,
    which share 80 % of their runs of five words; rows without an id stay."""
    groups = jaccard.near_duplicates(docs, job_dir(spark, "near-duplicates"), n=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in texts by a placeholder, and count the characters anew
    where the documents have a column ``n_chars``.  Null and empty texts stay."""
    found = secret_scan.find_secrets(docs, job_dir(spark, "secrets")).where(F.size("spans") > 0).distinct()
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    row, hit = F.col("row"), F.col("spans").isNotNull()
    clean = F.when(hit, secret_scan.redacted(row["text"], F.col("spans"))).otherwise(row["text"])
    rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
            .join(found, same, "left")
            .withColumn("row", row.withField("text", clean)))
    if "n_chars" in docs.columns:
        n_chars = F.when(hit, F.length(row["text"]).cast("long")).otherwise(row["n_chars"])
        rows = rows.withColumn("row", row.withField("n_chars", n_chars))
    return rows.select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences; a null or empty text is its end mark alone."""
    return pack_digests(docs)


STAGES = [
    ("quality rules", keep_sound),
    ("quality classifier", keep_target_like),
    ("n-gram Jaccard join", keep_one_of_each),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    root = job_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
