"""Explicit schemas of the stored input tables and a reader for them.

Reading with a declared schema skips schema inference and lets the Parquet
reader prune every column a query does not touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SURFACE_LINES = T.StructType([
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

YEAR_ARCHIVES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

PRINTED_RESULTS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

MONTH_SNAPSHOTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

TWIN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("origin_id", T.StringType()),
    T.StructField("origin_year", T.IntegerType()),
    T.StructField("origin_month", T.StringType()),
    T.StructField("target_year", T.IntegerType()),
    T.StructField("target_month", T.StringType()),
    T.StructField("attributes", T.ArrayType(T.StringType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "surface_lines": SURFACE_LINES,
    "year_archives": YEAR_ARCHIVES,
    "reissued_archives": YEAR_ARCHIVES,
    "printed_results": PRINTED_RESULTS,
    "month_snapshots": MONTH_SNAPSHOTS,
    "twin_requests": TWIN_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over all cores of the session when its scan yields
    fewer partitions than that (a few large files or row groups); left as
    it is otherwise, so large inputs are never reshuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
