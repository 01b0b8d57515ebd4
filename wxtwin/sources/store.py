"""Writing result tables: Parquet partitioned by column value, JSON files
named by month, and reading them back."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate results: the session's
    checkpoint directory (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A single-machine session: its own disk is shared by all tasks.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wxtwin-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to the shared folder and read from there
    from then on.  (``checkpoint()`` would compute it twice.)"""
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/wxtwin/stored-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clustered(df: DataFrame, *columns: str) -> DataFrame:
    """Rows gathered by ``columns`` for a partitioned write, where adaptive
    execution splits what is too large for one task."""
    return df.hint("rebalance", *[F.col(c) for c in columns])


def write_partitioned(df: DataFrame, path: str, partition_cols: tuple[str, ...],
                      mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet partitioned by ``partition_cols``; by default
    the write fails rather than replace an existing table.

    Rows are first clustered on the partition columns, so a small partition
    is one file; a large one is written by several tasks.  No file holds rows
    of two partitions.
    """
    (clustered(df, *partition_cols)
       .write.mode(mode).partitionBy(*partition_cols).parquet(path))
    return path


def replace_partitions(df: DataFrame, path: str, columns: tuple[str, ...], scope: DataFrame) -> None:
    """Write ``df`` and empty every other stored partition that belongs to
    ``scope``, a table with some of the partition columns."""
    spark = df.sparkSession
    new = df.select(*columns).distinct()
    old = spark.read.schema(df.schema).parquet(path) if path_exists(spark, path) else df.limit(0)
    stale = (old.select(*columns).distinct().join(scope, scope.columns, "left_semi")
             .join(new, list(columns), "left_anti"))
    stale = stored(stale)
    (clustered(df, *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))
    empty_partitions(df, path, columns, stale)


def empty_partitions(df: DataFrame, path: str, columns: tuple[str, ...], stale: DataFrame) -> None:
    """Empty the partitions listed in ``stale`` of a table stored like ``df``."""
    names = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    for row in stale.select(*columns).toLocalIterator():
        folder = "/".join(f"{c}={names.DEFAULT_PARTITION_NAME() if row[c] is None else names.escapePathName(str(row[c]))}"
                          for c in columns)
        df.sparkSession.createDataFrame([], df.drop(*columns).schema).write.mode("overwrite").parquet(f"{path}/{folder}")


def read_back(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Read a written table and restore the column order (partition
    columns come back last otherwise)."""
    return spark.read.parquet(path).select(*columns)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), jvm


def write_json_arrays(spark: SparkSession, df: DataFrame, out: str, fields, order_by: str,
                      folder_cols: tuple[str, ...] = (), staging: str | None = None) -> str:
    """Write one JSON array document per (folder columns, year, month) to
    ``<out>/<folders...>/<year>/<year>-<month>.json``, month not padded.

    ``fields`` lists (json key, column) pairs; keys of null values are
    omitted.  Elements are ordered by ``order_by``.  Each document is
    written as its elements one per line, framed by ``[``, ``,`` and
    ``]``, by the single task that owns its month, so no array is ever
    built in memory.  The task output is staged in a new folder next to
    ``out`` and each document is then renamed to its final name; existing
    files are never replaced.
    """
    from pyspark.sql import Window

    doc = [*folder_cols, "year", "month"]
    element = F.to_json(F.struct(*[
        F.when(~F.isnan(F.col(c)) if dict(df.dtypes).get(c) == "double" else F.lit(True),
               F.col(c)).alias(k)
        for k, c in fields
    ]))
    w = Window.partitionBy(*doc).orderBy(order_by)
    lines = (df.select(*doc, order_by, element.alias("_e"))
             .withColumn("_rn", F.row_number().over(w))
             .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*doc))))
    text = F.concat(F.when(F.col("_rn") == 1, F.lit("[")).otherwise(F.lit(",")), F.col("_e"),
                    F.when(F.col("_rn") == F.col("_n"), F.lit("]")).otherwise(F.lit("")))
    stage = staging or f"{out.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    (lines.repartition(*doc).sortWithinPartitions(*doc, "_rn")
     .select(*doc, text.alias("value"))
     .write.mode("errorifexists").partitionBy(*doc).text(stage))
    fs, jvm = _hadoop_fs(spark, stage)
    Path = jvm.org.apache.hadoop.fs.Path
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    glob = stage + "/" + "/".join(f"{c}=*" for c in doc) + "/part-*"
    statuses = fs.globStatus(Path(glob)) or []
    for st in statuses:
        src = st.getPath()
        parts = {}
        node = src.getParent()
        for c in reversed(doc):
            k, _, v = node.getName().partition("=")
            parts[k] = unescape(v)
            node = node.getParent()
        year, month = parts["year"], parts["month"]
        folders = "/".join(parts[c] for c in folder_cols)
        target_dir = "/".join(x for x in (out.rstrip("/"), folders, year) if x)
        fs.mkdirs(Path(target_dir))
        target = f"{target_dir}/{year}-{month}.json"
        if not fs.rename(src, Path(target)):
            raise FileExistsError(f"could not move a month document to {target}")
    return out


def read_json_arrays(spark: SparkSession, root: str, schema) -> DataFrame:
    """Read back documents written by ``write_json_arrays`` under ``root``,
    one row per element, with ``_path`` the document's full path."""
    base = root.rstrip("/")
    return (spark.read.schema(schema).option("multiLine", True)
            .option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
            .json(base)
            .withColumn("_path", F.col("_metadata.file_path")))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _hadoop_fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))
