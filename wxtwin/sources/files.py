"""Readers for the same data kept as files rather than tables: gzip
station files of raw lines, printed result part files, and month snapshot
JSON files.

Spark's text source decompresses gzip by file extension; a gzip file
cannot be split, so each file is read by one task.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxtwin.sources.store import stored


def scan_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text or gzip files under ``path`` (a file, a
    folder or a glob): ``member`` (the file) and ``value``."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("member"), "value")


def latest_lines(delivered: DataFrame) -> DataFrame:
    """Every line of every delivered file once, as last delivered."""
    return (delivered.groupBy("member", "line_no").agg(F.max(F.struct("landed_at", "value")).alias("last"))
            .select("member", "line_no", "last.value"))


def _write_files(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
        for batch in batches:
            yield from zip(batch["member"].to_pylist(), batch["value"].to_pylist())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        for member, lines in groupby(rows(batches), key=lambda r: r[0]):
            path, n = f"{root}/{member}", 0
            fs.create_dir(path.rpartition("/")[0], recursive=True)
            # A task that runs twice writes the same file twice; it appears whole.
            part = f"{root}/.part-{uuid.uuid4().hex}"
            with fs.open_output_stream(part) as out, gzip.GzipFile(fileobj=out, mode="wb", mtime=0) as z:
                for _, value in lines:
                    z.write(f"{value}\n".encode())
                    n += 1
            fs.move(part, path)
            yield pa.RecordBatch.from_pydict({"member": [member], "n_lines": [n]})
    return write


def write_station_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write each ``member`` of ``lines`` as one gzip text file at that path below
    ``folder`` (a URI such as ``file:/...`` or ``hdfs://...``), lines in order of
    ``line_no``.  The tasks write the files; returns the number of lines of each."""
    files = (lines.repartition("member").sortWithinPartitions("member", "line_no").select("member", "value")
             .mapInArrow(_write_files(folder), "member string, n_lines long"))
    return stored(files)


def year_glob(root: str, first: int, last: int | None = None) -> str:
    """Glob of the gzip files of one year or an inclusive range of years
    below ``root``, laid out as ``<root>/<year>/*.gz``."""
    years = range(first, (last if last is not None else first) + 1)
    return f"{root.rstrip('/')}/{{{','.join(str(y) for y in years)}}}/*.gz"


def scan_year_range(spark: SparkSession, root: str, first: int, last: int | None = None) -> DataFrame:
    """Lines of one year or an inclusive range of years, opening no other
    year's folder.  A brace glob matches the years present and skips
    absent ones."""
    return scan_raw_records(spark, year_glob(root, first, last))


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of each file with its 1-based ``line_no``; files
    are read whole, one per row, so numbering needs no ordering."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), "value")
    lines = F.split(F.regexp_replace("value", r"\n$", ""), r"\r?\n")
    return files.select("file", F.posexplode(lines).alias("pos", "text")).select(
        "file", (F.col("pos") + 1).cast("int").alias("line_no"), F.col("text").alias("value"))


def read_summary_text(spark: SparkSession, path: str) -> DataFrame:
    """Printed result lines from part files, as (file, line_no, value),
    ready for ``wxtwin.sources.printed.parse_printed``."""
    return _numbered_lines(spark, path)


def read_month_files(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """The snapshot file of one month below ``root``
    (``<root>/<year>/<year>-<month>.json``) as (path, body), ready for
    ``wxtwin.sources.snapshots.read_month``; no other file is opened."""
    path = f"{root.rstrip('/')}/{year}/{year}-{month}.json"
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
