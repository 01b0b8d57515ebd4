"""Jobs that expand yearly zip archives into raw lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxtwin.operators.decode import decode_observations
from wxtwin.operators.summary import MONTH_KEY, SUMMARY_COLUMNS, monthly_statistics
from wxtwin.plans.common import job_dir, observations
from wxtwin.plans.monthly import summarize_lines, write_monthly_summary
from wxtwin.sources import archives as Z
from wxtwin.sources.files import latest_lines
from wxtwin.sources.store import clustered, empty_partitions, read_back, stored, write_partitioned
from wxtwin.sources.tables import read_table

INGEST_COLUMNS = ("path", "member", "year", "line_no", "value")


def ingest_archives(archives: DataFrame, out: str) -> tuple[str, str]:
    """Expand archives into a table of their lines, partitioned by year and
    archive, and one of unusable entries; returns the folders of both.

    One pass over the archives and one write feed both tables.  Loading an archive
    again replaces its partitions.  Those that it no longer fills are told by the
    load that wrote them, and emptied.
    """
    spark, load = archives.sparkSession, uuid.uuid4().hex
    columns = ("table", "year", "archive")
    rows = (Z.lines_and_skipped(Z.expand_members(Z.archive_entries(archives)))
            .withColumn("archive", F.col("path")).withColumn("load", F.lit(load)))
    (clustered(rows, *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(out))
    loaded = archives.select(F.col("path").alias("archive")).distinct()
    written = spark.read.schema(rows.schema).parquet(out).join(loaded, "archive", "left_semi")
    empty_partitions(rows, out, columns, written.groupBy(*columns).agg(F.min("load").alias("load"))
                     .where(F.col("load") != load))
    return f"{out}/table=lines", f"{out}/table=skipped"


def archive_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Raw lines of every archive, written by year and read back."""
    root = out or job_dir(spark, "archives")
    lines_path, _ = ingest_archives(read_table(spark, tables_dir, "year_archives"), root)
    return read_back(spark, lines_path, INGEST_COLUMNS)


def archive_member_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive entry with its size, kind, readability and lines."""
    entries = stored(Z.archive_entries(read_table(spark, tables_dir, "year_archives")))
    return Z.inventory(entries, Z.expand_members(entries))


def archive_to_monthly_summary(spark: SparkSession, tables_dir: str,
                               out: str | None = None) -> DataFrame:
    """The monthly summary computed straight from the archives' lines."""
    root = out or job_dir(spark, "archive-summary")
    lines_path, _ = ingest_archives(read_table(spark, tables_dir, "year_archives"), root)
    raw = spark.read.parquet(lines_path).select("value")
    s = summarize_lines(raw, on_malformed="drop")
    path = write_monthly_summary(s, f"{root}/summary", "archives", "all")
    return read_back(spark, path, SUMMARY_COLUMNS)


def differing_statistics(archive: DataFrame, lines: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Statistics on which two monthly summaries differ, for the station-months
    in both: exactly one value is null, or they are further apart than
    ``tolerance`` times the largest of 1 and both sizes.  Directions are
    compared around the circle."""
    names = [c for c in SUMMARY_COLUMNS if c not in MONTH_KEY]
    both = (archive.select(*MONTH_KEY, F.struct(*names).alias("a"))
            .join(lines.select(*MONTH_KEY, F.struct(*names).alias("l")), list(MONTH_KEY)))
    pairs = both.select(*MONTH_KEY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("statistic"), F.col(f"a.{c}").cast("double").alias("archive_value"),
                 F.col(f"l.{c}").cast("double").alias("lines_value")) for c in names])))
    a, b = F.col("archive_value"), F.col("lines_value")
    apart = F.when(F.col("statistic") == "avg_wind_dir", F.abs(F.atan2(F.sin(a - b), F.cos(a - b)))) \
        .otherwise(F.abs(a - b))
    return pairs.where((a.isNull() != b.isNull())
                       | (apart > tolerance * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))))


def archive_vs_lines_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where archives issued again disagree with the delivered lines, by
    station, month and statistic, before sparse and moving stations drop out."""
    lines_path, _ = ingest_archives(read_table(spark, tables_dir, "reissued_archives"),
                                    job_dir(spark, "reissued"))
    again = decode_observations(spark.read.parquet(lines_path).select("value"), on_malformed="drop")
    return differing_statistics(monthly_statistics(again),
                                monthly_statistics(observations(spark, tables_dir)))


def current_files(archives: DataFrame, lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Lines of the one current version of every station file.

    ``lines`` are those of ``archives`` (both name their ``source``, which tells
    equal paths apart).  A file comes whole from the archive with the latest
    modification time, then the greatest path; ``delivered`` lines count for
    files that no archive holds.
    """
    keys = ["source", "path"]
    holders = (lines.select(*keys, "member").distinct().join(archives.select(*keys, "modification_time"), keys)
               .groupBy("member").agg(F.max(F.struct("modification_time", "path", "source")).alias("best"))
               .select("member", "best.path", "best.source"))
    return (lines.join(holders, ["member", *keys], "left_semi").select("member", "line_no", "value")
            .unionByName(latest_lines(delivered).join(holders, "member", "left_anti")))


def all_sources_summary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The monthly summary of delivered lines, yearly archives and those issued
    again, each station file taken once in its current version.

    Writes the current lines by year, the unusable archive entries and the
    summary by month below ``out``.
    """
    root = out or job_dir(spark, "all-sources")
    names = ("year_archives", "reissued_archives")
    tables = {n: read_table(spark, tables_dir, n) for n in names}
    stores = {n: ingest_archives(t, f"{root}/{n}")[0] for n, t in tables.items()}

    def both(frames: dict[str, DataFrame], *columns: str) -> DataFrame:
        first, second = (frames[n].select(F.lit(n).alias("source"), *columns) for n in names)
        return first.unionByName(second)

    lines = both({n: spark.read.parquet(p) for n, p in stores.items()}, "path", "member", "line_no", "value")
    current = current_files(both(tables, "path", "modification_time"), lines, read_table(spark, tables_dir, "surface_lines"))
    write_partitioned(current.withColumn("year", Z.member_year(F.col("member"))), f"{root}/lines", ("year",))
    s = summarize_lines(spark.read.parquet(f"{root}/lines").select("value"), on_malformed="drop")
    return read_back(spark, write_monthly_summary(s, root, "summary", "all"), SUMMARY_COLUMNS)
