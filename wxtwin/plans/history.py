"""Tables maintained by merging deliveries: the newest version of every
raw line, and a catalog of stations.

Both merges are idempotent.  Each keeps what it needs to merge again
(when the versions of a line landed; a station's per-landing-day partial
aggregates), writes it with dynamic partition overwrite, and derives the
published table from it, so re-applying a delivery, applying deliveries
in another order, or restarting after a stop gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxtwin.operators.decode import decode_full_records
from wxtwin.plans.common import job_dir, raw_lines, shared_dir
from wxtwin.plans.monthly import FULL_RECORDS_SQL
from wxtwin.sources.store import clustered, path_exists


# Folders of the line tables per source year; part of their layout on disk.
SHARDS = 16


def _folder() -> F.Column:
    """Where a line is stored: its source year and a share of that year's members."""
    shard = F.pmod(F.xxhash64("member"), F.lit(SHARDS)).cast("string")
    return F.concat_ws("_", F.substring_index("member", "/", 1), shard)


def _overwrite_partitions(df: DataFrame, path: str, cols: tuple[str, ...]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def _by_folder(df: DataFrame) -> DataFrame:
    """``df`` moved to where its folders are written, each by at most ``SHARDS``
    tasks.  Grouping by ``folder``, ``slice`` and others then moves nothing."""
    return df.withColumn("slice", F.pmod(F.hash("member"), F.lit(SHARDS))).repartition("folder", "slice")


def upsert_line_versions(spark: SparkSession, delivery: DataFrame, store: str) -> None:
    """Merge one delivery of raw lines into ``<store>/versions`` (when each
    version of a line landed) and ``<store>/latest`` (the newest version of
    each line).  Only the folders that hold members of the delivery are read
    and rewritten: a few of each source year for a small delivery.

    Every text moves once, and a merge that was stopped can be repeated.
    """
    versions_path, latest_path = f"{store}/versions", f"{store}/latest"
    delivery = delivery.select("member", "line_no", "value", "landed_at").withColumn("folder", _folder())
    # One name per folder; as a filter of values they prune the scan.
    touched = [r.folder for r in delivery.select("folder").distinct().collect()]

    def with_stored(new: DataFrame, path: str) -> DataFrame:
        if not path_exists(spark, path):
            return new
        return new.unionByName(spark.read.parquet(path).where(F.col("folder").isin(touched)).select(*new.columns))

    line = ["folder", "slice", "member", "line_no"]
    landings = with_stored(delivery.select("folder", "member", "line_no", "landed_at"), versions_path)
    _overwrite_partitions(_by_folder(landings).dropDuplicates().drop("slice"), versions_path, ("folder",))
    landings = spark.read.parquet(versions_path).where(F.col("folder").isin(touched))
    lines = with_stored(delivery, latest_path).unionByName(
        landings.withColumnRenamed("landed_at", "version"), allowMissingColumns=True)
    latest = _by_folder(lines).groupBy(*line).agg(
        F.max_by(F.struct("value"), "landed_at")["value"].alias("value"), F.max("landed_at").alias("landed_at"),
        F.count("version").alias("n_versions"))
    _overwrite_partitions(latest.drop("slice"), latest_path, ("folder",))


def latest_line_versions(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Deliveries (the lines of each landing year) merged one after the
    other, newest first, then the first merged again; the table read back
    equals a merge in landing order."""
    root = store or job_dir(spark, "line-versions")
    lines = raw_lines(spark, tables_dir)
    years = sorted((r[0] for r in lines.select(F.year("landed_at")).distinct().collect()),
                   reverse=True)
    for y in years + years[:1]:
        upsert_line_versions(spark, lines.where(F.year("landed_at") == y), root)
    return spark.read.parquet(f"{root}/latest").select(
        "member", "line_no", "value", "landed_at", "n_versions")


def _day_partials(full: DataFrame) -> DataFrame:
    """Per station and landing day: everything the catalog needs, in a
    form that merges across days."""
    order = ["obs_ts", "landed_at", "member", "line_no"]
    located = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(),
                     F.struct(*order, "lat", "lon"))
    elev = F.when(F.col("elevation").isNotNull(), F.struct(*order, "elevation"))
    calls = F.when(F.col("call_letters").isNotNull(),
                   F.struct(*order, F.trim("call_letters").alias("call_letters")))
    return full.groupBy("station_id", F.to_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("obs_ts").alias("first_obs_at"), F.max("obs_ts").alias("last_obs_at"),
        F.max(located).alias("_pos"), F.max(elev).alias("_elev"), F.max(calls).alias("_call"),
        F.collect_set("wban_id").alias("_wban"),
    )


def station_catalog(partials: DataFrame) -> DataFrame:
    """The catalog from all merged day partials."""
    agg = partials.groupBy("station_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.min("first_obs_at").alias("first_obs_at"), F.max("last_obs_at").alias("last_obs_at"),
        F.max("_pos").alias("_pos"), F.max("_elev").alias("_elev"), F.max("_call").alias("_call"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_wban")))).alias("wban_ids"),
    )
    return agg.select(
        "station_id", "n_lines", "first_obs_at", "last_obs_at",
        F.col("_pos.lat").alias("lat"), F.col("_pos.lon").alias("lon"),
        F.col("_elev.elevation").alias("elevation"), F.col("_call.call_letters").alias("call_letters"),
        "wban_ids",
    )


def merge_landing_days(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Merge the lines of some landing days into the catalog kept under
    ``store`` and return the catalog.  A day merged again replaces its own
    partial, so it changes nothing."""
    shared_dir(spark)
    full = decode_full_records(lines, on_malformed="drop")
    _overwrite_partitions(clustered(_day_partials(full), "landing_day"), f"{store}/partials", ("landing_day",))
    return station_catalog(spark.read.parquet(f"{store}/partials"))


def station_catalog_upsert(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The catalog after merging each landing year's days, and the first
    year's days again."""
    root = store or job_dir(spark, "station-catalog")
    lines = raw_lines(spark, tables_dir)
    years = sorted(r[0] for r in lines.select(F.year("landed_at")).distinct().collect())
    catalog = None
    for y in years + years[:1]:
        catalog = merge_landing_days(spark, lines.where(F.year("landed_at") == y), root)
    return catalog


STATION_CATALOG_SQL = FULL_RECORDS_SQL + """,
r AS (
  SELECT *, CAST(CASE WHEN substring(value, 29, 6) <> '+99999'
                      THEN substring(value, 29, 6) END AS INTEGER) AS lat,
         CAST(CASE WHEN substring(value, 35, 7) <> '+999999'
                   THEN substring(value, 35, 7) END AS INTEGER) AS lon,
         CAST(CASE WHEN substring(value, 47, 5) <> '+9999'
                   THEN substring(value, 47, 5) END AS INTEGER) AS elevation,
         CASE WHEN substring(value, 52, 5) <> '99999'
              THEN trim(substring(value, 52, 5)) END AS call_letters,
         substring(value, 11, 5) AS wban_id,
         struct_pack(a := obs_ts, b := landed_at, c := member, d := line_no) AS k
  FROM full_records
)
SELECT station_id, count(*) AS n_lines, min(obs_ts) AS first_obs_at, max(obs_ts) AS last_obs_at,
       arg_max(lat, k) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS lat,
       arg_max(lon, k) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS lon,
       arg_max(elevation, k) FILTER (WHERE elevation IS NOT NULL) AS elevation,
       arg_max(call_letters, k) FILTER (WHERE call_letters IS NOT NULL) AS call_letters,
       list_sort(list(DISTINCT wban_id)) AS wban_ids
FROM r GROUP BY station_id
"""
