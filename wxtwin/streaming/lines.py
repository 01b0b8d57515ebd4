"""Streaming jobs over raw lines as they land.

Lines arrive as Parquet deliveries in a landing folder and are read with
Spark's file stream source; progress lives in each job's checkpoint folder,
so a restarted job resumes where it stopped.  Every micro-batch writes its
outputs into folders named by its batch id with overwrite, which makes a
replayed batch (after a failure between writing and committing) replace
its own earlier output: no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxtwin.operators import summary as A
from wxtwin.operators.decode import PROBLEM, decode_observations, malformed_lines, with_problem
from wxtwin.sources.store import path_exists, stored
from wxtwin.sources.tables import SURFACE_LINES

DEFAULT_LATENESS_DAYS = 35
FILES_PER_BATCH = 4


def landing_stream(spark: SparkSession, landing_dir: str,
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw lines as a stream of the deliveries in ``landing_dir``, oldest
    files first.

    A file is read by as many tasks as it has row groups, so large deliveries
    should be written in small ones (``parquet.block.size``)."""
    return (spark.readStream.schema(SURFACE_LINES)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False)
            .parquet(landing_dir))


def _batch_write(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def month_end(year: str = "year", month: str = "month"):
    """First instant of the month after the observation month."""
    return F.add_months(F.make_date(year, month, F.lit(1)), 1).cast("timestamp_ntz")


def is_late(lateness_days: int):
    return F.col("landed_at") > month_end() + F.make_dt_interval(F.lit(lateness_days))


# ---------------------------------------------------------------- quarantine

def quarantine_lines(spark: SparkSession, landing_dir: str, store: str, checkpoint: str,
                     files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Validate lines as they land: malformed ones (with their reason) go
    to ``<store>/quarantine``, well-formed ones to ``<store>/clean``.
    Runs until the landed files are consumed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = with_problem(batch).persist()
        _batch_write(malformed_lines(batch), f"{store}/quarantine", batch_id)
        _batch_write(batch.where(F.col(PROBLEM).isNull()).drop(PROBLEM), f"{store}/clean", batch_id)
        batch.unpersist()

    q = (landing_stream(spark, landing_dir, files_per_batch).writeStream
         .foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return _run(q)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/quarantine").select(
        "member", "line_no", "landed_at", "reason", "value")


# ------------------------------------------------------------ daily counts

def daily_report_counts(spark: SparkSession, landing_dir: str, store: str, checkpoint: str,
                        files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Running count of usable lines per station and observation day.

    The counts are a stateful streaming aggregation (state kept in the
    checkpoint, in RocksDB), emitted in update mode: each batch yields the
    new totals of the days it touched, which replace those days' rows in
    ``<store>/counts`` one observation month folder at a time.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    obs = decode_observations(landing_stream(spark, landing_dir, files_per_batch),
                              on_malformed="drop")
    counts = (obs.groupBy("station_id", F.make_date("year", "month", "day").alias("obs_date"))
              .agg(F.count(F.lit(1)).alias("n_lines")))
    path = f"{store}/counts"

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed = changed.withColumn("obs_month", F.trunc("obs_date", "month"))
        months = changed.select("obs_month").distinct()
        if path_exists(spark, path):
            old = spark.read.parquet(path).join(F.broadcast(months), "obs_month")
            kept = old.join(changed.select("station_id", "obs_date"),
                            ["station_id", "obs_date"], "left_anti")
            merged = kept.unionByName(changed.select(*kept.columns))
        else:
            merged = changed
        merged = merged.checkpoint()
        (merged.repartition("obs_month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("obs_month").parquet(path))

    q = (counts.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(q)


def read_daily_counts(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/counts").select("station_id", "obs_date", "n_lines")


# --------------------------------------------------------- monthly summary

def _partials(obs: DataFrame) -> DataFrame:
    """Mergeable statistics per station-month: for each measure its count,
    mean, sum of squared deviations, minimum and maximum; sine and cosine
    sums of the direction; count, mean and squared deviations of the
    coordinates."""
    aggs = []
    for m in A.FOUR_MEASURES + ("lat", "lon"):
        aggs += [F.count(m).alias(f"n_{m}"), F.avg(m).alias(f"mean_{m}"),
                 (F.var_pop(m) * F.count(m)).alias(f"m2_{m}")]
    for m in A.FOUR_MEASURES:
        aggs += [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]
    r = F.radians("wind_dir")
    aggs += [F.count("wind_dir").alias("n_wind_dir"), F.sum(F.sin(r)).alias("sin_wind_dir"),
             F.sum(F.cos(r)).alias("cos_wind_dir")]
    return obs.groupBy(*A.MONTH_KEY).agg(*aggs)


def merge_partials(partials: DataFrame, minimum: int = A.DEFAULT_MIN_OBSERVATIONS,
                   max_stddev: float = A.DEFAULT_MAX_STDDEV) -> DataFrame:
    """The monthly summary from partial statistics of several batches,
    combining means and squared deviations exactly (Chan et al.)."""
    key = list(A.MONTH_KEY)
    first = []
    for m in A.FOUR_MEASURES + ("lat", "lon"):
        n, mean = F.col(f"n_{m}"), F.col(f"mean_{m}")
        first += [F.sum(n).alias(f"tot_{m}"),
                  (F.sum(F.when(n > 0, n * mean)) / F.sum(n)).alias(f"grand_{m}")]
    totals = partials.groupBy(*key).agg(*first)
    joined = partials.join(totals, key)
    aggs = []
    for m in A.FOUR_MEASURES + ("lat", "lon"):
        n, mean, m2 = F.col(f"n_{m}"), F.col(f"mean_{m}"), F.col(f"m2_{m}")
        spread = F.when(n > 0, m2 + n * (mean - F.col(f"grand_{m}")) * (mean - F.col(f"grand_{m}")))
        aggs += [F.max(f"tot_{m}").alias(f"tot_{m}"), F.max(f"grand_{m}").alias(f"grand_{m}"),
                 F.sum(spread).alias(f"dev_{m}")]
    for m in A.FOUR_MEASURES:
        aggs += [F.min(f"min_{m}").alias(f"min_{m}"), F.max(f"max_{m}").alias(f"max_{m}")]
    aggs += [F.sum("n_wind_dir").alias("_nd"), F.sum("sin_wind_dir").alias("_s"),
             F.sum("cos_wind_dir").alias("_c")]
    merged = joined.groupBy(*key).agg(*aggs)

    def var(m):
        return F.when(F.col(f"tot_{m}") >= 2, F.col(f"dev_{m}") / (F.col(f"tot_{m}") - 1))

    out = merged.select(
        *key,
        *[F.when(F.col(f"tot_{m}") > 0, F.col(f"grand_{m}")).alias(f"avg_{m}") for m in A.FOUR_MEASURES],
        F.when(F.col("_nd") > 0, F.atan2("_s", "_c")).alias("avg_wind_dir"),
        *[var(m).alias(f"var_{m}") for m in A.FOUR_MEASURES],
        *[F.col(f"min_{m}") for m in A.FOUR_MEASURES],
        *[F.col(f"max_{m}") for m in A.FOUR_MEASURES],
        F.when(F.col("tot_lat") > 0, F.col("grand_lat")).alias("avg_lat"),
        F.when(F.col("tot_lon") > 0, F.col("grand_lon")).alias("avg_lon"),
        var("lat").alias("var_lat"), var("lon").alias("var_lon"),
        F.col("tot_lat").alias("n_lat"), F.col("tot_lon").alias("n_lon"),
    )
    gated = A.filter_stationary(A.filter_min_observations(out, minimum), max_stddev)
    return gated.select(*A.SUMMARY_COLUMNS)


def monthly_summary_stream(spark: SparkSession, landing_dir: str, store: str, checkpoint: str,
                           allowed_lateness_days: int = DEFAULT_LATENESS_DAYS,
                           files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Maintain the monthly summary as lines land.

    Per batch: malformed lines go to ``<store>/quarantine``, lines landing
    more than ``allowed_lateness_days`` after their month ends go to
    ``<store>/late``, and the rest become partial statistics in
    ``<store>/partials`` (by month and batch).  The summary rows of every
    month the batch touched are then recomputed from that month's partials
    and published to ``<store>/summary`` with dynamic partition overwrite.
    """
    summary_path = f"{store}/summary"
    partials_path = f"{store}/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = with_problem(batch).persist()
        _batch_write(malformed_lines(batch), f"{store}/quarantine", batch_id)
        obs = decode_observations(batch, on_malformed="drop")
        late = is_late(allowed_lateness_days)
        _batch_write(obs.where(late), f"{store}/late", batch_id)
        parts = stored(_partials(obs.where(~late)).withColumn("batch", F.lit(batch_id)))
        (parts.repartition("year", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month", "batch").parquet(partials_path))
        months = parts.select("year", "month").distinct().collect()
        if months:
            # Only the folders of these months: the table gains some with every batch.
            folders = [f"{partials_path}/year={r.year}/month={r.month}" for r in months]
            known = spark.read.schema(parts.schema).option("basePath", partials_path).parquet(*folders)
            fresh = stored(merge_partials(known.drop("batch")))
            (fresh.repartition("year", "month").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("year", "month").parquet(summary_path))
            published = {(r.year, r.month) for r in fresh.select("year", "month").distinct().collect()}
            empty = fresh.limit(0).drop("year", "month")
            for r in months:
                if (r.year, r.month) not in published:
                    empty.write.mode("overwrite").parquet(
                        f"{summary_path}/year={r.year}/month={r.month}")
        batch.unpersist()

    q = (landing_stream(spark, landing_dir, files_per_batch).writeStream
         .foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return _run(q)


def read_summary(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/summary").select(*A.SUMMARY_COLUMNS)
