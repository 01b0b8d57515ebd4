"""Climate statistics over observations and monthly summaries.

Every operator is a DataFrame-in, DataFrame-out composition of built-in
aggregates and windows.  Windows are only used over partitions of bounded
size (a station's months, a station's years); statistics over raw lines
are partial-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxtwin.functions.geo import great_circle_km
from wxtwin.functions.layout import BAD_CODES
from wxtwin.functions.times import minutes_between
from wxtwin.operators.joins import broadcast_if_small
from wxtwin.operators.decode import select_measure
from wxtwin.operators.similarity import DIMS, nearest
from wxtwin.sources.store import stored

MEANS = ("temp", "wind_speed", "ceiling", "visibility")


def climate_normals(summary: DataFrame) -> DataFrame:
    """Long-term mean of each monthly mean per station and calendar month,
    every year weighted equally."""
    return summary.groupBy("station_id", "month").agg(
        F.count(F.lit(1)).alias("n_years"),
        *[F.avg(f"avg_{m}").alias(f"normal_{m}") for m in MEANS],
    )


def temperature_anomalies(summary: DataFrame) -> DataFrame:
    """Each station-month's mean temperature minus the station's mean for
    that calendar month over all years (this one included)."""
    w = Window.partitionBy("station_id", "month")
    rows = summary.where(F.col("avg_temp").isNotNull())
    return rows.select(
        "year", "month", "station_id", "avg_temp",
        F.avg("avg_temp").over(w).alias("normal_temp"),
        F.count("avg_temp").over(w).alias("n_years"),
    ).withColumn("anomaly", F.col("avg_temp") - F.col("normal_temp")).select(
        "year", "month", "station_id", "avg_temp", "normal_temp", "anomaly", "n_years")


def extreme_station_months(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k warmest and k coldest stations of every month; ties go to the
    lower station id."""
    rows = summary.where(F.col("avg_temp").isNotNull()).select(
        "year", "month", "station_id", "avg_temp")
    month = Window.partitionBy("year", "month")
    warm = rows.withColumn("rank", F.row_number().over(
        month.orderBy(F.col("avg_temp").desc(), "station_id"))).where(F.col("rank") <= k)
    cold = rows.withColumn("rank", F.row_number().over(
        month.orderBy(F.col("avg_temp").asc(), "station_id"))).where(F.col("rank") <= k)
    cols = ["year", "month", "kind", "rank", "station_id", "avg_temp"]
    return (warm.withColumn("kind", F.lit("warmest")).select(*cols)
            .unionByName(cold.withColumn("kind", F.lit("coldest")).select(*cols)))


def temperature_records(obs: DataFrame) -> DataFrame:
    """Highest and lowest temperature per station with the earliest time
    each occurred.  ``obs`` carries ``obs_ts``."""
    rows = obs.where(F.col("temp").isNotNull() & F.col("obs_ts").isNotNull())
    hi = F.min(F.struct((-F.col("temp")).alias("neg"), F.col("obs_ts").alias("ts")))
    lo = F.min(F.struct(F.col("temp").alias("t"), F.col("obs_ts").alias("ts")))
    agg = rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_temp"), hi.alias("_hi"), lo.alias("_lo"))
    return agg.select(
        "station_id", "n_temp",
        (-F.col("_hi.neg")).alias("max_temp"), F.col("_hi.ts").alias("max_at"),
        F.col("_lo.t").alias("min_temp"), F.col("_lo.ts").alias("min_at"),
    )


def daily_means(obs: DataFrame) -> DataFrame:
    """Statistics per station and observation date."""
    return obs.groupBy("station_id", F.make_date("year", "month", "day").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("temp").alias("n_temp"),
        F.avg("temp").alias("avg_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.avg("visibility").alias("avg_visibility"),
    )


def diurnal_range(obs: DataFrame) -> DataFrame:
    """Mean daily temperature range per station and month, over days with
    two or more valid temperatures."""
    days = (obs.where(F.col("temp").isNotNull())
            .groupBy("year", "month", "day", "station_id")
            .agg(F.count(F.lit(1)).alias("n"), (F.max("temp") - F.min("temp")).alias("range"))
            .where(F.col("n") >= 2))
    return days.groupBy("year", "month", "station_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("range").alias("mean_range"))


def reporting_gaps(obs: DataFrame) -> DataFrame:
    """Longest silence between consecutive distinct report times of each
    station, the earliest on ties.

    Gaps are found inside each (station, year) and then between the last
    time of one reporting year and the first of the next, so a station
    with a huge number of reports is spread over many tasks rather than
    sorted in one.
    """
    times = (obs.where(F.col("obs_ts").isNotNull())
             .select("station_id", F.year("obs_ts").alias("_y"), "obs_ts").distinct())
    within_w = Window.partitionBy("station_id", "_y").orderBy("obs_ts")
    within = (times.withColumn("_prev", F.lag("obs_ts").over(within_w))
              .where(F.col("_prev").isNotNull())
              .select("station_id", F.col("_prev").alias("gap_start"),
                      F.col("obs_ts").alias("gap_end")))
    years = times.groupBy("station_id", "_y").agg(
        F.count(F.lit(1)).alias("_n"), F.min("obs_ts").alias("_first"),
        F.max("obs_ts").alias("_last"))
    across_w = Window.partitionBy("station_id").orderBy("_y")
    across = (years.withColumn("_prev_last", F.lag("_last").over(across_w))
              .where(F.col("_prev_last").isNotNull())
              .select("station_id", F.col("_prev_last").alias("gap_start"),
                      F.col("_first").alias("gap_end")))
    gaps = within.unionByName(across).withColumn(
        "_len", minutes_between(F.col("gap_start"), F.col("gap_end")))
    best = gaps.groupBy("station_id").agg(
        F.min(F.struct((-F.col("_len")).alias("neg"), "gap_start", "gap_end")).alias("_b"))
    counts = years.groupBy("station_id").agg(F.sum("_n").alias("n_times"))
    return counts.join(best, "station_id", "left").select(
        "station_id", "n_times",
        (-F.col("_b.neg")).alias("longest_gap_minutes"),
        F.col("_b.gap_start").alias("gap_start"), F.col("_b.gap_end").alias("gap_end"),
    )


def yearly_rollup(obs: DataFrame) -> DataFrame:
    """Yearly statistics per station, per year and in total, in one
    grouping-sets aggregation."""
    agg = obs.rollup("year", "station_id").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count("temp").alias("n_temp"),
        F.avg("temp").alias("avg_temp"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.avg("ceiling").alias("avg_ceiling"),
        F.avg("visibility").alias("avg_visibility"),
    )
    level = (F.when(F.col("_gid") == 0, F.lit("station"))
             .when(F.col("_gid") == 1, F.lit("year")).otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "year", "station_id", "n_lines", "n_temp",
                      "avg_temp", "avg_wind_speed", "avg_ceiling", "avg_visibility")


def grid_cell_climate(summary: DataFrame, cell_deg: int = 5) -> DataFrame:
    """Monthly means over latitude-longitude cells of ``cell_deg`` degrees,
    keyed by the cells' lower edges."""
    rows = summary.where(F.col("avg_lat").isNotNull() & F.col("avg_lon").isNotNull())
    def cell(c: str):
        return (F.floor(F.col(c) / 1000 / cell_deg) * cell_deg).cast("int")

    return rows.groupBy("year", "month", cell("avg_lat").alias("cell_lat"),
                        cell("avg_lon").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.avg("avg_temp").alias("mean_temp"),
        F.avg("avg_visibility").alias("mean_visibility"),
    )


def temperature_trend(summary: DataFrame, min_months: int = 12) -> DataFrame:
    """Least-squares slope of monthly mean temperature against time in
    years, for stations with at least ``min_months`` months."""
    rows = summary.where(F.col("avg_temp").isNotNull()).withColumn(
        "_t", F.col("year") + (F.col("month") - 1) / F.lit(12.0))
    return (rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_months"),
        (F.covar_samp("_t", "avg_temp") / F.var_samp("_t")).alias("slope"))
        .where(F.col("n_months") >= min_months))


def wind_rose(obs: DataFrame) -> DataFrame:
    """Share of readings per 30-degree sector and speed class, per station."""
    rows = obs.where(F.col("wind_dir").isNotNull() & F.col("wind_speed").isNotNull())
    counts = rows.groupBy(
        "station_id",
        (F.floor(F.pmod("wind_dir", F.lit(360)) / 30) * 30).cast("int").alias("sector"),
        F.least(F.floor(F.col("wind_speed") / 20), F.lit(5)).cast("int").alias("speed_class"),
    ).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("station_id"))
    return counts.withColumn("share", F.col("n") / total)


def dewpoint_pressure(full: DataFrame, bad_codes=("3", "7")) -> DataFrame:
    """Monthly mean dew point and sea-level pressure per station, from
    fully decoded records, with flagged readings masked."""
    dew = F.when(~F.col("dew_point_q").isin(*bad_codes), F.col("dew_point"))
    pres = F.when(~F.col("pressure_q").isin(*bad_codes), F.col("pressure"))
    return full.groupBy(F.year("obs_ts").alias("year"), F.month("obs_ts").alias("month"),
                        "station_id").agg(
        F.count(dew).alias("n_dew_point"), (F.avg(dew) / 10).alias("avg_dew_point"),
        F.count(pres).alias("n_pressure"), (F.avg(pres) / 10).alias("avg_pressure"),
    )


def relocations(summary: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Months where a station's mean position moved more than ``threshold``
    thousandths of a degree from its previous located month."""
    rows = summary.where(F.col("avg_lat").isNotNull() & F.col("avg_lon").isNotNull())
    w = Window.partitionBy("station_id").orderBy("year", "month")
    prev = rows.select(
        "station_id", "year", "month",
        F.lag("year").over(w).alias("prev_year"), F.lag("month").over(w).alias("prev_month"),
        (F.col("avg_lat") - F.lag("avg_lat").over(w)).alias("d_lat"),
        (F.col("avg_lon") - F.lag("avg_lon").over(w)).alias("d_lon"),
    )
    return prev.where((F.abs("d_lat") > threshold) | (F.abs("d_lon") > threshold))


def outlier_readings(obs: DataFrame, min_readings: int = 30, z_limit: float = 4.0) -> DataFrame:
    """Temperatures more than ``z_limit`` sample deviations from their
    station-month mean, in groups of at least ``min_readings`` readings.

    The per-group mean and deviation are an aggregate joined back to the
    readings; the join broadcasts them when a count shows they are small.
    """
    key = ["year", "month", "station_id"]
    stats = stored(obs.groupBy(*key).agg(
        F.count("temp").alias("_n"), F.avg("temp").alias("_m"), F.stddev_samp("temp").alias("_s"))
        .where((F.col("_n") >= min_readings) & (F.col("_s") > 0))
        .select(*key, "_m", "_s"))
    rows = obs.where(F.col("temp").isNotNull()).join(broadcast_if_small(stats), key)
    z = (F.col("temp") - F.col("_m")) / F.col("_s")
    return rows.where(F.abs(F.col("temp") - F.col("_m")) > z_limit * F.col("_s")).select(
        "member", "line_no", "landed_at", "station_id", "year", "month", "temp", z.alias("z"))


def hourly_temperature_profile(obs: DataFrame) -> DataFrame:
    """Mean temperature per station, calendar month and hour of day."""
    key = ("station_id", "month", "hour")
    return select_measure(obs, "temp", key).where(F.col("hour").isNotNull()).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_temp"), F.avg("temp").alias("avg_temp"))


def approx_distinct_stations(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct stations per year (HyperLogLog++)."""
    return obs.groupBy("year").agg(
        F.approx_count_distinct("station_id", rsd).alias("n_stations_approx"))


def approx_temperature_percentiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per
    station-month; each value is one of the readings."""
    p = F.percentile_approx("temp", [0.1, 0.5, 0.9], accuracy)
    agg = select_measure(obs, "temp").groupBy("year", "month", "station_id").agg(
        F.count(F.lit(1)).alias("n_temp"), p.alias("_p"))
    return agg.select("year", "month", "station_id", "n_temp",
                      F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"),
                      F.col("_p")[2].alias("p90"))


def precipitation(lines: DataFrame) -> DataFrame:
    """Monthly precipitation from the additional data of usable raw lines.

    Reports stand right after the ``ADD`` mark, 11 characters each: ``AA`` and
    a digit, hours, depth in 0.1 mm, condition and quality code.  The same
    letters further on mean nothing.  Missing and erroneous reports are left
    out, and periods of different length are kept apart, since they overlap.
    """
    report = "AA[1-4][0-9]{6}.{2}"
    block = F.regexp_extract(F.substring("value", 106, 1 << 30), f"(?s)^ADD((?:{report})+)", 1)
    found = lines.select(
        F.substring("value", 16, 4).cast("int").alias("year"),
        F.substring("value", 20, 2).cast("int").alias("month"),
        F.substring("value", 5, 6).alias("station_id"),
        F.explode(F.regexp_extract_all(block, F.lit(f"(?s){report}"), 0)).alias("r"))
    hours, depth = F.substring("r", 4, 2), F.substring("r", 6, 4)
    return (found.where((hours != "99") & (depth != "9999") & ~F.substring("r", 11, 1).isin(*BAD_CODES))
            .select("year", "month", "station_id", hours.cast("int").alias("period_hours"),
                    depth.cast("int").alias("depth"))
            .groupBy("year", "month", "station_id", "period_hours")
            .agg(F.count("*").alias("n_readings"), F.count_if(F.col("depth") > 0).alias("n_wet"),
                 (F.avg("depth") / 10).alias("mean_mm"), (F.max("depth") / 10).alias("max_mm")))


def neighbour_temperatures(summary: DataFrame, k: int) -> DataFrame:
    """Mean temperature of each station-month's ``k`` nearest stations of the
    same month, ties to the lowest id; fewer where there are fewer.

    Positions are points on the unit sphere, where the straight distance orders
    stations like the great circle, so the twin search finds the neighbours.
    """
    key = ["year", "month", "station_id"]
    rows = stored(summary.where("avg_temp IS NOT NULL").select(*key, "avg_temp", "avg_lat", "avg_lon"))
    lat, lon = F.radians(F.col("avg_lat") / 1000), F.radians(F.col("avg_lon") / 1000)
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat), F.lit(0.0), F.lit(0.0))
    dims = [c.alias(d) for c, d in zip(place, DIMS)]
    found = nearest(
        rows.select("year", "month", F.col("station_id").alias("_oid"), F.col("station_id").alias("_sid"), *dims),
        rows.select("year", "month", F.col("station_id").alias("_tid"), F.col("avg_lat").alias("lat"),
                    F.col("avg_lon").alias("lon"), F.col("avg_temp").alias("temp"), *dims),
        ["year", "month"], k=k, payload=("lat", "lon", "temp"))
    km = great_circle_km(F.col("avg_lat") / 1000, F.col("avg_lon") / 1000, F.col("lat") / 1000, F.col("lon") / 1000)
    return (rows.join(found.withColumnRenamed("_oid", "station_id"), key, "left")
            .groupBy(*key, "avg_temp")
            .agg(F.count("_tid").alias("n_neighbours"),
                 F.max(F.when(F.col("_tid").isNotNull(), km)).alias("farthest_km"),
                 F.avg("temp").alias("neighbour_temp"))
            .withColumn("difference", F.col("avg_temp") - F.col("neighbour_temp")))
