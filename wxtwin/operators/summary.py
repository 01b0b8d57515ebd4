"""Monthly statistics per station and the gates that drop sparse and
moving stations.

Every statistic is an algebraic aggregate (count, sum, min, max, avg,
var_samp), so Spark computes it as a partial aggregate before the shuffle
and a final one after it: the shuffle carries at most one row per group and
map task, whatever the skew of the raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxtwin.functions import parse as P

MONTH_KEY = ("year", "month", "station_id")
FOUR_MEASURES = ("temp", "wind_speed", "ceiling", "visibility")
DEFAULT_MIN_OBSERVATIONS = 30
DEFAULT_MAX_STDDEV = 300.0

SUMMARY_COLUMNS = (
    "year", "month", "station_id",
    "avg_temp", "avg_wind_speed", "avg_ceiling", "avg_visibility", "avg_wind_dir",
    "var_temp", "var_wind_speed", "var_ceiling", "var_visibility",
    "min_temp", "min_wind_speed", "min_ceiling", "min_visibility",
    "max_temp", "max_wind_speed", "max_ceiling", "max_visibility",
    "avg_lat", "avg_lon", "var_lat", "var_lon",
)


def circular_mean(degrees: Column) -> Column:
    """Mean direction in radians, atan2 of summed sines and cosines; null
    when there is no reading."""
    r = F.radians(degrees)
    return F.when(F.count(degrees) > 0, F.atan2(F.sum(F.sin(r)), F.sum(F.cos(r))))


def mean_exprs(measures=FOUR_MEASURES) -> list[Column]:
    return [F.avg(m).alias(f"avg_{m}") for m in measures]


def variance_exprs(measures=FOUR_MEASURES) -> list[Column]:
    return [F.var_samp(m).alias(f"var_{m}") for m in measures]


def extreme_exprs(measures=FOUR_MEASURES) -> list[Column]:
    return ([F.min(m).alias(f"min_{m}") for m in measures]
            + [F.max(m).alias(f"max_{m}") for m in measures])


def position_exprs() -> list[Column]:
    return [
        F.count("lat").alias("n_lat"), F.count("lon").alias("n_lon"),
        F.avg("lat").alias("avg_lat"), F.avg("lon").alias("avg_lon"),
        F.var_samp("lat").alias("var_lat"), F.var_samp("lon").alias("var_lon"),
    ]


def filter_min_observations(stats: DataFrame, minimum: int = DEFAULT_MIN_OBSERVATIONS) -> DataFrame:
    """Keep groups with at least ``minimum`` latitudes and longitudes."""
    return stats.where(F.least("n_lat", "n_lon") >= minimum)


def filter_stationary(stats: DataFrame, max_stddev: float = DEFAULT_MAX_STDDEV) -> DataFrame:
    """Drop moving stations: both coordinate deviations must be below
    ``max_stddev`` thousandths of a degree."""
    return stats.where((F.sqrt("var_lat") < max_stddev) & (F.sqrt("var_lon") < max_stddev))


def monthly_statistics(obs: DataFrame, keys=MONTH_KEY) -> DataFrame:
    """All statistics of the summary plus the coordinate counts, in one
    aggregation pass and before any gate."""
    aggs = [
        *mean_exprs(),
        circular_mean(F.col("wind_dir")).alias("avg_wind_dir"),
        *variance_exprs(),
        *extreme_exprs(),
        *position_exprs(),
    ]
    return obs.groupBy(*keys).agg(*aggs)


def monthly_summary(obs: DataFrame, minimum: int = DEFAULT_MIN_OBSERVATIONS,
                    max_stddev: float = DEFAULT_MAX_STDDEV) -> DataFrame:
    """The monthly job: statistics per (year, month, station_id), then the
    sparse and moving gates.  Columns follow ``SUMMARY_COLUMNS``."""
    stats = monthly_statistics(obs)
    kept = filter_stationary(filter_min_observations(stats, minimum), max_stddev)
    return kept.select(*SUMMARY_COLUMNS)


def station_month_outcomes(obs: DataFrame, minimum: int = DEFAULT_MIN_OBSERVATIONS,
                           max_stddev: float = DEFAULT_MAX_STDDEV) -> DataFrame:
    """Why each station-month is kept or dropped by ``monthly_summary``."""
    stats = obs.groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("lat").alias("n_lat"), F.count("lon").alias("n_lon"),
        F.stddev_samp("lat").alias("sd_lat"), F.stddev_samp("lon").alias("sd_lon"),
    )
    outcome = (
        F.when(F.least("n_lat", "n_lon") < minimum, F.lit("sparse"))
        .when((F.col("sd_lat") >= max_stddev) | (F.col("sd_lon") >= max_stddev), F.lit("moving"))
        .otherwise(F.lit("kept"))
    )
    return stats.withColumn("outcome", outcome)


def station_record_counts(raw: DataFrame) -> DataFrame:
    """Raw lines per station id (positions 5-10), no validation."""
    return (raw.groupBy(P.fixed("value", "station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("n_lines")))


def distinct_station_count(raw: DataFrame) -> DataFrame:
    """Number of distinct station ids over all raw lines."""
    return raw.agg(F.count_distinct(P.fixed("value", "station_id")).alias("n_stations"))


def measure_means(obs: DataFrame) -> DataFrame:
    """Mean of each of the five measures per station-month as a long table
    (measure, year, month, station_id, n_readings, mean), with no gate.
    Wind direction uses the circular mean in radians."""
    aggs = []
    for m in ("temp", "wind_speed", "ceiling", "visibility"):
        aggs += [F.count(m).alias(f"n_{m}"), F.avg(m).alias(f"mean_{m}")]
    aggs += [F.count("wind_dir").alias("n_wind_direction"),
             circular_mean(F.col("wind_dir")).alias("mean_wind_direction")]
    wide = obs.groupBy(*MONTH_KEY).agg(*aggs)
    names = ("temp", "wind_speed", "ceiling", "visibility", "wind_direction")
    rows = F.array(*[
        F.struct(F.lit(n).alias("measure"), F.col(f"n_{n}").alias("n_readings"),
                 F.col(f"mean_{n}").alias("mean"))
        for n in names
    ])
    return (wide.select(*MONTH_KEY, F.inline(rows))
            .where(F.col("n_readings") > 0)
            .select("measure", *MONTH_KEY, "n_readings", "mean"))
