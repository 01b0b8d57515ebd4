"""Models learned from monthly summaries with Spark ML.

Features are built with window functions over each station's own months
(partitions of bounded size), and models are fitted with Spark ML's
distributed estimators.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxtwin.operators.joins import broadcast_if_small
from wxtwin.sources.store import stored


def month_index(year: str = "year", month: str = "month") -> Column:
    return F.col(year) * 12 + F.col(month) - 1


def _station_window():
    return Window.partitionBy("station_id").orderBy("_mi")


def forecast_features(summary: DataFrame) -> DataFrame:
    """Per station-month, what is known before that month: the value a
    year earlier, the previous month's, the mean of all earlier months, and
    the mean of the same calendar month in earlier years."""
    rows = summary.where(F.col("avg_temp").isNotNull()).select(
        "station_id", "year", "month", "avg_temp", month_index().alias("_mi"))
    w = _station_window()
    same_month = Window.partitionBy("station_id", "month").orderBy("year")

    def at(offset: int) -> Column:
        return F.first("avg_temp").over(w.rangeBetween(-offset, -offset))

    return rows.select(
        "*", at(12).alias("lag12"), at(1).alias("lag1"),
        F.avg("avg_temp").over(w.rangeBetween(Window.unboundedPreceding, -1)).alias("past_mean"),
        F.avg("avg_temp").over(same_month.rowsBetween(Window.unboundedPreceding, -1))
        .alias("same_month_mean"),
    )


def baseline(global_mean: Column) -> Column:
    """Last year's value, else last month's, else the station's mean so
    far, else the mean of all training labels."""
    return F.coalesce("lag12", "lag1", "past_mean", global_mean)


def _blend(weight: float, global_mean: Column) -> Column:
    base = baseline(global_mean)
    climatology = F.coalesce("same_month_mean", base)
    return F.lit(1.0 - weight) * base + F.lit(weight) * climatology


WEIGHTS = tuple(i / 20 for i in range(21))
SHRINK_ROWS = 200


def fit_forecast(summary: DataFrame, last_training_month: tuple[int, int],
                 validation_months: int = 6) -> dict:
    """Learn how much to move the baseline forecast toward the station's
    same-month climatology.

    The last ``validation_months`` training months are forecast from the rows
    before them.  The weight is the one that lowers the mean absolute error
    of the baseline most, counting for each weight two standard errors less
    than it gains, so what may be chance does not move the forecast.  It is
    shrunk by n / (n + SHRINK_ROWS) for n validation rows.
    Returns the fitted parameters and the training rows.
    """
    feats = forecast_features(summary)
    cutoff = last_training_month[0] * 12 + last_training_month[1] - 1
    train = stored(feats.where(F.col("_mi") <= cutoff))
    mean_label = train.agg(F.avg("avg_temp")).first()[0]
    gm = F.lit(mean_label)
    val = train.where(F.col("_mi") > cutoff - validation_months)
    lost = [F.abs(_blend(w, gm) - F.col("avg_temp")) - F.abs(baseline(gm) - F.col("avg_temp"))
            for w in WEIGHTS]
    errs = val.agg(F.count(F.lit(1)).alias("n"),
                   *[(F.avg(x) + 2 * F.stddev_samp(x) / F.sqrt(F.count(x))).alias(f"e{i}")
                     for i, x in enumerate(lost)]).first()
    n = errs["n"]
    best = min(range(len(WEIGHTS)), key=lambda i: (errs[f"e{i}"] or 0.0, i))
    weight = WEIGHTS[best] * n / (n + SHRINK_ROWS)
    params = {"weight": weight, "mean_label": mean_label, "validation_rows": n,
              "best_raw_weight": WEIGHTS[best]}
    return {"params": params, "train": train}


def apply_forecast(fit: dict, summary: DataFrame, first: tuple[int, int],
                   last: tuple[int, int]) -> DataFrame:
    """Forecast every row from ``first`` to ``last`` (inclusive) that has a
    mean temperature, from what was known before its own month."""
    p = fit["params"]
    feats = forecast_features(summary)
    lo, hi = first[0] * 12 + first[1] - 1, last[0] * 12 + last[1] - 1
    rows = feats.where(F.col("_mi").between(lo, hi))
    gm = F.lit(p["mean_label"])
    return rows.select("station_id", "year", "month",
                       _blend(p["weight"], gm).alias("predicted_temp"),
                       "avg_temp", baseline(gm).alias("base"))


CLUSTER_FEATURES = ("avg_temp", "avg_wind_speed", "avg_ceiling", "avg_visibility",
                    "wind_dir_sin", "wind_dir_cos", "var_temp")


def climate_zones(summary: DataFrame, k: int = 6, seed: int = 17):
    """Cluster station-months by their standardised monthly profile.
    Missing values are imputed with the column median.  Returns the model
    and (year, month, station_id, zone)."""
    rows = summary.select(
        "year", "month", "station_id", "avg_temp", "avg_wind_speed", "avg_ceiling",
        "avg_visibility", "var_temp",
        F.sin("avg_wind_dir").alias("wind_dir_sin"), F.cos("avg_wind_dir").alias("wind_dir_cos"))
    imputed = [f"{c}_i" for c in CLUSTER_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=list(CLUSTER_FEATURES), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="zone", k=k, seed=seed),
    ])
    model = pipeline.fit(rows)
    return model, model.transform(rows).select("year", "month", "station_id",
                                                F.col("zone").cast("int").alias("zone"))


def _others_mean(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Mean temperature of the other stations sharing ``keys``."""
    groups = stored(rows.groupBy(*keys).agg(F.sum("avg_temp").alias("_sum"),
                                            F.count("avg_temp").alias("_n")))
    joined = rows.join(broadcast_if_small(groups), keys)
    own = F.coalesce(F.col("avg_temp"), F.lit(0.0))
    own_n = F.col("avg_temp").isNotNull().cast("int")
    others = F.when(F.col("_n") - own_n > 0, (F.col("_sum") - own) / (F.col("_n") - own_n))
    return joined.withColumn(name, others).drop("_sum", "_n")


def neighbour_features(summary: DataFrame, cell_deg: float = 10.0, band_deg: float = 30.0,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Per located station-month: position, season, and the mean
    temperature of the other stations of the same month in the same grid
    cell, else the same latitude band, else anywhere (null when alone).
    Columns named in ``keep`` are passed on."""
    lat_deg, lon_deg = F.col("avg_lat") / 1000, F.col("avg_lon") / 1000
    rows = summary.where(F.col("avg_lat").isNotNull() & F.col("avg_lon").isNotNull()).select(
        "year", "month", "station_id", "avg_temp", "avg_lat", "avg_lon", *keep,
        F.concat_ws(":", F.floor(lat_deg / cell_deg), F.floor(lon_deg / cell_deg)).alias("_cell"),
        F.floor(lat_deg / band_deg).alias("_band"))
    rows = _others_mean(rows, ["year", "month", "_cell"], "_cell_temp")
    rows = _others_mean(rows, ["year", "month", "_band"], "_band_temp")
    rows = _others_mean(rows, ["year", "month"], "_month_temp")
    angle = 2 * math.pi * (F.col("month") - 1) / 12
    lat, lon = F.radians(F.col("avg_lat") / 1000), F.radians(F.col("avg_lon") / 1000)
    return rows.select(
        "year", "month", "station_id", "avg_temp", *keep,
        F.coalesce("_cell_temp", "_band_temp", "_month_temp").alias("neighbour_temp"),
        F.col("_cell_temp").isNotNull().cast("double").alias("has_cell_neighbour"),
        F.sin(lat).alias("lat_sin"),
        (F.cos(lat) * F.sin(lon)).alias("lon_x"),
        (F.cos(lat) * F.cos(lon)).alias("lon_y"),
        F.sin(angle).alias("season_sin"), F.cos(angle).alias("season_cos"),
    )


GAP_FEATURES = ("neighbour_temp", "has_cell_neighbour", "lat_sin", "lon_x", "lon_y",
                "season_sin", "season_cos")


def fit_gap_fill(train: DataFrame, seed: int = 5):
    """Gradient-boosted trees from position, season and neighbours to the
    monthly mean temperature.  A month with a single station has no
    neighbour value; it is given the mean training label."""
    fill = train.agg(F.avg("avg_temp")).first()[0] or 0.0
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(GAP_FEATURES), outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="avg_temp", maxIter=40, maxDepth=4,
                     seed=seed),
    ]).fit(train.fillna({"neighbour_temp": fill}))
    return model, fill
