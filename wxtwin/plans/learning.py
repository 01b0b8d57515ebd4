"""Learning jobs on the monthly summary: a next-month temperature
forecast, climate zones, and a model that fills missing monthly means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxtwin.operators import learning as M
from wxtwin.plans.common import job_dir, summary
from wxtwin.sources.store import stored

TRAIN_UNTIL = (2016, 6)
FORECAST_FROM, FORECAST_TO = (2016, 7), (2016, 12)


def next_month_temperature_forecast(spark: SparkSession, tables_dir: str,
                                    store: str | None = None) -> DataFrame:
    """Forecast each station's monthly mean temperature for July to
    December 2016 with a model fitted on months up to June 2016: a blend of
    last year's value and the same-month climatology whose weight is
    learned by back-testing.  The fitted parameters and the rows they were
    fitted on are kept under ``store``."""
    root = store or job_dir(spark, "forecast")
    s = stored(summary(spark, tables_dir))
    fit = M.fit_forecast(s, TRAIN_UNTIL)
    spark.createDataFrame([fit["params"]]).write.mode("errorifexists").parquet(f"{root}/model")
    fit["train"].drop("_mi").write.mode("errorifexists").parquet(f"{root}/training_rows")
    out = M.apply_forecast(fit, s, FORECAST_FROM, FORECAST_TO)
    return out.select("station_id", "year", "month", "predicted_temp")


def climate_zone_clusters(spark: SparkSession, tables_dir: str, k: int = 6,
                          store: str | None = None) -> DataFrame:
    """Station-months grouped into ``k`` climate zones (k-means over the
    standardised monthly profile); the model is kept under ``store``."""
    root = store or job_dir(spark, "zones")
    model, zones = M.climate_zones(stored(summary(spark, tables_dir)), k)
    model.write().save(f"{root}/model")
    return zones


def temperature_gap_fill_model(spark: SparkSession, tables_dir: str,
                               store: str | None = None, holdout: float = 0.2) -> DataFrame:
    """Fill missing monthly mean temperatures from position, season and the
    other stations of the same grid cell and month.

    A share ``holdout`` of the rows with a known mean (chosen by a hash of
    the key, so reruns agree) is kept out of training; ``is_holdout``
    marks them so their error can be measured, and no feature of another row
    uses their temperatures.  Returns every located
    station-month with ``predicted_temp`` and ``filled_temp`` (the known
    mean, else the prediction).
    """
    root = store or job_dir(spark, "gap-fill")
    bucket = F.pmod(F.xxhash64("year", "month", "station_id"), F.lit(1000)) / 1000.0
    known = (stored(summary(spark, tables_dir)).withColumn("known_temp", F.col("avg_temp"))
             .withColumn("is_holdout", F.col("known_temp").isNotNull() & (bucket < holdout))
             .withColumn("avg_temp", F.when(~F.col("is_holdout"), F.col("known_temp"))))
    feats = stored(M.neighbour_features(known, keep=("known_temp", "is_holdout")))
    train = feats.where(F.col("avg_temp").isNotNull())
    model, fill = M.fit_gap_fill(train)
    model.write().save(f"{root}/model")
    scored = model.transform(feats.fillna({"neighbour_temp": fill}))
    return scored.select(
        "year", "month", "station_id", F.col("known_temp").alias("avg_temp"), "is_holdout",
        F.col("prediction").alias("predicted_temp"),
        F.coalesce("known_temp", "prediction").alias("filled_temp"),
    )
