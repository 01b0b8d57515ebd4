"""Approximate and learned queries checked against their stated bounds:
exact answers computed from the same decoded lines, and held-out error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wxtwin.plans import climate, learning
from wxtwin.plans.common import observations


def test_percentiles_within_rank_bounds(spark, data_root):
    d = f"{data_root}/sf0.1"
    readings = {}
    for r in observations(spark, d).where(F.col("temp").isNotNull()).select(
            "year", "month", "station_id", "temp").collect():
        readings.setdefault((r.year, r.month, r.station_id), []).append(r.temp)
    got = climate.approx_temperature_percentiles(spark, d).collect()
    assert len(got) == len(readings)
    for r in got:
        values = sorted(readings[(r.year, r.month, r.station_id)])
        n = len(values)
        assert r.n_temp == n
        e = max(1, math.ceil(0.01 * n))
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(p * n)
            lo, hi = values[max(rank - e, 1) - 1], values[min(rank + e, n) - 1]
            assert v in values and lo <= v <= hi


def test_distinct_stations_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.1"
    obs = observations(spark, d)
    exact = {r.year: r.n for r in obs.groupBy("year").agg(
        F.count_distinct("station_id").alias("n")).collect()}
    for r in climate.approx_distinct_stations(spark, d).collect():
        assert abs(r.n_stations_approx - exact[r.year]) <= max(1, 0.05 * exact[r.year])


def test_gap_fill_beats_month_mean_on_held_out_rows(spark, data_root):
    d = f"{data_root}/sf0.1"
    out = learning.temperature_gap_fill_model(spark, d).persist()
    train = out.where(~F.col("is_holdout") & F.col("avg_temp").isNotNull())
    month_mean = train.groupBy("month").agg(F.avg("avg_temp").alias("mm"))
    held = out.where(F.col("is_holdout")).join(month_mean, "month", "left")
    errs = held.agg(F.avg(F.abs(F.col("predicted_temp") - F.col("avg_temp"))).alias("model"),
                    F.avg(F.abs(F.col("mm") - F.col("avg_temp"))).alias("naive"),
                    F.count(F.lit(1)).alias("n")).first()
    assert errs.n > 20 and errs.model < errs.naive
    assert out.where("avg_temp IS NOT NULL AND filled_temp <> avg_temp").count() == 0
    filled = out.where(F.col("avg_temp").isNull())
    assert filled.where(F.col("filled_temp").isNull()).count() == 0


def test_zones_cover_every_summary_row(spark, data_root):
    d = f"{data_root}/sf0.01"
    zones = learning.climate_zone_clusters(spark, d, k=4)
    rows = zones.collect()
    assert rows and all(0 <= r.zone < 4 for r in rows)
    assert len({(r.year, r.month, r.station_id) for r in rows}) == len(rows)
