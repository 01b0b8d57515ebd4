"""Properties: statistics agree with plain Python on random readings and do
not depend on row order or partitioning; the single-station search is a
row of the all-stations search; no station is its own twin."""

from __future__ import annotations

import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wxtwin.operators import similarity as S
from wxtwin.operators.summary import monthly_statistics
from wxtwin.plans import twins

SCHEMA = ("year int, month int, station_id string, temp double, wind_dir int, "
          "wind_speed int, ceiling int, visibility int, lat int, lon int")

reading = st.tuples(
    st.sampled_from(["A", "B"]),
    st.one_of(st.none(), st.integers(-500, 500).map(lambda t: t / 10)),
    st.one_of(st.none(), st.integers(0, 360)),
    st.one_of(st.none(), st.integers(0, 900)),
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(reading, min_size=1, max_size=40))
def test_statistics_match_python(spark, rows):
    data = [(2015, 5, s, t, d, w, None, None, 1, 1) for s, t, d, w in rows]
    df = spark.createDataFrame(data, SCHEMA)
    a = {r.station_id: r for r in monthly_statistics(df).collect()}
    b = {r.station_id: r for r in monthly_statistics(df.repartition(3).orderBy(F.rand(1)))
         .collect()}
    for sid in {s for s, *_ in rows}:
        temps = [t for s, t, _, _ in rows if s == sid and t is not None]
        dirs = [d for s, _, d, _ in rows if s == sid and d is not None]
        got = a[sid]
        if temps:
            assert math.isclose(got.avg_temp, statistics.fmean(temps), abs_tol=1e-9)
            assert got.min_temp <= got.avg_temp + 1e-9 <= got.max_temp + 2e-9
            assert got.min_temp == min(temps) and got.max_temp == max(temps)
        else:
            assert got.avg_temp is None and got.min_temp is None
        if len(temps) >= 2:
            assert math.isclose(got.var_temp, statistics.variance(temps), rel_tol=1e-9,
                                abs_tol=1e-9)
        else:
            assert got.var_temp is None
        if dirs:
            s_ = sum(math.sin(math.radians(x)) for x in dirs)
            c_ = sum(math.cos(math.radians(x)) for x in dirs)
            assert math.isclose(got.avg_wind_dir, math.atan2(s_, c_), abs_tol=1e-9) or \
                math.isclose(abs(got.avg_wind_dir), math.pi, abs_tol=1e-6)
        else:
            assert got.avg_wind_dir is None
        other = b[sid]
        for c in ("avg_temp", "var_temp", "min_temp", "max_temp"):
            x, y = getattr(got, c), getattr(other, c)
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)


def test_single_station_is_a_row_of_all(spark, data_root):
    d = f"{data_root}/sf0.01"
    one = twins.single_station_twin(spark, d).collect()
    assert one
    every = twins.weather_twins(spark, d).where(F.col("origin_id") == one[0].origin_id)
    assert sorted(map(str, one)) == sorted(map(str, every.collect()))


def test_no_self_matches(spark, data_root):
    d = f"{data_root}/sf0.01"
    for df in (twins.weather_twins(spark, d), twins.raw_to_weather_twins(spark, d)):
        assert df.where(F.col("origin_id") == F.col("match_id")).count() == 0
    pairs = S.pair_distances(twins.snapshot_profiles(spark, d, 2015, 5),
                             twins.snapshot_profiles(spark, d, 2015, 6))
    assert pairs.where(F.col("origin_id") == F.col("match_id")).count() == 0
