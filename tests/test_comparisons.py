"""Jobs that compare one source with another, on small made-up tables."""

from __future__ import annotations

import json
import math

import pytest

from wxtwin.operators.summary import MONTH_KEY, SUMMARY_COLUMNS
from wxtwin.plans.archives import differing_statistics
from wxtwin.plans.exports import summary_drift
from wxtwin.plans.twins import station_month_twin_history

MEANS = "avg_temp double, avg_wind_speed double, avg_ceiling double, avg_visibility double, avg_wind_dir double"


def test_drift_counts_each_station_month_once(spark):
    snaps = spark.createDataFrame([
        (2015, 5, "A", "x", 0, 1.0, 2.0, 3.0, 4.0, math.pi - 0.1),
        (2015, 5, "A", "y", 0, 5.0, 2.0, None, 4.0, math.pi - 0.1),
        (2015, 5, "B", "x", 1, 9.0, 9.0, 9.0, 9.0, 0.0),
        (2015, 5, "D", "x", 2, 1.0, 1.0, 1.0, 1.0, 1.0),
    ], f"year int, month int, station_id string, path string, pos int, {MEANS}")
    summary = spark.createDataFrame([
        (2015, 5, "A", 4.0, 4.0, 3.0, 4.0, 0.1 - math.pi), (2015, 5, "C", 1.0, 1.0, 1.0, 1.0, 1.0),
        (2015, 5, "D", 4.0, 1.0, 3.0, 1.0, 1.0),
    ], f"year int, month int, station_id string, {MEANS}")
    row = summary_drift(snaps, summary).collect()[0]
    assert (row.n_both, row.n_snapshot_only, row.n_summary_only) == (2, 1, 1)
    assert (row.mad_temp, row.mad_wind_speed, row.mad_ceiling, row.mad_visibility) == (2.0, 1.0, 2.0, 0.0)
    assert row.mad_wind_dir == pytest.approx(0.1)


def test_differing_statistics(spark):
    schema = ", ".join(f"{c} {'string' if c == 'station_id' else 'int' if c in MONTH_KEY else 'double'}"
                       for c in SUMMARY_COLUMNS)

    def table(*rows):
        return spark.createDataFrame(
            [tuple({"year": 2015, "month": 1, **r}.get(c) for c in SUMMARY_COLUMNS) for r in rows], schema)

    a = table({"station_id": "A", "avg_temp": 1.0, "avg_lat": 5e4, "avg_wind_dir": math.pi, "var_temp": 2.0},
              {"station_id": "B", "avg_temp": 1.0})
    b = table({"station_id": "A", "avg_temp": 1.1, "avg_lat": 5e4 + 0.01, "avg_wind_dir": -math.pi},
              {"station_id": "C", "avg_temp": 1.0})
    assert sorted(tuple(r) for r in differing_statistics(a, b).collect()) == [
        (2015, 1, "A", "avg_temp", 1.0, 1.1), (2015, 1, "A", "var_temp", 2.0, None)]


def test_twin_history_has_every_month(spark, scratch):
    def body(*temps):
        return json.dumps([{"identifier": i, "avg-temp": t, "latitude": 1, "longitude": 1} for i, t in temps])

    spark.createDataFrame([
        ("data/2015/2015-1.json", body((1, 10.0), (2, 12.0), (3, 11.0))),
        ("data/2015/2015-2.json", body((1, 10.0), (1, 20.0), (2, 18.0), (3, 13.0))),
        ("data/2015/2015-3.json", body((1, 0.0), (2, 1.0), (3, 1.0))),
        ("data/2015/2015-4.json", body((2, 1.0), (3, 1.0))),
        ("data/2014/2014-5.json", body((0, 1.0), (1, 1.0))),
    ], "path string, body string").write.parquet(f"{scratch}/month_snapshots.parquet")
    got = station_month_twin_history(spark, scratch, attributes=("avg_temp",)).collect()
    assert {r.station_id for r in got} == {"000001"} and sorted(r.month for r in got) == list(range(1, 13))
    assert {r.month: (r.match_id, r.distance, r.n_months) for r in got if r.match_id} == {
        1: ("000003", 1.0, 1), 2: ("000002", 2.0, 2), 3: ("000002", 1.0, 2)}
