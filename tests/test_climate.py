"""Climate statistics and rescaled twins on a few readings, with results worked
out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from wxtwin.operators import climate
from wxtwin.operators.joins import broadcast_if_small
from wxtwin.operators.similarity import standardized_twins


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_wind_rose(spark):
    obs = spark.createDataFrame(
        [("A", 360, 19), ("A", 29, 0), ("A", 30, 20), ("A", 10, 250), ("A", None, 5), ("A", 5, None), ("B", 359, 100)],
        "station_id string, wind_dir int, wind_speed int")
    assert rows(climate.wind_rose(obs)) == [
        ("A", 0, 0, 2, 0.5), ("A", 0, 5, 1, 0.25), ("A", 30, 1, 1, 0.25), ("B", 330, 5, 1, 1.0)]


def test_reporting_gaps(spark):
    new_year = dt.datetime(2015, 1, 1)
    hours = {"across a year, first of equal gaps": [-1, -1, 5, 11, 12], "once": [3, 3], "no time": [None],
             "a year without reports": [0, 731 * 24]}
    obs = spark.createDataFrame(
        [(s, None if h is None else new_year + dt.timedelta(hours=h)) for s, all_h in hours.items() for h in all_h],
        "station_id string, obs_ts timestamp")
    found = {r.station_id: tuple(r)[1:] for r in climate.reporting_gaps(obs).collect()}
    assert found == {
        "across a year, first of equal gaps": (4, 360, dt.datetime(2014, 12, 31, 23), dt.datetime(2015, 1, 1, 5)),
        "once": (1, None, None, None),
        "a year without reports": (2, 731 * 24 * 60, new_year, dt.datetime(2017, 1, 1)),
    }


def test_relocations(spark):
    summary = spark.createDataFrame(
        [("A", 2014, 12, 40000.0, -70000.0), ("A", 2015, 1, None, -70000.0), ("A", 2015, 3, 40100.0, -70000.0),
         ("A", 2015, 4, 40100.0, -70101.0), ("B", 2015, 1, 10000.0, 0.0), ("B", 2014, 12, 10500.0, 0.0),
         ("C", 2015, 1, 0.0, 0.0)],
        "station_id string, year int, month int, avg_lat double, avg_lon double")
    assert rows(climate.relocations(summary)) == [
        ("A", 2015, 4, 2015, 3, 0.0, -101.0), ("B", 2015, 1, 2014, 12, -500.0, 0.0)]


def test_outlier_readings(spark):
    # One reading of 10 among n - 1 of 0 lies (n - 1) / sqrt(n) deviations from the mean.
    temps = {"far": [0.0] * 29 + [10.0], "too few": [0.0] * 28 + [10.0, None], "even": [5.0] * 40,
             "near": [0.0, 10.0] * 20}
    obs = spark.createDataFrame(
        [("m", i, None, s, 2015, 5, t) for s, all_t in temps.items() for i, t in enumerate(all_t)],
        "member string, line_no int, landed_at timestamp, station_id string, year int, month int, temp double")
    (found,) = climate.outlier_readings(obs).collect()
    assert (found.station_id, found.line_no, found.temp) == ("far", 29, 10.0)
    assert found.z == pytest.approx(29 / math.sqrt(30))


def test_standardized_twins(spark):
    schema = ("station_id string, avg_temp double, avg_visibility double, avg_ceiling double, avg_wind_speed double, "
              "avg_wind_dir double, avg_lat double, avg_lon double")
    # Mean 2 and deviation 2 of temperatures, 1000 and 1000 of visibilities.
    targets = spark.createDataFrame(
        [("A", 0.0, 0.0, 7.0, None, None, 1.0, 1.0), ("B", 2.0, 2000.0, 7.0, None, None, 1.0, 1.0),
         ("C", 4.0, 1000.0, 7.0, None, None, 1.0, 1.0), ("without position", 99.0, 9.0, 9.0, None, None, None, 1.0)], schema)
    origins = spark.createDataFrame([("X", 3.8, 1600.0, 7.0, None, None, None, None)], schema)
    # B is nearer in metres of visibility, C in deviations: 0.1 and 0.6.
    (found,) = standardized_twins(origins, targets, ["avg_temp", "avg_visibility"]).collect()
    assert (found.origin_id, found.match_id) == ("X", "C")
    assert found.distance == pytest.approx(math.hypot(0.1, 0.6))
    # An attribute without spread tells nothing, so no station matches on it.
    (found,) = standardized_twins(origins, targets, ["avg_temp", "avg_ceiling"]).collect()
    assert (found.match_id, found.distance) == (None, None)


def test_broadcasts_are_bounded_by_rows_and_text(spark):
    table = spark.createDataFrame([(1, "abc"), (2, "é"), (3, None)], "id int, name string")

    def hinted(**limits):
        return "ResolvedHint" in broadcast_if_small(table, **limits)._jdf.queryExecution().analyzed().toString()

    assert hinted(max_rows=3, max_text_bytes=5)
    assert not hinted(max_rows=2)
    assert not hinted(max_text_bytes=4)
    assert broadcast_if_small(table.limit(0)).count() == 0
