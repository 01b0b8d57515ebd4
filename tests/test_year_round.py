"""Whole-year twins and current station files, on made-up rows."""

from __future__ import annotations

import math
import random

import pytest

from wxtwin.operators import similarity as S
from wxtwin.plans.archives import current_files


@pytest.mark.parametrize("attrs", [S.ATTRIBUTES, ("avg_wind_dir", "avg_temp")])
def test_year_round_twins_equal_brute_force(spark, monkeypatch, attrs):
    """Small cells, so the search over yearly means has to find its way."""
    monkeypatch.setattr(S.nearest, "__defaults__", (*S.nearest.__defaults__[:-1], 8))
    rng = random.Random(4)
    rows = [(f"{i:04d}", year, month, *(rng.choice([5.0, rng.random() * 30]) for _ in S.ATTRIBUTES))
            for i in range(120) for month in range(1, 13) for year in rng.choice([(2014,), (2014, 2015)])]
    rows += [("9998", 2014, m, *(1.0,) * 5) for m in range(1, 12)]
    rows += [("9999", 2014, m, *(1.0 if m < 12 else None,) * 5) for m in range(1, 13)]
    values = {}
    for sid, _, month, *x in rows:
        values.setdefault(sid, {}).setdefault(month, []).append(x)

    def year(months):
        out = []
        for m in range(1, 13):
            for a, column in zip(S.ATTRIBUTES, zip(*months[m])):
                if a in attrs:
                    out.append(math.atan2(sum(map(math.sin, column)), sum(map(math.cos, column)))
                               if a == "avg_wind_dir" else sum(column) / len(column))
        return out

    full = {s: year(m) for s, m in values.items() if s < "9998"}
    profiles = S.year_profiles(spark.createDataFrame(rows, ["station_id", "year", "month", *S.ATTRIBUTES]), attrs)
    got = {r.station_id: (r.match_id, r.distance) for r in S.year_round_twins(profiles, attrs).collect()}
    assert got.keys() == full.keys()
    for s, x in full.items():
        distance, match = min((math.dist(x, y), o) for o, y in full.items() if o != s)
        assert got[s] == (match, pytest.approx(distance))


def test_a_file_comes_whole_from_its_latest_source(spark):
    archives = spark.createDataFrame(
        [("a", "2014.zip", 1), ("a", "2015.zip", 5), ("b", "2014.zip", 2), ("b", "2016.zip", 5)],
        "source string, path string, modification_time int")
    lines = spark.createDataFrame(
        [("a", "2014.zip", "x", 1, "old"), ("a", "2014.zip", "x", 2, "gone"), ("b", "2014.zip", "x", 1, "new"),
         ("a", "2015.zip", "y", 1, "lower path"), ("b", "2016.zip", "y", 1, "greater path")],
        "source string, path string, member string, line_no int, value string")
    delivered = spark.createDataFrame(
        [("x", 3, "delivered", 9), ("z", 1, "first", 1), ("z", 1, "resent", 2), ("z", 1, "resent", 2), ("X", 1, "other", 1)],
        "member string, line_no int, value string, landed_at int")
    for _ in range(2):
        got = {tuple(r) for r in current_files(archives, lines, delivered).collect()}
        assert got == {("x", 1, "new"), ("y", 1, "greater path"), ("z", 1, "resent"), ("X", 1, "other")}
        lines = lines.unionByName(lines.limit(0)).orderBy("value")
