"""The cell-pruned twin search against a brute-force search, and the
hand-worked cases of the matching rules."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from wxtwin.operators import similarity as S
from wxtwin.operators.cells import _described, build_cells

COLS = ("station_id", "avg_temp", "avg_wind_speed", "avg_ceiling", "avg_wind_dir",
        "avg_visibility", "avg_lat", "avg_lon")
SCHEMA = ("station_id string, avg_temp double, avg_wind_speed double, avg_ceiling double, "
          "avg_wind_dir double, avg_visibility double, avg_lat double, avg_lon double")


def profiles(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(origins, targets, attrs, k=1):
    """Exact answer by comparing every pair, in plain Python."""
    idx = {c: i for i, c in enumerate(COLS)}
    out = {}
    for o in origins:
        if any(o[idx[a]] is None for a in attrs):
            out[o[0]] = []
            continue
        best = {}
        for t in targets:
            if t[0] == o[0] or t[idx["avg_lat"]] is None or t[idx["avg_lon"]] is None:
                continue
            if any(t[idx[a]] is None for a in attrs):
                continue
            d = math.sqrt(sum((o[idx[a]] - t[idx[a]]) ** 2 for a in attrs))
            if t[0] not in best or d < best[t[0]]:
                best[t[0]] = d
        out[o[0]] = sorted(((d, s) for s, d in best.items()))[:k]
    return out


def random_rows(rng, n, prefix, ids=None):
    rows = []
    for i in range(n):
        sid = ids[i] if ids else f"{prefix}{i:05d}"

        def val(scale):
            if rng.random() < 0.05:
                return None
            # repeated values make ties and empty cells
            return float(rng.choice([rng.randint(0, 5), rng.random() * scale]))
        lat = None if rng.random() < 0.05 else float(rng.randint(-90000, 90000))
        rows.append((sid, val(30), val(80), val(20000), val(3.1), val(30000), lat,
                     float(rng.randint(-180000, 180000))))
    return rows


@pytest.mark.parametrize("attrs", [None, ("avg_temp",), ("avg_wind_speed", "avg_wind_dir"),
                                   ("avg_temp", "avg_ceiling", "avg_visibility")])
@pytest.mark.parametrize("cell_rows", [2, 9, 256])
def test_cell_search_equals_brute_force(spark, attrs, cell_rows):
    rng = random.Random(7)
    ids = [f"{i:06d}" for i in range(120)]
    o_rows = random_rows(rng, 80, "", ids[:80])
    t_rows = random_rows(rng, 100, "", ids[30:130] if len(ids) >= 130 else ids[20:120])
    t_rows += t_rows[:5]  # repeated target profiles
    got = (S.twin_matches(profiles(spark, o_rows), profiles(spark, t_rows), attrs, k=3,
                          cell_rows=cell_rows)
           .collect())
    want = brute_force(o_rows, t_rows, S.chosen_attributes(attrs), k=3)
    got_by = {}
    for r in got:
        got_by.setdefault(r.station_id, []).append((r.rank, r.distance, r.match_id))
    for oid, expected in want.items():
        found = sorted(got_by.get(oid, []))
        assert len(found) == len(expected), (oid, found, expected)
        for (rank, d, m), (ed, em) in zip(found, expected):
            assert math.isclose(d, ed, rel_tol=1e-12, abs_tol=1e-12)
            assert m == em, (oid, found, expected)


def test_approximate_search_is_within_factor(spark):
    rng = random.Random(11)
    o_rows = random_rows(rng, 60, "o")
    t_rows = random_rows(rng, 200, "t")
    got = S.weather_twins(profiles(spark, o_rows), profiles(spark, t_rows), None,
                          epsilon=0.05, cell_rows=8).collect()
    want = brute_force(o_rows, t_rows, S.ATTRIBUTES)
    for r in got:
        if want[r.origin_id]:
            assert r.distance <= 1.05 * want[r.origin_id][0][0] + 1e-9
        else:
            assert r.match_id is None


def one(spark, rows):
    return profiles(spark, rows)


def test_distance_is_euclidean(spark):
    o = one(spark, [("A", 0.0, 0.0, None, None, None, 1.0, 1.0)])
    t = one(spark, [("B", 3.0, 4.0, None, None, None, 1.0, 1.0)])
    r = S.weather_twins(o, t, ("avg_temp", "avg_wind_speed")).collect()[0]
    assert r.match_id == "B" and r.distance == 5.0


def test_direction_has_no_wrap(spark):
    o = one(spark, [("A", None, None, None, 3.1, None, 1.0, 1.0)])
    t = one(spark, [("B", None, None, None, -3.1, None, 1.0, 1.0)])
    r = S.weather_twins(o, t, ("avg_wind_dir",)).collect()[0]
    assert math.isclose(r.distance, 6.2)


def test_next_closest_wins_over_ineligible(spark):
    o = one(spark, [("A", 10.0, None, None, None, None, 1.0, 1.0)])
    t = one(spark, [
        ("A", 10.0, None, None, None, None, 1.0, 1.0),    # same station
        ("B", None, None, None, None, None, 1.0, 1.0),    # lacks the attribute
        ("C", 10.1, None, None, None, None, None, 1.0),   # lacks a coordinate
        ("D", 12.0, None, None, None, None, 1.0, 1.0),
    ])
    r = S.weather_twins(o, t, ("avg_temp",)).collect()[0]
    assert r.match_id == "D" and math.isclose(r.distance, 2.0)


def test_tie_goes_to_lower_id_and_no_match_keeps_origin(spark):
    o = one(spark, [("A", 10.0, None, None, None, None, 1.0, 1.0),
                    ("Z", None, None, None, None, None, None, None)])
    t = one(spark, [("C", 11.0, None, None, None, None, 1.0, 1.0),
                    ("B", 9.0, None, None, None, None, 1.0, 1.0)])
    got = {r.origin_id: r for r in S.weather_twins(o, t, ("avg_temp",)).collect()}
    assert got["A"].match_id == "B"
    assert got["Z"].match_id is None and got["Z"].distance is None


def test_empty_attribute_list_is_refused():
    with pytest.raises(ValueError):
        S.chosen_attributes([])


def test_pair_distances_minimum_equals_twin(spark):
    rng = random.Random(3)
    o_rows = random_rows(rng, 30, "o")
    t_rows = random_rows(rng, 40, "t")
    o, t = profiles(spark, o_rows), profiles(spark, t_rows)
    pairs = S.pair_distances(o, t).groupBy("origin_id").agg(F.min("distance").alias("d"))
    twins = S.weather_twins(o, t).where(F.col("distance").isNotNull())
    joined = twins.join(pairs, "origin_id").collect()
    assert len(joined) == twins.count()
    for r in joined:
        assert math.isclose(r.distance, r.d)


def test_nearest_station_is_its_row_of_all(spark):
    rng = random.Random(21)
    o = profiles(spark, random_rows(rng, 30, "o"))
    t = profiles(spark, random_rows(rng, 40, "t"))
    one = S.nearest_station(o, t, "o00007").collect()
    every = S.weather_twins(o, t).where(F.col("origin_id") == "o00007").collect()
    assert one == every and len(one) == 1
    assert S.nearest_station(o, t, "absent").count() == 0


def test_station_profiles_projection(spark):
    from wxtwin.operators.report import PROFILE_COLUMNS, station_profiles
    cols = ("year int, month int, station_id string, avg_lat double, avg_lon double, "
            "avg_temp double, avg_wind_speed double, avg_ceiling double, avg_wind_dir double, "
            "avg_visibility double, var_temp double, var_wind_speed double, var_ceiling double, "
            "var_visibility double, min_temp double")
    df = spark.createDataFrame([(2015, 5, "A") + (1.0,) * 12], cols)
    assert station_profiles(df).columns == ["year", "month", *PROFILE_COLUMNS]
    assert station_profiles(df, ("station_id", "avg_temp")).columns == [
        "year", "month", "station_id", "avg_temp"]
    with pytest.raises(ValueError):
        station_profiles(df, ("min_temp",))


def test_groups_that_share_ids_have_bounds_of_their_own(spark):
    rng = random.Random(31)
    rows = [(m, i, *(rng.choice([0.0, rng.random() * 10 ** m]) for _ in S.DIMS)) for m in range(3) for i in range(90)]
    points = spark.createDataFrame(rows, ["month", "_tid", *S.DIMS])
    origins = points.withColumnRenamed("_tid", "_oid").withColumn("_sid", F.col("_oid"))
    got = {}
    for r in S.nearest(origins, points, ["month"], k=5, cell_rows=6).collect():
        got.setdefault((r.month, r._oid), []).append((r.rank, r._tid))
    for m, i, *x in rows:
        near = sorted((math.dist(x, y), j) for n, j, *y in rows if n == m and j != i)[:5]
        assert [j for _, j in sorted(got[m, i])] == [j for _, j in near]


def test_pairs_within_a_distance(spark):
    rng = random.Random(8)
    rows = [(m, f"{i:03d}", *(float(rng.choice([0, 0, 1, rng.randint(0, 50)])) for _ in S.DIMS))
            for m in range(2) for i in range(150)]
    got = S.pairs_within(spark.createDataFrame(rows, ["month", "_tid", *S.DIMS]), ["month"], 20.0, cell_rows=10)
    want = {(m, i, j): math.dist(x, y) for m, i, *x in rows for n, j, *y in rows
            if m == n and i < j and math.dist(x, y) <= 20}
    assert {(r.month, r.station_a, r.station_b): r.distance for r in got.collect()} == pytest.approx(want)


@pytest.mark.parametrize("k", [1, 3])
def test_only_pairs_within_the_bound_are_ranked(spark, monkeypatch, k):
    rng = random.Random(11)
    rows = [(f"{i:06d}", *[rng.random() for _ in range(5)], 1.0, 1.0) for i in range(600)]
    ranked, best = [], S._best

    def noted(pairs, *rest):
        ranked.append(pairs.count())
        return best(pairs, *rest)

    monkeypatch.setattr(S, "_best", noted)
    got = S.twin_matches(profiles(spark, rows), profiles(spark, rows), ("avg_temp", "avg_wind_speed"), k=k,
                         cell_rows=100).collect()
    want = brute_force(rows, rows, ("avg_temp", "avg_wind_speed"), k=k)
    assert {(r.station_id, r["rank"], r.match_id) for r in got} == {
        (s, i, m) for s, found in want.items() for i, (_, m) in enumerate(found, 1)}
    assert sum(ranked) < 12 * k * len(rows)


def test_cells_are_described_without_telling_stations_apart(spark, capsys):
    rows = [(0, f"{i % 40:06d}", float(i), 0.0) for i in range(60)]
    points = spark.createDataFrame(rows, "g int, _tid string, _d0 double, _spread double")
    cells = build_cells(points, ["g"], ("_d0",), 30)
    assert cells.levels[0].first()["_stations"] == 40
    stations = {r["_cell"]: r["n"] for r in cells.points.groupBy("_cell").agg(F.count_distinct("_tid").alias("n")).collect()}
    assert all(r["_stations"] <= stations[r["_cell"]] for r in cells.levels[-1].collect())
    _described(cells.points, ["g"], ("_d0",), 30).explain()
    assert "_tid" not in capsys.readouterr().out


def test_joined_cells_answer_like_one_table(spark):
    rng = random.Random(5)
    # one search group needs several levels of cells, the other only one
    points = [(g, f"{g}{i:04d}", *[rng.uniform(0, 9) for _ in S.DIMS]) for g, n in (("a", 400), ("b", 5)) for i in range(n)]
    targets = spark.createDataFrame(points, ["g", "_tid", *S.DIMS])
    origins = targets.withColumn("_sid", F.col("_tid")).withColumnRenamed("_tid", "_oid")
    deep, flat = (S.target_cells(targets.where(F.col("g") == g), ["g"], cell_rows=8) for g in "ab")
    assert len(deep.levels) > len(flat.levels)
    want = sorted(S.nearest(origins, targets, ["g"]).collect())
    assert len(want) == 405
    for cells in (deep.joined(flat), flat.joined(deep)):
        assert sorted(S.nearest(origins, cells, ["g"]).collect()) == want
