"""Merged tables (line versions, station catalog, summary refresh), graph
components and the learned forecast."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_result, rows_of
from wxtwin.operators.graph import successor_components
from wxtwin.operators.learning import apply_forecast, fit_forecast
from wxtwin.operators.summary import SUMMARY_COLUMNS
from wxtwin.plans import history, lines as LJ
from wxtwin.plans.common import summary
from wxtwin.plans.monthly import refresh_summary, summarize_lines
from wxtwin.sources.tables import read_table


def collect(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_line_versions_any_order_and_twice(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    lines = read_table(spark, d, "surface_lines")
    months = sorted(r[0] for r in lines.select(F.date_format("landed_at", "yyyy-MM")).distinct()
                    .collect())
    random.Random(1).shuffle(months)
    for m in months + months[:3]:
        history.upsert_line_versions(
            spark, lines.where(F.date_format("landed_at", "yyyy-MM") == m), scratch)
    cols = ("member", "line_no", "value", "landed_at", "n_versions")
    got = spark.read.parquet(f"{scratch}/latest")
    expected = duckdb_result(d, LJ.LATEST_LINE_VERSIONS_SQL)
    assert_same_rows(collect(got, cols), rows_of(expected, cols))


def test_small_delivery_leaves_other_folders(spark, scratch):
    def deliver(*lines):
        rows = [(m, n, v, dt.datetime(2015, 1, day)) for m, n, v, day in lines]
        history.upsert_line_versions(
            spark, spark.createDataFrame(rows, "member string, line_no int, value string, landed_at timestamp"), scratch)
        return set(Path(scratch).rglob("*.parquet"))

    members = [f"2014/{i}.gz" for i in range(40)]
    before = deliver(*[(m, 1, "old", 1) for m in members])
    after = deliver((members[0], 1, "new", 2), (members[0], 2, "more", 2))
    rewritten = {p.parent for p in before - after}
    assert rewritten == {p.parent for p in after - before}
    assert len(rewritten) == 2      # one folder of each table
    latest = {(r.member, r.line_no): (r.value, r.n_versions) for r in spark.read.parquet(f"{scratch}/latest").collect()}
    assert latest == {(m, 1): ("old", 1) for m in members} | {(members[0], 1): ("new", 2), (members[0], 2): ("more", 1)}


def test_texts_are_stored_once(spark, scratch):
    schema = "member string, line_no int, value string, landed_at timestamp"
    for value, day in (("new", 3), ("old", 1), ("new", 3), ("older", 2)):
        history.upsert_line_versions(
            spark, spark.createDataFrame([("2014/1.gz", 1, value, dt.datetime(2015, 1, day))], schema), scratch)
    assert "value" not in spark.read.parquet(f"{scratch}/versions").columns
    assert [(r.value, r.landed_at.day, r.n_versions) for r in spark.read.parquet(f"{scratch}/latest").collect()] == [("new", 3, 3)]


def test_catalog_merge_is_idempotent(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/sf0.001", "surface_lines")
    once = history.merge_landing_days(spark, lines, f"{scratch}/a")
    cols = ("station_id", "n_lines", "first_obs_at", "last_obs_at", "lat", "lon", "elevation",
            "call_letters", "wban_ids")
    first = collect(once, cols)
    day = lines.select(F.to_date("landed_at").alias("d")).first().d
    again = history.merge_landing_days(spark, lines.where(F.to_date("landed_at") == day),
                                       f"{scratch}/a")
    assert sorted(map(str, collect(again, cols))) == sorted(map(str, first))
    total = lines.count()
    full = spark.read.parquet(f"{scratch}/a/partials").agg(F.sum("n_lines")).first()[0]
    assert full <= total


def test_refresh_equals_one_run(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "surface_lines")
    table = f"{scratch}/summary"
    refresh_summary(spark, raw, table, 2014, 2015)
    refresh_summary(spark, raw, table, 2015, 2016)
    refresh_summary(spark, raw, table, 2015, 2016)
    got = spark.read.parquet(table).select(*SUMMARY_COLUMNS)
    expected = summarize_lines(raw, on_malformed="drop")
    assert_same_rows(collect(got, SUMMARY_COLUMNS), collect(expected, SUMMARY_COLUMNS))


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        if b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(4)
    # a nearest-neighbour-like graph: points on a line, each to its closest
    xs = sorted(rng.sample(range(10_000), 300))
    nodes = [f"{i:04d}" for i in range(len(xs))]
    pairs = []
    for i, x in enumerate(xs):
        cands = [(abs(x - xs[j]), nodes[j]) for j in (i - 1, i + 1) if 0 <= j < len(xs)]
        pairs.append((nodes[i], min(cands)[1] if i % 50 else None))
    edges = spark.createDataFrame(pairs, "node string, next string")
    got = {r.node: (r.component_id, r.component_size)
           for r in successor_components(edges).collect()}
    assert got == union_find(pairs, nodes)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_baseline(spark, data_root, scale):
    s = summary(spark, f"{data_root}/{scale}").persist()
    fit = fit_forecast(s, (2016, 6))
    out = apply_forecast(fit, s, (2016, 7), (2016, 12))
    errors = out.agg(F.avg(F.abs(F.col("predicted_temp") - F.col("avg_temp"))).alias("m"),
                     F.avg(F.abs(F.col("base") - F.col("avg_temp"))).alias("b"),
                     F.count(F.lit(1)).alias("n")).first()
    assert errors.n > 0 and errors.m <= errors.b
    weight = fit["params"]["weight"]
    moved = out.where(F.abs(F.col("predicted_temp") - F.col("base")) > 1e-9).count()
    assert (moved > 0) == (weight > 0)
    assert weight > 0 or scale == "sf0.01"
    assert out.where(F.col("predicted_temp").isNull()).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_twin_graph_components_on_tables(spark, data_root, scale):
    from wxtwin.plans import twins
    d = f"{data_root}/{scale}"
    edges = [(r.origin_id, r.match_id)
             for r in twins._month_matches(spark, d, twins.DEFAULT_TARGET, None).collect()]
    expected = union_find(edges, [a for a, _ in edges])
    got = {r.station_id: (r.component_id, r.component_size)
           for r in twins.twin_graph_components(spark, d).collect()}
    assert got == expected
