"""Loaders and JSON exports against plain-Python readings of the same
stored tables, and exact round trips."""

from __future__ import annotations

import json
import math
import os
import re

import pandas as pd
import pytest

from tests.compare import assert_same_rows
from wxtwin.plans import exports
from wxtwin.plans.common import summary

MISSING = {"NaN", "9223372036854775807", "-9223372036854775808"}
FULL = ("avg_temp", "avg_wind_speed", "avg_ceiling", "avg_visibility", "avg_wind_dir",
        "var_temp", "var_wind_speed", "var_ceiling", "var_visibility",
        "min_temp", "min_wind_speed", "min_ceiling", "min_visibility",
        "max_temp", "max_wind_speed", "max_ceiling", "max_visibility",
        "avg_lat", "avg_lon", "var_lat", "var_lon")
COMPACT = ("avg_lat", "avg_lon", "avg_temp", "avg_wind_speed")


def parse_line(text):
    pieces = [p.strip() for p in text.replace("(", "").replace(")", "").split(",")]
    if len(pieces) not in (7, 24):
        return None
    vals = [None if p.strip("'") in MISSING else p.strip("'") for p in pieces]
    row = {"layout": "full" if len(pieces) == 24 else "compact",
           "year": int(vals[0]), "month": int(vals[1]),
           "station_id": vals[2] if len(vals[2]) >= 6 else vals[2].rjust(6, "0")}
    names = FULL if row["layout"] == "full" else COMPACT
    for c in FULL:
        row[c] = None
    for i, c in enumerate(names):
        v = vals[3 + i]
        row[c] = None if v is None else float(v)
        if row[c] is not None and c.startswith(("min_w", "min_c", "min_v", "max_w", "max_c",
                                                "max_v")):
            row[c] = int(row[c])
    return row


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_printed_results(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    pr = pd.read_parquet(f"{d}/printed_results.parquet")
    want = []
    for f, n, v in zip(pr.file, pr.line_no, pr.value):
        r = parse_line(v)
        if r:
            want.append((f, n, r["layout"], r["year"], r["month"], r["station_id"],
                         *[r[c] for c in FULL]))
    cols = ("file", "line_no", "layout", "year", "month", "station_id", *FULL)
    got = [tuple(r[c] for c in cols) for r in exports.summary_text_load(spark, d).collect()]
    assert_same_rows(got, want)

    legacy_cols = ("run", "year", "month", "station_id", "avg_temp", "avg_wind_speed",
                   "avg_wind_dir", "avg_ceiling", "avg_visibility", "var_temp",
                   "var_wind_speed", "var_ceiling", "var_visibility", "avg_lat", "avg_lon")
    idx = {c: i for i, c in enumerate(cols)}
    want_legacy = [(w[0].rsplit("/", 1)[0], *[w[idx[c]] for c in legacy_cols[1:]])
                   for w in want]
    got_legacy = [tuple(r[c] for c in legacy_cols)
                  for r in exports.legacy_results_export(spark, d).collect()]
    assert_same_rows(got_legacy, want_legacy)


def number(v):
    if v is None or v == "NaN":
        return None
    x = float(v)
    return None if math.isnan(x) else x


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_month_load(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    snaps = pd.read_parquet(f"{d}/month_snapshots.parquet")
    keys = [("avg_temp", "avg-temp"), ("avg_wind_speed", "avg-wind-speed"),
            ("avg_ceiling", "avg-sky"), ("avg_visibility", "avg-visibility"),
            ("avg_wind_dir", "avg-wind-direction"), ("var_temp", "var-temp"),
            ("var_wind_speed", "var-wind-speed"), ("var_ceiling", "var-sky"),
            ("var_visibility", "var-visibility"), ("avg_lat", "longitude"),
            ("avg_lon", "latitude")]
    want = []
    for path, body in zip(snaps.path, snaps.body):
        if not (path == "2015/2015-5.json" or path.endswith("/2015/2015-5.json")):
            continue
        for e in json.loads(body):
            ident = str(int(float(e["identifier"])))
            want.append((2015, 5, ident.rjust(6, "0"), *[number(e.get(k)) for _, k in keys]))
    cols = ("year", "month", "station_id", *[c for c, _ in keys])
    got = [tuple(r[c] for c in cols) for r in exports.snapshot_month_load(spark, d).collect()]
    assert_same_rows(got, want)


def test_summary_json_round_trip(spark, data_root):
    d = f"{data_root}/sf0.01"
    cols = ("year", "month") + exports.EXPORTED_COLUMNS
    got = [tuple(r[c] for c in cols) for r in exports.summary_json_export(spark, d).collect()]
    want = [tuple(r[c] for c in cols) for r in summary(spark, d).collect()]
    assert_same_rows(got, want, rel=1e-12)


def test_month_files_are_named_by_month(spark, data_root, scratch):
    exports.summary_json_export(spark, f"{data_root}/sf0.01", out=scratch)
    names = sorted(f for y in os.listdir(scratch) if y.isdigit()
                   for f in os.listdir(f"{scratch}/{y}") if not f.startswith("."))
    assert names and all(re.fullmatch(r"[0-9]{4}-[1-9][0-9]?\.json", n) for n in names)
