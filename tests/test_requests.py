"""Batch answering of twin requests against a plain-Python search over the
same stored tables."""

from __future__ import annotations

import json
import math
import re

import pandas as pd
import pytest

from wxtwin.operators.similarity import USE
from wxtwin.plans.requests import ANSWER_COLUMNS, MonthProfiles, answer_requests, twin_request_batch
from wxtwin.sources.requests import normalise_requests
from wxtwin.sources.tables import read_table

KEYS = {"avg-temp": "avg-temp", "avg-wind-speed": "avg-wind-speed", "avg-sky": "avg-sky",
        "avg-wind-direction": "avg-wind-direction", "avg-visibility": "avg-visibility"}
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]


def number(v):
    if v is None or v == "NaN":
        return None
    try:
        x = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(x) else x


def pad(s):
    return s if len(s) >= 6 else s.rjust(6, "0")


def month_of(text):
    t = text.strip().lower()
    if t in MONTHS:
        return MONTHS.index(t) + 1
    if re.fullmatch(r"[0-9]{1,2}", t) and 1 <= int(t) <= 12:
        return int(t)
    return None


def profiles(tables_dir):
    snaps = pd.read_parquet(f"{tables_dir}/month_snapshots.parquet")
    out = {}
    for path, body in zip(snaps.path, snaps.body):
        m = re.search(r"(?:^|/)([1-9][0-9]*)/([1-9][0-9]*)-([1-9][0-9]*)\.json$", path)
        if not m or m.group(1) != m.group(2):
            continue
        for e in json.loads(body):
            ident = number(e.get("identifier"))
            if ident is None:
                continue
            p = {"station_id": pad(str(int(ident))),
                 "lat": number(e.get("longitude")), "lon": number(e.get("latitude"))}
            for k in KEYS:
                p[k] = number(e.get(k))
            out.setdefault((int(m.group(1)), int(m.group(3))), []).append(p)
    return out


def answer(req, by_month):
    attrs = req["attributes"]
    om, tm = month_of(req["origin_month"]), month_of(req["target_month"])
    origin = pad(req["origin_id"].strip())
    if attrs is None or len(attrs) == 0 or any(a not in KEYS for a in attrs) or not om or not tm:
        return ("bad_request", origin, None, None)
    attrs = list(dict.fromkeys(attrs))
    origins = [p for p in by_month.get((req["origin_year"], om), []) if p["station_id"] == origin]
    if not origins:
        return ("unknown_origin", origin, None, None)
    best = None
    for o in origins:
        if any(o[a] is None for a in attrs):
            continue
        for t in by_month.get((req["target_year"], tm), []):
            if t["station_id"] == origin or t["lat"] is None or t["lon"] is None:
                continue
            if any(t[a] is None for a in attrs):
                continue
            d = math.sqrt(sum((o[a] - t[a]) ** 2 for a in attrs))
            if best is None or (d, t["station_id"]) < best:
                best = (d, t["station_id"])
    if best is None:
        return ("no_match", origin, None, None)
    return ("ok", origin, best[1], best[0])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_matches_plain_search(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    by_month = profiles(d)
    reqs = pd.read_parquet(f"{d}/twin_requests.parquet")
    want = {}
    for r in reqs.to_dict("records"):
        r["attributes"] = None if r["attributes"] is None else list(r["attributes"])
        want[r["request_id"]] = answer(r, by_month)
    got = {r.request_id: (r.status, r.origin_id, r.match_id, r.distance)
           for r in twin_request_batch(spark, d).collect()}
    assert set(got) == set(want)
    for rid, w in want.items():
        g = got[rid]
        assert g[:3] == w[:3], (rid, g, w)
        if w[3] is not None:
            assert math.isclose(g[3], w[3], rel_tol=1e-9), (rid, g, w)


def test_later_batches_reuse_what_was_prepared(spark, data_root):
    d = f"{data_root}/sf0.001"
    requests = normalise_requests(read_table(spark, d, "twin_requests"))
    profiles = MonthProfiles(read_table(spark, d, "month_snapshots"))
    asked = requests.where("attrs_ok AND target_month IS NOT NULL").select(*MonthProfiles.GROUP, *USE).distinct()
    first = profiles.cells(asked.where("target_month <= 6"))
    assert profiles.cells(asked.where("target_month <= 3")) is first
    assert profiles.cells(asked) is not first
    assert profiles.cells(asked) is profiles.cells(asked.where("target_month > 3"))
    cols = ANSWER_COLUMNS
    want = sorted(map(str, twin_request_batch(spark, d).select(*cols).collect()))
    assert sorted(map(str, answer_requests(requests, profiles).select(*cols).collect())) == want
