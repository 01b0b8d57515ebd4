"""Reports, printed-result parsing and JSON snapshot round trips."""

from __future__ import annotations

import gzip
import io
import json
import math
import os
import zipfile

from pyspark.sql import functions as F

from wxtwin.operators import report as R
from wxtwin.plans.exports import PROFILE_FIELDS, EXPORTED_COLUMNS, _read_documents
from wxtwin.sources import archives as Z
from wxtwin.sources.printed import parse_printed
from wxtwin.sources.snapshots import read_month
from wxtwin.sources.store import write_json_arrays

PROFILE = ("station_id string, avg_temp double, avg_wind_speed double, avg_ceiling double, "
           "avg_wind_dir double, avg_visibility double, avg_lat double, avg_lon double")


def test_display_presets(spark):
    df = spark.createDataFrame([("A", 1.0, 50.0, 22000.0, -math.pi / 2, 10000.0, 1.0, 1.0)],
                               PROFILE)
    p = R.display_units(df, "physical").collect()[0]
    legacy = R.display_units(df, "legacy").collect()[0]
    assert math.isclose(p.wind_speed_ms, 5) and math.isclose(p.cloud_height_km, 22)
    assert math.isclose(p.wind_dir_deg, 270)
    assert math.isclose(legacy.wind_speed_ms, 50) and math.isclose(legacy.cloud_height_km, 2.2)
    assert math.isclose(legacy.wind_dir_deg, 90)


def test_popup_report(spark):
    df = spark.createDataFrame([
        ("A", 1.005, None, 22000.0, -0.0001, None, 1.0, 1.0),
        ("B", None, None, None, None, None, None, None),
    ], PROFILE)
    got = {r.station_id: r.report for r in R.popup_report(df).collect()}
    assert got["A"] == ("Avg. Temperature : 1.01 °C; Avg. Cloud height : 22.000 km; "
                        "Avg. Wind direction : 0.0 °")
    assert got["B"] == ""


def test_station_points_cap(spark):
    rows = [(f"{i:06d}", None, None, None, None, None, 1000.0 * (i % 90), 2000.0)
            for i in range(1002)]
    pts = R.station_points(spark.createDataFrame(rows, PROFILE), 1001).collect()
    assert len(pts) == 1001 and pts[-1].station_id == "001000"


def test_printed_results_both_layouts(spark):
    # made-up printed tuples in both layouts, a blank line and a 64-bit marker
    lines = spark.createDataFrame([
        ("r/part-0", 1, "((2015, 5, 10010), (12.3, 50.0, 'NaN', 10000.0, -0.17, 4.0, 9.0, "
                        "'NaN', 0.0, 8.0, 44, 'NaN', 10000, 16.0, 56, 'NaN', 10000, 70933.0, "
                        "-8667.0, 0.0, 0.0))"),
        ("r/part-0", 2, "((2015, 5, 10010), (70933.0, -8667.0, 12.3, 50.0))"),
        ("r/part-0", 3, ""),
        ("r/part-0", 4, "((2015, 5, 7), (1.0, 9223372036854775807, 3.0, 4.0))"),
    ], "file string, line_no int, value string")
    got = {r.line_no: r for r in parse_printed(lines).collect()}
    assert set(got) == {1, 2, 4}
    full = got[1]
    assert full.layout == "full" and full.station_id == "010010" and full.avg_ceiling is None
    assert full.min_wind_speed == 44 and full.var_visibility == 0.0 and full.var_lon == 0.0
    compact = got[2]
    assert compact.layout == "compact" and compact.avg_lat == 70933.0 and compact.var_temp is None
    assert got[4].avg_lon is None and got[4].station_id == "000007"


def test_snapshot_round_trip(spark, scratch):
    rows = [(2014, 5, "010010", 12.3, None, 1.0), (2015, 1, "000020", None, 2.0, 3.0),
            (2014, 5, "000005", 1.5, 2.5, 3.5)]
    df = spark.createDataFrame(rows, "year int, month int, station_id string, avg_temp double, "
                                     "avg_wind_speed double, avg_lat double")
    for c in EXPORTED_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    write_json_arrays(spark, df, scratch, PROFILE_FIELDS, order_by="station_id")
    assert sorted(n for n in os.listdir(scratch) if not n.startswith("_")) == ["2014", "2015"]
    with open(f"{scratch}/2014/2014-5.json") as fh:
        doc = json.load(fh)
    assert [e["identifier"] for e in doc] == ["000005", "010010"]
    assert "avg-wind-speed" not in doc[1]
    back = _read_documents(spark, scratch, PROFILE_FIELDS, EXPORTED_COLUMNS).collect()
    assert sorted((r.year, r.month, r.station_id) for r in back) == [
        (2014, 5, "000005"), (2014, 5, "010010"), (2015, 1, "000020")]


def test_month_snapshot_read_swaps_coordinates(spark):
    # a made-up snapshot with swapped coordinates, a NaN and a padded-month file
    body = json.dumps([{"identifier": 10010, "avg-temp": "NaN", "latitude": -8667.0,
                        "longitude": 70933.0}, {"identifier": 20}])
    snaps = spark.createDataFrame([("web/data/2015/2015-5.json", body),
                                   ("web/data/2015/2015-05.json", body),
                                   ("other/2015/2015-5.json", "[]")], "path string, body string")
    got = read_month(snaps, 2015, 5).orderBy("station_id").collect()
    assert [r.station_id for r in got] == ["000020", "010010"]
    assert got[1].avg_lat == 70933.0 and got[1].avg_lon == -8667.0 and got[1].avg_temp is None


def _zip(entries) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in entries:
            zf.writestr(name, data)
    return buf.getvalue()


def test_archive_expansion(spark):
    # made up for the test: a good member, a cut-off (corrupted) member,
    # an empty member, a folder entry and a note
    good = gzip.compress(b"a\r\nb\nc\n")
    damaged = gzip.compress(b"x\n" * 100)[:-12]
    content = _zip([("2014/", b""), ("2014/a.gz", good), ("2014/empty.gz", gzip.compress(b"")),
                    ("2014/bad.gz", damaged), ("2014/note.txt", b"hello")])
    archives = spark.createDataFrame([("/x/2014.zip", content)], "path string, content binary")
    entries = Z.archive_entries(archives).persist()
    expanded = Z.expand_members(entries).persist()
    rows = Z.lines_and_skipped(expanded).collect()
    lines = sorted((r.member, r.line_no, r.value, r.year) for r in rows if r.table == "lines")
    assert lines == [("2014/a.gz", 1, "a", 2014), ("2014/a.gz", 2, "b", 2014),
                     ("2014/a.gz", 3, "c", 2014)]
    inv = {r.entry: r for r in Z.inventory(entries, expanded).collect()}
    assert inv["2014/"].kind == "folder" and inv["2014/"].readable is None
    assert inv["2014/empty.gz"].readable and inv["2014/empty.gz"].n_lines == 0
    assert inv["2014/bad.gz"].readable is False and inv["2014/bad.gz"].n_lines is None
    assert inv["2014/note.txt"].kind == "other"
    skipped = {r.entry: r.reason for r in rows if r.table == "skipped"}
    assert skipped == {"2014/": "folder", "2014/bad.gz": "damaged", "2014/note.txt": "other"}


def test_split_lines():
    assert Z.split_lines("a\r\nb\r") == ["a", "b\r"]
    assert Z.split_lines("") == []
    assert Z.split_lines("\n\n") == ["", ""]
