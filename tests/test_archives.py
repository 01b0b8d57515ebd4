"""Archive expansion against reading the stored zip archives directly."""

from __future__ import annotations

import gzip
import io
import zipfile
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wxtwin.operators.summary import SUMMARY_COLUMNS
from wxtwin.plans import archives
from wxtwin.plans.monthly import summarize_lines
from wxtwin.sources.archives import split_lines


def read_directly(tables_dir, table="year_archives"):
    """Lines and entry facts of every archive, with the standard library."""
    lines, entries = [], []
    arch = pd.read_parquet(f"{tables_dir}/{table}.parquet")
    for path, content in zip(arch.path, arch.content):
        zf = zipfile.ZipFile(io.BytesIO(content))
        for info in zf.infolist():
            name = info.filename
            kind = "folder" if name.endswith("/") else "gzip" if name.endswith(".gz") else "other"
            readable, n = None, None
            if kind == "gzip":
                try:
                    text = gzip.decompress(zf.read(info)).decode("utf-8", errors="replace")
                    member = split_lines(text)
                    readable, n = True, len(member)
                    year = int(name.split("/", 1)[0])
                    lines += [(path, name, year, i + 1, v) for i, v in enumerate(member)]
                except (OSError, EOFError, zlib.error, zipfile.BadZipFile):
                    readable = False
            entries.append((path, name, info.compress_size, kind, readable, n))
    return lines, entries


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_ingest_and_inventory(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    lines, entries = read_directly(d)
    got = [tuple(r) for r in archives.archive_ingest(spark, d).collect()]
    assert_same_rows(got, lines)
    inv = [tuple(r[c] for c in ("path", "entry", "stored_bytes", "kind", "readable", "n_lines"))
           for r in archives.archive_member_inventory(spark, d).collect()]
    assert_same_rows(inv, entries)


def test_summary_from_archives(spark, data_root):
    d = f"{data_root}/sf0.1"
    lines, _ = read_directly(d)
    raw = spark.createDataFrame([(v,) for *_, v in lines], "value string")
    want = [tuple(r[c] for c in SUMMARY_COLUMNS)
            for r in summarize_lines(raw, on_malformed="drop").collect()]
    got = [tuple(r[c] for c in SUMMARY_COLUMNS)
           for r in archives.archive_to_monthly_summary(spark, d).collect()]
    assert_same_rows(got, want)
    assert got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_of_all_sources(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    files = {}
    for table in ("year_archives", "reissued_archives"):
        times = pd.read_parquet(f"{d}/{table}.parquet", columns=["path", "modification_time"])
        times = dict(zip(times.path, times.modification_time))
        for path, member, _, _, value in read_directly(d, table)[0]:
            files.setdefault(member, {}).setdefault((times[path], path, table), []).append(value)
    values = [v for versions in files.values() for v in versions[max(versions)]]
    delivered = pd.read_parquet(f"{d}/surface_lines.parquet").sort_values("landed_at")
    delivered = delivered.drop_duplicates(["member", "line_no"], keep="last")
    values += delivered[~delivered.member.isin(files.keys())].value.tolist()
    raw = spark.createDataFrame([(v,) for v in values], "value string")
    want = [tuple(r[c] for c in SUMMARY_COLUMNS) for r in summarize_lines(raw, on_malformed="drop").collect()]
    got = [tuple(r[c] for c in SUMMARY_COLUMNS) for r in archives.all_sources_summary(spark, d).collect()]
    assert_same_rows(got, want)


def test_reload_replaces_all_lines_of_an_archive(spark, scratch):
    """Archives made up for the test: damaged first, then repaired, then with
    fewer members."""
    def archive(**members: bytes) -> tuple:
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as z:
            for name, content in members.items():
                z.writestr(f"{name[1:5]}/{name}.gz", content)
        return ("/in/2014.zip", data.getvalue())

    whole = gzip.compress(b"one\ntwo\n")
    versions = [
        (archive(y2014a=whole, y2014b=whole[:12]), {("y2014a", 2)}, {"y2014b"}),
        (archive(y2014a=whole, y2014b=whole), {("y2014a", 2), ("y2014b", 2)}, set()),
        (archive(y2014b=gzip.compress(b"new\n")), {("y2014b", 1)}, set()),
        (archive(y2014b=whole[:12]), set(), {"y2014b"}),
    ]
    for content, lines, skipped in versions:
        table = spark.createDataFrame([content], "path string, content binary").selectExpr(
            "path", "timestamp_ntz '2020-01-01' AS modification_time", "length(content) AS length", "content")
        stored, left_out = archives.ingest_archives(table, f"{scratch}/store")
        name = F.regexp_extract("member", r"/(\w+)\.gz", 1).alias("m")
        got = spark.read.parquet(stored).groupBy(name).count().collect()
        assert {(r.m, r["count"]) for r in got} == lines
        entries = spark.read.parquet(left_out).select("entry").collect()
        assert {r.entry.split("/")[1].removesuffix(".gz") for r in entries} == skipped
