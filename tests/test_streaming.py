"""Streaming jobs against their batch counterparts, with a restart in the
middle of the input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wxtwin.operators.decode import decode_observations, malformed_lines
from wxtwin.operators.summary import SUMMARY_COLUMNS, monthly_summary
from wxtwin.sources.tables import read_table
from wxtwin.streaming import lines as L


def land(lines, folder, parts):
    """Write ``lines`` as ``parts`` delivery files in landing order, with
    increasing modification times."""
    ranked = lines.withColumn("_part", F.ntile(parts).over(
        Window.orderBy("landed_at", "member", "line_no")))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/src/part{p}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def deliver(path, landing):
    """Move one delivery into the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(sorted(x for x in os.listdir(path) if x.endswith(".parquet"))):
        os.replace(f"{path}/{f}", f"{landing}/{os.path.basename(path)}-{i}.parquet")


@pytest.fixture
def lines(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "surface_lines")


def rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_summary_stream_with_restart(spark, lines, scratch):
    parts = land(lines, scratch, 3)
    landing, store, ck = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck"
    deliver(parts[0], landing)
    deliver(parts[1], landing)
    L.monthly_summary_stream(spark, landing, store, ck, files_per_batch=1)
    deliver(parts[2], landing)
    L.monthly_summary_stream(spark, landing, store, ck, files_per_batch=1)
    got = L.read_summary(spark, store)
    obs = decode_observations(lines, on_malformed="drop")
    expected = monthly_summary(obs.where(~L.is_late(L.DEFAULT_LATENESS_DAYS)))
    assert_same_rows(rows(got, SUMMARY_COLUMNS), rows(expected, SUMMARY_COLUMNS), rel=1e-9)
    late = spark.read.parquet(f"{store}/late").count()
    assert late == obs.where(L.is_late(L.DEFAULT_LATENESS_DAYS)).count()


def test_quarantine_stream(spark, lines, scratch):
    parts = land(lines, scratch, 2)
    landing = f"{scratch}/landing"
    deliver(parts[0], landing)
    L.quarantine_lines(spark, landing, f"{scratch}/store", f"{scratch}/ck")
    deliver(parts[1], landing)
    L.quarantine_lines(spark, landing, f"{scratch}/store", f"{scratch}/ck")
    cols = ("member", "line_no", "landed_at", "reason", "value")
    assert_same_rows(rows(L.read_quarantine(spark, f"{scratch}/store"), cols),
                     rows(malformed_lines(lines), cols))


def test_daily_count_stream(spark, lines, scratch):
    parts = land(lines, scratch, 3)
    landing = f"{scratch}/landing"
    for p in parts:
        deliver(p, landing)
        L.daily_report_counts(spark, landing, f"{scratch}/store", f"{scratch}/ck")
    obs = decode_observations(lines, on_malformed="drop")
    expected = obs.groupBy("station_id", F.make_date("year", "month", "day").alias("obs_date")) \
        .agg(F.count(F.lit(1)).alias("n_lines"))
    cols = ("station_id", "obs_date", "n_lines")
    assert_same_rows(rows(L.read_daily_counts(spark, f"{scratch}/store"), cols),
                     rows(expected, cols))
