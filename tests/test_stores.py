"""Stored summaries from year folders, and how large partitions are written."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wxtwin.operators.summary import SUMMARY_COLUMNS
from wxtwin.plans.monthly import summarize_lines, year_folder_summary
from wxtwin.sources.store import write_partitioned
from wxtwin.sources.tables import read_table


def test_large_partition_is_written_by_several_tasks(spark, scratch):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        rows = spark.range(200_000).select("id", F.xxhash64("id").alias("x"), F.lit(1).alias("month"))
        rows = rows.unionByName(rows.limit(10).withColumn("month", F.lit(2)))
        write_partitioned(rows, f"{scratch}/t", ("month",))
    finally:
        spark.conf.set(key, before)
    assert len(glob.glob(f"{scratch}/t/month=1/*.parquet")) > 1
    assert spark.read.parquet(f"{scratch}/t").groupBy("month").count().orderBy("month").collect()[1][1] == 10


def test_year_folder_summary(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/sf0.01", "surface_lines").where(~F.col("value").rlike("[\\r\\n]"))
    files: dict[str, list[str]] = {}
    for r in lines.select("member", "value").collect():
        files.setdefault(r.member, []).append(r.value)
    for member, values in files.items():
        os.makedirs(f"{scratch}/in/{os.path.dirname(member)}", exist_ok=True)
        with gzip.open(f"{scratch}/in/{member}", "wt", encoding="utf-8") as f:
            f.writelines(v + "\n" for v in values)
    for i, years in enumerate([(2014, None), (2014, 2015), (None, None)]):
        chosen = lines if years[0] is None else lines.where(
            F.substring("member", 1, 4).between(str(years[0]), str(years[1] or years[0])))
        want = summarize_lines(chosen, on_malformed="drop").select(*SUMMARY_COLUMNS).collect()
        got = year_folder_summary(spark, f"{scratch}/in", f"{scratch}/out{i}", *years, on_malformed="drop")
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want])
        label = ("2014", "2014-2015", "all")[i]
        assert os.listdir(f"{scratch}/out{i}")[0].endswith(f"-{label}")
    with pytest.raises(Exception, match="(?i)malformed|usable|decode|raise"):
        year_folder_summary(spark, f"{scratch}/in", f"{scratch}/failed", 2014).count()
