"""Physical plans: column pruning, one shuffle for the summary, no Python
in the decoding path, and filters pushed to the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from wxtwin.operators.decode import decode_observations
from wxtwin.operators.summary import monthly_summary
from wxtwin.sources.tables import read_table


def plan_of(df) -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_summary_scans_one_column_and_shuffles_once(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.01", "surface_lines")
    plan = plan_of(monthly_summary(decode_observations(raw, on_malformed="drop")))
    assert "ReadSchema: struct<value:string>" in plan
    assert plan.count("Exchange") == 1
    assert "partial_avg" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_month_filter_reaches_the_decoded_lines(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.01", "surface_lines")
    s = monthly_summary(decode_observations(raw, on_malformed="drop"))
    plan = plan_of(s.where((F.col("year") == 2015) & (F.col("month") == 5)))
    head, _, below = plan.partition("Exchange")
    assert "substring(value" in below and "2015" in below


def test_snapshot_path_filter_is_pushed_to_the_scan(spark, data_root):
    from wxtwin.sources.snapshots import read_month
    snaps = read_table(spark, f"{data_root}/sf0.01", "month_snapshots")
    plan = plan_of(read_month(snaps, 2015, 5))
    assert "PushedFilters: [IsNotNull(path), Or(EqualTo(path,2015/2015-5.json)" in plan or \
        "StringEndsWith(path,/2015/2015-5.json)" in plan


def test_time_differences_ignore_session_time_zone(spark, data_root):
    from wxtwin.plans import climate, lines
    d = f"{data_root}/sf0.01"

    def run():
        a = sorted(map(str, lines.landing_latency(spark, d).collect()))
        b = sorted(map(str, climate.reporting_gaps(spark, d).collect()))
        return a, b
    before = run()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert run() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
