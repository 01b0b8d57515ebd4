"""Hand-worked cases of line decoding, masking and the monthly gates."""

from __future__ import annotations

import math

import pytest

from wxtwin.functions import parse as P
from wxtwin.operators import decode as D
from wxtwin.operators import summary as A

# A made-up but well-formed 105-character observation line.
LINE = ("0000010010999992015050112004+70933-008667FM-12+000999999V0203501N00501220001MN"
        "0100001N1+01231-00121101321")


def put(line: str, pos: int, text: str) -> str:
    """``line`` with ``text`` written at 1-based position ``pos``."""
    return line[:pos - 1] + text + line[pos - 1 + len(text):]


def raw(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_line_is_105_characters():
    assert len(LINE) == 105


def test_decode_one_line(spark):
    r = D.decode_observations(raw(spark, LINE)).collect()[0]
    assert (r.year, r.month, r.day, r.station_id) == (2015, 5, 1, "010010")
    assert r.temp == 12.3 and r.wind_dir == 350 and r.wind_speed == 50
    assert r.ceiling == 22000 and r.visibility == 10000
    assert (r.lat, r.lon) == (70933, -8667)


def test_letter_station_id_is_kept(spark):
    r = D.decode_observations(raw(spark, put(LINE, 5, "A00001"))).collect()[0]
    assert r.station_id == "A00001"


def test_short_line_fails_or_is_dropped(spark):
    short = raw(spark, LINE[:90])
    assert D.decode_observations(short, on_malformed="drop").count() == 0
    with pytest.raises(Exception):
        D.decode_observations(short, on_malformed="fail").collect()


def test_variable_tail_changes_nothing(spark):
    a = D.decode_observations(raw(spark, LINE)).collect()[0]
    b = D.decode_observations(raw(spark, LINE + "ADDAA101000095REMSYN004BUFR")).collect()[0]
    assert a == b


def test_dates_are_made_from_their_digits(spark):
    # Made-up times; parsing them by a pattern took most of the time of a full decoding.
    times = ["201602292359", "201502290000", "201613010000", "201601012400", "201601010060", "2016010100 0"]
    lines = spark.createDataFrame([("0" * 15 + t,) for t in times], "value string")
    found = lines.select(P.obs_timestamp("value").cast("string").alias("t"), P.obs_date("value").cast("string").alias("d"))
    assert [(r.t, r.d) for r in found.collect()] == [
        ("2016-02-29 23:59:00", "2016-02-29"), (None, None), (None, None), *[(None, "2016-01-01")] * 3]
    assert "yyyyMMdd" not in D.decode_full_records(lines)._jdf.queryExecution().optimizedPlan().toString()


def test_full_record(spark):
    r = D.decode_full_records(raw(spark, LINE)).collect()[0]
    assert r.wban_id == "99999" and r.temp == 123 and r.dew_point == -12
    assert r.pressure == 10132 and r.elevation == 9 and r.call_letters is None
    assert str(r.obs_ts) == "2015-05-01 12:00:00"


@pytest.mark.parametrize("text,code", [("+9999", "1"), ("+0123", "3"), ("+0123", "7")])
def test_temperature_masked(spark, text, code):
    line = put(put(LINE, 88, text), 93, code)
    r = D.decode_observations(raw(spark, line)).collect()[0]
    assert r.temp is None and r.wind_dir == 350


@pytest.mark.parametrize("code", ["2", "A"])
def test_temperature_kept_with_other_codes(spark, code):
    line = put(put(LINE, 88, "-0012"), 93, code)
    assert D.decode_observations(raw(spark, line)).collect()[0].temp == -1.2


def test_visibility_code_is_position_85(spark):
    bad = D.decode_observations(raw(spark, put(LINE, 85, "3"))).collect()[0]
    kept = D.decode_observations(raw(spark, put(LINE, 86, "3"))).collect()[0]
    assert bad.visibility is None and kept.visibility == 10000


def test_missing_longitude_keeps_latitude(spark):
    r = D.decode_observations(raw(spark, put(LINE, 35, "+999999"))).collect()[0]
    assert r.lon is None and r.lat == 70933


# made-up corruptions of the line: blank, impossible date and month,
# a blank inside a number, a letter inside a number
@pytest.mark.parametrize("pos,text,reason", [
    (1, " " * 105, "blank"), (16, "20150231", "bad_date"), (20, "13", "bad_date"),
    (88, "+01 3", "bad_number"), (61, "3x0", "bad_number"),
])
def test_reasons(spark, pos, text, reason):
    line = put(LINE, pos, text)
    got = D.malformed_lines(raw(spark, line, "", LINE[:50])).collect()
    assert [r.reason for r in got] == [reason, "blank", "short"]


def obs(spark, rows):
    schema = ("year int, month int, station_id string, temp double, wind_dir int, "
              "wind_speed int, ceiling int, visibility int, lat int, lon int")
    return spark.createDataFrame(rows, schema)


def test_statistics_skip_nulls(spark):
    rows = [(2015, 5, "A", t, None, s, None, None, 1, 1)
            for t, s in ((10.0, 40), (None, None), (20.0, 60))]
    r = A.monthly_statistics(obs(spark, rows)).collect()[0]
    assert r.avg_temp == 15 and r.var_temp == 50 and r.min_temp == 10 and r.max_temp == 20
    assert r.avg_wind_speed == 50


def test_variance_of_one_reading_is_null(spark):
    r = A.monthly_statistics(obs(spark, [(2015, 5, "A", 1.0, None, None, None, None, 1, 1)]))
    assert r.collect()[0].var_temp is None


@pytest.mark.parametrize("dirs,expected", [((350, 10), 0.0), ((270,), -math.pi / 2), ((), None)])
def test_circular_mean(spark, dirs, expected):
    rows = [(2015, 5, "A", None, d, None, None, None, 1, 1) for d in dirs] or [
        (2015, 5, "A", None, None, None, None, None, 1, 1)]
    got = A.monthly_statistics(obs(spark, rows)).collect()[0].avg_wind_dir
    if expected is None:
        assert got is None
    else:
        assert math.isclose(got, expected, abs_tol=1e-9)


def located(n, null_lat=0, temp=20.0):
    return [(2015, 5, "A", temp, None, None, None, None, None if i < null_lat else 100, 200)
            for i in range(n)]


@pytest.mark.parametrize("rows,kept", [(located(29), 0), (located(30), 1),
                                       (located(30, null_lat=1), 0)])
def test_sparse_gate(spark, rows, kept):
    assert A.monthly_summary(obs(spark, rows)).count() == kept


def test_kept_without_temperature(spark):
    r = A.monthly_summary(obs(spark, located(30, temp=None))).collect()
    assert len(r) == 1 and r[0].avg_temp is None


def test_moving_gate_on_variance(spark):
    stats = spark.createDataFrame([("A", 89999.0, 0.0), ("B", 90000.0, 0.0)],
                                  "station_id string, var_lat double, var_lon double")
    assert [r.station_id for r in A.filter_stationary(stats).collect()] == ["A"]


def test_select_measure(spark):
    from wxtwin.operators.decode import select_measure
    obs = spark.createDataFrame([(2015, 5, "A", 1.5, 3), (2015, 5, "A", None, 4)],
                                "year int, month int, station_id string, temp double, wind_speed int")
    assert [tuple(r) for r in select_measure(obs, "temp").collect()] == [(2015, 5, "A", 1.5)]
    assert select_measure(obs, "wind_speed", ("station_id",)).columns == ["station_id", "wind_speed"]
