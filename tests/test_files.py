"""File-based sources, on files the tests write themselves."""

from __future__ import annotations

import gzip
import json
import os

from wxtwin.sources.files import (
    read_month_files, read_summary_text, scan_raw_records, scan_year_range, year_glob,
)
from wxtwin.sources.printed import parse_printed
from wxtwin.sources.snapshots import read_month

# Made-up fixed-width lines for the tests.
LINE_A = "0000" + "010010" + "99999" + "20150501" + "1200" + "4" + "+70933" + "-008667"
LINE_B = "0000" + "010020" + "99999" + "20160101" + "0000" + "4" + "+10000" + "+020000"


def gz(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as fh:
        fh.write(text)


def test_year_range_skips_absent_years(spark, scratch):
    gz(f"{scratch}/2015/010010-99999-2015.gz", LINE_A + "\n" + LINE_A + "\r\n")
    gz(f"{scratch}/2016/010020-99999-2016.gz", LINE_B + "\n")
    assert year_glob(scratch, 2014, 2015).endswith("/{2014,2015}/*.gz")
    rows = scan_year_range(spark, scratch, 2014, 2015).collect()
    assert [r.value for r in rows] == [LINE_A, LINE_A]
    assert all(r.member.endswith("010010-99999-2015.gz") for r in rows)
    assert scan_raw_records(spark, f"{scratch}/*/*.gz").count() == 3


def test_printed_part_files(spark, scratch):
    os.makedirs(f"{scratch}/run", exist_ok=True)
    with open(f"{scratch}/run/part-00000", "w") as fh:
        fh.write("((2015, 5, 10010), (70933.0, -8667.0, 12.3, 50.0))\n\n"
                 "((2015, 6, 10010), (70933.0, -8667.0, 'NaN', 40.0))\n")
    lines = read_summary_text(spark, f"{scratch}/run/part-*").orderBy("line_no").collect()
    assert [(r.line_no, r.value[:10]) for r in lines] == [
        (1, "((2015, 5,"), (2, ""), (3, "((2015, 6,")]
    parsed = parse_printed(read_summary_text(spark, f"{scratch}/run/part-*")).collect()
    assert sorted((r.line_no, r.month, r.avg_temp) for r in parsed) == [(1, 5, 12.3), (3, 6, None)]


def test_month_file_reader(spark, scratch):
    os.makedirs(f"{scratch}/2015", exist_ok=True)
    with open(f"{scratch}/2015/2015-5.json", "w") as fh:
        json.dump([{"identifier": 10010, "avg-temp": 1.5, "latitude": -8.0,
                    "longitude": 70.0}], fh)
    with open(f"{scratch}/2015/2015-6.json", "w") as fh:
        json.dump([{"identifier": 20}], fh)
    rows = read_month(read_month_files(spark, scratch, 2015, 5), 2015, 5).collect()
    assert [(r.station_id, r.avg_temp, r.avg_lat, r.avg_lon) for r in rows] == [
        ("010010", 1.5, 70.0, -8.0)]
