"""Printed result tuples of earlier monthly-summary runs.

Old runs saved each summary row as the text of a nested tuple, in a full
layout of 21 statistics or a compact one of four.  This parser turns every
line into a typed summary row with Spark string functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxtwin.functions.parse import pad_station_id

# Printed markers of a missing value: a quoted NaN and the 64-bit extremes.
MISSING_MARKERS = ("NaN", "9223372036854775807", "-9223372036854775808")

# Statistic columns of the full layout, in printed order after the key.
FULL_FIELDS = (
    "avg_temp", "avg_wind_speed", "avg_ceiling", "avg_visibility", "avg_wind_dir",
    "var_temp", "var_wind_speed", "var_ceiling", "var_visibility",
    "min_temp", "min_wind_speed", "min_ceiling", "min_visibility",
    "max_temp", "max_wind_speed", "max_ceiling", "max_visibility",
    "avg_lat", "avg_lon", "var_lat", "var_lon",
)
# Statistic columns of the compact layout, in printed order after the key.
COMPACT_FIELDS = ("avg_lat", "avg_lon", "avg_temp", "avg_wind_speed")

INT_FIELDS = ("min_wind_speed", "min_ceiling", "min_visibility",
              "max_wind_speed", "max_ceiling", "max_visibility")

LOADED_COLUMNS = ("file", "line_no", "layout", "year", "month", "station_id") + FULL_FIELDS


def _piece(pieces: Column, i: int) -> Column:
    text = F.regexp_replace(F.get(pieces, i), r"^'|'$", "")
    return F.when(~text.isin(*MISSING_MARKERS), text)


def _number(text: Column, as_int: bool) -> Column:
    x = text.try_cast("double")
    x = F.when(~F.isnan(x), x)
    if as_int:
        return F.when(x == F.floor(x), x.cast("long")).cast("int")
    return x


def parse_printed(lines: DataFrame) -> DataFrame:
    """Typed summary rows from printed tuples; blank lines and lines with
    another number of fields give no row.  The layout is 'full' for 24
    fields and 'compact' for 7."""
    pieces = F.transform(F.split(F.translate(F.col("value"), "()", ""), ","), lambda p: F.trim(p))
    n = F.size(pieces)
    layout = F.when(n == 24, F.lit("full")).when(n == 7, F.lit("compact"))
    staged = lines.select("file", "line_no", layout.alias("layout"), pieces.alias("_p")).where(
        F.col("layout").isNotNull())
    p = F.col("_p")
    cols = [
        "file", "line_no", "layout",
        _piece(p, 0).try_cast("int").alias("year"),
        _piece(p, 1).try_cast("int").alias("month"),
        pad_station_id(_piece(p, 2)).alias("station_id"),
    ]
    full = F.col("layout") == "full"
    for name in FULL_FIELDS:
        as_int = name in INT_FIELDS
        from_full = _number(_piece(p, 3 + FULL_FIELDS.index(name)), as_int)
        if name in COMPACT_FIELDS:
            from_compact = _number(_piece(p, 3 + COMPACT_FIELDS.index(name)), as_int)
            value = F.when(full, from_full).otherwise(from_compact)
        else:
            value = F.when(full, from_full)
        cols.append(value.alias(name))
    return staged.select(*cols)


def _sql_piece(i: int) -> str:
    text = f"regexp_replace(p[{i + 1}], '^''|''$', '', 'g')"
    return (f"CASE WHEN {text} IN ('NaN', '9223372036854775807', '-9223372036854775808') "
            f"THEN NULL ELSE {text} END")


def _sql_value(name: str, i: int) -> str:
    x = f"TRY_CAST({_sql_piece(i)} AS DOUBLE)"
    if name in INT_FIELDS:
        return f"CAST(CASE WHEN {x} = floor({x}) THEN {x} END AS INTEGER)"
    return x


def _sql_columns() -> str:
    cols = []
    for name in FULL_FIELDS:
        full = _sql_value(name, 3 + FULL_FIELDS.index(name))
        if name in COMPACT_FIELDS:
            compact = _sql_value(name, 3 + COMPACT_FIELDS.index(name))
            cols.append(f"CASE WHEN layout = 'full' THEN {full} ELSE {compact} END AS {name}")
        else:
            cols.append(f"CASE WHEN layout = 'full' THEN {full} END AS {name}")
    return ",\n  ".join(cols)


# Printed results parsed in SQL, for checking the parser.
PRINTED_ROWS_SQL = f"""WITH s AS (
  SELECT file, line_no,
         list_transform(string_split(replace(replace(value, '(', ''), ')', ''), ','),
                        lambda x: trim(x)) AS p
  FROM printed_results
),
l AS (
  SELECT *, CASE len(p) WHEN 24 THEN 'full' WHEN 7 THEN 'compact' END AS layout FROM s
),
parsed AS (
SELECT file, line_no, layout,
  TRY_CAST({_sql_piece(0)} AS INTEGER) AS year,
  TRY_CAST({_sql_piece(1)} AS INTEGER) AS month,
  CASE WHEN length({_sql_piece(2)}) >= 6 THEN {_sql_piece(2)}
       ELSE lpad({_sql_piece(2)}, 6, '0') END AS station_id,
  {_sql_columns()}
FROM l WHERE layout IS NOT NULL
)"""
