"""Jobs over raw lines: counts, validation, decoding and line history.

Each job reads the raw line table and is a narrow projection plus at most
one aggregation.  The ``*_SQL`` constants state the same results in plain
SQL over the stored tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxtwin.functions import parse as P
from wxtwin.functions.times import hours_between
from wxtwin.operators import decode as D
from wxtwin.operators import summary as A
from wxtwin.plans.common import job_dir, observations, raw_lines
from wxtwin.sources.store import read_back, write_partitioned

# Decoding of raw lines in SQL: the first reason a line is unusable, then
# the masked observation of every usable line.
CHECKED_LINES_SQL = r"""
checked AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(value, '\s*') THEN 'blank'
      WHEN length(value) < 93 THEN 'short'
      WHEN NOT regexp_full_match(substring(value, 16, 8), '[0-9]{8}')
           OR try_strptime(substring(value, 16, 8), '%Y%m%d') IS NULL THEN 'bad_date'
      WHEN NOT (regexp_full_match(substring(value, 29, 6), '[+-][0-9]{5}|[0-9]{6}')
            AND regexp_full_match(substring(value, 35, 7), '[+-][0-9]{6}|[0-9]{7}')
            AND regexp_full_match(substring(value, 61, 3), '[+-][0-9]{2}|[0-9]{3}')
            AND regexp_full_match(substring(value, 66, 4), '[+-][0-9]{3}|[0-9]{4}')
            AND regexp_full_match(substring(value, 71, 5), '[+-][0-9]{4}|[0-9]{5}')
            AND regexp_full_match(substring(value, 79, 6), '[+-][0-9]{5}|[0-9]{6}')
            AND regexp_full_match(substring(value, 88, 5), '[+-][0-9]{4}|[0-9]{5}'))
        THEN 'bad_number'
    END AS reason
  FROM surface_lines
)"""

DECODED_LINES_SQL = "WITH " + CHECKED_LINES_SQL + r""",
decoded AS (
  SELECT member, line_no, landed_at, value,
    CAST(substring(value, 16, 4) AS INTEGER) AS year,
    CAST(substring(value, 20, 2) AS INTEGER) AS month,
    CAST(substring(value, 22, 2) AS INTEGER) AS day,
    substring(value, 5, 6) AS station_id,
    CASE WHEN substring(value, 88, 5) <> '+9999'
          AND substring(value, 93, 1) NOT IN ('3', '7')
         THEN CAST(substring(value, 88, 5) AS INTEGER) / 10 END AS temp,
    CASE WHEN substring(value, 61, 3) <> '999'
          AND substring(value, 64, 1) NOT IN ('3', '7')
         THEN CAST(substring(value, 61, 3) AS INTEGER) END AS wind_dir,
    CASE WHEN substring(value, 66, 4) <> '9999'
          AND substring(value, 70, 1) NOT IN ('3', '7')
         THEN CAST(substring(value, 66, 4) AS INTEGER) END AS wind_speed,
    CASE WHEN substring(value, 71, 5) <> '99999'
          AND substring(value, 76, 1) NOT IN ('3', '7')
         THEN CAST(substring(value, 71, 5) AS INTEGER) END AS ceiling,
    CASE WHEN substring(value, 79, 6) <> '999999'
          AND substring(value, 85, 1) NOT IN ('3', '7')
         THEN CAST(substring(value, 79, 6) AS INTEGER) END AS visibility,
    CASE WHEN substring(value, 29, 6) <> '+99999'
         THEN CAST(substring(value, 29, 6) AS INTEGER) END AS lat,
    CASE WHEN substring(value, 35, 7) <> '+999999'
         THEN CAST(substring(value, 35, 7) AS INTEGER) END AS lon
  FROM checked WHERE reason IS NULL
)"""

STATION_LINE_COUNTS_SQL = """
SELECT substring(value, 5, 6) AS station_id, count(*) AS n_lines
FROM surface_lines GROUP BY 1
"""

DISTINCT_STATION_COUNT_SQL = """
SELECT count(DISTINCT substring(value, 5, 6)) AS n_stations FROM surface_lines
"""

MALFORMED_LINE_QUARANTINE_SQL = "WITH " + CHECKED_LINES_SQL + """
SELECT member, line_no, landed_at, reason, value FROM checked WHERE reason IS NOT NULL
"""

DECODED_OBSERVATIONS_SQL = DECODED_LINES_SQL + """
SELECT member, line_no, landed_at, year, month, day, station_id, temp, wind_dir,
       wind_speed, ceiling, visibility, lat, lon
FROM decoded
"""

LINE_VALIDATION_SUMMARY_SQL = "WITH " + CHECKED_LINES_SQL + """
SELECT member, count(*) AS n_rows,
       count(*) FILTER (WHERE reason IS NULL) AS n_ok,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason = 'short') AS n_short,
       count(*) FILTER (WHERE reason = 'bad_date') AS n_bad_date,
       count(*) FILTER (WHERE reason = 'bad_number') AS n_bad_number
FROM checked GROUP BY member
"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT value, count(*) AS n_rows, count(DISTINCT member) AS n_members,
       count(DISTINCT landed_at) AS n_landings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM surface_lines GROUP BY value HAVING count(*) >= 2
"""

LATEST_LINE_VERSIONS_SQL = """
SELECT member, line_no, arg_max(value, landed_at) AS value, max(landed_at) AS landed_at,
       count(DISTINCT landed_at) AS n_versions
FROM surface_lines GROUP BY member, line_no
"""

LANDING_LATENCY_SQL = DECODED_LINES_SQL + """,
timed AS (
  SELECT year, month, landed_at,
         make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH AS month_end
  FROM decoded
)
SELECT year, month, count(*) AS n_lines,
       count(*) FILTER (WHERE landed_at > month_end + INTERVAL 35 DAY) AS n_late,
       max(epoch(landed_at) - epoch(month_end)) / 3600.0 AS max_delay_hours,
       avg(epoch(landed_at) - epoch(month_end)) / 3600.0 AS avg_delay_hours
FROM timed GROUP BY year, month
"""

WBAN_CONFLICTS_SQL = DECODED_LINES_SQL + """
SELECT station_id, count(DISTINCT substring(value, 11, 5)) AS n_wban, count(*) AS n_lines,
       list_sort(list(DISTINCT substring(value, 11, 5))) AS wban_ids
FROM decoded GROUP BY station_id HAVING count(DISTINCT substring(value, 11, 5)) >= 2
"""

MEASURE_QUALITY_PROFILE_SQL = DECODED_LINES_SQL + """,
states AS (
  SELECT year, month, m.measure,
         substring(value, m.pos, m.len) = m.sentinel AS at_sentinel,
         substring(value, m.code_pos, 1) IN ('3', '7') AS bad_code
  FROM decoded, (VALUES ('temp', 88, 5, '+9999', 93), ('wind_dir', 61, 3, '999', 64),
                        ('wind_speed', 66, 4, '9999', 70), ('ceiling', 71, 5, '99999', 76),
                        ('visibility', 79, 6, '999999', 85)) m(measure, pos, len, sentinel, code_pos)
)
SELECT year, month, measure, count(*) AS n_lines,
       count(*) FILTER (WHERE at_sentinel) AS n_sentinel,
       count(*) FILTER (WHERE NOT at_sentinel AND bad_code) AS n_bad_code,
       count(*) FILTER (WHERE NOT at_sentinel AND NOT bad_code) AS n_valid
FROM states GROUP BY year, month, measure
"""


def station_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines per station id, with no validation."""
    return A.station_record_counts(raw_lines(spark, tables_dir))


def distinct_station_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct station ids over all raw lines."""
    return A.distinct_station_count(raw_lines(spark, tables_dir))


def malformed_line_quarantine(spark: SparkSession, tables_dir: str,
                              out: str | None = None) -> DataFrame:
    """Every unusable line with its reason, written to its own table and
    read back."""
    bad = D.malformed_lines(raw_lines(spark, tables_dir))
    path = out or job_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def decoded_observations(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed, masked observations of every usable line, stored partitioned
    by year and month for reuse."""
    obs = observations(spark, tables_dir)
    path = out or job_dir(spark, "observations")
    write_partitioned(obs, path, ("year", "month"))
    return read_back(spark, path, tuple(obs.columns))


def full_record_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 31 fields of every complete line, sentinels as null."""
    return D.decode_full_records(raw_lines(spark, tables_dir), on_malformed="drop")


def line_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows, usable rows and a count per reason."""
    reason = P.line_problem("value")
    counts = [F.count(F.when(reason == r, 1)).alias(f"n_{r}") for r in P.REASONS]
    return raw_lines(spark, tables_dir).groupBy("member").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(reason.isNull(), 1)).alias("n_ok"),
        *counts,
    )


def measure_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and measure: readings at the sentinel, flagged by their
    quality code, and valid."""
    states = D.measure_states(raw_lines(spark, tables_dir))
    return states.groupBy("year", "month", "measure").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("state") == "sentinel", 1)).alias("n_sentinel"),
        F.count(F.when(F.col("state") == "bad_code", 1)).alias("n_bad_code"),
        F.count(F.when(F.col("state") == "valid", 1)).alias("n_valid"),
    )


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts that occur in two or more rows.

    Counting hashes first leaves only repeated lines for the distinct counts,
    which send each full text several times."""
    lines = raw_lines(spark, tables_dir).withColumn("_h", F.xxhash64("value"))
    again = lines.groupBy("_h").count().where("count >= 2").select("_h")
    return (lines.join(again, "_h", "left_semi").groupBy("value").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("member").alias("n_members"),
        F.count_distinct("landed_at").alias("n_landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ).where(F.col("n_rows") >= 2))


def landing_latency(spark: SparkSession, tables_dir: str, allowed_lateness_days: int = 35) -> DataFrame:
    """How long after its month each observation month's lines arrived."""
    obs = observations(spark, tables_dir)
    month_end = F.add_months(F.make_date("year", "month", F.lit(1)), 1).cast("timestamp_ntz")
    delay = hours_between(month_end, F.col("landed_at"))
    late = F.col("landed_at") > month_end + F.make_dt_interval(F.lit(allowed_lateness_days))
    return obs.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(delay).alias("max_delay_hours"),
        F.avg(delay).alias("avg_delay_hours"),
    )


def wban_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USAF ids shared by several WBAN ids among usable lines."""
    obs = observations(spark, tables_dir, extra=("wban_id",))
    return (obs.groupBy("station_id").agg(
        F.count_distinct("wban_id").alias("n_wban"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sort_array(F.collect_set("wban_id")).alias("wban_ids"),
    ).where(F.col("n_wban") >= 2))


def report_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and stations per report type and year of observation."""
    full = D.decode_full_records(raw_lines(spark, tables_dir), on_malformed="drop")
    return full.groupBy(F.year("obs_ts").alias("year"),
                        F.trim("report_type").alias("report_type")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("station_id").alias("n_stations"),
    )


REPORT_TYPE_MIX_SQL = """WITH full_records AS (
  SELECT strptime(substring(value, 16, 12), '%Y%m%d%H%M') AS obs_ts,
         substring(value, 5, 6) AS station_id,
         CASE WHEN substring(value, 42, 5) <> '99999' THEN trim(substring(value, 42, 5)) END
           AS report_type
  FROM surface_lines
  WHERE length(value) >= 105
    AND regexp_full_match(substring(value, 16, 12), '[0-9]{12}')
    AND try_strptime(substring(value, 16, 12), '%Y%m%d%H%M') IS NOT NULL
    AND regexp_full_match(substring(value, 29, 6), '[+-][0-9]{5}|[0-9]{6}')
    AND regexp_full_match(substring(value, 35, 7), '[+-][0-9]{6}|[0-9]{7}')
    AND regexp_full_match(substring(value, 47, 5), '[+-][0-9]{4}|[0-9]{5}')
    AND regexp_full_match(substring(value, 61, 3), '[+-][0-9]{2}|[0-9]{3}')
    AND regexp_full_match(substring(value, 66, 4), '[+-][0-9]{3}|[0-9]{4}')
    AND regexp_full_match(substring(value, 71, 5), '[+-][0-9]{4}|[0-9]{5}')
    AND regexp_full_match(substring(value, 79, 6), '[+-][0-9]{5}|[0-9]{6}')
    AND regexp_full_match(substring(value, 88, 5), '[+-][0-9]{4}|[0-9]{5}')
    AND regexp_full_match(substring(value, 94, 5), '[+-][0-9]{4}|[0-9]{5}')
    AND regexp_full_match(substring(value, 100, 5), '[+-][0-9]{4}|[0-9]{5}')
)
SELECT year(obs_ts) AS year, report_type, count(*) AS n_lines,
       count(DISTINCT station_id) AS n_stations
FROM full_records GROUP BY 1, 2
"""


def _null_at(pos: int, length: int, sentinel: str, as_int: bool) -> str:
    text = f"substring(value, {pos}, {length})"
    value = f"CAST({text} AS INTEGER)" if as_int else text
    return f"CASE WHEN {text} <> '{sentinel}' THEN {value} END"


FULL_RECORD_DECODE_SQL = """WITH full_records AS (
  SELECT * FROM surface_lines
  WHERE length(value) >= 105
    AND regexp_full_match(substring(value, 16, 12), '[0-9]{12}')
    AND try_strptime(substring(value, 16, 12), '%Y%m%d%H%M') IS NOT NULL
    AND regexp_full_match(substring(value, 29, 6), '[+-][0-9]{5}|[0-9]{6}')
    AND regexp_full_match(substring(value, 35, 7), '[+-][0-9]{6}|[0-9]{7}')
    AND regexp_full_match(substring(value, 47, 5), '[+-][0-9]{4}|[0-9]{5}')
    AND regexp_full_match(substring(value, 61, 3), '[+-][0-9]{2}|[0-9]{3}')
    AND regexp_full_match(substring(value, 66, 4), '[+-][0-9]{3}|[0-9]{4}')
    AND regexp_full_match(substring(value, 71, 5), '[+-][0-9]{4}|[0-9]{5}')
    AND regexp_full_match(substring(value, 79, 6), '[+-][0-9]{5}|[0-9]{6}')
    AND regexp_full_match(substring(value, 88, 5), '[+-][0-9]{4}|[0-9]{5}')
    AND regexp_full_match(substring(value, 94, 5), '[+-][0-9]{4}|[0-9]{5}')
    AND regexp_full_match(substring(value, 100, 5), '[+-][0-9]{4}|[0-9]{5}')
)
SELECT member, line_no, landed_at,
  substring(value, 1, 4) AS extra_len,
  substring(value, 5, 6) AS station_id,
  substring(value, 11, 5) AS wban_id,
  strptime(substring(value, 16, 12), '%Y%m%d%H%M') AS obs_ts,
  """ + f"""{_null_at(28, 1, '9', False)} AS source_flag,
  {_null_at(29, 6, '+99999', True)} AS lat,
  {_null_at(35, 7, '+999999', True)} AS lon,
  {_null_at(42, 5, '99999', False)} AS report_type,
  {_null_at(47, 5, '+9999', True)} AS elevation,
  {_null_at(52, 5, '99999', False)} AS call_letters,
  substring(value, 57, 4) AS qc_process,
  {_null_at(61, 3, '999', True)} AS wind_dir,
  substring(value, 64, 1) AS wind_dir_q,
  {_null_at(65, 1, '9', False)} AS wind_type,
  {_null_at(66, 4, '9999', True)} AS wind_speed,
  substring(value, 70, 1) AS wind_speed_q,
  {_null_at(71, 5, '99999', True)} AS ceiling,
  substring(value, 76, 1) AS ceiling_q,
  {_null_at(77, 1, '9', False)} AS ceiling_method,
  {_null_at(78, 1, '9', False)} AS cavok,
  {_null_at(79, 6, '999999', True)} AS visibility,
  substring(value, 85, 1) AS visibility_q,
  {_null_at(86, 1, '9', False)} AS visibility_var,
  substring(value, 87, 1) AS visibility_var_q,
  {_null_at(88, 5, '+9999', True)} AS temp,
  substring(value, 93, 1) AS temp_q,
  {_null_at(94, 5, '+9999', True)} AS dew_point,
  substring(value, 99, 1) AS dew_point_q,
  {_null_at(100, 5, '99999', True)} AS pressure,
  substring(value, 105, 1) AS pressure_q
FROM full_records
"""
