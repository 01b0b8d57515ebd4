"""The monthly station summary and the jobs that store, refresh and explain
it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxtwin.operators import summary as A
from wxtwin.operators.decode import decode_observations
from wxtwin.plans.common import (
    in_years, job_dir, observations, raw_lines, run_label, run_start, shared_dir,
)
from wxtwin.plans.lines import DECODED_LINES_SQL
from wxtwin.sources.files import scan_raw_records, scan_year_range
from wxtwin.sources.store import read_back, replace_partitions, write_partitioned

def summary_stats_sql(lines_sql: str = DECODED_LINES_SQL, source: str = "decoded") -> str:
    """CTEs ``stats`` (every station-month of ``source``) and ``summary``
    (those the gates keep), after the CTEs of ``lines_sql``."""
    return lines_sql + f""",
stats AS (
  SELECT year, month, station_id,
    avg(temp) AS avg_temp, avg(wind_speed) AS avg_wind_speed, avg(ceiling) AS avg_ceiling,
    avg(visibility) AS avg_visibility,
    CASE WHEN count(wind_dir) > 0
         THEN atan2(sum(sin(radians(wind_dir))), sum(cos(radians(wind_dir)))) END AS avg_wind_dir,
    var_samp(temp) AS var_temp, var_samp(wind_speed) AS var_wind_speed,
    var_samp(ceiling) AS var_ceiling, var_samp(visibility) AS var_visibility,
    min(temp) AS min_temp, min(wind_speed) AS min_wind_speed, min(ceiling) AS min_ceiling,
    min(visibility) AS min_visibility,
    max(temp) AS max_temp, max(wind_speed) AS max_wind_speed, max(ceiling) AS max_ceiling,
    max(visibility) AS max_visibility,
    avg(lat) AS avg_lat, avg(lon) AS avg_lon, var_samp(lat) AS var_lat, var_samp(lon) AS var_lon,
    count(lat) AS n_lat, count(lon) AS n_lon, count(*) AS n_lines,
    stddev_samp(lat) AS sd_lat, stddev_samp(lon) AS sd_lon
  FROM {source} GROUP BY year, month, station_id
),
summary AS (
  SELECT year, month, station_id, avg_temp, avg_wind_speed, avg_ceiling, avg_visibility,
    avg_wind_dir, var_temp, var_wind_speed, var_ceiling, var_visibility, min_temp,
    min_wind_speed, min_ceiling, min_visibility, max_temp, max_wind_speed, max_ceiling,
    max_visibility, avg_lat, avg_lon, var_lat, var_lon
  FROM stats WHERE n_lat >= 30 AND n_lon >= 30 AND sd_lat < 300 AND sd_lon < 300
)"""


SUMMARY_STATS_SQL = summary_stats_sql()

MONTHLY_STATION_SUMMARY_SQL = SUMMARY_STATS_SQL + """
SELECT * FROM summary
"""

STATION_MONTH_OUTCOMES_SQL = SUMMARY_STATS_SQL + """
SELECT year, month, station_id, n_lines, n_lat, n_lon, sd_lat, sd_lon,
  CASE WHEN n_lat < 30 OR n_lon < 30 THEN 'sparse'
       WHEN sd_lat >= 300 OR sd_lon >= 300 THEN 'moving'
       ELSE 'kept' END AS outcome
FROM stats
"""

MONTHLY_MEASURE_MEANS_SQL = DECODED_LINES_SQL + """
SELECT 'temp' AS measure, year, month, station_id, count(temp) AS n_readings, avg(temp) AS mean
FROM decoded GROUP BY year, month, station_id HAVING count(temp) > 0
UNION ALL
SELECT 'wind_speed', year, month, station_id, count(wind_speed), avg(wind_speed)
FROM decoded GROUP BY year, month, station_id HAVING count(wind_speed) > 0
UNION ALL
SELECT 'ceiling', year, month, station_id, count(ceiling), avg(ceiling)
FROM decoded GROUP BY year, month, station_id HAVING count(ceiling) > 0
UNION ALL
SELECT 'visibility', year, month, station_id, count(visibility), avg(visibility)
FROM decoded GROUP BY year, month, station_id HAVING count(visibility) > 0
UNION ALL
SELECT 'wind_direction', year, month, station_id, count(wind_dir),
       atan2(sum(sin(radians(wind_dir))), sum(cos(radians(wind_dir))))
FROM decoded GROUP BY year, month, station_id HAVING count(wind_dir) > 0
"""

STATION_MONTH_COVERAGE_SQL = SUMMARY_STATS_SQL + """
SELECT d.station_id, d.year, count(DISTINCT d.month) AS months_reported,
       (SELECT count(*) FROM summary s WHERE s.station_id = d.station_id AND s.year = d.year)
         AS months_kept
FROM decoded d GROUP BY d.station_id, d.year
"""


def summarize_lines(raw: DataFrame, first_year: int | None = None, last_year: int | None = None,
                    on_malformed: str = "fail") -> DataFrame:
    """Monthly summary of raw lines for one year, a range, or all years.
    Malformed lines fail the job unless ``on_malformed`` is ``"drop"``."""
    obs = in_years(decode_observations(raw, on_malformed=on_malformed), first_year, last_year)
    return A.monthly_summary(obs)


def write_monthly_summary(summary_df: DataFrame, root: str, run_id: str, label: str) -> str:
    """Store a summary under ``<root>/<run_id>-<label>``, partitioned by
    year and month, one folder per month."""
    path = f"{root.rstrip('/')}/{run_id}-{label}"
    return write_partitioned(summary_df, path, ("year", "month"))


def store_station_summary(raw: DataFrame, root: str, first_year: int | None = None,
                          last_year: int | None = None, on_malformed: str = "fail") -> DataFrame:
    """Decode, mask, summarise and gate raw lines, store the summary by month
    in a new folder below ``root`` named by run start and years, and read it
    back.  Malformed lines fail the run unless ``on_malformed`` is
    ``"drop"``."""
    s = summarize_lines(raw, first_year, last_year, on_malformed)
    path = write_monthly_summary(s, root, run_start(), run_label(first_year, last_year))
    return read_back(raw.sparkSession, path, A.SUMMARY_COLUMNS)


def monthly_station_summary(spark: SparkSession, tables_dir: str, first_year: int | None = None,
                            last_year: int | None = None, out_root: str | None = None,
                            on_malformed: str = "drop") -> DataFrame:
    """The stored summary of the raw line table, which holds malformed lines:
    these are dropped unless ``on_malformed`` is ``"fail"``."""
    return store_station_summary(raw_lines(spark, tables_dir), out_root or job_dir(spark, "summary"),
                                 first_year, last_year, on_malformed)


def year_folder_summary(spark: SparkSession, folder: str, out_root: str, first_year: int | None = None,
                        last_year: int | None = None, on_malformed: str = "fail") -> DataFrame:
    """The stored summary of gzip station files in year folders below
    ``folder``.  Only the folders of the chosen years are read: one year, an
    inclusive range, or all; a line's own date decides its month."""
    if first_year is None and last_year is not None:
        raise ValueError("a range of years needs its first year")
    if first_year is None:
        raw = scan_raw_records(spark, f"{folder.rstrip('/')}/*/*.gz")
    else:
        raw = scan_year_range(spark, folder, first_year, last_year)
    s = summarize_lines(raw, on_malformed=on_malformed)
    path = write_monthly_summary(s, out_root, run_start(), run_label(first_year, last_year))
    return read_back(spark, path, A.SUMMARY_COLUMNS)


MEASURE_MEANS_COLUMNS = ("measure", "year", "month", "station_id", "n_readings", "mean")


def monthly_measure_means(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Mean of each measure per station and month with no gate, written as
    one result folder per measure."""
    means = A.measure_means(observations(spark, tables_dir))
    path = out or job_dir(spark, "measure-means")
    write_partitioned(means, path, ("measure",))
    return read_back(spark, path, MEASURE_MEANS_COLUMNS)


def station_month_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.station_month_outcomes(observations(spark, tables_dir)).select(
        "year", "month", "station_id", "n_lines", "n_lat", "n_lon", "sd_lat", "sd_lon", "outcome")


def station_month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: months with usable lines, and months kept.

    Both counts come from one aggregation of the station-month outcomes,
    so the raw lines are decoded once.
    """
    outcomes = A.station_month_outcomes(observations(spark, tables_dir))
    return outcomes.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("months_reported"),
        F.count(F.when(F.col("outcome") == "kept", 1)).alias("months_kept"),
    )


def refresh_summary(spark: SparkSession, raw: DataFrame, table: str, first_year: int,
                    last_year: int) -> None:
    """Recompute the summary for ``first_year..last_year`` and replace those
    years' month partitions of the stored table at ``table``.

    The new months are written with dynamic partition overwrite: Spark
    stages them and swaps each month folder in at commit, so a stopped run
    leaves the stored months as they were, and rerunning gives the same
    table.  Months of the range that no longer have rows are replaced by an
    empty partition.
    """
    shared_dir(spark)
    fresh = summarize_lines(raw, first_year, last_year, on_malformed="drop").checkpoint()
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    replace_partitions(fresh, table.rstrip("/"), ("year", "month"), years)


def summary_partition_refresh(spark: SparkSession, tables_dir: str,
                              table: str | None = None) -> DataFrame:
    """A refresh for 2014-2015 followed by one for 2015-2016, read back."""
    path = table or job_dir(spark, "summary-table")
    raw = raw_lines(spark, tables_dir)
    refresh_summary(spark, raw, path, 2014, 2015)
    refresh_summary(spark, raw, path, 2015, 2016)
    return read_back(spark, path, A.SUMMARY_COLUMNS)

# Decoded lines with their observation time (null unless a valid HHMM)
# and hour (null unless 00-23), in SQL.
TIMED_LINES_SQL = DECODED_LINES_SQL + r""",
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(substring(value, 16, 12), '[0-9]{12}')
         THEN try_strptime(substring(value, 16, 12), '%Y%m%d%H%M') END AS obs_ts,
    CASE WHEN regexp_full_match(substring(value, 24, 2), '[0-9]{2}')
          AND CAST(substring(value, 24, 2) AS INTEGER) BETWEEN 0 AND 23
         THEN CAST(substring(value, 24, 2) AS INTEGER) END AS hour
  FROM decoded
)"""

# Lines the full 31-field decoder keeps, in SQL.
FULL_RECORDS_SQL = r"""WITH full_records AS (
  SELECT *, strptime(substring(value, 16, 12), '%Y%m%d%H%M') AS obs_ts,
    substring(value, 5, 6) AS station_id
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
)"""

# A refresh of 2014-2015 then 2015-2016 leaves the table of one run over
# all years.
SUMMARY_PARTITION_REFRESH_SQL = MONTHLY_STATION_SUMMARY_SQL
