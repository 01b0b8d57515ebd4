"""Climate jobs built on decoded observations or the monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxtwin.functions.parse import is_usable
from wxtwin.operators import climate as C
from wxtwin.operators.decode import GROUP_VALUES, GROUPS, decode_additional, decode_full_records
from wxtwin.plans.common import observations, raw_lines, summary
from wxtwin.plans.lines import DECODED_LINES_SQL
from wxtwin.plans.monthly import FULL_RECORDS_SQL, SUMMARY_STATS_SQL, TIMED_LINES_SQL


def climate_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.climate_normals(summary(spark, tables_dir))


def monthly_temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.temperature_anomalies(summary(spark, tables_dir))


def extreme_station_months(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return C.extreme_station_months(summary(spark, tables_dir), k)


def station_temperature_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.temperature_records(observations(spark, tables_dir, with_time=True))


def daily_station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.daily_means(observations(spark, tables_dir))


def diurnal_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.diurnal_range(observations(spark, tables_dir))


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.reporting_gaps(observations(spark, tables_dir, with_time=True))


def yearly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.yearly_rollup(observations(spark, tables_dir))


def grid_cell_climate(spark: SparkSession, tables_dir: str, cell_deg: int = 5) -> DataFrame:
    return C.grid_cell_climate(summary(spark, tables_dir), cell_deg)


def station_temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.temperature_trend(summary(spark, tables_dir))


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.wind_rose(observations(spark, tables_dir))


def monthly_dewpoint_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    full = decode_full_records(raw_lines(spark, tables_dir), on_malformed="drop")
    return C.dewpoint_pressure(full)


def monthly_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precipitation per station, month and length of the reported period."""
    usable = raw_lines(spark, tables_dir).where(is_usable(F.col("value")))
    return C.precipitation(usable)


def additional_data_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precipitation, cloud, pressure and present weather of every complete line
    that reports any of them in its additional data."""
    return decode_additional(raw_lines(spark, tables_dir))


def neighbour_temperature_check(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each station-month's mean temperature beside that of the ``k`` nearest
    stations, to find wrong positions and faulty sensors."""
    return C.neighbour_temperatures(summary(spark, tables_dir), k)


def station_relocations(spark: SparkSession, tables_dir: str, threshold: float = 100.0) -> DataFrame:
    return C.relocations(summary(spark, tables_dir), threshold)


def outlier_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.outlier_readings(observations(spark, tables_dir))


def station_hourly_temperature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.hourly_temperature_profile(observations(spark, tables_dir, with_time=True))


def approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.approx_distinct_stations(observations(spark, tables_dir))


def approx_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.approx_temperature_percentiles(observations(spark, tables_dir))


CLIMATE_NORMALS_SQL = SUMMARY_STATS_SQL + """
SELECT station_id, month, count(*) AS n_years, avg(avg_temp) AS normal_temp,
       avg(avg_wind_speed) AS normal_wind_speed, avg(avg_ceiling) AS normal_ceiling,
       avg(avg_visibility) AS normal_visibility
FROM summary GROUP BY station_id, month
"""

MONTHLY_TEMPERATURE_ANOMALIES_SQL = SUMMARY_STATS_SQL + """
SELECT year, month, station_id, avg_temp, avg(avg_temp) OVER w AS normal_temp,
       avg_temp - avg(avg_temp) OVER w AS anomaly, count(avg_temp) OVER w AS n_years
FROM summary WHERE avg_temp IS NOT NULL
WINDOW w AS (PARTITION BY station_id, month)
"""

EXTREME_STATION_MONTHS_SQL = SUMMARY_STATS_SQL + """,
ranked AS (
  SELECT year, month, 'warmest' AS kind, station_id, avg_temp,
         row_number() OVER (PARTITION BY year, month ORDER BY avg_temp DESC, station_id) AS rank
  FROM summary WHERE avg_temp IS NOT NULL
  UNION ALL
  SELECT year, month, 'coldest', station_id, avg_temp,
         row_number() OVER (PARTITION BY year, month ORDER BY avg_temp ASC, station_id)
  FROM summary WHERE avg_temp IS NOT NULL
)
SELECT year, month, kind, rank, station_id, avg_temp FROM ranked WHERE rank <= 10
"""

STATION_TEMPERATURE_RECORDS_SQL = TIMED_LINES_SQL + """,
t AS (
  SELECT station_id, temp, obs_ts,
         max(temp) OVER (PARTITION BY station_id) AS hi,
         min(temp) OVER (PARTITION BY station_id) AS lo
  FROM timed WHERE temp IS NOT NULL AND obs_ts IS NOT NULL
)
SELECT station_id, count(*) AS n_temp, max(hi) AS max_temp,
       min(obs_ts) FILTER (WHERE temp = hi) AS max_at, min(lo) AS min_temp,
       min(obs_ts) FILTER (WHERE temp = lo) AS min_at
FROM t GROUP BY station_id
"""

DAILY_STATION_MEANS_SQL = DECODED_LINES_SQL + """
SELECT station_id, make_date(year, month, day) AS obs_date, count(*) AS n_lines,
       count(temp) AS n_temp, avg(temp) AS avg_temp, min(temp) AS min_temp,
       max(temp) AS max_temp, avg(wind_speed) AS avg_wind_speed,
       avg(visibility) AS avg_visibility
FROM decoded GROUP BY station_id, year, month, day
"""

DIURNAL_TEMPERATURE_RANGE_SQL = DECODED_LINES_SQL + """,
days AS (
  SELECT year, month, station_id, max(temp) - min(temp) AS r
  FROM decoded GROUP BY year, month, day, station_id HAVING count(temp) >= 2
)
SELECT year, month, station_id, count(*) AS n_days, avg(r) AS mean_range
FROM days GROUP BY year, month, station_id
"""

REPORTING_GAPS_SQL = TIMED_LINES_SQL + """,
t AS (SELECT DISTINCT station_id, obs_ts FROM timed WHERE obs_ts IS NOT NULL),
g AS (
  SELECT station_id, lag(obs_ts) OVER (PARTITION BY station_id ORDER BY obs_ts) AS gap_start,
         obs_ts AS gap_end
  FROM t
),
best AS (
  SELECT station_id, gap_start, gap_end,
         CAST((epoch(gap_end) - epoch(gap_start)) / 60 AS BIGINT) AS longest_gap_minutes,
         row_number() OVER (PARTITION BY station_id
                            ORDER BY epoch(gap_end) - epoch(gap_start) DESC, gap_start) AS r
  FROM g WHERE gap_start IS NOT NULL
)
SELECT n.station_id, n.n_times, b.longest_gap_minutes, b.gap_start, b.gap_end
FROM (SELECT station_id, count(*) AS n_times FROM t GROUP BY station_id) n
LEFT JOIN best b ON b.station_id = n.station_id AND b.r = 1
"""

YEARLY_ROLLUP_SQL = DECODED_LINES_SQL + """
SELECT CASE grouping(year, station_id) WHEN 0 THEN 'station' WHEN 1 THEN 'year' ELSE 'all' END
         AS level,
       year, station_id, count(*) AS n_lines, count(temp) AS n_temp, avg(temp) AS avg_temp,
       avg(wind_speed) AS avg_wind_speed, avg(ceiling) AS avg_ceiling,
       avg(visibility) AS avg_visibility
FROM decoded GROUP BY ROLLUP (year, station_id)
"""

GRID_CELL_CLIMATE_SQL = SUMMARY_STATS_SQL + """
SELECT year, month, CAST(floor(avg_lat / 1000 / 5) * 5 AS INTEGER) AS cell_lat,
       CAST(floor(avg_lon / 1000 / 5) * 5 AS INTEGER) AS cell_lon, count(*) AS n_stations,
       avg(avg_temp) AS mean_temp, avg(avg_visibility) AS mean_visibility
FROM summary WHERE avg_lat IS NOT NULL AND avg_lon IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

STATION_TEMPERATURE_TREND_SQL = SUMMARY_STATS_SQL + """
SELECT station_id, count(*) AS n_months,
       regr_slope(avg_temp, year + (month - 1) / 12.0) AS slope
FROM summary WHERE avg_temp IS NOT NULL GROUP BY station_id HAVING count(*) >= 12
"""

WIND_ROSE_SQL = DECODED_LINES_SQL + """,
c AS (
  SELECT station_id, CAST(floor((wind_dir % 360) / 30) * 30 AS INTEGER) AS sector,
         CAST(least(floor(wind_speed / 20), 5) AS INTEGER) AS speed_class, count(*) AS n
  FROM decoded WHERE wind_dir IS NOT NULL AND wind_speed IS NOT NULL GROUP BY 1, 2, 3
)
SELECT station_id, sector, speed_class, n, n / sum(n) OVER (PARTITION BY station_id) AS share
FROM c
"""

MONTHLY_DEWPOINT_PRESSURE_SQL = FULL_RECORDS_SQL + """,
m AS (
  SELECT year(obs_ts) AS year, month(obs_ts) AS month, station_id,
    CASE WHEN substring(value, 94, 5) <> '+9999' AND substring(value, 99, 1) NOT IN ('3', '7')
         THEN CAST(substring(value, 94, 5) AS INTEGER) END AS dew,
    CASE WHEN substring(value, 100, 5) <> '99999' AND substring(value, 105, 1) NOT IN ('3', '7')
         THEN CAST(substring(value, 100, 5) AS INTEGER) END AS pres
  FROM full_records
)
SELECT year, month, station_id, count(dew) AS n_dew_point, avg(dew) / 10 AS avg_dew_point,
       count(pres) AS n_pressure, avg(pres) / 10 AS avg_pressure
FROM m GROUP BY year, month, station_id
"""

STATION_RELOCATIONS_SQL = SUMMARY_STATS_SQL + """,
p AS (
  SELECT station_id, year, month,
         lag(year) OVER w AS prev_year, lag(month) OVER w AS prev_month,
         avg_lat - lag(avg_lat) OVER w AS d_lat, avg_lon - lag(avg_lon) OVER w AS d_lon
  FROM summary WHERE avg_lat IS NOT NULL AND avg_lon IS NOT NULL
  WINDOW w AS (PARTITION BY station_id ORDER BY year, month)
)
SELECT * FROM p WHERE abs(d_lat) > 100 OR abs(d_lon) > 100
"""

OUTLIER_READINGS_SQL = DECODED_LINES_SQL + """,
s AS (
  SELECT year, month, station_id, avg(temp) AS m, stddev_samp(temp) AS sd
  FROM decoded GROUP BY year, month, station_id HAVING count(temp) >= 30
)
SELECT d.member, d.line_no, d.landed_at, d.station_id, d.year, d.month, d.temp,
       (d.temp - s.m) / s.sd AS z
FROM decoded d JOIN s USING (year, month, station_id)
WHERE d.temp IS NOT NULL AND s.sd > 0 AND abs(d.temp - s.m) > 4 * s.sd
"""

STATION_HOURLY_TEMPERATURE_PROFILE_SQL = TIMED_LINES_SQL + """
SELECT station_id, month, hour, count(*) AS n_temp, avg(temp) AS avg_temp
FROM timed WHERE temp IS NOT NULL AND hour IS NOT NULL GROUP BY station_id, month, hour
"""

MONTHLY_PRECIPITATION_SQL = DECODED_LINES_SQL + r""",
groups AS (
  SELECT year, month, station_id, unnest(regexp_extract_all(
    regexp_extract(substring(value, 106), '(?s)^ADD((AA[1-4][0-9]{6}..)+)', 1),
    '(?s)AA[1-4][0-9]{6}..')) AS g
  FROM decoded
)
SELECT year, month, station_id, CAST(g[4:5] AS INTEGER) AS period_hours, count(*) AS n_readings,
       count(*) FILTER (WHERE g[6:9] <> '0000') AS n_wet,
       avg(CAST(g[6:9] AS INTEGER)) / 10 AS mean_mm, max(CAST(g[6:9] AS INTEGER)) / 10 AS max_mm
FROM groups WHERE g[4:5] <> '99' AND g[6:9] <> '9999' AND g[11:11] NOT IN ('3', '7')
GROUP BY 1, 2, 3, 4
"""

NEIGHBOUR_TEMPERATURE_CHECK_SQL = SUMMARY_STATS_SQL + """,
s AS (SELECT year, month, station_id, avg_temp, radians(avg_lat / 1000) AS p,
             radians(avg_lon / 1000) AS q FROM summary WHERE avg_temp IS NOT NULL),
n AS (
  SELECT a.year, a.month, a.station_id, b.avg_temp AS temp,
         2 * 6371.0088 * asin(least(1.0, sqrt(power(sin((b.p - a.p) / 2), 2)
           + cos(a.p) * cos(b.p) * power(sin((b.q - a.q) / 2), 2)))) AS km
  FROM s a JOIN s b ON a.year = b.year AND a.month = b.month AND a.station_id <> b.station_id
  QUALIFY row_number() OVER (PARTITION BY a.year, a.month, a.station_id
                             ORDER BY km, b.station_id) <= 5
),
g AS (SELECT year, month, station_id, count(*) AS n_neighbours, max(km) AS farthest_km,
             avg(temp) AS neighbour_temp FROM n GROUP BY ALL)
SELECT year, month, station_id, avg_temp, coalesce(n_neighbours, 0) AS n_neighbours, farthest_km,
       neighbour_temp, avg_temp - neighbour_temp AS difference
FROM s LEFT JOIN g USING (year, month, station_id)
"""

_GROUP_SQL = "(?:" + "|".join(f"{name}.{{{length}}}" for name, length in GROUPS.items()) + ")"


def _group_value_sql(name, at, length, missing, code, kind, unit) -> str:
    content = f"substring(list_filter(groups, lambda g: starts_with(g, '{name}'))[1], 4)"
    text = f"substring({content}, {at}, {length})"
    good = f"regexp_full_match({text}, '[0-9]+') AND substring({content}, {code}, 1) NOT IN ('3', '7')"
    value = {"int": f"CAST({text} AS INT)", "double": f"CAST({text} AS DOUBLE) / {unit}", "string": text}[kind]
    return f"CASE WHEN {good} AND {text} <> '{missing or ''}' THEN {value} END"


ADDITIONAL_DATA_DECODE_SQL = FULL_RECORDS_SQL + f""",
tails AS (SELECT *, regexp_extract(substring(value, 106), '(?s)^ADD({_GROUP_SQL}+)', 1) AS tail FROM full_records),
found AS (SELECT *, regexp_extract_all(tail, '(?s){_GROUP_SQL}') AS groups FROM tails WHERE tail <> '')
SELECT member, line_no, landed_at, station_id, obs_ts,
  {', '.join(f"{_group_value_sql(*spec)} AS {name}" for name, spec in GROUP_VALUES.items())}
FROM found
"""
