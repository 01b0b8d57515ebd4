"""Loading and writing month snapshots and printed results, and the map
reports built on one month's profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxtwin.operators import report as R
from wxtwin.plans.common import job_dir, summary
from wxtwin.plans.monthly import SUMMARY_STATS_SQL
from wxtwin.plans.twins import DEFAULT_ORIGIN, snapshot_profiles, snapshot_profiles_sql
from wxtwin.sources import snapshots as SN
from wxtwin.sources.printed import FULL_FIELDS, PRINTED_ROWS_SQL, parse_printed
from wxtwin.sources.store import read_json_arrays, write_json_arrays
from wxtwin.sources.tables import read_table

# JSON keys of an exported month snapshot and the columns they hold.
PROFILE_FIELDS = (
    ("identifier", "station_id"),
    ("avg-temp", "avg_temp"),
    ("avg-wind-speed", "avg_wind_speed"),
    ("avg-wind-direction", "avg_wind_dir"),
    ("avg-sky", "avg_ceiling"),
    ("avg-visibility", "avg_visibility"),
    ("var-temp", "var_temp"),
    ("var-wind-speed", "var_wind_speed"),
    ("var-sky", "var_ceiling"),
    ("var-visibility", "var_visibility"),
    ("latitude", "avg_lat"),
    ("longitude", "avg_lon"),
)
# JSON keys of the older compact snapshot and the columns they hold.
COMPACT_FIELDS = (
    ("identifier", "station_id"),
    ("latitude", "avg_lat"),
    ("longitude", "avg_lon"),
    ("avg-temp", "avg_temp"),
    ("avg-wind-speed", "avg_wind_speed"),
    ("var-temp", "var_temp"),
    ("min-temp", "min_temp"),
    ("max-temp", "max_temp"),
)

EXPORTED_COLUMNS = ("station_id", "avg_temp", "avg_wind_speed", "avg_wind_dir", "avg_ceiling",
                    "avg_visibility", "var_temp", "var_wind_speed", "var_ceiling",
                    "var_visibility", "avg_lat", "avg_lon")
COMPACT_COLUMNS = ("station_id", "avg_lat", "avg_lon", "avg_temp", "avg_wind_speed", "var_temp",
                   "min_temp", "max_temp")

SNAPSHOT_LOAD_COLUMNS = ("year", "month") + SN.PROFILE_COLUMNS

DOC_PATH = r"(?:^|/)([0-9]+)/([0-9]+)-([0-9]+)\.json$"


def map_zoom_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month's stations grouped by map tile, for each zoom level of the map."""
    return R.zoom_tiles(summary(spark, tables_dir))


def _element_schema(fields) -> T.StructType:
    return T.StructType([
        T.StructField(k, T.StringType() if c == "station_id" else T.DoubleType())
        for k, c in fields
    ])


def _read_documents(spark: SparkSession, root: str, fields, columns) -> DataFrame:
    """Written documents read back: year and month from each file name,
    one row per element, keys renamed to columns."""
    docs = read_json_arrays(spark, root, _element_schema(fields))
    path = F.col("_path")
    cols = [F.regexp_extract(path, DOC_PATH, 1).cast("int").alias("year"),
            F.regexp_extract(path, DOC_PATH, 3).cast("int").alias("month")]
    by_col = {c: k for k, c in fields}
    cols += [F.col(f"`{by_col[c]}`").alias(c) for c in columns]
    return docs.select("_path", *cols)


def snapshot_month_load(spark: SparkSession, tables_dir: str, year: int = DEFAULT_ORIGIN[0],
                        month: int = DEFAULT_ORIGIN[1]) -> DataFrame:
    """One month's profiles from the snapshot files named for it."""
    return snapshot_profiles(spark, tables_dir, year, month).select(*SNAPSHOT_LOAD_COLUMNS)


def snapshot_duplicate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SN.duplicate_profiles(read_table(spark, tables_dir, "month_snapshots"))


def summary_text_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed summary rows from printed results of earlier runs."""
    return parse_printed(read_table(spark, tables_dir, "printed_results"))


def merged_run_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current summary from the printed results of all earlier runs.

    Each station-month takes all its statistics from one printed row: full
    rows go before compact ones, then the latest run wins.  ``n_runs`` counts
    the runs that hold the station-month.
    """
    keys = ["year", "month", "station_id"]
    rows = summary_text_load(spark, tables_dir).dropna(subset=keys)
    newest = F.struct((F.col("layout") == "full").alias("full"), "run", "file", "line_no", "layout", *FULL_FIELDS)
    per_run = (rows.withColumn("run", F.regexp_extract("file", "([^/]*)/[^/]*$", 1))
               .groupBy(*keys, "run").agg(F.max(newest).alias("best")))
    return (per_run.groupBy(*keys).agg(F.max("best").alias("best"), F.count("*").alias("n_runs"))
            .select(*keys, "best.run", "best.layout", "n_runs", *[f"best.{c}" for c in FULL_FIELDS]))


def summary_json_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the summary as one JSON array per month and read it back."""
    root = out or job_dir(spark, "snapshots")
    s = summary(spark, tables_dir)
    write_json_arrays(spark, s, root, PROFILE_FIELDS, order_by="station_id")
    return _read_documents(spark, root, PROFILE_FIELDS, EXPORTED_COLUMNS).drop("_path")


def compact_json_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the older compact snapshot, one array per month, and read it
    back."""
    root = out or job_dir(spark, "compact-snapshots")
    s = summary(spark, tables_dir)
    write_json_arrays(spark, s, root, COMPACT_FIELDS, order_by="station_id")
    return _read_documents(spark, root, COMPACT_FIELDS, COMPACT_COLUMNS).drop("_path")


def legacy_results_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Printed results of earlier runs rewritten as one JSON array per run
    and month; each row's own year and month pick its document."""
    root = out or job_dir(spark, "legacy-snapshots")
    rows = (parse_printed(read_table(spark, tables_dir, "printed_results"))
            .where(F.col("year").isNotNull() & F.col("month").isNotNull())
            .withColumn("run", F.regexp_replace("file", r"/[^/]*$", "")))
    write_json_arrays(spark, rows, root, PROFILE_FIELDS, order_by="station_id",
                      folder_cols=("run",))
    back = _read_documents(spark, root, PROFILE_FIELDS, EXPORTED_COLUMNS)
    prefix = root.rstrip("/") + "/"
    run = F.regexp_extract(
        F.substring_index(F.col("_path"), prefix, -1), r"^(.*)/[0-9]+/[0-9]+-[0-9]+\.json$", 1)
    return back.select(run.alias("run"), "year", "month", *EXPORTED_COLUMNS)


def month_station_points(spark: SparkSession, tables_dir: str, year: int = DEFAULT_ORIGIN[0],
                         month: int = DEFAULT_ORIGIN[1], limit: int = 1001) -> DataFrame:
    """A month's located stations in degrees, the ``limit`` lowest ids."""
    return R.station_points(snapshot_profiles(spark, tables_dir, year, month), limit)


def station_popup_report(spark: SparkSession, tables_dir: str, year: int = DEFAULT_ORIGIN[0],
                         month: int = DEFAULT_ORIGIN[1], preset: str = "physical") -> DataFrame:
    return R.popup_report(snapshot_profiles(spark, tables_dir, year, month), preset)


def display_unit_profiles(spark: SparkSession, tables_dir: str, year: int = DEFAULT_ORIGIN[0],
                          month: int = DEFAULT_ORIGIN[1], preset: str = "physical") -> DataFrame:
    return R.display_units(snapshot_profiles(spark, tables_dir, year, month), preset)


def snapshot_summary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how far the map's snapshot profiles are from the summary
    recomputed from raw lines."""
    return summary_drift(SN.all_profiles(read_table(spark, tables_dir, "month_snapshots")),
                         summary(spark, tables_dir))


def summary_drift(snaps: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per month, stations found in both tables and in only one, and the mean
    absolute difference of each mean (directions compared on the circle).  Of
    several snapshot profiles of a station-month, the one from the greatest
    path and position counts."""
    s = summaries.select("year", "month", "station_id", *[
        F.col(c).alias(f"s_{c}") for c in ("avg_temp", "avg_wind_speed", "avg_ceiling",
                                            "avg_visibility", "avg_wind_dir")])
    keys = ["year", "month", "station_id"]
    means = ("avg_temp", "avg_wind_speed", "avg_ceiling", "avg_visibility", "avg_wind_dir")
    one = snaps.groupBy(*keys).agg(F.max(F.struct("path", "pos", *means)).alias("last"))
    both = one.select(*keys, *[f"last.{c}" for c in means], F.lit(True).alias("_in_snap")).join(
        s.withColumn("_in_summary", F.lit(True)), keys, "full")
    d_dir = F.abs(F.atan2(F.sin(F.col("avg_wind_dir") - F.col("s_avg_wind_dir")),
                          F.cos(F.col("avg_wind_dir") - F.col("s_avg_wind_dir"))))
    matched = F.col("_in_snap") & F.col("_in_summary")
    return both.groupBy("year", "month").agg(
        F.count(F.when(matched, 1)).alias("n_both"),
        F.count(F.when(F.col("_in_summary").isNull(), 1)).alias("n_snapshot_only"),
        F.count(F.when(F.col("_in_snap").isNull(), 1)).alias("n_summary_only"),
        *[F.avg(F.abs(F.col(c) - F.col(f"s_{c}"))).alias(f"mad_{c.removeprefix('avg_')}")
          for c in ("avg_temp", "avg_wind_speed", "avg_ceiling", "avg_visibility")],
        F.avg(d_dir).alias("mad_wind_dir"),
    )


# SQL statements of the snapshot reports and exports, for checking.

MONTH_STATION_POINTS_SQL = f"""WITH {snapshot_profiles_sql('o', *DEFAULT_ORIGIN)}
SELECT station_id, avg_lat / 1000 AS lat_deg, avg_lon / 1000 AS lon_deg
FROM o WHERE avg_lat IS NOT NULL AND avg_lon IS NOT NULL
ORDER BY station_id, lat_deg, lon_deg LIMIT 1001
"""

DISPLAY_UNIT_PROFILES_SQL = f"""WITH {snapshot_profiles_sql('o', *DEFAULT_ORIGIN)}
SELECT station_id, avg_temp AS temp_c, avg_wind_speed * 0.1 AS wind_speed_ms,
       avg_ceiling * 0.001 AS cloud_height_km,
       ((degrees(avg_wind_dir) % 360) + 360) % 360 AS wind_dir_deg,
       avg_visibility * 0.001 AS visibility_km
FROM o
"""

SNAPSHOT_DUPLICATE_PROFILES_SQL = """
WITH e AS (
  SELECT path, CAST(CAST(TRY_CAST(json_extract_string(e, '$.identifier') AS DOUBLE) AS BIGINT)
                    AS VARCHAR) AS ident
  FROM (SELECT path, unnest(CAST(json(body) AS JSON[])) AS e FROM month_snapshots)
)
SELECT path, CASE WHEN length(ident) >= 6 THEN ident ELSE lpad(ident, 6, '0') END AS station_id,
       count(*) AS n_profiles
FROM e WHERE ident IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

SUMMARY_JSON_EXPORT_SQL = SUMMARY_STATS_SQL + """
SELECT year, month, station_id, avg_temp, avg_wind_speed, avg_wind_dir, avg_ceiling,
       avg_visibility, var_temp, var_wind_speed, var_ceiling, var_visibility, avg_lat, avg_lon
FROM summary
"""

COMPACT_JSON_EXPORT_SQL = SUMMARY_STATS_SQL + """
SELECT year, month, station_id, avg_lat, avg_lon, avg_temp, avg_wind_speed, var_temp,
       min_temp, max_temp
FROM summary
"""

SUMMARY_TEXT_LOAD_SQL = PRINTED_ROWS_SQL + """
SELECT * FROM parsed
"""

MERGED_RUN_RESULTS_SQL = PRINTED_ROWS_SQL + f""",
r AS (SELECT *, string_split(file, '/')[-2] AS run FROM parsed
      WHERE year IS NOT NULL AND month IS NOT NULL AND station_id IS NOT NULL)
SELECT year, month, station_id, run, layout,
       (SELECT count(DISTINCT run) FROM r o WHERE o.year = r.year AND o.month = r.month
          AND o.station_id = r.station_id) AS n_runs, {", ".join(FULL_FIELDS)}
FROM r
QUALIFY row_number() OVER (PARTITION BY year, month, station_id
                           ORDER BY layout DESC, run DESC, file DESC, line_no DESC) = 1
"""

LEGACY_RESULTS_EXPORT_SQL = PRINTED_ROWS_SQL + """
SELECT regexp_replace(file, '/[^/]*$', '') AS run, year, month, station_id, avg_temp,
       avg_wind_speed, avg_wind_dir, avg_ceiling, avg_visibility, var_temp, var_wind_speed,
       var_ceiling, var_visibility, avg_lat, avg_lon
FROM parsed WHERE year IS NOT NULL AND month IS NOT NULL
"""


def _popup_sql(preset: str = "physical") -> str:
    parts = []
    for name, label, unit, decimals, physical, legacy in R.DISPLAY:
        if name == "avg_wind_dir":
            deg = ("((degrees(avg_wind_dir) % 360) + 360) % 360" if preset == "physical"
                   else "degrees(avg_wind_dir) + 180")
            value = f"round(CAST({deg} AS DECIMAL(38, 10)), {decimals})"
            if preset == "physical":
                value = f"CASE WHEN {value} >= 360 THEN 0.0 ELSE {value} END"
        else:
            scale = physical if preset == "physical" else legacy
            value = f"round(CAST({name} * {scale} AS DECIMAL(38, 10)), {decimals})"
        parts.append(f"CASE WHEN {name} IS NOT NULL THEN '{label} : ' || "
                     f"printf('%.{decimals}f', {value}) || ' {unit}' END")
    return (f"WITH {snapshot_profiles_sql('o', *DEFAULT_ORIGIN)}\n"
            f"SELECT station_id, concat_ws('; ', {', '.join(parts)}) AS report FROM o\n")


STATION_POPUP_REPORT_SQL = _popup_sql()


SNAPSHOT_MONTH_LOAD_SQL = f"""WITH {snapshot_profiles_sql('o', *DEFAULT_ORIGIN, with_var=True)}
SELECT {DEFAULT_ORIGIN[0]} AS year, {DEFAULT_ORIGIN[1]} AS month, station_id, avg_temp,
       avg_wind_speed, avg_ceiling, avg_visibility, avg_wind_dir, var_temp, var_wind_speed,
       var_ceiling, var_visibility, avg_lat, avg_lon
FROM o
"""


def _all_snapshot_profiles_sql() -> str:
    month_file = r"(?:^|/)([1-9][0-9]*)/([1-9][0-9]*)-([1-9][0-9]*)\.json$"
    ident = ("CAST(CAST(TRY_CAST(json_extract_string(e, '$.identifier') AS DOUBLE) AS BIGINT)"
             " AS VARCHAR)")

    def num(key: str) -> str:
        text = f"json_extract_string(e, '$.\"{key}\"')"
        return (f"CASE WHEN isnan(TRY_CAST({text} AS DOUBLE)) THEN NULL "
                f"ELSE TRY_CAST({text} AS DOUBLE) END")
    return f"""snaps AS (
  SELECT CAST(regexp_extract(path, '{month_file}', 1) AS INTEGER) AS year,
         CAST(regexp_extract(path, '{month_file}', 3) AS INTEGER) AS month,
         CASE WHEN length({ident}) >= 6 THEN {ident} ELSE lpad({ident}, 6, '0') END
           AS station_id,
         {num('avg-temp')} AS avg_temp, {num('avg-wind-speed')} AS avg_wind_speed,
         {num('avg-sky')} AS avg_ceiling, {num('avg-visibility')} AS avg_visibility,
         {num('avg-wind-direction')} AS avg_wind_dir, true AS in_snap
  FROM (SELECT path, unnest(CAST(json(body) AS JSON[])) AS e,
               generate_subscripts(CAST(json(body) AS JSON[]), 1) AS pos FROM month_snapshots)
  WHERE regexp_extract(path, '{month_file}', 1) <> ''
    AND regexp_extract(path, '{month_file}', 1) = regexp_extract(path, '{month_file}', 2)
  QUALIFY row_number() OVER (PARTITION BY year, month, station_id ORDER BY path DESC, pos DESC) = 1
)"""


SNAPSHOT_SUMMARY_DRIFT_SQL = SUMMARY_STATS_SQL + f""",
{_all_snapshot_profiles_sql()},
j AS (
  SELECT coalesce(n.year, s.year) AS year, coalesce(n.month, s.month) AS month,
         n.in_snap, s.station_id IS NOT NULL AS in_summary,
         n.avg_temp, n.avg_wind_speed, n.avg_ceiling, n.avg_visibility, n.avg_wind_dir,
         s.avg_temp AS s_avg_temp, s.avg_wind_speed AS s_avg_wind_speed,
         s.avg_ceiling AS s_avg_ceiling, s.avg_visibility AS s_avg_visibility,
         s.avg_wind_dir AS s_avg_wind_dir
  FROM snaps n FULL JOIN summary s
    ON n.year = s.year AND n.month = s.month AND n.station_id = s.station_id
)
SELECT year, month,
       count(*) FILTER (WHERE in_snap AND in_summary) AS n_both,
       count(*) FILTER (WHERE NOT in_summary) AS n_snapshot_only,
       count(*) FILTER (WHERE in_snap IS NULL) AS n_summary_only,
       avg(abs(avg_temp - s_avg_temp)) AS mad_temp,
       avg(abs(avg_wind_speed - s_avg_wind_speed)) AS mad_wind_speed,
       avg(abs(avg_ceiling - s_avg_ceiling)) AS mad_ceiling,
       avg(abs(avg_visibility - s_avg_visibility)) AS mad_visibility,
       avg(abs(atan2(sin(avg_wind_dir - s_avg_wind_dir), cos(avg_wind_dir - s_avg_wind_dir))))
         AS mad_wind_dir
FROM j GROUP BY year, month
"""

MAP_ZOOM_TILES_SQL = SUMMARY_STATS_SQL + f""",
placed AS (
  SELECT year, month, station_id, avg_temp, avg_lat / 1000 AS lat, avg_lon / 1000 AS lon, zoom, power(2, zoom) AS n,
    radians(greatest(least(avg_lat / 1000, {R.TILE_MAX_LATITUDE}), -{R.TILE_MAX_LATITUDE})) AS phi
  FROM summary, range(0, {R.MAX_ZOOM + 1}) AS z(zoom)
)
SELECT year, month, zoom,
  CAST(greatest(least(floor(n * (lon + 180) / 360), n - 1), 0) AS INT) AS tile_x,
  CAST(greatest(least(floor(n * (1 - ln(tan(phi) + 1 / cos(phi)) / pi()) / 2), n - 1), 0) AS INT) AS tile_y,
  count(*) AS n_stations, avg(lat) AS lat_deg, avg(lon) AS lon_deg, avg(avg_temp) AS avg_temp,
  CASE WHEN count(*) = 1 THEN min(station_id) END AS station_id
FROM placed GROUP BY ALL
"""
