"""Weather-twin jobs: which station had the most similar weather.

Profiles come either from the map's month snapshots or from the monthly
summary computed from raw lines.  All searches go through
``wxtwin.operators.similarity``, which is exact and never forms the full
cross product of origins and targets.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxtwin.operators import similarity as S
from wxtwin.plans.common import summary, summary_months
from wxtwin.plans.monthly import SUMMARY_STATS_SQL
from wxtwin.sources.snapshots import all_profiles, read_month
from wxtwin.sources.store import stored
from wxtwin.sources.tables import read_table

DEFAULT_ORIGIN = (2015, 5)
DEFAULT_TARGET = (2015, 6)


def snapshot_profiles(spark: SparkSession, tables_dir: str, year: int, month: int) -> DataFrame:
    """Profiles of one month from the snapshot files, each with a unique
    ``_row`` key (file and position)."""
    snaps = read_table(spark, tables_dir, "month_snapshots")
    prof = read_month(snaps, year, month)
    return prof.withColumn("_row", F.concat_ws("#", F.col("pos").cast("string"), "path"))


def weather_twins(spark: SparkSession, tables_dir: str, origin=DEFAULT_ORIGIN,
                  target=DEFAULT_TARGET, attributes=None) -> DataFrame:
    """For every profile of the origin month, its most similar station in
    the target month, from the snapshot files."""
    attrs = S.chosen_attributes(attributes)
    o = snapshot_profiles(spark, tables_dir, *origin)
    t = snapshot_profiles(spark, tables_dir, *target)
    return S.weather_twins(o, t, attrs, origin_key="_row")


def single_station_twin(spark: SparkSession, tables_dir: str, station_id: str | None = None,
                        origin=DEFAULT_ORIGIN, target=DEFAULT_TARGET,
                        attributes=None) -> DataFrame:
    """The most similar other station for one station-month.  Without a
    ``station_id``, the lowest id of the origin month is used."""
    attrs = S.chosen_attributes(attributes)
    o = snapshot_profiles(spark, tables_dir, *origin)
    if station_id is None:
        chosen = o.agg(F.min("station_id").alias("station_id"))
    else:
        chosen = spark.createDataFrame([(station_id,)], "station_id string")
    o = o.join(chosen, "station_id")
    t = snapshot_profiles(spark, tables_dir, *target)
    return S.weather_twins(o, t, attrs, origin_key="_row")


def station_month_twin_history(spark: SparkSession, tables_dir: str, station_id: str | None = None,
                               year: int = DEFAULT_ORIGIN[0], attributes=None) -> DataFrame:
    """One station's twin within each month of a year, and in how many months
    that twin is the match.  Always twelve rows; months without a profile or
    an eligible target have no match.  Without a ``station_id``, the lowest id
    of the year is used."""
    attrs = S.chosen_attributes(attributes)
    profiles = stored(all_profiles(read_table(spark, tables_dir, "month_snapshots"))
                      .where((F.col("year") == year) & F.col("month").between(1, 12)))
    if station_id is None:
        station_id = profiles.agg(F.min("station_id")).first()[0]
    station = F.lit(station_id).cast("string")
    found = S.twin_matches(profiles.where(F.col("station_id") == station), profiles, attrs,
                           group=("month",), origin_key="_row")
    best = (found.groupBy("month").agg(F.min(F.struct("distance", "match_id")).alias("b"))
            .select("month", "b.match_id", "b.distance"))
    return (spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
            .join(best, "month", "left")
            .join(best.groupBy("match_id").agg(F.count("*").alias("n_months")), "match_id", "left")
            .select(station.alias("station_id"), F.lit(year).alias("year"), "month", "match_id",
                    "distance", "n_months"))


def station_pair_distances(spark: SparkSession, tables_dir: str, origin=DEFAULT_ORIGIN,
                           target=DEFAULT_TARGET, attributes=None) -> DataFrame:
    attrs = S.chosen_attributes(attributes)
    o = snapshot_profiles(spark, tables_dir, *origin)
    t = snapshot_profiles(spark, tables_dir, *target)
    return S.pair_distances(o, t, attrs)


def raw_to_weather_twins(spark: SparkSession, tables_dir: str, origin=DEFAULT_ORIGIN,
                         target=DEFAULT_TARGET, attributes=None) -> DataFrame:
    """From raw lines to each origin station's twin in the target month,
    in one job: decode, summarise the two months, search."""
    attrs = S.chosen_attributes(attributes)
    s = summary_months(spark, tables_dir, [origin, target])
    o = s.where((F.col("year") == origin[0]) & (F.col("month") == origin[1]))
    t = s.where((F.col("year") == target[0]) & (F.col("month") == target[1]))
    return S.weather_twins(o, t, attrs)


def k_nearest_twins(spark: SparkSession, tables_dir: str, origin=DEFAULT_ORIGIN,
                    target=DEFAULT_TARGET, attributes=None, k: int = 5) -> DataFrame:
    attrs = S.chosen_attributes(attributes)
    s = summary_months(spark, tables_dir, [origin, target])
    o = s.where((F.col("year") == origin[0]) & (F.col("month") == origin[1]))
    t = s.where((F.col("year") == target[0]) & (F.col("month") == target[1]))
    found = S.twin_matches(o, t, attrs, k=k)
    return found.select(F.col("station_id").alias("origin_id"), "rank", "match_id", "distance")


def _month_matches(spark: SparkSession, tables_dir: str, month, attributes) -> DataFrame:
    """Every profile of one month matched within that same month."""
    s = summary_months(spark, tables_dir, [month])
    return S.weather_twins(s, s, S.chosen_attributes(attributes))


def mutual_twins(spark: SparkSession, tables_dir: str, month=DEFAULT_TARGET,
                 attributes=None) -> DataFrame:
    """Unordered pairs of stations that are each other's twin in one month."""
    m = _month_matches(spark, tables_dir, month, attributes).where(F.col("match_id").isNotNull())
    a = m.select(F.col("origin_id").alias("station_a"), F.col("match_id").alias("station_b"),
                 "distance")
    b = m.select(F.col("origin_id").alias("station_b"), F.col("match_id").alias("station_a"))
    return (a.join(b, ["station_a", "station_b"])
            .where(F.col("station_a") < F.col("station_b"))
            .select("station_a", "station_b", "distance"))


def twin_graph_components(spark: SparkSession, tables_dir: str, month=DEFAULT_TARGET,
                          attributes=None) -> DataFrame:
    """Stations of one month grouped into connected components of the
    graph that joins each station to its twin."""
    from wxtwin.operators.graph import successor_components
    m = _month_matches(spark, tables_dir, month, attributes)
    edges = m.select(F.col("origin_id").alias("node"), F.col("match_id").alias("next"))
    comps = successor_components(edges)
    return comps.select(F.col("node").alias("station_id"), "component_id", "component_size")


def all_month_twins(spark: SparkSession, tables_dir: str, attributes=None) -> DataFrame:
    """Twins of every month's profiles in the following calendar month.

    One search handles all months at once: the target month is the search
    group, so each origin only meets the grid of its own next month.
    """
    attrs = S.chosen_attributes(attributes)
    s = stored(summary(spark, tables_dir))
    nxt = F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year"))
    o = s.withColumn("_ty", nxt).withColumn(
        "_tm", F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1)
    ).withColumn("_key", F.concat_ws("#", "year", "month", "station_id"))
    t = s.withColumnRenamed("year", "_ty").withColumnRenamed("month", "_tm")
    found = S.twin_matches(o, t, attrs, group=("_ty", "_tm"), origin_key="_key")
    joined = o.join(found.drop("_ty", "_tm"), "_key", "left")
    return joined.select("year", "month", F.col("station_id").alias("origin_id"),
                         "match_id", "distance")


def attribute_subsets() -> list[tuple[str, ...]]:
    """The 31 non-empty subsets of the five attributes, smallest first."""
    return [subset for size in range(1, len(S.ATTRIBUTES) + 1)
            for subset in combinations(S.ATTRIBUTES, size)]


def _each_subset(df: DataFrame) -> DataFrame:
    """Every row once per attribute subset, with its label and ``use_``
    mask, generated in place (no join)."""
    # one literal array of (label, mask) structs, built by a single expression
    structs = ", ".join(
        "named_struct('attributes', '" + ",".join(sub) + "', "
        + ", ".join(f"'{u}', {str(a in sub).lower()}" for a, u in zip(S.ATTRIBUTES, S.USE))
        + ")"
        for sub in attribute_subsets())
    return df.select("*", F.inline(F.expr(f"array({structs})")))


def twin_subset_sweep(spark: SparkSession, tables_dir: str, origin=DEFAULT_ORIGIN,
                      target=DEFAULT_TARGET) -> DataFrame:
    """Twins under each of the 31 non-empty attribute subsets, found in one
    search whose groups are the subsets."""
    s = summary_months(spark, tables_dir, [origin, target])
    o = _each_subset(s.where((F.col("year") == origin[0]) & (F.col("month") == origin[1])))
    t = _each_subset(s.where((F.col("year") == target[0]) & (F.col("month") == target[1])))
    found = S.masked_twin_matches(o, t, group=("attributes",))
    found = found.select("attributes", "station_id", "match_id", "distance")
    return (o.select("attributes", "station_id")
            .join(found, ["attributes", "station_id"], "left")
            .select("attributes", F.col("station_id").alias("origin_id"), "match_id", "distance"))


def twin_geo_separation(spark: SparkSession, tables_dir: str, origin=DEFAULT_ORIGIN,
                        target=DEFAULT_TARGET, attributes=None) -> DataFrame:
    """Great-circle distance between each origin and its twin."""
    from wxtwin.functions.geo import great_circle_km
    r = raw_to_weather_twins(spark, tables_dir, origin, target, attributes)
    r = r.where(F.col("match_id").isNotNull())
    geo = great_circle_km(F.col("origin_lat") / 1000, F.col("origin_lon") / 1000,
                          F.col("match_lat") / 1000, F.col("match_lon") / 1000)
    return r.select("origin_id", "match_id", "distance", geo.alias("geo_km"))


def standardized_weather_twins(spark: SparkSession, tables_dir: str, origin=DEFAULT_ORIGIN,
                               target=DEFAULT_TARGET, attributes=None) -> DataFrame:
    """Twins after rescaling each chosen attribute to unit spread, with
    the mean and sample deviation of the target month's profiles that
    have both coordinates."""
    s = summary_months(spark, tables_dir, [origin, target])
    o = s.where((F.col("year") == origin[0]) & (F.col("month") == origin[1]))
    t = s.where((F.col("year") == target[0]) & (F.col("month") == target[1]))
    return S.standardized_twins(o, t, attributes).select("origin_id", "match_id", "distance")


def approx_weather_twins(spark: SparkSession, tables_dir: str, origin=DEFAULT_ORIGIN,
                         target=DEFAULT_TARGET, attributes=None,
                         epsilon: float = 0.05) -> DataFrame:
    """Twins within a factor ``1 + epsilon`` of the exact distance, for
    months too large for an exact search; the grid search skips every cell
    that cannot improve the answer by more than that factor."""
    attrs = S.chosen_attributes(attributes)
    s = summary_months(spark, tables_dir, [origin, target])
    o = s.where((F.col("year") == origin[0]) & (F.col("month") == origin[1]))
    t = s.where((F.col("year") == target[0]) & (F.col("month") == target[1]))
    r = S.weather_twins(o, t, attrs, epsilon=epsilon)
    return r.select("origin_id", "match_id", "distance")


def year_round_twins(spark: SparkSession, tables_dir: str, attributes=None) -> DataFrame:
    """For each station with a value for every calendar month, the station whose
    weather is most similar all year round."""
    attrs = S.chosen_attributes(attributes)
    return S.year_round_twins(S.year_profiles(summary(spark, tables_dir), attrs), attrs)


def similar_weather_pairs(spark: SparkSession, tables_dir: str, max_distance: float = 250.0,
                          attributes=None) -> DataFrame:
    """All pairs of stations with nearly the same weather in a month, for every
    month, and in how many months each pair is so."""
    return S.similar_pairs(summary(spark, tables_dir), max_distance, attributes)


# ---------------------------------------------------------------------------
# Checking SQL: the same searches stated as a brute-force comparison of
# every pair, for checking the grid search on small tables.

# Snapshot key of each profile column, as read by the snapshot loader.
_SNAPSHOT_KEYS = (
    ("avg_temp", "avg-temp"), ("avg_wind_speed", "avg-wind-speed"), ("avg_ceiling", "avg-sky"),
    ("avg_visibility", "avg-visibility"), ("avg_wind_dir", "avg-wind-direction"),
    ("avg_lat", "longitude"), ("avg_lon", "latitude"),
)


def _json_number(key: str) -> str:
    text = f"json_extract_string(e, '$.\"{key}\"')"
    return (f"CASE WHEN isnan(TRY_CAST({text} AS DOUBLE)) THEN NULL "
            f"ELSE TRY_CAST({text} AS DOUBLE) END")


_SNAPSHOT_VAR_KEYS = (
    ("var_temp", "var-temp"), ("var_wind_speed", "var-wind-speed"), ("var_ceiling", "var-sky"),
    ("var_visibility", "var-visibility"),
)


def snapshot_profiles_sql(name: str, year: int, month: int, with_var: bool = False) -> str:
    """A CTE of one month's snapshot profiles, keyed by ``rk``."""
    suffix = f"{year}/{year}-{month}.json"
    keys = _SNAPSHOT_KEYS + (_SNAPSHOT_VAR_KEYS if with_var else ())
    ident = (f"CAST(CAST(TRY_CAST(json_extract_string(e, '$.identifier') AS DOUBLE) AS BIGINT)"
             f" AS VARCHAR)")
    cols = ",\n    ".join(f"{_json_number(k)} AS {c}" for c, k in keys)
    return f"""{name} AS (
  SELECT path || '#' || CAST(pos AS VARCHAR) AS rk,
    CASE WHEN length({ident}) >= 6 THEN {ident} ELSE lpad({ident}, 6, '0') END AS station_id,
    {cols}
  FROM (SELECT path, unnest(CAST(json(body) AS JSON[])) AS e,
               generate_subscripts(CAST(json(body) AS JSON[]), 1) AS pos
        FROM month_snapshots
        WHERE path = '{suffix}' OR path LIKE '%/{suffix}')
)"""


def _distance(attrs) -> str:
    return "sqrt(" + " + ".join(f"power(o.{a} - t.{a}, 2)" for a in attrs) + ")"


def _eligible(attrs) -> str:
    return " AND ".join(["t.avg_lat IS NOT NULL", "t.avg_lon IS NOT NULL"]
                        + [f"o.{a} IS NOT NULL AND t.{a} IS NOT NULL" for a in attrs])


def _pairs_sql(attrs, key: str = "o.station_id", join: str = "") -> str:
    return f"""pairs AS (
  SELECT {key} AS rk, o.station_id AS origin_id, t.station_id AS match_id,
         t.avg_lat AS match_lat, t.avg_lon AS match_lon, {_distance(attrs)} AS distance
  FROM o JOIN t ON o.station_id <> t.station_id {join}
  WHERE {_eligible(attrs)}
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY rk
                               ORDER BY distance, match_id, match_lat, match_lon) AS r
  FROM pairs
)"""


def _summary_month(name: str, month) -> str:
    return (f"{name} AS (SELECT * FROM summary WHERE year = {month[0]} "
            f"AND month = {month[1]})")


WEATHER_TWINS_SQL = f"""WITH {snapshot_profiles_sql('o', *DEFAULT_ORIGIN)},
{snapshot_profiles_sql('t', *DEFAULT_TARGET)},
{_pairs_sql(S.ATTRIBUTES, key='o.rk')}
SELECT o.station_id AS origin_id, o.avg_lat AS origin_lat, o.avg_lon AS origin_lon,
       b.match_id, b.match_lat, b.match_lon, b.distance
FROM o LEFT JOIN best b ON b.rk = o.rk AND b.r = 1
"""

STATION_PAIR_DISTANCES_SQL = f"""WITH {snapshot_profiles_sql('o', *DEFAULT_ORIGIN)},
{snapshot_profiles_sql('t', *DEFAULT_TARGET)},
{_pairs_sql(S.ATTRIBUTES, key='o.rk')}
SELECT origin_id, match_id, distance FROM pairs
"""

RAW_TO_WEATHER_TWINS_SQL = SUMMARY_STATS_SQL + f""",
{_summary_month('o', DEFAULT_ORIGIN)},
{_summary_month('t', DEFAULT_TARGET)},
{_pairs_sql(S.ATTRIBUTES)}
SELECT o.station_id AS origin_id, o.avg_lat AS origin_lat, o.avg_lon AS origin_lon,
       b.match_id, b.match_lat, b.match_lon, b.distance
FROM o LEFT JOIN best b ON b.rk = o.station_id AND b.r = 1
"""

K_NEAREST_TWINS_SQL = SUMMARY_STATS_SQL + f""",
{_summary_month('o', DEFAULT_ORIGIN)},
{_summary_month('t', DEFAULT_TARGET)},
{_pairs_sql(S.ATTRIBUTES)}
SELECT origin_id, CAST(r AS INTEGER) AS rank, match_id, distance FROM best WHERE r <= 5
"""

MUTUAL_TWINS_SQL = SUMMARY_STATS_SQL + f""",
{_summary_month('o', DEFAULT_TARGET)},
{_summary_month('t', DEFAULT_TARGET)},
{_pairs_sql(S.ATTRIBUTES)}
SELECT a.origin_id AS station_a, a.match_id AS station_b, a.distance
FROM best a JOIN best b ON a.r = 1 AND b.r = 1
  AND a.origin_id = b.match_id AND a.match_id = b.origin_id
WHERE a.origin_id < a.match_id
"""

ALL_MONTH_TWINS_SQL = SUMMARY_STATS_SQL + f""",
o AS (SELECT *, CASE WHEN month = 12 THEN year + 1 ELSE year END AS ty,
             CASE WHEN month = 12 THEN 1 ELSE month + 1 END AS tm FROM summary),
t AS (SELECT * FROM summary),
{_pairs_sql(S.ATTRIBUTES, key="o.year || '-' || o.month || '-' || o.station_id",
            join='AND t.year = o.ty AND t.month = o.tm')}
SELECT o.year, o.month, o.station_id AS origin_id, b.match_id, b.distance
FROM o LEFT JOIN best b ON b.rk = o.year || '-' || o.month || '-' || o.station_id AND b.r = 1
"""

TWIN_GEO_SEPARATION_SQL = SUMMARY_STATS_SQL + f""",
{_summary_month('o', DEFAULT_ORIGIN)},
{_summary_month('t', DEFAULT_TARGET)},
{_pairs_sql(S.ATTRIBUTES)},
m AS (
  SELECT o.station_id AS origin_id, b.match_id, b.distance,
         radians(o.avg_lat / 1000) AS p1, radians(b.match_lat / 1000) AS p2,
         radians(b.match_lon / 1000) - radians(o.avg_lon / 1000) AS dl
  FROM o JOIN best b ON b.rk = o.station_id AND b.r = 1
)
SELECT origin_id, match_id, distance,
       2 * 6371.0088 * asin(least(1.0, sqrt(power(sin((p2 - p1) / 2), 2)
                                         + cos(p1) * cos(p2) * power(sin(dl / 2), 2)))) AS geo_km
FROM m
"""


def _subset_sweep_sql() -> str:
    blocks = []
    for subset in attribute_subsets():
        blocks.append(f"""SELECT '{",".join(subset)}' AS attributes, o.station_id AS origin_id,
       b.match_id, b.distance
FROM o LEFT JOIN (
  SELECT * FROM (
    SELECT o.station_id AS rk, t.station_id AS match_id, {_distance(subset)} AS distance,
           row_number() OVER (PARTITION BY o.station_id
                              ORDER BY {_distance(subset)}, t.station_id) AS r
    FROM o JOIN t ON o.station_id <> t.station_id WHERE {_eligible(subset)}
  ) WHERE r = 1
) b ON b.rk = o.station_id""")
    return (SUMMARY_STATS_SQL + f""",
{_summary_month('o', DEFAULT_ORIGIN)},
{_summary_month('t', DEFAULT_TARGET)}
""" + "\nUNION ALL\n".join(blocks))


TWIN_SUBSET_SWEEP_SQL = _subset_sweep_sql()


def twin_stability(spark: SparkSession, tables_dir: str, attributes=None) -> DataFrame:
    """How steady each station's weather twin is: of its consecutive
    months that both have a twin (each month searched in the next), how
    many keep the same twin."""
    from pyspark.sql import Window
    matches = all_month_twins(spark, tables_dir, attributes).where(F.col("match_id").isNotNull())
    w = Window.partitionBy("origin_id").orderBy("_mi")
    steps = (matches.withColumn("_mi", F.col("year") * 12 + F.col("month"))
             .withColumn("_prev_mi", F.lag("_mi").over(w))
             .withColumn("_prev_match", F.lag("match_id").over(w)))
    consecutive = F.col("_prev_mi") == F.col("_mi") - 1
    return steps.groupBy(F.col("origin_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.count(F.when(consecutive, 1)).alias("n_steps"),
        F.count(F.when(consecutive & (F.col("_prev_match") == F.col("match_id")), 1))
        .alias("n_same"),
    ).withColumn("same_share", F.when(F.col("n_steps") > 0,
                                      F.col("n_same") / F.col("n_steps")))


TWIN_STABILITY_SQL = SUMMARY_STATS_SQL + f""",
o AS (SELECT *, CASE WHEN month = 12 THEN year + 1 ELSE year END AS ty,
             CASE WHEN month = 12 THEN 1 ELSE month + 1 END AS tm FROM summary),
t AS (SELECT * FROM summary),
{_pairs_sql(S.ATTRIBUTES, key="o.year || '-' || o.month || '-' || o.station_id",
            join='AND t.year = o.ty AND t.month = o.tm')},
m AS (
  SELECT o.station_id, o.year * 12 + o.month AS mi, b.match_id
  FROM o JOIN best b ON b.rk = o.year || '-' || o.month || '-' || o.station_id AND b.r = 1
),
s AS (
  SELECT station_id, match_id, mi,
         lag(mi) OVER (PARTITION BY station_id ORDER BY mi) AS prev_mi,
         lag(match_id) OVER (PARTITION BY station_id ORDER BY mi) AS prev_match
  FROM m
)
SELECT station_id, count(*) AS n_months,
       count(*) FILTER (WHERE prev_mi = mi - 1) AS n_steps,
       count(*) FILTER (WHERE prev_mi = mi - 1 AND prev_match = match_id) AS n_same,
       CASE WHEN count(*) FILTER (WHERE prev_mi = mi - 1) > 0
            THEN count(*) FILTER (WHERE prev_mi = mi - 1 AND prev_match = match_id)
                 / count(*) FILTER (WHERE prev_mi = mi - 1) END AS same_share
FROM s GROUP BY station_id
"""


SINGLE_STATION_TWIN_SQL = f"""WITH {snapshot_profiles_sql('o_all', *DEFAULT_ORIGIN)},
o AS (SELECT * FROM o_all WHERE station_id = (SELECT min(station_id) FROM o_all)),
{snapshot_profiles_sql('t', *DEFAULT_TARGET)},
{_pairs_sql(S.ATTRIBUTES, key='o.rk')}
SELECT o.station_id AS origin_id, o.avg_lat AS origin_lat, o.avg_lon AS origin_lon,
       b.match_id, b.match_lat, b.match_lon, b.distance
FROM o LEFT JOIN best b ON b.rk = o.rk AND b.r = 1
"""


def _standardized_sql() -> str:
    cols = ", ".join(f"avg({a}) AS m_{a}, stddev_samp({a}) AS s_{a}" for a in S.ATTRIBUTES)
    scaled = ", ".join(
        f"CASE WHEN s_{a} IS NOT NULL AND s_{a} <> 0 THEN ({a} - m_{a}) / s_{a} END AS {a}"
        for a in S.ATTRIBUTES)
    return SUMMARY_STATS_SQL + f""",
{_summary_month('o_raw', DEFAULT_ORIGIN)},
{_summary_month('t_raw', DEFAULT_TARGET)},
scale AS (SELECT {cols} FROM t_raw WHERE avg_lat IS NOT NULL AND avg_lon IS NOT NULL),
o AS (SELECT station_id, avg_lat, avg_lon, {scaled} FROM o_raw, scale),
t AS (SELECT station_id, avg_lat, avg_lon, {scaled} FROM t_raw, scale),
{_pairs_sql(S.ATTRIBUTES)}
SELECT o.station_id AS origin_id, b.match_id, b.distance
FROM o LEFT JOIN best b ON b.rk = o.station_id AND b.r = 1
"""


STANDARDIZED_WEATHER_TWINS_SQL = _standardized_sql()

YEAR_ROUND_TWINS_SQL = SUMMARY_STATS_SQL + f""",
m AS (SELECT station_id, month, {', '.join(
    f"atan2(sum(sin({a})), sum(cos({a}))) AS {a}" if a == "avg_wind_dir" else f"avg({a}) AS {a}" for a in S.ATTRIBUTES)}
      FROM summary GROUP BY station_id, month),
full_year AS (SELECT station_id FROM m WHERE {' AND '.join(f"{a} IS NOT NULL" for a in S.ATTRIBUTES)}
              GROUP BY station_id HAVING count(*) = 12),
p AS (SELECT m.* FROM m JOIN full_year USING (station_id)),
d AS (SELECT o.station_id, t.station_id AS match_id, sqrt(sum({' + '.join(f"power(o.{a} - t.{a}, 2)" for a in S.ATTRIBUTES)}))
             AS distance
      FROM p o JOIN p t ON o.month = t.month AND o.station_id <> t.station_id GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance, match_id) AS r FROM d)
SELECT station_id, match_id, distance
FROM full_year LEFT JOIN (SELECT * FROM best WHERE r = 1) USING (station_id)
"""

SIMILAR_WEATHER_PAIRS_SQL = SUMMARY_STATS_SQL + f""",
pairs AS (
  SELECT o.year, o.month, o.station_id AS station_a, t.station_id AS station_b, {_distance(S.ATTRIBUTES)} AS distance
  FROM summary o JOIN summary t ON o.year = t.year AND o.month = t.month AND o.station_id < t.station_id
)
SELECT *, count(*) OVER (PARTITION BY station_a, station_b) AS n_months FROM pairs WHERE distance <= 250
"""
