"""Weather-twin search: for each origin profile, the most similar target
profiles by Euclidean distance over a chosen set of attributes.

The search is exact without comparing every origin with every target:

1. **Cells.**  The targets of each search group (for example one target month)
   are cut into cells of nearby profiles (``wxtwin.operators.cells``).
2. **Bound.**  The distances of k stations of an origin's own cell bound its
   answer; so does the far corner of any box with enough stations, which serves
   origins whose cell has too few others.
3. **Refine.**  Each origin meets the targets of the cells within that bound, and
   only pairs within it are ranked.

With ``epsilon > 0`` step 3 only visits cells closer than the bound over
``1 + epsilon``, which guarantees a result within that factor of the exact
distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxtwin.operators.cells import CELL_ROWS, Cells, build_cells, with_slack
from wxtwin.operators.joins import BROADCAST_ROWS
from wxtwin.sources.store import stored

# Profile attributes a search may compare, in their canonical order.
ATTRIBUTES = ("avg_temp", "avg_wind_speed", "avg_ceiling", "avg_wind_dir", "avg_visibility")
DIMS = tuple(f"_d{j}" for j in range(len(ATTRIBUTES)))
# Shares per wanted match into which a cell's stations are dealt to bound a search.
SHARES = 4

def chosen_attributes(attributes=None) -> tuple[str, ...]:
    """Validate an attribute list; ``None`` means all five.  Repeats are
    ignored and an empty list is refused."""
    if attributes is None:
        return ATTRIBUTES
    attrs = tuple(dict.fromkeys(attributes))
    if not attrs:
        raise ValueError("at least one attribute must be chosen")
    unknown = [a for a in attrs if a not in ATTRIBUTES]
    if unknown:
        raise ValueError(f"unknown attributes: {unknown}; choose from {ATTRIBUTES}")
    return attrs


def vector(attrs: tuple[str, ...], prefix: str = "") -> list[Column]:
    """The five search dimensions of a profile: chosen attributes as they
    are, the others a constant 0 that adds nothing to a distance."""
    return [
        (F.col(prefix + a).cast("double") if a in attrs else F.lit(0.0)).alias(d)
        for a, d in zip(ATTRIBUTES, DIMS)
    ]


def has_all(attrs: tuple[str, ...], prefix: str = "") -> Column:
    cond = F.lit(True)
    for a in attrs:
        cond = cond & F.col(prefix + a).isNotNull()
    return cond


def euclidean(left: str, right: str) -> Column:
    """Distance between the dimension columns prefixed ``left`` and
    ``right``; inactive dimensions are 0 on both sides."""
    total = None
    for d in DIMS:
        diff = F.col(left + d) - F.col(right + d)
        total = diff * diff if total is None else total + diff * diff
    return F.sqrt(total)


def _cap_duplicates(targets: DataFrame, group: list[str], vector: tuple[str, ...], k: int,
                    payload: tuple[str, ...]) -> DataFrame:
    """Keep, of the targets that share one exact vector, the k + 1 lowest
    station ids (each at its lowest payload).

    Targets with the same vector are equally far from every origin, so
    ties go to the lowest ids and one more covers an origin's own station;
    the rest can never be chosen.  So a flood of identical profiles cannot
    make one cell's comparisons quadratic.  The row-number filter is
    applied per partition before the shuffle as well.
    """
    distinct = targets.groupBy(*group, *vector, "_tid").agg(
        *[F.min(F.struct(*payload))[p].alias(p) for p in payload]) if payload else \
        targets.select(*group, *vector, "_tid").distinct()
    w = Window.partitionBy(*group, *vector).orderBy("_tid")
    return (distinct.withColumn("_dup", F.row_number().over(w))
            .where(F.col("_dup") <= k + 1).drop("_dup"))


def _best(pairs: DataFrame, key: list[str], k: int, payload: tuple[str, ...]) -> DataFrame:
    """The k nearest stations of each origin, every station at its nearest row."""
    if k == 1:
        return (pairs.groupBy(*key).agg(F.min(F.struct("distance", "_tid", *payload)).alias("_b"))
                .select(*key, F.lit(1).alias("rank"), "_b._tid", "_b.distance", *[f"_b.{p}" for p in payload]))
    per_station = pairs.groupBy(*key, "_tid").agg(F.min(F.struct("distance", *payload)).alias("_b"))
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("_b.distance", "_tid"))
    return (per_station.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(*key, "rank", "_tid", "_b.distance", *[f"_b.{p}" for p in payload]))


def _bounds(pairs: DataFrame, key: list[str], k: int) -> DataFrame:
    """Per origin a distance within which k of its stations lie.

    The stations are dealt to shares, and the k nearest of the shares' nearest
    stations count.  So the pairs are reduced as they are made, and never sorted.
    """
    if k == 1:
        return pairs.groupBy(*key).agg(F.min("distance").alias("_bound"))
    share = F.pmod(F.xxhash64("_tid"), F.lit(SHARES * k)).alias("_share")
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("_bound"))
    return (pairs.groupBy(*key, share).agg(F.min("distance").alias("_bound"))
            .withColumn("_rank", rank).where(F.col("_rank") == k).select(*key, "_bound"))


def target_cells(targets: DataFrame, group: list[str], k: int = 1, payload: tuple[str, ...] = (),
                 vector: tuple[str, ...] = DIMS, cell_rows: int = CELL_ROWS) -> Cells:
    """The targets of ``nearest`` in cells, for any number of searches."""
    targets = _cap_duplicates(targets, group, vector, k, payload)
    if "_spread" not in vector:
        targets = targets.withColumn("_spread", F.lit(0.0))
    return build_cells(targets, group, DIMS, cell_rows)


def nearest(origins: DataFrame, targets: DataFrame | Cells, group: list[str], k: int = 1,
            epsilon: float = 0.0, payload: tuple[str, ...] = (), vector: tuple[str, ...] = DIMS,
            distance: Column | None = None, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Exact (or 1+epsilon approximate) k nearest targets of every origin.

    ``origins`` has the ``group`` columns, ``_oid`` (a key that is unique within
    its group), ``_sid`` (its station id) and the ``DIMS`` columns, none null.
    ``targets`` has the ``group`` columns, ``_tid`` (station id), ``DIMS``
    and the ``payload`` columns, or are the ``target_cells`` of such a table, made
    for the same search.  A target never matches an origin with the
    same station id; a station with several target rows counts at its
    smallest distance.  Ties go to the lower ``_tid``.

    By default distances are Euclidean over ``DIMS``.  Otherwise ``distance`` is
    computed from the columns ``vector`` of the origin and, prefixed ``_t``, of
    the target.  These include ``DIMS``, over which the distance is never shorter,
    and ``_spread``: over both points, the hypotenuse of the distance over ``DIMS``
    and of the sum of their spreads is never shorter than ``distance``.

    Returns ``group``, ``_oid``, ``rank`` (1..k), ``_tid``, ``distance`` and
    the payload of the matched row, for origins that have a match.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    group, distance = list(group), euclidean("", "_t") if distance is None else distance
    cells = targets if isinstance(targets, Cells) else target_cells(targets, group, k, payload, vector, cell_rows)
    if "_spread" not in vector:
        origins = origins.withColumn("_spread", F.lit(0.0))
    key, others, within = [*group, "_oid"], F.col("_tid") != F.col("_sid"), F.lit(True)

    def facing(columns: tuple[str, ...] = ()) -> DataFrame:
        return cells.points.select(*group, "_cell", "_tid", *columns, *[F.col(c).alias("_t" + c) for c in vector])

    if len(cells.levels) > 1:
        origins = stored(cells.at_home(origins, k + 1))
        home = origins.join(facing(), [*group, "_cell"]).where(others).select(*key, "_tid", distance.alias("distance"))
        reach = F.least(F.col("_far"), F.col("_bound") / F.lit(1.0 + epsilon))
        bounded = (origins.join(_bounds(home, key, k), key, "left").withColumn("_reach", reach)
                   .withColumn("_bound", F.coalesce("_bound", "_far")))
        near = cells.within_reach(bounded.drop("_cell"))
        # A shortened reach may miss the own cell, which holds the answer then.
        origins = near.unionByName(bounded).distinct() if epsilon else near
        within = F.col("distance") <= with_slack(F.col("_bound"))
    else:
        origins = origins.withColumn("_cell", F.lit(0).cast("long"))
    pairs = origins.join(facing(payload), [*group, "_cell"]).where(others).withColumn("distance", distance)
    return _best(pairs.where(within), key, k, payload)


def pairs_within(points: DataFrame, group: list[str], max_distance: float, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Every unordered pair of stations of one group whose points lie at most
    ``max_distance`` apart: ``group``, ``station_a`` (the lower id), ``station_b``
    and ``distance``.

    ``points`` has the ``group`` columns, ``_tid`` and the ``DIMS`` columns, one row
    per station and group.  Each point meets only the cells within the distance,
    so the work follows the number of pairs found rather than of all pairs.
    """
    cells = build_cells(points.withColumn("_spread", F.lit(0.0)), list(group), DIMS, cell_rows)
    here = cells.within_reach(cells.points.drop("_cell", "_parent").withColumn("_reach", F.lit(float(max_distance))))
    there = cells.points.select(*group, "_cell", F.col("_tid").alias("station_b"), *[F.col(d).alias("_t" + d) for d in DIMS])
    return (here.withColumnRenamed("_tid", "station_a").join(there, [*group, "_cell"])
            .where(F.col("station_a") < F.col("station_b"))
            .select(*group, "station_a", "station_b", euclidean("", "_t").alias("distance"))
            .where(F.col("distance") <= max_distance))


USE = tuple(f"use_{a}" for a in ATTRIBUTES)


def masked_vector() -> list[Column]:
    """Search dimensions chosen row by row by the ``use_`` columns."""
    return [F.when(F.col(u), F.col(a).cast("double")).otherwise(F.lit(0.0)).alias(d)
            for a, u, d in zip(ATTRIBUTES, USE, DIMS)]


def masked_has_all() -> Column:
    cond = F.lit(True)
    for a, u in zip(ATTRIBUTES, USE):
        cond = cond & (~F.col(u) | F.col(a).isNotNull())
    return cond


def masked_target_cells(targets: DataFrame, group: tuple[str, ...] = (), k: int = 1,
                        cell_rows: int = CELL_ROWS) -> Cells:
    """The targets of ``masked_twin_matches`` in cells, for any number of searches."""
    group = [*group, *USE]
    t = (targets.where(masked_has_all() & F.col("avg_lat").isNotNull()
                       & F.col("avg_lon").isNotNull())
         .select(*group, F.col("station_id").alias("_tid"),
                 F.col("avg_lat").alias("match_lat"), F.col("avg_lon").alias("match_lon"),
                 *masked_vector()))
    return target_cells(t, group, k, ("match_lat", "match_lon"), cell_rows=cell_rows)


def masked_twin_matches(origins: DataFrame, targets: DataFrame | Cells, group: tuple[str, ...] = (),
                        origin_key: str = "station_id", k: int = 1, epsilon: float = 0.0,
                        cell_rows: int = CELL_ROWS) -> DataFrame:
    """Like ``twin_matches``, with the attribute set chosen per row by the
    boolean ``use_`` columns of both sides.  Each distinct attribute set is
    its own search group, so many searches share one distributed job.  ``targets``
    may be ``masked_target_cells``."""
    cells = targets if isinstance(targets, Cells) else masked_target_cells(targets, group, k, cell_rows)
    group = [*group, *USE]
    o = (origins.where(masked_has_all())
         .select(*group, F.col(origin_key).alias("_oid"), F.col("station_id").alias("_sid"),
                 *masked_vector()))
    found = nearest(o, cells, group, k=k, epsilon=epsilon, payload=("match_lat", "match_lon"))
    return found.select(*group, F.col("_oid").alias(origin_key), "rank",
                        F.col("_tid").alias("match_id"), "match_lat", "match_lon", "distance")


def _search_inputs(origins: DataFrame, targets: DataFrame, attrs: tuple[str, ...],
                   group: list[str], origin_key: str):
    o = (origins.where(has_all(attrs))
         .select(*group, F.col(origin_key).alias("_oid"), F.col("station_id").alias("_sid"),
                 *vector(attrs)))
    t = stored(targets.where(has_all(attrs) & F.col("avg_lat").isNotNull() & F.col("avg_lon").isNotNull())
         .select(*group, F.col("station_id").alias("_tid"),
                 F.col("avg_lat").alias("match_lat"), F.col("avg_lon").alias("match_lon"),
                 *vector(attrs)))
    return o, t


def twin_matches(origins: DataFrame, targets: DataFrame, attributes=None, k: int = 1,
                 epsilon: float = 0.0, group: tuple[str, ...] = (),
                 origin_key: str = "station_id", **tuning) -> DataFrame:
    """Best ``k`` matches of each origin profile among target profiles.

    Both inputs carry ``station_id``, the five ``avg_`` attributes and
    ``avg_lat``/``avg_lon``; ``origin_key`` names a unique, deterministic
    key of the origins.  A target is eligible when its station differs from
    the origin's, it has both coordinates, and both sides have every chosen
    attribute.  Returns ``origin_key``, ``rank``, ``match_id``,
    ``match_lat``, ``match_lon`` and ``distance`` for origins with a match.
    """
    attrs = chosen_attributes(attributes)
    group = list(group)
    if not group:
        origins = origins.withColumn("_grp", F.lit(0))
        targets = targets.withColumn("_grp", F.lit(0))
        group = ["_grp"]
    o, t = _search_inputs(origins, targets, attrs, group, origin_key)
    found = nearest(o, t, group, k=k, epsilon=epsilon, payload=("match_lat", "match_lon"), **tuning)
    return found.select(*[g for g in group if g != "_grp"],
                        F.col("_oid").alias(origin_key), "rank",
                        F.col("_tid").alias("match_id"), "match_lat", "match_lon", "distance")


def weather_twins(origins: DataFrame, targets: DataFrame, attributes=None,
                  origin_key: str = "station_id", epsilon: float = 0.0, **tuning) -> DataFrame:
    """Every origin profile with its most similar target station, or null
    match columns when no target is eligible.  ``origin_key`` must be
    unique among the origins."""
    found = (twin_matches(origins, targets, attributes, k=1, epsilon=epsilon,
                          origin_key=origin_key, **tuning)
             .drop("rank").withColumnRenamed(origin_key, "_key"))
    joined = origins.withColumn("_key", F.col(origin_key)).join(found, "_key", "left")
    return joined.select(
        F.col("station_id").alias("origin_id"),
        F.col("avg_lat").alias("origin_lat"), F.col("avg_lon").alias("origin_lon"),
        "match_id", "match_lat", "match_lon", "distance",
    )


def standardized_twins(origins: DataFrame, targets: DataFrame, attributes=None) -> DataFrame:
    """``weather_twins`` after each chosen attribute of both sides became its
    distance from the mean of the targets with both coordinates, in their sample
    deviations; an attribute without spread is null everywhere."""
    attrs = chosen_attributes(attributes)
    located = targets.where(F.col("avg_lat").isNotNull() & F.col("avg_lon").isNotNull())
    scale = located.agg(*[F.avg(a).alias(f"mean_{a}") for a in attrs],
                        *[F.stddev_samp(a).alias(f"spread_{a}") for a in attrs]).first()

    def rescaled(profiles: DataFrame) -> DataFrame:
        return profiles.withColumns({
            a: (F.col(a) - F.lit(scale[f"mean_{a}"])) / F.lit(scale[f"spread_{a}"]) if scale[f"spread_{a}"]
            else F.lit(None).cast("double") for a in attrs})

    return weather_twins(rescaled(origins), rescaled(targets), attrs)


def nearest_station(origins: DataFrame, targets: DataFrame, station_id: str,
                    attributes=None, origin_key: str = "station_id", **tuning) -> DataFrame:
    """The twin of one station: ``weather_twins`` for the origin rows of
    ``station_id`` only (usually one row; none without a profile)."""
    chosen = origins.where(F.col("station_id") == F.lit(station_id))
    return weather_twins(chosen, targets, attributes, origin_key=origin_key, **tuning)


def pair_distances(origins: DataFrame, targets: DataFrame, attributes=None,
                   replicas: int | None = None) -> DataFrame:
    """Every eligible origin-target pair with its distance.

    The output is quadratic in the number of profiles by definition.  Both
    sides meet in an equi-join on a salt: the origins are spread over
    ``replicas`` salts and the targets copied once per salt, so no task
    holds more than one slice of the origins.  With a single salt and a
    target side that a count shows to be small, the join is a broadcast.
    """
    attrs = chosen_attributes(attributes)
    o = (origins.where(has_all(attrs))
         .select(F.col("station_id").alias("origin_id"), *vector(attrs)))
    t = stored(targets.where(has_all(attrs) & F.col("avg_lat").isNotNull() & F.col("avg_lon").isNotNull())
         .select(F.col("station_id").alias("match_id"),
                 *[c.alias("_t" + d) for c, d in zip(vector(attrs), DIMS)]))
    n = t.count()
    s = replicas or max(1, math.ceil(n / BROADCAST_ROWS))
    o = o.withColumn("_salt", F.pmod(F.xxhash64("origin_id", *DIMS), F.lit(s)))
    t = t.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(s - 1).cast("long"))))
    if s == 1:
        t = F.broadcast(t)
    joined = o.join(t, "_salt").where(F.col("origin_id") != F.col("match_id"))
    return joined.select("origin_id", "match_id", euclidean("", "_t").alias("distance"))


def year_profiles(summary: DataFrame, attributes=None) -> DataFrame:
    """``station_id`` and ``months``: one value per calendar month and attribute,
    the mean over the years (the circular mean for directions), for stations that
    lack none."""
    attrs = chosen_attributes(attributes)
    means = [F.atan2(F.sum(F.sin(a)), F.sum(F.cos(a))) if a == "avg_wind_dir" else F.avg(a) for a in attrs]
    by_month = summary.groupBy("station_id", "month").agg(F.array(*means).alias("values"))
    months = F.array_sort(F.collect_list(F.struct("month", "values")))

    def of(i: int) -> Column:
        return F.transform("_m", lambda m: m["values"][i])

    # The twelve values of an attribute stand together.
    values = F.flatten(F.array(*[of(i) for i in range(len(attrs))]))
    return (by_month.groupBy("station_id").agg(months.alias("_m")).select("station_id", values.alias("months"))
            .where((F.size("months") == 12 * len(attrs)) & ~F.exists("months", lambda x: x.isNull())))


def year_round_twins(profiles: DataFrame, attributes=None) -> DataFrame:
    """Every station of ``year_profiles`` with the other one whose whole year is
    most similar: ``station_id``, ``match_id`` and ``distance``.

    The search runs over the five yearly means.  Times the root of twelve, they are
    never farther apart than the months are, and the deviations of the months from
    them bound by how much.
    """
    attrs = chosen_attributes(attributes)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)

    def squares(values: Column, centre: Column) -> Column:
        return total(F.transform(values, lambda x: (x - centre) * (x - centre)))

    profiles = stored(profiles)
    dims, deviation = [], F.lit(0.0)
    for a, d in zip(ATTRIBUTES, DIMS):
        if a in attrs:
            values = F.slice("months", 12 * attrs.index(a) + 1, 12)
            mean = total(values) / 12
            dims.append((mean * math.sqrt(12)).alias(d))
            deviation = deviation + squares(values, mean)
        else:
            dims.append(F.lit(0.0).alias(d))
    points = stored(profiles.select(F.col("station_id").alias("_tid"), *dims, F.sqrt(deviation).alias("_spread"), "months",
                                    F.lit(0).alias("_grp")))
    distance = F.sqrt(total(F.zip_with("months", "_tmonths", lambda x, y: (x - y) * (x - y))))
    found = nearest(points.withColumnRenamed("_tid", "_oid").withColumn("_sid", F.col("_oid")), points, ["_grp"],
                    vector=(*DIMS, "_spread", "months"), distance=distance)
    return (profiles.select("station_id").join(found.withColumnRenamed("_oid", "station_id"), "station_id", "left")
            .select("station_id", F.col("_tid").alias("match_id"), "distance"))


def similar_pairs(summary: DataFrame, max_distance: float, attributes=None) -> DataFrame:
    """Pairs of stations whose weather of a month lies within ``max_distance``,
    and the number of months in which each pair does."""
    attrs = chosen_attributes(attributes)
    month = ["year", "month"]
    points = summary.where(has_all(attrs)).select(*month, F.col("station_id").alias("_tid"), *vector(attrs))
    found = pairs_within(points, month, max_distance)
    times = F.count(F.lit(1)).over(Window.partitionBy("station_a", "station_b"))
    return found.withColumn("n_months", times)
