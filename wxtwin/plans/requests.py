"""Jobs over the log of weather-twin requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxtwin.operators import similarity as S
from wxtwin.operators.cells import Cells
from wxtwin.operators.joins import broadcast_if_small
from wxtwin.sources.requests import normalise_requests
from wxtwin.sources.snapshots import all_profiles
from wxtwin.sources.store import stored
from wxtwin.sources.tables import read_table

ANSWER_COLUMNS = ("request_id", "status", "origin_id", "match_id", "distance")


class MonthProfiles:
    """The profiles of all month snapshots, ready to be searched.

    Every distinct (target month, attribute set) that requests ask for is one
    search group.  Its cells are built when it is first asked for and kept, so
    later batches of requests only pay for their own search.
    """

    GROUP = ("target_year", "target_month")

    def __init__(self, snapshots: DataFrame) -> None:
        # A few large month files would otherwise be parsed, and their profiles
        # then read, by as few tasks.
        self.rows = stored(all_profiles(snapshots.repartition("path")).repartition("_row"))
        self._asked: DataFrame | None = None
        self._cells: Cells | None = None

    def cells(self, wanted: DataFrame) -> Cells:
        """Cells of at least the ``wanted`` search groups."""
        new = wanted if self._asked is None else wanted.join(self._asked, wanted.columns, "left_anti")
        new = stored(new)
        if self._cells is None or not new.isEmpty():
            targets = self.rows.withColumnsRenamed({"year": "target_year", "month": "target_month"}).join(
                broadcast_if_small(new), list(self.GROUP))
            found = S.masked_target_cells(targets, self.GROUP)
            self._cells = found if self._cells is None else self._cells.joined(found)
            self._asked = new if self._asked is None else self._asked.unionByName(new)
        return self._cells


def answer_requests(requests: DataFrame, profiles: MonthProfiles) -> DataFrame:
    """Answer normalised requests against month profiles.

    Equal requests are searched once.  A
    request whose origin has several profiles takes the smallest distance
    over them, ties to the lower match id.
    """
    requests = stored(requests.repartition("request_id"))
    good = requests.where(F.col("attrs_ok") & F.col("origin_month").isNotNull()
                          & F.col("target_month").isNotNull())
    asked = ("origin_year", "origin_month", "origin_id", "target_year", "target_month", *S.USE)
    good = good.withColumn("_ask", F.concat_ws("|", *[F.col(c).cast("string") for c in asked]))
    origin_rows = good.select("_ask", *asked).distinct().join(
        profiles.rows.select(F.col("year").alias("origin_year"), F.col("month").alias("origin_month"),
                        F.col("station_id").alias("origin_id"), "_row",
                        *S.ATTRIBUTES, "avg_lat", "avg_lon"),
        ["origin_year", "origin_month", "origin_id"])
    origins = stored(origin_rows.select(
        "target_year", "target_month", *S.USE,
        F.concat_ws("#", "_ask", F.col("_row").cast("string")).alias("_okey"),
        "_ask", F.col("origin_id").alias("station_id"), *S.ATTRIBUTES))
    wanted = good.where(F.col("target_year").isNotNull()).select(*profiles.GROUP, *S.USE).distinct()
    found = S.masked_twin_matches(origins, profiles.cells(wanted), group=profiles.GROUP, origin_key="_okey")
    best = (origins.select("_okey", "_ask")
            .join(found.select("_okey", "match_id", "distance"), "_okey", "left")
            .groupBy("_ask").agg(F.min(F.when(F.col("match_id").isNotNull(),
                                              F.struct("distance", "match_id"))).alias("_b"),
                                 F.lit(True).alias("_known")))
    answers = good.select("request_id", "_ask").join(best, "_ask").drop("_ask")
    status = (F.when(~F.col("attrs_ok") | F.col("origin_month").isNull()
                     | F.col("target_month").isNull(), F.lit("bad_request"))
              .when(F.col("_known").isNull(), F.lit("unknown_origin"))
              .when(F.col("_b").isNull(), F.lit("no_match"))
              .otherwise(F.lit("ok")))
    return (requests.join(answers, "request_id", "left")
            .select("request_id", status.alias("status"), "origin_id",
                    F.col("_b.match_id").alias("match_id"), F.col("_b.distance").alias("distance")))


def twin_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every logged request at once."""
    requests = normalise_requests(read_table(spark, tables_dir, "twin_requests"))
    return answer_requests(requests, MonthProfiles(read_table(spark, tables_dir, "month_snapshots")))


def twin_request_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each origin station and month is asked about."""
    req = normalise_requests(read_table(spark, tables_dir, "twin_requests"))
    return (req.where(F.col("origin_month").isNotNull())
            .groupBy("origin_year", "origin_month", "origin_id").agg(
                F.count(F.lit(1)).alias("n_requests"),
                F.min("requested_at").alias("first_at"),
                F.max("requested_at").alias("last_at")))


TWIN_REQUEST_POPULARITY_SQL = r"""
WITH r AS (
  SELECT origin_year, requested_at,
         regexp_replace(origin_id, '^\s+|\s+$', '', 'g') AS oid,
         lower(regexp_replace(origin_month, '^\s+|\s+$', '', 'g')) AS m
  FROM twin_requests
),
n AS (
  SELECT *, CASE WHEN list_position(['january', 'february', 'march', 'april', 'may', 'june',
                                     'july', 'august', 'september', 'october', 'november',
                                     'december'], m) > 0
                 THEN list_position(['january', 'february', 'march', 'april', 'may', 'june',
                                     'july', 'august', 'september', 'october', 'november',
                                     'december'], m)
                 WHEN regexp_full_match(m, '[0-9]{1,2}')
                      AND CAST(m AS INTEGER) BETWEEN 1 AND 12 THEN CAST(m AS INTEGER) END
              AS month
  FROM r
)
SELECT origin_year, CAST(month AS INTEGER) AS origin_month,
       CASE WHEN length(oid) >= 6 THEN oid ELSE lpad(oid, 6, '0') END AS origin_id,
       count(*) AS n_requests, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM n WHERE month IS NOT NULL GROUP BY 1, 2, 3
"""
