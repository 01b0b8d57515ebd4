"""Log of weather-twin requests as typed by users, normalised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxtwin.functions.parse import month_number, pad_station_id, strip_blanks

# Request attribute key and the profile column it selects.
REQUEST_KEYS = (
    ("avg-temp", "avg_temp"),
    ("avg-wind-speed", "avg_wind_speed"),
    ("avg-sky", "avg_ceiling"),
    ("avg-wind-direction", "avg_wind_dir"),
    ("avg-visibility", "avg_visibility"),
)


def normalise_requests(requests: DataFrame) -> DataFrame:
    """Requests with a padded ``origin_id``, month numbers (null when
    unreadable), the distinct chosen profile columns as ``attrs`` and
    ``attrs_ok`` telling whether the attribute list is usable."""
    keys = F.array(*[F.lit(k) for k, _ in REQUEST_KEYS])
    wanted = F.array_distinct(F.col("attributes"))
    unknown = F.size(F.filter(wanted, lambda a: ~F.array_contains(keys, a) | a.isNull()))
    attrs_ok = (F.col("attributes").isNotNull() & (F.size(F.col("attributes")) > 0)
                & (unknown == 0))
    mask = [F.array_contains(wanted, F.lit(k)).alias(f"use_{c}") for k, c in REQUEST_KEYS]
    return requests.select(
        "request_id", "requested_at",
        pad_station_id(strip_blanks(F.col("origin_id"))).alias("origin_id"),
        "origin_year", month_number(F.col("origin_month")).alias("origin_month"),
        "target_year", month_number(F.col("target_month")).alias("target_month"),
        F.coalesce(attrs_ok, F.lit(False)).alias("attrs_ok"),
        *mask,
    )
