"""Station profiles in display units, as text reports and as map points."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Display presets: for each profile attribute its label, unit, decimals and
# the scale applied under the 'physical' and 'legacy' presets.  Direction is
# converted from radians separately.
DISPLAY = (
    ("avg_temp", "Avg. Temperature", "°C", 2, 1.0, 1.0),
    ("avg_wind_speed", "Avg. Wind speed", "m/s", 2, 0.1, 1.0),
    ("avg_ceiling", "Avg. Cloud height", "km", 3, 0.001, 0.0001),
    ("avg_wind_dir", "Avg. Wind direction", "°", 1, None, None),
    ("avg_visibility", "Avg. Visibility", "km", 2, 0.001, 0.0001),
)
PRESETS = ("physical", "legacy")
DISPLAY_NAMES = {
    "avg_temp": "temp_c", "avg_wind_speed": "wind_speed_ms", "avg_ceiling": "cloud_height_km",
    "avg_wind_dir": "wind_dir_deg", "avg_visibility": "visibility_km",
}


def _check(preset: str) -> None:
    if preset not in PRESETS:
        raise ValueError(f"preset must be one of {PRESETS}, not {preset!r}")


# Profile columns of a station-month, in their usual order.
PROFILE_COLUMNS = ("station_id", "avg_lat", "avg_lon", "avg_temp", "avg_wind_speed",
                   "avg_ceiling", "avg_wind_dir", "avg_visibility", "var_temp",
                   "var_wind_speed", "var_ceiling", "var_visibility")


def station_profiles(summary: DataFrame, fields: tuple[str, ...] = PROFILE_COLUMNS) -> DataFrame:
    """The summary projected to station profiles: id, position, the five
    means and four variances, or the subset named by ``fields``."""
    unknown = [f for f in fields if f not in PROFILE_COLUMNS]
    if unknown:
        raise ValueError(f"not profile columns: {unknown}")
    keys = [c for c in ("year", "month") if c in summary.columns]
    return summary.select(*keys, *fields)


def display_value(col: str, preset: str) -> Column:
    """One attribute in display units under a preset."""
    _check(preset)
    for name, _label, _unit, _dec, physical, legacy in DISPLAY:
        if name != col:
            continue
        if name == "avg_wind_dir":
            deg = F.degrees(F.col(col))
            return F.pmod(deg, F.lit(360.0)) if preset == "physical" else deg + F.lit(180.0)
        return F.col(col) * F.lit(physical if preset == "physical" else legacy)
    raise ValueError(f"no display rule for {col}")


def display_units(profiles: DataFrame, preset: str = "physical") -> DataFrame:
    """Profiles converted to display units; null stays null."""
    return profiles.select(
        "station_id",
        *[display_value(name, preset).alias(DISPLAY_NAMES[name]) for name, *_ in DISPLAY],
    )


def popup_report(profiles: DataFrame, preset: str = "physical") -> DataFrame:
    """A text report per profile: 'label : value unit' for each present
    attribute, at fixed decimals rounded half away from zero, joined by
    '; '."""
    parts = []
    for name, label, unit, decimals, _p, _l in DISPLAY:
        # adding 0.0 turns a rounded -0.0 into 0.0, so it prints without a sign
        value = F.round(display_value(name, preset), decimals) + F.lit(0.0)
        if name == "avg_wind_dir" and preset == "physical":
            value = F.when(value >= 360.0, F.lit(0.0)).otherwise(value)
        text = F.format_string(f"{label} : %.{decimals}f {unit}", value)
        parts.append(F.when(F.col(name).isNotNull(), text))
    return profiles.select("station_id", F.concat_ws("; ", *parts).alias("report"))


def station_points(profiles: DataFrame, limit: int | None = 1001) -> DataFrame:
    """Located stations with coordinates in degrees, the ``limit`` lowest
    by station id (then position), or all when ``limit`` is None."""
    located = profiles.where(F.col("avg_lat").isNotNull() & F.col("avg_lon").isNotNull())
    points = located.select("station_id", (F.col("avg_lat") / 1000).alias("lat_deg"),
                            (F.col("avg_lon") / 1000).alias("lon_deg"))
    ordered = points.orderBy("station_id", "lat_deg", "lon_deg")
    return ordered.limit(limit) if limit is not None else ordered


# Web map tiles cover the globe between these latitudes.
TILE_MAX_LATITUDE = 85.0511
MAX_ZOOM = 18


def zoom_tiles(summary: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Every month's stations by web map tile, for each zoom level from 0: their
    number, mean position and mean temperature, and the id of a lone station.
    Tiles count from the west and the north; no station is left out."""
    n = F.pow(F.lit(2.0), F.col("zoom"))
    lat = F.radians(F.greatest(F.least("lat", F.lit(TILE_MAX_LATITUDE)), F.lit(-TILE_MAX_LATITUDE)))
    x = n * (F.col("lon") + 180) / 360
    y = n * (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2

    def tile(place: Column) -> Column:
        return F.greatest(F.least(F.floor(place), n - 1), F.lit(0)).cast("int")

    placed = summary.select("year", "month", "station_id", "avg_temp", (F.col("avg_lat") / 1000).alias("lat"),
                            (F.col("avg_lon") / 1000).alias("lon"),
                            F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"))
    stations = F.count(F.lit(1))
    return (placed.select("*", tile(x).alias("tile_x"), tile(y).alias("tile_y"))
            .groupBy("year", "month", "zoom", "tile_x", "tile_y")
            .agg(stations.alias("n_stations"), F.avg("lat").alias("lat_deg"), F.avg("lon").alias("lon_deg"),
                 F.avg("avg_temp").alias("avg_temp"), F.when(stations == 1, F.min("station_id")).alias("station_id")))
