"""Month snapshots: JSON arrays of station profiles, one file per month.

Files written by the old exporter hold the identifier as a number (leading
zeros lost), may hold the string "NaN" or omit keys, and carry the mean
longitude under ``latitude`` and the mean latitude under ``longitude``.
The readers here undo all of that and return typed profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxtwin.functions.parse import number_to_station_id

# Profile column and the JSON key it is read from in a snapshot file.  The
# stored coordinates are swapped, so avg_lat comes from "longitude".
SNAPSHOT_KEYS = (
    ("avg_temp", "avg-temp"),
    ("avg_wind_speed", "avg-wind-speed"),
    ("avg_ceiling", "avg-sky"),
    ("avg_visibility", "avg-visibility"),
    ("avg_wind_dir", "avg-wind-direction"),
    ("var_temp", "var-temp"),
    ("var_wind_speed", "var-wind-speed"),
    ("var_ceiling", "var-sky"),
    ("var_visibility", "var-visibility"),
    ("avg_lat", "longitude"),
    ("avg_lon", "latitude"),
)

PROFILE_COLUMNS = ("station_id",) + tuple(c for c, _ in SNAPSHOT_KEYS)


def month_file_suffix(year: int, month: int) -> str:
    return f"{year}/{year}-{month}.json"


def is_month_file(path: Column, year: int, month: int) -> Column:
    """True for snapshot paths of one month, whatever folder precedes."""
    suffix = month_file_suffix(year, month)
    return (path == F.lit(suffix)) | path.endswith("/" + suffix)


def json_number(text: Column) -> Column:
    """A JSON value read as text, as a double; "NaN", absent or unparsable
    values are null."""
    x = text.try_cast("double")
    return F.when(~F.isnan(x), x)


def profile_elements(snapshots: DataFrame) -> DataFrame:
    """One row per array element of every snapshot file: ``path``, its
    position ``pos`` and the element as a map of key to JSON text."""
    parsed = F.from_json("body", "array<map<string,string>>")
    return snapshots.select("path", F.posexplode(parsed).alias("pos", "element"))


def profiles_from_elements(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    e = F.col("element")
    cols = [*keep, number_to_station_id(json_number(e["identifier"])).alias("station_id")]
    cols += [json_number(e[key]).alias(name) for name, key in SNAPSHOT_KEYS]
    return elements.select(*cols)


def read_month(snapshots: DataFrame, year: int, month: int) -> DataFrame:
    """Profiles of one month from every file named for it.

    The path filter runs before any JSON is parsed, so only that month's
    files are decoded.  Each profile keeps ``path`` and ``pos``, which
    together identify it, because an identifier may repeat.
    """
    month_files = snapshots.where(is_month_file(F.col("path"), year, month))
    profiles = profiles_from_elements(profile_elements(month_files), keep=("path", "pos"))
    return profiles.select(F.lit(year).alias("year"), F.lit(month).alias("month"), "*")


def duplicate_profiles(snapshots: DataFrame) -> DataFrame:
    """(path, station_id) pairs that occur in two or more elements of the
    same file, with the number of such elements."""
    ids = profiles_from_elements(profile_elements(snapshots), keep=("path",))
    return (ids.where(F.col("station_id").isNotNull())
            .groupBy("path", "station_id").agg(F.count(F.lit(1)).alias("n_profiles"))
            .where(F.col("n_profiles") >= 2))


# A month file name: <year>/<year>-<month>.json with the month unpadded.
MONTH_FILE = r"(?:^|/)([1-9][0-9]*)/([1-9][0-9]*)-([1-9][0-9]*)\.json$"


def all_profiles(snapshots: DataFrame) -> DataFrame:
    """Profiles of every month file, with the year and month its name
    gives and a unique ``_row`` key (position and path)."""
    path = F.col("path")
    named = snapshots.select(
        "path", "body",
        F.regexp_extract(path, MONTH_FILE, 1).alias("_y"),
        F.regexp_extract(path, MONTH_FILE, 2).alias("_y2"),
        F.regexp_extract(path, MONTH_FILE, 3).alias("_m"),
    ).where((F.col("_y") != "") & (F.col("_y") == F.col("_y2")))
    elements = named.select("path", F.col("_y").cast("int").alias("year"),
                            F.col("_m").cast("int").alias("month"),
                            F.posexplode(F.from_json("body", "array<map<string,string>>"))
                            .alias("pos", "element"))
    profiles = profiles_from_elements(elements, keep=("year", "month", "path", "pos"))
    return profiles.withColumn("_row", F.concat_ws("#", F.col("pos").cast("string"), "path"))
