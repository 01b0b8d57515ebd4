"""Fixed-width layout of a surface observation line.

The mandatory part of every line is 105 characters long; an optional
variable tail of additional groups and remarks follows it.  Positions are
1-based so that they can be handed to ``substring(value, pos, len)``
unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    name: str
    pos: int
    length: int
    kind: str  # "text", "int" or "code"
    sentinel: str | None = None  # text equal to this means "missing"

    @property
    def end(self) -> int:
        return self.pos + self.length - 1


# The 31 fields of the mandatory part, in line order: name, 1-based position,
# length, kind and the all-nines text that marks a missing value.
FIELDS: tuple[Field, ...] = (
    Field("extra_len", 1, 4, "text"),
    Field("station_id", 5, 6, "text"),
    Field("wban_id", 11, 5, "text"),
    Field("obs_date", 16, 8, "text"),
    Field("obs_time", 24, 4, "text"),
    Field("source_flag", 28, 1, "text", "9"),
    Field("lat", 29, 6, "int", "+99999"),
    Field("lon", 35, 7, "int", "+999999"),
    Field("report_type", 42, 5, "text", "99999"),
    Field("elevation", 47, 5, "int", "+9999"),
    Field("call_letters", 52, 5, "text", "99999"),
    Field("qc_process", 57, 4, "text"),
    Field("wind_dir", 61, 3, "int", "999"),
    Field("wind_dir_q", 64, 1, "code"),
    Field("wind_type", 65, 1, "text", "9"),
    Field("wind_speed", 66, 4, "int", "9999"),
    Field("wind_speed_q", 70, 1, "code"),
    Field("ceiling", 71, 5, "int", "99999"),
    Field("ceiling_q", 76, 1, "code"),
    Field("ceiling_method", 77, 1, "text", "9"),
    Field("cavok", 78, 1, "text", "9"),
    Field("visibility", 79, 6, "int", "999999"),
    Field("visibility_q", 85, 1, "code"),
    Field("visibility_var", 86, 1, "text", "9"),
    Field("visibility_var_q", 87, 1, "code"),
    Field("temp", 88, 5, "int", "+9999"),
    Field("temp_q", 93, 1, "code"),
    Field("dew_point", 94, 5, "int", "+9999"),
    Field("dew_point_q", 99, 1, "code"),
    Field("pressure", 100, 5, "int", "99999"),
    Field("pressure_q", 105, 1, "code"),
)

BY_NAME: dict[str, Field] = {f.name: f for f in FIELDS}

# Length of the mandatory part, and the shortest line the monthly job can
# use (it needs everything up to the temperature quality code).
FULL_LENGTH = 105
MIN_SUMMARY_LENGTH = 93

# Numeric fields that the monthly job reads and that must parse for a line
# to be usable.
SUMMARY_NUMERIC = ("lat", "lon", "wind_dir", "wind_speed", "ceiling", "visibility", "temp")

# Numeric fields that the full decoder requires to parse.
FULL_NUMERIC = (
    "lat", "lon", "elevation", "wind_dir", "wind_speed", "ceiling",
    "visibility", "temp", "dew_point", "pressure",
)

# The five weather measures of the monthly job and the quality code that
# goes with each.
MEASURE_CODES: dict[str, str] = {
    "temp": "temp_q",
    "wind_dir": "wind_dir_q",
    "wind_speed": "wind_speed_q",
    "ceiling": "ceiling_q",
    "visibility": "visibility_q",
}

# Quality codes that mark a reading as erroneous.
BAD_CODES = ("3", "7")

