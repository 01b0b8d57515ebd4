"""Decoding of raw observation lines into typed tables.

All decoders are a single projection of ``substring`` expressions over the
``value`` column, so they pipeline with the scan and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxtwin.functions import parse as P
from wxtwin.functions.layout import BAD_CODES, FIELDS, FULL_LENGTH, MEASURE_CODES

# Columns that identify where a line came from, carried when present.
PROVENANCE = ("member", "line_no", "landed_at")
PROBLEM = "_problem"


def _provenance(df: DataFrame) -> list[str]:
    return [c for c in PROVENANCE if c in df.columns]


def _guard(df: DataFrame, problem: Column, on_malformed: str, what: str) -> DataFrame:
    """Drop the rows with a problem, or fail the job on the first one."""
    if on_malformed == "drop":
        return df.where(problem.isNull())
    if on_malformed == "fail":
        error = F.raise_error(F.concat(F.lit(f"malformed {what}: "), problem))
        return df.where(F.when(problem.isNotNull(), error).isNull())
    raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")


def with_problem(raw: DataFrame) -> DataFrame:
    """``raw`` with what ``line_problem`` finds, for jobs that keep the lines and
    read them several times: the functions below then do not test them again."""
    return raw.withColumn(PROBLEM, P.line_problem("value"))


def _problem(raw: DataFrame) -> Column:
    return F.col(PROBLEM) if PROBLEM in raw.columns else P.line_problem("value")


def malformed_lines(raw: DataFrame) -> DataFrame:
    """Rows whose line the monthly job cannot use, with the first reason:
    'blank', 'short', 'bad_date' or 'bad_number'."""
    keep = _provenance(raw)
    return (
        raw.select(*keep, _problem(raw).alias("reason"), "value")
        .where(F.col("reason").isNotNull())
    )


def decode_observations(raw: DataFrame, on_malformed: str = "fail",
                        bad_codes: tuple[str, ...] = BAD_CODES,
                        extra: tuple[str, ...] = (), with_time: bool = False) -> DataFrame:
    """Decode and mask lines into observations.

    Temperature is in degrees C; direction in degrees; speed in tenths of
    m/s; ceiling and visibility in metres; coordinates in thousandths of a
    degree.  A measure is null at its sentinel or when its quality code is
    in ``bad_codes``; a coordinate is null only at its sentinel.  ``extra``
    names further layout fields to carry as raw text (such as
    ``wban_id``).  ``with_time`` adds ``obs_ts`` (date and HHMM time, null
    when the time is not valid) and ``hour`` (null unless 0-23).
    """
    v = F.col("value")
    checked = _guard(raw, _problem(raw), on_malformed, "line")
    temp = P.masked_measure(v, "temp", bad_codes)
    # the guard has validated the date, so its parts are plain digits
    cols = [
        *_provenance(raw),
        F.substring(v, 16, 4).cast("int").alias("year"),
        F.substring(v, 20, 2).cast("int").alias("month"),
        F.substring(v, 22, 2).cast("int").alias("day"),
        P.fixed(v, "station_id").alias("station_id"),
        (temp / F.lit(10)).cast("double").alias("temp"),
        P.masked_measure(v, "wind_dir", bad_codes).alias("wind_dir"),
        P.masked_measure(v, "wind_speed", bad_codes).alias("wind_speed"),
        P.masked_measure(v, "ceiling", bad_codes).alias("ceiling"),
        P.masked_measure(v, "visibility", bad_codes).alias("visibility"),
        P.int_or_null(v, "lat").alias("lat"),
        P.int_or_null(v, "lon").alias("lon"),
        *[P.fixed(v, name).alias(name) for name in extra],
    ]
    if with_time:
        cols += [P.obs_timestamp(v).alias("obs_ts"), P.obs_hour(v).alias("hour")]
    return checked.select(*cols)


def decode_full_records(raw: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """All 31 fields of each line, numbers as raw integers, sentinels as
    null, no quality masking and no scaling.  ``obs_ts`` joins date and
    time.  Text fields keep their blanks."""
    v = F.col("value")
    problem = F.when(~P.full_record_ok(v), F.lit("not a complete record"))
    checked = _guard(raw, problem, on_malformed, "record")
    cols = [*_provenance(raw)]
    for f in FIELDS:
        if f.name == "obs_date":
            cols.append(P.obs_timestamp(v).alias("obs_ts"))
        elif f.name == "obs_time":
            continue
        elif f.kind == "int":
            cols.append(P.int_or_null(v, f.name).alias(f.name))
        else:
            cols.append(P.text_or_null(v, f.name).alias(f.name))
    return checked.select(*cols)


def select_measure(obs: DataFrame, measure: str,
                   keys: tuple[str, ...] = ("year", "month", "station_id")) -> DataFrame:
    """Rows that carry ``measure``, projected to the keys and that value."""
    return obs.where(F.col(measure).isNotNull()).select(*keys, measure)


def measure_states(raw: DataFrame, bad_codes: tuple[str, ...] = BAD_CODES) -> DataFrame:
    """For each usable line and each of the five measures, whether the
    reading is at its sentinel, flagged by its quality code, or valid."""
    v = F.col("value")
    usable = raw.where(P.is_usable(v))
    states = F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            F.when(P.is_sentinel(v, m), F.lit("sentinel"))
            .when(P.has_bad_code(v, m, bad_codes), F.lit("bad_code"))
            .otherwise(F.lit("valid")).alias("state"),
        )
        for m in MEASURE_CODES
    ])
    return usable.select(
        F.substring(v, 16, 4).cast("int").alias("year"),
        F.substring(v, 20, 2).cast("int").alias("month"),
        F.inline(states),
    )


# Groups of the additional data: name and length of the content that follows it.
GROUPS = {"AA[1-4]": 8, "GF1": 23, "MA1": 12, "MW[1-7]": 3}
# Per value: group, first position in its content, length, missing value, position
# of the quality code, type, and the unit's divisor.
GROUP_VALUES = {
    "precip_hours": ("AA1", 1, 2, "99", 8, "int", 1),
    "precip_mm": ("AA1", 3, 4, "9999", 8, "double", 10),
    "cloud_cover": ("GF1", 1, 2, "99", 5, "int", 1),
    "cloud_base": ("GF1", 12, 5, "99999", 17, "int", 1),
    "altimeter_hpa": ("MA1", 1, 5, "99999", 6, "double", 10),
    "pressure_hpa": ("MA1", 7, 5, "99999", 12, "double", 10),
    "weather_code": ("MW1", 1, 2, None, 3, "string", 1),
}


def decode_additional(raw: DataFrame, bad_codes: tuple[str, ...] = BAD_CODES) -> DataFrame:
    """Precipitation, cloud, pressure and present weather from the groups that
    directly follow the ``ADD`` mark of complete lines; lines without any group
    are left out.

    Reading stops at the first text that is no whole group, such as remarks.  Of
    groups with one name the first counts.  A value is null if its group is
    absent, if it is missing or not all digits, or if its quality code is bad.
    """
    v = F.col("value")
    group = "(?:" + "|".join(f"{name}.{{{length}}}" for name, length in GROUPS.items()) + ")"
    tail = F.regexp_extract(F.substring(v, FULL_LENGTH + 1, 1 << 30), f"(?s)^ADD({group}++)", 1)
    complete = raw.where(P.full_record_ok(v)).select(
        *_provenance(raw), P.text_or_null(v, "station_id").alias("station_id"), P.obs_timestamp(v).alias("obs_ts"),
        F.regexp_extract_all(tail, F.lit(f"(?s){group}"), 0).alias("groups"))

    def value(name: str, at: int, length: int, missing: str | None, code: int, kind: str, unit: int) -> Column:
        content = F.substring(F.get(F.filter("groups", lambda g: g.startswith(name)), F.lit(0)), 4, 1 << 30)
        text = F.substring(content, at, length)
        good = text.rlike("^[0-9]+$") & ~F.substring(content, code, 1).isin(*bad_codes)
        text = F.when(good & (text != missing) if missing else good, text)
        return (text.cast(kind) / unit if unit > 1 else text.cast(kind))

    return complete.where(F.size("groups") > 0).select(
        *_provenance(raw), "station_id", "obs_ts", *[value(*spec).alias(c) for c, spec in GROUP_VALUES.items()])
