"""Column expressions that slice, validate and mask fixed-width lines.

Everything here builds plain Spark ``Column`` expressions, so the decoding
runs inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxtwin.functions.layout import (
    BAD_CODES,
    BY_NAME,
    FULL_LENGTH,
    FULL_NUMERIC,
    MEASURE_CODES,
    MIN_SUMMARY_LENGTH,
    SUMMARY_NUMERIC,
)

# Reasons a line cannot be used by the monthly job, in the order they are
# tested; the first that applies is reported.
REASONS = ("blank", "short", "bad_date", "bad_number")


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def fixed(value: Column | str, name: str) -> Column:
    """Text of one layout field."""
    f = BY_NAME[name]
    return F.substring(_col(value), f.pos, f.length)


def numeric_fields_regex(names: tuple[str, ...]) -> str:
    """One anchored regex that accepts a line whose listed fields are each
    an optional sign followed by digits, filling the whole field width.

    Checking all fields with a single pattern costs one regex match per
    line instead of one per field.
    """
    fields = sorted((BY_NAME[n] for n in names), key=lambda f: f.pos)
    parts = ["(?s)^"]
    cursor = 1
    for f in fields:
        gap = f.pos - cursor
        if gap:
            parts.append(f".{{{gap}}}")
        parts.append(f"(?:[+-][0-9]{{{f.length - 1}}}|[0-9]{{{f.length}}})")
        cursor = f.end + 1
    return "".join(parts)


SUMMARY_NUMERIC_REGEX = numeric_fields_regex(SUMMARY_NUMERIC)
FULL_NUMERIC_REGEX = numeric_fields_regex(FULL_NUMERIC)


def _digits(value: Column | str, pos: int, length: int) -> Column:
    return F.substring(_col(value), pos, length).cast("int")


def obs_date(value: Column | str) -> Column:
    """Observation date from positions 16-23, null unless a real date.

    It is made from its numbers, which takes far less time than a date pattern.
    """
    midnight = F.try_make_timestamp_ntz(_digits(value, 16, 4), _digits(value, 20, 2), _digits(value, 22, 2),
                                        F.lit(0), F.lit(0), F.lit(0))
    return F.when(fixed(value, "obs_date").rlike("^[0-9]{8}$"), midnight.cast("date"))


def line_problem(value: Column | str) -> Column:
    """Why the monthly job cannot use a line, or null when it can."""
    v = _col(value)
    return (
        F.when(v.rlike(r"^\s*$"), F.lit("blank"))
        .when(F.char_length(v) < MIN_SUMMARY_LENGTH, F.lit("short"))
        .when(obs_date(v).isNull(), F.lit("bad_date"))
        .when(~v.rlike(SUMMARY_NUMERIC_REGEX), F.lit("bad_number"))
    )


def is_usable(value: Column | str) -> Column:
    """True for lines the monthly job decodes."""
    return line_problem(value).isNull()


def obs_hour(value: Column | str) -> Column:
    text = F.substring(_col(value), 24, 2)
    hour = F.when(text.rlike("^[0-9]{2}$"), text.cast("int"))
    return F.when(hour.between(0, 23), hour)


def obs_timestamp(value: Column | str) -> Column:
    """Observation date and time as a timestamp without zone, null when the
    date or the HHMM time is not valid."""
    text = F.substring(_col(value), 16, 12)
    return F.when(
        text.rlike("^[0-9]{8}(?:[01][0-9]|2[0-3])[0-5][0-9]$"),
        F.try_make_timestamp_ntz(_digits(value, 16, 4), _digits(value, 20, 2), _digits(value, 22, 2),
                                 _digits(value, 24, 2), _digits(value, 26, 2), F.lit(0)),
    )


def full_record_ok(value: Column | str) -> Column:
    """True for lines the full 31-field decoder keeps."""
    v = _col(value)
    return (
        (F.char_length(v) >= FULL_LENGTH)
        & obs_timestamp(v).isNotNull()
        & v.rlike(FULL_NUMERIC_REGEX)
    )


def raw_int(value: Column | str, name: str) -> Column:
    """Integer value of a numeric field; the caller has validated it."""
    return fixed(value, name).cast("int")


def int_or_null(value: Column | str, name: str) -> Column:
    """Integer value of a numeric field, null when its text is the
    sentinel."""
    return F.when(~is_sentinel(value, name), raw_int(value, name))


def text_or_null(value: Column | str, name: str) -> Column:
    """Text of a field, null when it equals its sentinel."""
    text = fixed(value, name)
    sentinel = BY_NAME[name].sentinel
    if sentinel is None:
        return text
    return F.when(text != F.lit(sentinel), text)


def masked_measure(value: Column | str, name: str, bad_codes=BAD_CODES) -> Column:
    """Integer reading of a measure, null at its sentinel or when its
    quality code marks it erroneous."""
    code = fixed(value, MEASURE_CODES[name])
    return F.when(~code.isin(*bad_codes), int_or_null(value, name))


def is_sentinel(value: Column | str, name: str) -> Column:
    return fixed(value, name) == F.lit(BY_NAME[name].sentinel)


def has_bad_code(value: Column | str, name: str, bad_codes=BAD_CODES) -> Column:
    return fixed(value, MEASURE_CODES[name]).isin(*bad_codes)


def strip_blanks(text: Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def pad_station_id(text: Column) -> Column:
    """Left-pad a station id with zeros to six characters, never cutting a
    longer one."""
    return F.when(F.char_length(text) >= 6, text).otherwise(F.lpad(text, 6, "0"))


def number_to_station_id(number: Column) -> Column:
    """Station id from a number whose leading zeros were lost."""
    return pad_station_id(number.cast("decimal(20,0)").cast("long").cast("string"))


# English month names, January first; their index plus one is the month.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def month_number(text: Column) -> Column:
    """Month 1-12 from a name in any case or a number, surrounding blanks
    ignored; null when unreadable."""
    t = F.lower(strip_blanks(text))
    by_name = F.array_position(F.array(*[F.lit(n) for n in MONTH_NAMES]), t).cast("int")
    as_number = F.when(t.rlike("^[0-9]{1,2}$"), t.cast("int"))
    m = F.when(by_name > 0, by_name).otherwise(as_number)
    return F.when(m.between(1, 12), m)
