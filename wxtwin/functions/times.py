"""Arithmetic on zone-less timestamps that does not depend on the session
time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp read as
    UTC.  The value is rebuilt from its own fields, so a session time zone
    with daylight-saving gaps cannot shift it."""
    return F.unix_micros(F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        F.extract(F.lit("SECOND"), ts), F.lit("UTC")))


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``."""
    return ((epoch_micros(end) - epoch_micros(start)) / F.lit(60_000_000)).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Hours, with fractions, from ``start`` to ``end``."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(3.6e9)
