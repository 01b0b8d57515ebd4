"""Shared pieces of the end-to-end jobs: where jobs write, and the decoded
and summarised forms of the raw lines that most jobs start from."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxtwin.operators.decode import decode_observations
from wxtwin.operators.summary import monthly_summary
from wxtwin.sources.store import shared_dir, stored
from wxtwin.sources.tables import read_table, spread


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/wxtwin/{name}-{uuid.uuid4().hex[:12]}"


def run_label(first_year: int | None, last_year: int | None) -> str:
    """Label of a summary run: one year, a range, or all years."""
    if first_year is None and last_year is None:
        return "all"
    if last_year is None or first_year == last_year:
        return str(first_year)
    if first_year is None:
        return f"until-{last_year}"
    return f"{first_year}-{last_year}"


def run_start() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d-%H-%M-%S")


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw line table, spread over the session's cores when it is
    stored in fewer pieces than that."""
    return spread(read_table(spark, tables_dir, "surface_lines"))


def observations(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = (),
                 with_time: bool = False) -> DataFrame:
    """Decoded and masked observations, malformed lines left out."""
    return decode_observations(raw_lines(spark, tables_dir), on_malformed="drop", extra=extra,
                               with_time=with_time)


def in_years(df: DataFrame, first_year: int | None, last_year: int | None) -> DataFrame:
    if first_year is not None:
        df = df.where(F.col("year") >= first_year)
    if last_year is not None or first_year is not None:
        df = df.where(F.col("year") <= (last_year if last_year is not None else first_year))
    return df


def summary(spark: SparkSession, tables_dir: str, first_year: int | None = None,
            last_year: int | None = None) -> DataFrame:
    """Monthly summary (malformed lines dropped) for all years or a range."""
    return monthly_summary(in_years(observations(spark, tables_dir), first_year, last_year))


def summary_months(spark: SparkSession, tables_dir: str, months) -> DataFrame:
    """Monthly summary restricted to some (year, month) pairs.

    The month filter sits on the grouping keys, so Catalyst applies it to
    the decoded lines before the aggregation.  The result is small and
    stored, because searches read it more than once.
    """
    obs = observations(spark, tables_dir)
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return stored(monthly_summary(obs.where(cond)))
