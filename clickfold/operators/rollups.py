"""Time counters: clicks per link per day, month and year.

Inputs are distinct clicks (one row per id). Days are counted from clicks; months
are summed from days and years from months, so the raw rows are aggregated once.
Each bucket carries ``first_id``, its lowest click id, so the owner of the bucket
(``userid``, the ``urluserid`` of that click) survives every roll-up and merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.functions import run_date
from clickfold.schema import DAY, MONTH, TIME_COLUMNS, YEAR
from clickfold.session import cut_lineage

# New day rows are admitted for this many days before the run date.
DAY_ADMIT_DAYS = 30


def daily_counts(clicks: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Clicks per link and calendar day, with the bucket's owner and first id, split by the columns ``by`` if given.

    A plain hash aggregate: partial aggregation before the shuffle absorbs hot
    links, since a link contributes one row per day per task.
    """
    return (
        clicks.groupBy(*by, "urlid", F.to_date("date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.min_by("urluserid", "id").alias("userid"),
            F.min("id").alias("first_id"),
        )
        .withColumn("type", F.lit(DAY))
    )


def _roll(counts: DataFrame, unit: str, type_code: int, by: tuple[str, ...] = ()) -> DataFrame:
    return (
        counts.groupBy(*by, "urlid", F.trunc("date", unit).alias("date"))
        .agg(
            F.sum("clicks").alias("clicks"),
            F.min_by("userid", "first_id").alias("userid"),
            F.min("first_id").alias("first_id"),
        )
        .withColumn("type", F.lit(type_code))
    )


def monthly_counts(daily: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum day counts into months (first day of the month)."""
    return _roll(daily, "month", MONTH, by)


def yearly_counts(monthly: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum month counts into years (January 1)."""
    return _roll(monthly, "year", YEAR, by)


def grains_from_daily(daily: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Day, month and year rows from day counts carrying ``first_id``, split by the columns ``by`` if given."""
    monthly = monthly_counts(daily, by)
    yearly = yearly_counts(monthly, by)
    cols = [*by, *TIME_COLUMNS, "first_id"]
    return daily.select(*cols).unionByName(monthly.select(*cols)).unionByName(yearly.select(*cols))


def time_deltas(clicks: DataFrame) -> DataFrame:
    """Day, month and year counts of a set of distinct clicks, with ``first_id``.

    The day counts are materialised once (they are far smaller than the
    clicks) and months and years are summed from them, so the clicks are
    scanned and exchanged once whatever filters later reach each grain.
    """
    daily = cut_lineage(daily_counts(clicks))
    monthly = monthly_counts(daily)
    yearly = yearly_counts(monthly)
    cols = TIME_COLUMNS + ["first_id"]
    return daily.select(*cols).unionByName(monthly.select(*cols)).unionByName(yearly.select(*cols))


def day_admitted(as_of, admit_days: int = DAY_ADMIT_DAYS):
    """Rows of type other than day, or days on or after ``today - admit_days``."""
    return (F.col("type") != F.lit(DAY)) | (
        F.col("date") >= F.date_sub(run_date(as_of), admit_days)
    )


def all_grains(clicks: DataFrame, as_of, admit_days: int = DAY_ADMIT_DAYS) -> DataFrame:
    """Backfill counters straight from distinct clicks: every year and month,
    and days from ``today - admit_days`` on (future days included)."""
    return time_deltas(clicks).where(day_admitted(as_of, admit_days)).select(*TIME_COLUMNS)
