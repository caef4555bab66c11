"""Retention: expiring stored counters, purging counted raw rows, trimming the ledger.

A delete is a filter that returns the surviving rows; inputs are never altered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.functions import ntz, run_date
from clickfold.schema import DAY, LEDGER_COLUMNS, MONTH
from clickfold.session import rows_frame

# Day rows are kept this many days before the run date, month rows this many
# calendar months; year and category rows never expire.
DAY_KEEP_DAYS = 62
MONTH_KEEP_MONTHS = 25
# Ledger rows older than this many days are trimmed (the newest always stays).
LEDGER_KEEP_DAYS = 30


def expire_days(counts: DataFrame, as_of, keep_days: int = DAY_KEEP_DAYS) -> DataFrame:
    """Drop day rows dated strictly before ``today - keep_days``."""
    cutoff = F.date_sub(run_date(as_of), keep_days)
    return counts.where(~((F.col("type") == F.lit(DAY)) & (F.col("date") < cutoff)))


def expire_months(counts: DataFrame, as_of, keep_months: int = MONTH_KEEP_MONTHS) -> DataFrame:
    """Drop month rows dated strictly before ``today - keep_months`` months.

    The cutoff is not aligned to month starts: on the 1st it keeps one more
    bucket than on other days.
    """
    cutoff = F.add_months(run_date(as_of), -keep_months)
    return counts.where(~((F.col("type") == F.lit(MONTH)) & (F.col("date") < cutoff)))


def expire_counters(counts: DataFrame, as_of, keep_days: int = DAY_KEEP_DAYS,
                    keep_months: int = MONTH_KEEP_MONTHS) -> DataFrame:
    return expire_months(expire_days(counts, as_of, keep_days), as_of, keep_months)


def purge_through(clicks: DataFrame, last_id: int | None) -> DataFrame:
    """Surviving raw rows after deleting every id up to ``last_id``.

    The predicate is on the stored id, so it reaches the Parquet reader.
    """
    if last_id is None:
        return clicks
    return clicks.where(F.col("id") > F.lit(int(last_id)))


def append_ledger(ledger: DataFrame, run_id: int, checkpoint: int, as_of, errors: int = 0) -> DataFrame:
    """The ledger with this run's row appended."""
    return append_runs(ledger, run_id, [checkpoint], as_of, errors)


def append_runs(ledger: DataFrame, first_id: int, checkpoints: list[int], as_of, errors: int = 0) -> DataFrame:
    """The ledger with one row for each of several runs, numbered from ``first_id``."""
    rows = rows_frame(ledger.sparkSession, list(enumerate(checkpoints, first_id)), "id long, last_statid long")
    return ledger.select(*LEDGER_COLUMNS).unionByName(
        rows.select("id", "last_statid", ntz(as_of).alias("date"), F.lit(int(errors)).cast("short").alias("errors"))
    )


def trim_ledger(ledger: DataFrame, as_of, newest_id: int, keep_days: int = LEDGER_KEEP_DAYS) -> DataFrame:
    """Drop rows dated before midnight ``keep_days`` before the run date.

    The row ``newest_id`` (the run just recorded) is always kept, so the
    checkpoint never disappears however long the log stays empty.
    """
    cutoff = F.to_timestamp_ntz(F.date_sub(run_date(as_of), keep_days))
    return ledger.where((F.col("date") >= cutoff) | (F.col("id") == F.lit(int(newest_id))))
