"""Jobs that read, conform, validate and de-duplicate the raw click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.plans.clock import run_clock
from clickfold.schema import CLICK_COLUMNS, CLICK_SCHEMA
from clickfold.session import new_work_dir
from clickfold.sources.clicks import conform_clicks, ingest_clicks, rejection_reason, write_clicks
from clickfold.sources.tables import read_clicks


def click_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row under the declared schema; mismatching files are rejected."""
    return read_clicks(spark, tables_dir, validate=True)


CLICK_LOG_SCAN_SQL = "SELECT * FROM click_log"


def click_log_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with 64-bit ids and category strings cut to 50 characters."""
    return conform_clicks(read_clicks(spark, tables_dir))


CLICK_LOG_CONFORM_SQL = """
SELECT id, date, urlid, urluserid, left(country, 50) AS country, left(browser, 50) AS browser,
       left(os, 50) AS os, referer FROM click_log
"""

_VALIDITY = """CASE
  WHEN id IS NULL OR date IS NULL OR urlid IS NULL OR urluserid IS NULL THEN 'null_field'
  WHEN id <= 0 OR urlid <= 0 THEN 'bad_id'
  WHEN date < TIMESTAMP '2000-01-01 00:00:00' THEN 'date_too_old'
  WHEN date > TIMESTAMP '2026-01-02 00:00:00' THEN 'date_in_future' END"""


def ingest_to(spark: SparkSession, raw: DataFrame, as_of, out_dir: str) -> tuple[str, str]:
    """Write the conformed log and its quarantine under ``out_dir``; return their paths."""
    valid, rejected = ingest_clicks(raw, as_of)
    log_path, quarantine_path = f"{out_dir}/click_log", f"{out_dir}/quarantine"
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    write_clicks(valid, log_path)
    return log_path, quarantine_path


def click_log_ingest(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Conformed, de-duplicated valid clicks, stored as a table and read back.

    Invalid rows go to a quarantine table beside it with their first failing rule.
    """
    raw = read_clicks(spark, tables_dir, validate=True)
    log_path, _ = ingest_to(spark, raw, run_clock(spark, as_of), new_work_dir(spark, "ingest"))
    return spark.read.schema(CLICK_SCHEMA).parquet(log_path).select(*CLICK_COLUMNS)


CLICK_LOG_INGEST_SQL = f"""
SELECT DISTINCT id, date, urlid, urluserid, left(country, 50) AS country, left(browser, 50) AS browser,
       left(os, 50) AS os, referer FROM click_log WHERE ({_VALIDITY}) IS NULL
"""


def click_log_quarantine(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rejected raw rows, one per click id, with the first failing rule."""
    clicks = read_clicks(spark, tables_dir)
    return (clicks.withColumn("reason", rejection_reason(run_clock(spark, as_of)))
            .where(F.col("reason").isNotNull())
            .select("id", "date", "urlid", "reason")
            .dropDuplicates(["id"]))


CLICK_LOG_QUARANTINE_SQL = f"""
SELECT DISTINCT id, date, urlid, {_VALIDITY} AS reason FROM click_log WHERE ({_VALIDITY}) IS NOT NULL
"""


def duplicate_click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click ids stored more than once, with the number of copies.

    Copies agree on a column when it is NULL in all of them, or set in all of
    them with one value (its minimum equals its maximum). That is one plain
    aggregate per id, partially aggregated before the shuffle.
    """
    clicks = read_clicks(spark, tables_dir)
    others = [c for c in CLICK_COLUMNS if c != "id"]
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in others:
        aggs += [F.count(c).alias(f"n_{c}"), F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    per_id = clicks.groupBy("id").agg(*aggs).where(F.col("copies") > 1)
    agree = [
        (F.col(f"n_{c}") == 0)
        | ((F.col(f"n_{c}") == F.col("copies")) & (F.col(f"lo_{c}") == F.col(f"hi_{c}")))
        for c in others
    ]
    identical = agree[0]
    for a in agree[1:]:
        identical = identical & a
    return per_id.select("id", F.col("copies").cast("int"), identical.alias("identical"))


DUPLICATE_CLICK_REPORT_SQL = """
SELECT id, CAST(count(*) AS INTEGER) AS copies, count(DISTINCT (id, date, urlid, urluserid, country, browser, os, referer)) = 1 AS identical
FROM click_log GROUP BY id HAVING count(*) > 1
"""
