"""Jobs over the stored counters, dictionaries and run ledger alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.operators.dictionaries import decode_counts
from clickfold.operators.merge import combine_repeats
from clickfold.operators.retention import expire_days, expire_months
from clickfold.plans.clock import run_clock
from clickfold.functions import run_date
from clickfold.schema import CATEGORY_KEY, TIME_COLUMNS
from clickfold.sources.tables import (
    read_category_counters,
    read_dictionaries,
    read_ledger,
    read_time_counters,
)


def expire_daily(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored counters without day rows older than 62 days before the run date."""
    return expire_days(read_time_counters(spark, tables_dir), run_clock(spark, as_of))


EXPIRE_DAILY_SQL = "SELECT * FROM link_counts WHERE NOT (type = 1 AND date < DATE '2025-10-31')"


def expire_monthly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored counters without month rows older than 25 months before the run date."""
    return expire_months(read_time_counters(spark, tables_dir), run_clock(spark, as_of))


EXPIRE_MONTHLY_SQL = "SELECT * FROM link_counts WHERE NOT (type = 2 AND date < DATE '2023-12-01')"


def stored_counter_anomalies(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored time counter keys breaking the table's rules, with the first issue."""
    today = run_date(run_clock(spark, as_of))
    keys = read_time_counters(spark, tables_dir).groupBy("urlid", "type", "date").agg(
        F.count(F.lit(1)).cast("int").alias("rows")
    )
    t, d = F.col("type"), F.col("date")
    issue = (
        F.when(~t.isin(1, 2, 3), "bad_type")
        .when(F.col("rows") > 1, "repeated_key")
        .when(((t == 2) & (F.dayofmonth(d) != 1)) | ((t == 3) & (F.dayofyear(d) != 1)), "misaligned")
        .when((t == 1) & (d < F.date_sub(today, 62)), "expired_day")
        .when((t == 2) & (d < F.add_months(today, -25)), "expired_month")
    )
    return keys.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "urlid", "type", "date", "issue", "rows"
    )


STORED_COUNTER_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT urlid, type, date, CASE
    WHEN type NOT IN (1, 2, 3) THEN 'bad_type'
    WHEN count(*) > 1 THEN 'repeated_key'
    WHEN (type = 2 AND day(date) <> 1) OR (type = 3 AND dayofyear(date) <> 1) THEN 'misaligned'
    WHEN type = 1 AND date < DATE '2025-10-31' THEN 'expired_day'
    WHEN type = 2 AND date < DATE '2023-12-01' THEN 'expired_month' END AS issue,
    CAST(count(*) AS INTEGER) AS rows
  FROM link_counts GROUP BY urlid, type, date) WHERE issue IS NOT NULL
"""


def day_month_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored day counters summed per month against the stored month counter."""
    stored = read_time_counters(spark, tables_dir)
    days = stored.where(F.col("type") == 1).groupBy(
        "urlid", F.trunc("date", "month").alias("month")
    ).agg(F.sum("clicks").alias("day_sum"))
    months = stored.where(F.col("type") == 2).groupBy("urlid", F.col("date").alias("month")).agg(
        F.sum("clicks").alias("month_clicks")
    )
    return days.join(months, ["urlid", "month"], "left").select(
        "urlid", "month", "day_sum", "month_clicks",
        (F.col("month_clicks") - F.col("day_sum")).alias("gap"),
    )


DAY_MONTH_RECONCILE_SQL = """
WITH d AS (SELECT urlid, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(clicks) AS BIGINT) AS day_sum
           FROM link_counts WHERE type = 1 GROUP BY 1, 2),
m AS (SELECT urlid, date AS month, CAST(sum(clicks) AS BIGINT) AS month_clicks FROM link_counts WHERE type = 2 GROUP BY 1, 2)
SELECT d.urlid, d.month, d.day_sum, m.month_clicks, m.month_clicks - d.day_sum AS gap
FROM d LEFT JOIN m ON d.urlid = m.urlid AND d.month = m.month
"""


def site_monthly_totals_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-wide clicks and links per month from the stored month counters."""
    months = read_time_counters(spark, tables_dir).where(F.col("type") == 2)
    return months.groupBy(F.col("date").alias("month")).agg(
        F.sum("clicks").alias("clicks"), F.count_distinct("urlid").alias("links")
    )


SITE_MONTHLY_TOTALS_STORED_SQL = """
SELECT date AS month, CAST(sum(clicks) AS BIGINT) AS clicks, count(DISTINCT urlid) AS links
FROM link_counts WHERE type = 2 GROUP BY date
"""


def owner_totals_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time clicks and links per owner from the stored year counters."""
    years = read_time_counters(spark, tables_dir).where(F.col("type") == 3)
    return years.groupBy("userid").agg(
        F.sum("clicks").alias("clicks"), F.count_distinct("urlid").alias("links"),
        F.min("date").alias("first_year"), F.max("date").alias("last_year"),
    )


OWNER_TOTALS_STORED_SQL = """
SELECT userid, CAST(sum(clicks) AS BIGINT) AS clicks, count(DISTINCT urlid) AS links,
       min(date) AS first_year, max(date) AS last_year
FROM link_counts WHERE type = 3 GROUP BY userid
"""


def category_counts_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored category counters with dictionary names in place of ids."""
    counts = combine_repeats(read_category_counters(spark, tables_dir), CATEGORY_KEY)
    return decode_counts(counts, read_dictionaries(spark, tables_dir)).select(
        "dim", "urlid", "catid", "name", "userid", "clicks"
    )


CATEGORY_COUNTS_DECODED_SQL = """
WITH s AS (SELECT dim, urlid, catid, CAST(sum(clicks) AS BIGINT) AS clicks, min(userid) AS userid
           FROM link_category_counts GROUP BY 1, 2, 3),
n AS (SELECT DISTINCT dim, id, name FROM category_names)
SELECT s.dim, s.urlid, s.catid, n.name, s.userid, s.clicks
FROM s LEFT JOIN n ON n.dim = s.dim AND n.id = s.catid
"""


def run_ledger_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of runs: runs, failed statements, stalled runs and checkpoint progress.

    The ledger holds one row per scheduled run, so the ordered window over it
    is small.
    """
    ledger = read_ledger(spark, tables_dir)
    advance = F.col("last_statid") - F.lag("last_statid").over(Window.orderBy("id"))
    runs = ledger.withColumn("advance", advance)
    return runs.groupBy(F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.count(F.when(F.col("errors") > 0, 1)).cast("int").alias("runs_with_errors"),
        F.sum("errors").cast("long").alias("errors"),
        F.count(F.when(F.col("advance") == 0, 1)).cast("int").alias("stalled"),
        F.sum("advance").cast("long").alias("advance"),
        F.max("last_statid").alias("checkpoint"),
    )


RUN_LEDGER_HEALTH_SQL = """
WITH r AS (SELECT *, last_statid - lag(last_statid) OVER (ORDER BY id) AS advance FROM run_ledger)
SELECT CAST(date AS DATE) AS day, CAST(count(*) AS INTEGER) AS runs,
       CAST(count(*) FILTER (WHERE errors > 0) AS INTEGER) AS runs_with_errors,
       CAST(sum(errors) AS BIGINT) AS errors, CAST(count(*) FILTER (WHERE advance = 0) AS INTEGER) AS stalled,
       CAST(sum(advance) AS BIGINT) AS advance, max(last_statid) AS checkpoint
FROM r GROUP BY CAST(date AS DATE)
"""
