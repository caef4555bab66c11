"""Jobs that need to know when each click arrived, not only when it was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.functions import run_date
from clickfold.operators.categories import link_counts_one_pass, narrow_for_counting
from clickfold.operators.retention import append_ledger, expire_counters
from clickfold.operators.rollups import DAY_ADMIT_DAYS
from clickfold.plans.clock import run_clock
from clickfold.plans.pipelines import first_categories
from clickfold.schema import DAY, LEDGER_SCHEMA, MONTH, TIME_COLUMNS, YEAR
from clickfold.session import new_work_dir, rows_frame
from clickfold.sources.clicks import distinct_clicks
from clickfold.sources.store import RollupState, RollupStore
from clickfold.sources.tables import read_arrivals, read_clicks


def with_arrival(clicks: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Distinct clicks with ``arrived``, the day of their receipt, NULL without a record.

    Both sides are laid out by click id, which the de-duplication needs anyway,
    so the log is exchanged once and no link can skew the join.
    """
    days = arrivals.select("id", F.to_date("arrived").alias("arrived"))
    return distinct_clicks(clicks).join(days, "id", "left")


def counters_by_arrival(daily: DataFrame, admit_days: int = DAY_ADMIT_DAYS) -> DataFrame:
    """Time counters as runs on every day would have built them, each counting the clicks that arrived that day.

    ``daily`` has day counts split by ``arrived``. Such runs add to an existing
    row whatever its age, but create a day row only for the last ``admit_days``
    days. Arrival days only rise, so a day row exists exactly if its first
    clicks came in time, and one ordered aggregate replaces the runs. The owner
    is that of the lowest id among the clicks that created the row.
    """
    first = F.struct("arrived", "first_id", "userid")
    days = daily.groupBy("urlid", "date").agg(F.sum("clicks").alias("clicks"), F.min(first).alias("first"))
    grains = [days.where(F.col("first.arrived") <= F.date_add("date", admit_days)).withColumn("type", F.lit(DAY))]
    finer = days
    for unit, code in (("month", MONTH), ("year", YEAR)):
        finer = finer.groupBy("urlid", F.trunc("date", unit).alias("date")).agg(F.sum("clicks").alias("clicks"), F.min("first").alias("first"))
        grains.append(finer.withColumn("type", F.lit(code)))
    return grains[0].unionByName(grains[1]).unionByName(grains[2]).withColumn("userid", F.col("first.userid")).select(*TIME_COLUMNS)


def time_counters_rebuild(spark: SparkSession, tables_dir: str, as_of=None, state_dir: str | None = None) -> DataFrame:
    """Rebuild the stored state from the whole log as daily runs up to ``as_of`` would have left it.

    Use it when counters were lost or damaged: a plain backfill counts late
    clicks on days that no run would have opened for them. Clicks without an
    arrival record count as received on their own day; those received on the
    day of ``as_of`` or later are left to the next runs. The counters are
    stored with dictionaries, category counters and the highest id counted, so
    the next scheduled run can continue from ``state_dir``.
    """
    as_of = run_clock(spark, as_of)
    clicks = with_arrival(narrow_for_counting(read_clicks(spark, tables_dir)), read_arrivals(spark, tables_dir))
    arrived = clicks.withColumn("arrived", F.coalesce("arrived", F.to_date("date"))).where(F.col("arrived") < run_date(as_of))
    daily, per_link = link_counts_one_pass(arrived, by=("arrived",))
    time = expire_counters(counters_by_arrival(daily), as_of)
    counts, dictionaries = first_categories(per_link)
    checkpoint = arrived.agg(F.max("id")).first()[0]
    ledger = rows_frame(spark, [], LEDGER_SCHEMA)
    if checkpoint is not None:
        ledger = append_ledger(ledger, 1, checkpoint, as_of)
    store = RollupStore(spark, f"{state_dir or new_work_dir(spark, 'rebuild')}/state")
    store.commit(RollupState(time, counts, dictionaries, ledger), applied_through=checkpoint)
    return store.read().time_counters


_ARRIVED = """c AS (SELECT id, any_value(date) AS date, any_value(urlid) AS urlid, any_value(urluserid) AS urluserid FROM click_log GROUP BY id),
a AS (SELECT c.*, CAST(arrived AS DATE) AS day FROM c LEFT JOIN click_arrivals USING (id))"""

TIME_COUNTERS_REBUILD_SQL = f"""WITH {_ARRIVED},
k AS (SELECT id, urlid, urluserid, CAST(date AS DATE) AS d, coalesce(day, CAST(date AS DATE)) AS day FROM a),
g AS (SELECT *, 1 AS type, d AS date FROM k UNION ALL SELECT *, 2, CAST(date_trunc('month', d) AS DATE) FROM k
      UNION ALL SELECT *, 3, CAST(date_trunc('year', d) AS DATE) FROM k)
SELECT CAST(arg_min(urluserid, (day, id)) AS INTEGER) AS userid, urlid, type, date, count(*) AS clicks
FROM g WHERE day < DATE '2026-01-01' GROUP BY urlid, type, date
HAVING (type <> 1 OR min(day) <= date + 30 AND date >= DATE '2025-10-31') AND (type <> 2 OR date >= DATE '2023-12-01')"""


def click_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clicks arrive how many days late, and how many each limit on lateness would turn away.

    Answers what the limit for opening late day counters costs: with a limit of
    ``delay_days``, the ``slower`` clicks no longer open a day.
    """
    clicks = with_arrival(read_clicks(spark, tables_dir).select("id", "date"), read_arrivals(spark, tables_dir))
    delays = clicks.groupBy(F.date_diff("arrived", F.to_date("date")).alias("delay_days")).agg(F.count(F.lit(1)).alias("clicks"))
    # One row for each delay in days, summed from the slow end.
    slower = Window.partitionBy(F.isnull("delay_days")).orderBy(F.desc("delay_days")).rowsBetween(Window.unboundedPreceding, -1)
    return delays.withColumn("slower", F.when(F.col("delay_days").isNotNull(), F.coalesce(F.sum("clicks").over(slower), F.lit(0))))


CLICK_DELAY_PROFILE_SQL = f"""WITH {_ARRIVED},
h AS (SELECT CAST(day - CAST(date AS DATE) AS INTEGER) AS delay_days, count(*) AS clicks FROM a GROUP BY 1)
SELECT delay_days, clicks, CASE WHEN delay_days IS NOT NULL THEN
       CAST(coalesce((SELECT sum(clicks) FROM h s WHERE s.delay_days > h.delay_days), 0) AS BIGINT) END AS slower FROM h"""
