"""Reports over the raw log and the link table for the admin and statistics pages.

Rows sharing a click id count once everywhere. Distinct counts are taken in
two steps (first on the finer key, then on the report key), which keeps every
shuffle partially aggregated and avoids duplicating rows for several distinct
aggregates at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.functions import ntz, run_date
from clickfold.operators.categories import (
    narrow_for_counting,
    canonical_names,
    category_counts,
    category_rows,
    spelling_totals,
)
from clickfold.operators.joins import salted_join
from clickfold.plans.clock import run_clock
from clickfold.plans.sqlparts import category_rows as category_rows_sql
from clickfold.session import cut_lineage
from clickfold.sources.clicks import distinct_clicks
from clickfold.sources.tables import read_clicks, read_ledger, read_links, read_time_counters

_DISTINCT = "WITH c AS (SELECT DISTINCT * FROM click_log)\n"


def _clicks(spark, tables_dir, cols):
    """Distinct clicks with only ``cols``; category values are cut before the shuffle."""
    return distinct_clicks(narrow_for_counting(read_clicks(spark, tables_dir)).select(*cols))


def site_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-wide clicks, active links and owners per calendar day."""
    clicks = _clicks(spark, tables_dir, ["id", "date", "urlid", "urluserid"])
    fine = clicks.groupBy(F.to_date("date").alias("day"), "urlid", "urluserid").agg(
        F.count(F.lit(1)).alias("n")
    )
    return fine.groupBy("day").agg(
        F.sum("n").alias("clicks"), F.count_distinct("urlid").alias("links"),
        F.count_distinct("urluserid").alias("owners"),
    )


SITE_DAILY_TOTALS_SQL = _DISTINCT + """
SELECT CAST(date AS DATE) AS day, CAST(count(*) AS BIGINT) AS clicks, count(DISTINCT urlid) AS links,
       count(DISTINCT urluserid) AS owners FROM c GROUP BY 1
"""


def owner_daily_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and links per owner carried by the click and calendar day."""
    clicks = _clicks(spark, tables_dir, ["id", "date", "urlid", "urluserid"])
    fine = clicks.groupBy(F.col("urluserid").alias("userid"), F.to_date("date").alias("day"), "urlid").agg(
        F.count(F.lit(1)).alias("n")
    )
    return fine.groupBy("userid", "day").agg(
        F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("links")
    )


OWNER_DAILY_CLICKS_SQL = _DISTINCT + """
SELECT urluserid AS userid, CAST(date AS DATE) AS day, CAST(count(*) AS BIGINT) AS clicks,
       count(DISTINCT urlid) AS links FROM c GROUP BY 1, 2
"""


def owner_change_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links whose clicks carry several owners, or one the link table no longer has."""
    clicks = _clicks(spark, tables_dir, ["id", "urlid", "urluserid"])
    owners = clicks.groupBy("urlid", "urluserid").agg(F.min("id").alias("first_id"))
    per_link = owners.groupBy("urlid").agg(
        F.count(F.lit(1)).cast("int").alias("owners"),
        F.min_by("urluserid", "first_id").alias("first_owner"),
        F.min("urluserid").alias("_lo"), F.max("urluserid").alias("_hi"),
    )
    links = read_links(spark, tables_dir).select("urlid", F.col("userid").alias("current_owner"))
    joined = per_link.join(links, "urlid", "left")
    differs = F.col("current_owner").isNotNull() & (
        (F.col("_lo") != F.col("current_owner")) | (F.col("_hi") != F.col("current_owner"))
    )
    return joined.where((F.col("owners") > 1) | differs).select(
        "urlid", "owners", "first_owner", "current_owner"
    )


OWNER_CHANGE_LINKS_SQL = _DISTINCT + """
, p AS (SELECT urlid, CAST(count(DISTINCT urluserid) AS INTEGER) AS owners, arg_min(urluserid, id) AS first_owner,
              min(urluserid) AS lo, max(urluserid) AS hi FROM c GROUP BY urlid)
SELECT p.urlid, p.owners, p.first_owner, s.userid AS current_owner
FROM p LEFT JOIN short_links s ON s.urlid = p.urlid
WHERE p.owners > 1 OR (s.userid IS NOT NULL AND (p.lo <> s.userid OR p.hi <> s.userid))
"""


# Largest id span of one scan block. Click ids are distinct after de-duplication,
# so no block's ordered window holds more rows than this, however large the log.
LATE_BLOCK_IDS = 1_000_000


def late_click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks dated more than a day before the newest click that arrived earlier.

    ``seen`` is a running maximum in id order. It is computed as a parallel
    prefix scan: ids are cut into equal id blocks, each block's maximum date is
    taken, a prefix over the (few) block maxima gives what arrived before each
    block, and a window inside each block finishes the scan.
    """
    clicks = _clicks(spark, tables_dir, ["id", "urlid", "date"])
    lo, hi = clicks.agg(F.min("id"), F.max("id")).first()
    if lo is None:
        return clicks.select("id", "urlid", "date", F.col("date").alias("seen"),
                             F.lit(0).alias("lag_days")).limit(0)
    span = hi - lo + 1
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")) * 4, -(-span // LATE_BLOCK_IDS))
    width = max(1, -(-span // blocks))
    tagged = clicks.withColumn("block", F.floor((F.col("id") - F.lit(lo)) / F.lit(width)))
    before = cut_lineage(tagged.groupBy("block").agg(F.max("date").alias("bmax")).withColumn(
        "prior", F.max("bmax").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    ).select("block", "prior"))
    inside = Window.partitionBy("block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    scanned = tagged.withColumn("inblock", F.max("date").over(inside)).join(before, ["block"])
    seen = F.greatest(F.col("inblock"), F.col("prior"))
    lag = F.timestamp_diff("MICROSECOND", F.col("date"), F.col("seen"))
    day = F.lit(86_400_000_000)
    return (scanned.withColumn("seen", seen).withColumn("_lag", lag)
            .where(F.col("_lag") > day)
            .select("id", "urlid", "date", "seen", F.floor(F.col("_lag") / day).cast("int").alias("lag_days")))


LATE_CLICK_REPORT_SQL = """
WITH c AS (SELECT DISTINCT id, urlid, date FROM click_log),
s AS (SELECT *, max(date) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM c)
SELECT id, urlid, date, seen, CAST(floor(epoch_us(seen - date) / 86400000000) AS INTEGER) AS lag_days
FROM s WHERE epoch_us(seen - date) > 86400000000
"""


def top_links_recent(spark: SparkSession, tables_dir: str, as_of=None, n: int = 100, days: int = 30) -> DataFrame:
    """The ``n`` most clicked links in the ``days`` before the run, with rank.

    A top-k: each task keeps its best ``n`` and only those are merged.
    """
    as_of = run_clock(spark, as_of)
    end = ntz(as_of)
    start = F.to_timestamp_ntz(F.date_sub(run_date(as_of), days))
    clicks = read_clicks(spark, tables_dir).select("id", "date", "urlid").where(
        (F.col("date") >= start) & (F.col("date") < end)
    )
    per_link = distinct_clicks(clicks).groupBy("urlid").agg(F.count(F.lit(1)).alias("clicks"))
    top = per_link.orderBy(F.col("clicks").desc(), F.col("urlid").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("clicks").desc(), F.col("urlid").asc())).cast("int"))
    ranked = cut_lineage(ranked)
    # Only the ``n`` ranked links are looked up; the other links are never exchanged.
    links = read_links(spark, tables_dir).select("urlid", "alias").join(F.broadcast(ranked.select("urlid")), "urlid", "left_semi")
    return ranked.join(links, "urlid", "left").select("rank", "urlid", "alias", "clicks")


TOP_LINKS_RECENT_SQL = """
WITH c AS (SELECT DISTINCT id, urlid FROM click_log
           WHERE date >= TIMESTAMP '2025-12-02 00:00:00' AND date < TIMESTAMP '2026-01-01 00:00:00'),
p AS (SELECT urlid, CAST(count(*) AS BIGINT) AS clicks FROM c GROUP BY urlid),
r AS (SELECT CAST(row_number() OVER (ORDER BY clicks DESC, urlid) AS INTEGER) AS rank, urlid, clicks FROM p)
SELECT r.rank, r.urlid, s.alias, r.clicks FROM r LEFT JOIN short_links s USING (urlid) WHERE r.rank <= 100
"""


def top_referrers_per_link(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each link's ``k`` leading referrer origins by all-time clicks.

    The rank filter lets Spark keep only the top ``k`` per link in each task
    before the shuffle, so a hot link with many origins stays cheap.
    """
    clicks = _clicks(spark, tables_dir, ["id", "urlid", "urluserid", "referer"])
    counts = category_counts(clicks, dims=("referrer",))
    order = Window.partitionBy("urlid").orderBy(F.col("clicks").desc(), F.col("name").asc())
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k).select("urlid", "rank", "name", "clicks"))


TOP_REFERRERS_PER_LINK_SQL = f"""WITH c AS (SELECT DISTINCT * FROM click_log),
{category_rows_sql()},
names AS (SELECT dim, fkey, arg_min(value, id) AS name FROM k GROUP BY dim, fkey),
p AS (SELECT k.urlid, n.name, CAST(count(*) AS BIGINT) AS clicks FROM k JOIN names n USING (dim, fkey)
      WHERE k.dim = 'referrer' GROUP BY k.urlid, n.name),
r AS (SELECT urlid, CAST(row_number() OVER (PARTITION BY urlid ORDER BY clicks DESC, name) AS INTEGER) AS rank,
             name, clicks FROM p)
SELECT * FROM r WHERE rank <= 3"""


def country_share_per_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each link's click share by country among clicks with a known country."""
    clicks = _clicks(spark, tables_dir, ["id", "urlid", "urluserid", "country"])
    counts = category_counts(clicks, dims=("country",))
    totals = counts.groupBy("urlid").agg(F.sum("clicks").alias("_total"))
    return counts.join(totals, "urlid").select(
        "urlid", "name", "clicks", (F.col("clicks") / F.col("_total")).alias("share")
    )


COUNTRY_SHARE_PER_LINK_SQL = f"""WITH c AS (SELECT DISTINCT * FROM click_log),
{category_rows_sql()},
names AS (SELECT dim, fkey, arg_min(value, id) AS name FROM k GROUP BY dim, fkey),
p AS (SELECT k.urlid, n.name, CAST(count(*) AS BIGINT) AS clicks FROM k JOIN names n USING (dim, fkey)
      WHERE k.dim = 'country' GROUP BY k.urlid, n.name)
SELECT urlid, name, clicks, clicks / sum(clicks) OVER (PARTITION BY urlid) AS share FROM p"""


def link_click_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known link: owner, alias, clicks, first and last click and active days."""
    clicks = _clicks(spark, tables_dir, ["id", "date", "urlid"])
    days = clicks.groupBy("urlid", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi")
    )
    per_link = days.groupBy("urlid").agg(
        F.sum("n").alias("clicks"), F.min("lo").alias("first_click"),
        F.max("hi").alias("last_click"), F.count(F.lit(1)).cast("int").alias("active_days"),
    )
    links = read_links(spark, tables_dir).select("urlid", "userid", "alias")
    return links.join(per_link, "urlid", "left").select(
        "urlid", "userid", "alias", F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
        "first_click", "last_click", F.coalesce("active_days", F.lit(0)).cast("int").alias("active_days"),
    )


LINK_CLICK_SUMMARY_SQL = _DISTINCT + """
, p AS (SELECT urlid, count(*) AS clicks, min(date) AS first_click, max(date) AS last_click,
              count(DISTINCT CAST(date AS DATE)) AS active_days FROM c GROUP BY urlid)
SELECT s.urlid, s.userid, s.alias, CAST(coalesce(p.clicks, 0) AS BIGINT) AS clicks, p.first_click, p.last_click,
       CAST(coalesce(p.active_days, 0) AS INTEGER) AS active_days
FROM short_links s LEFT JOIN p USING (urlid)
"""


def expired_link_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks recorded on links after their expiry time.

    Every click must meet its link's expiry, so the log is joined to the
    expiring links; hot links are spread over several tasks.
    """
    links = read_links(spark, tables_dir).where(F.col("expiry").isNotNull()).select("urlid", "expiry")
    clicks = _clicks(spark, tables_dir, ["id", "date", "urlid"])
    after = salted_join(clicks, links, "urlid", spread_by="id").where(F.col("date") > F.col("expiry"))
    return after.groupBy("urlid").agg(
        F.first("expiry").alias("expiry"), F.count(F.lit(1)).alias("clicks_after"),
        F.max("date").alias("last_click"),
    )


EXPIRED_LINK_CLICKS_SQL = _DISTINCT + """
SELECT s.urlid, s.expiry, CAST(count(*) AS BIGINT) AS clicks_after, max(c.date) AS last_click
FROM c JOIN short_links s ON s.urlid = c.urlid WHERE s.expiry IS NOT NULL AND c.date > s.expiry
GROUP BY s.urlid, s.expiry
"""


def orphan_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks naming a link id absent from the link table, per that id."""
    clicks = _clicks(spark, tables_dir, ["id", "date", "urlid"])
    per_link = clicks.groupBy("urlid").agg(
        F.count(F.lit(1)).alias("clicks"), F.min("date").alias("first_click"),
        F.max("date").alias("last_click"),
    )
    return per_link.join(read_links(spark, tables_dir).select("urlid"), "urlid", "left_anti")


ORPHAN_CLICKS_SQL = _DISTINCT + """
SELECT urlid, CAST(count(*) AS BIGINT) AS clicks, min(date) AS first_click, max(date) AS last_click
FROM c WHERE urlid NOT IN (SELECT urlid FROM short_links) GROUP BY urlid
"""


def dense_daily_series(spark: SparkSession, tables_dir: str, as_of=None, days: int = 62) -> DataFrame:
    """Per-link day series over the retention window, zero-filled, for charts."""
    as_of = run_clock(spark, as_of)
    first = F.date_sub(run_date(as_of), days)
    last = F.date_sub(run_date(as_of), 1)
    clicks = read_clicks(spark, tables_dir).select("id", "date", "urlid").where(
        (F.to_date("date") >= first) & (F.to_date("date") <= last)
    )
    counts = distinct_clicks(clicks).groupBy("urlid", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks")
    )
    grid = counts.select("urlid").distinct().select(
        "urlid", F.explode(F.sequence(first, last)).alias("day")
    )
    return grid.join(counts, ["urlid", "day"], "left").select(
        "urlid", "day", F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks")
    )


DENSE_DAILY_SERIES_SQL = """
WITH c AS (SELECT DISTINCT id, urlid, CAST(date AS DATE) AS day FROM click_log
           WHERE CAST(date AS DATE) BETWEEN DATE '2025-10-31' AND DATE '2025-12-31'),
n AS (SELECT urlid, day, count(*) AS clicks FROM c GROUP BY 1, 2),
g AS (SELECT DISTINCT urlid, CAST(unnest(generate_series(DATE '2025-10-31', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day FROM n)
SELECT g.urlid, g.day, CAST(coalesce(n.clicks, 0) AS BIGINT) AS clicks FROM g LEFT JOIN n USING (urlid, day)
"""


# ---------------------------------------------------------------- estimates

# HLL sketches with 2^12 buckets: about 1.6% standard error, exact while small.
HLL_LG_K = 12
# Sketches of days stay exact up to 1,500 links.
DAY_HLL_LG_K = 14


def approx_active_links_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct links clicked per calendar day, from mergeable sketches."""
    clicks = read_clicks(spark, tables_dir).select("date", "urlid")
    return clicks.groupBy(F.to_date("date").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("urlid", DAY_HLL_LG_K)).cast("double").alias("links_est")
    )


def approx_distinct_referrers_per_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct referrer origins per link, spellings folded.

    Repeated rows cannot change a distinct count, so the log is not
    de-duplicated; pairs of link and spelling are reduced first, and each
    spelling is mapped to its value before the per-link sketch.
    """
    clicks = read_clicks(spark, tables_dir).select("id", "urlid", "urluserid", "referer")
    rows = category_rows(clicks, dims=("referrer",))
    pairs = rows.groupBy("dim", "urlid", "value").agg(F.min("id").alias("first_id"))
    names = canonical_names(
        pairs.groupBy("dim", "value").agg(F.min("first_id").alias("first_id"))
    ).select("dim", "value", "name")
    return pairs.join(names, ["dim", "value"]).groupBy("urlid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", HLL_LG_K)).cast("double").alias("origins_est")
    )


def approx_top_referrers_site(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Referrer origins carrying at least ``share`` of all clicks with an origin.

    The per-origin counts come from the partially aggregated value counts, so
    they are exact, well inside the allowed error.
    """
    clicks = _clicks(spark, tables_dir, ["id", "urlid", "urluserid", "referer"])
    counts = category_counts(clicks, dims=("referrer",)).groupBy("name").agg(
        F.sum("clicks").alias("clicks_est")
    )
    total = clicks.agg(F.count(F.col("referer"))).first()[0]
    return counts.where(F.col("clicks_est") >= F.lit(share * total)).select(
        "name", F.col("clicks_est").cast("long"))


def approx_link_click_quantiles(spark: SparkSession, tables_dir: str,
                                quantiles=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate quantiles of all-time distinct clicks per link."""
    clicks = _clicks(spark, tables_dir, ["id", "urlid"])
    per_link = clicks.groupBy("urlid").agg(F.count(F.lit(1)).alias("clicks"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = per_link.agg(F.percentile_approx("clicks", qs, 10000).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value_est")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value_est").cast("long")
    )


def link_traffic_forecast(spark: SparkSession, tables_dir: str, as_of=None, horizon: int = 7,
                          decay: float = 0.97) -> DataFrame:
    """Forecast each link's clicks for each of the next ``horizon`` days.

    The daily level is an exponentially weighted mean of all the link's
    retained days (missing days count as zero; a slow decay, since
    link traffic comes in bursts that a fast one would chase), taken from the stored
    day counters plus the raw clicks not yet counted (ids above the
    checkpoint). It is blended with the link's average day over the stored
    month counters of all retained full months, which steadies links with
    sparse days. Output ``urlid, day, clicks_est``.
    """
    as_of = run_clock(spark, as_of)
    today = run_date(as_of)
    stored = read_time_counters(spark, tables_dir)
    ck = read_ledger(spark, tables_dir).agg(F.coalesce(F.max("last_statid"), F.lit(0))).first()[0]
    fresh = distinct_clicks(
        read_clicks(spark, tables_dir).select("id", "date", "urlid").where(F.col("id") > F.lit(int(ck)))
    ).groupBy("urlid", F.to_date("date").alias("date")).agg(F.count(F.lit(1)).alias("clicks"))
    days = (stored.where(F.col("type") == 1).select("urlid", "date", "clicks").unionByName(fresh)
            .where((F.col("date") < today))
            .groupBy("urlid", "date").agg(F.sum("clicks").alias("clicks")))
    age = F.datediff(today, F.col("date")) - F.lit(1)
    norm = 1 / (1 - decay)
    level = days.groupBy("urlid").agg(
        (F.sum(F.col("clicks") * F.pow(F.lit(decay), age)) / F.lit(norm)).alias("level")
    )
    months = stored.where((F.col("type") == 2) & (F.col("date") < F.trunc(today, "month")))
    base = months.groupBy("urlid").agg(
        (F.sum("clicks") / F.datediff(F.trunc(today, "month"), F.min("date"))).alias("base")
    )
    links = level.join(base, "urlid", "full_outer")
    est = (F.when(F.col("level").isNull(), F.col("base"))
           .when(F.col("base").isNull(), F.col("level"))
           .otherwise(F.lit(0.7) * F.col("level") + F.lit(0.3) * F.col("base")))
    horizon_days = F.sequence(today, F.date_add(today, horizon - 1))
    return links.select("urlid", est.alias("clicks_est"), F.explode(horizon_days).alias("day")).select(
        "urlid", "day", F.col("clicks_est").cast("double")
    )
