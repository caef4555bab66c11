"""Statistics pages read from the stored counters, without touching raw clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.schema import CATEGORY_KEY, DAY, MONTH, TIME_KEY, YEAR
from clickfold.sources.tables import read_category_counters, read_dictionaries, read_links, read_time_counters

GRAINS = {"days": DAY, "months": MONTH, "years": YEAR}
CATEGORY_LISTS = {"browsers": "browser", "systems": "os", "countries": "country", "referrers": "referrer"}


def link_statistics_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for every link with all that its statistics page shows.

    Repeated counter rows add up. Lists are complete: days, months and years by
    date as stored, categories by falling clicks with ties by id. A link
    without counters has a total of 0 and empty lists.

    Each table is dealt out by link once. Combining repeats, building the lists
    and joining the tables all keep that layout.
    """
    time = (read_time_counters(spark, tables_dir).where(F.col("type").isin(*GRAINS.values())).repartition("urlid")
            .groupBy(*TIME_KEY).agg(F.sum("clicks").alias("clicks")))
    dated = lambda code: F.sort_array(F.collect_list(F.when(F.col("type") == code, F.struct("date", "clicks"))))
    time = time.groupBy("urlid").agg(
        F.sum(F.when(F.col("type") == YEAR, F.col("clicks"))).alias("total"),
        *[dated(code).alias(name) for name, code in GRAINS.items()])

    # Names are looked up first: that join is by category, the rest by link.
    names = read_dictionaries(spark, tables_dir).withColumnRenamed("id", "catid")
    counts = (read_category_counters(spark, tables_dir).join(names, ["dim", "catid"], "left").repartition("urlid")
              .groupBy(*CATEGORY_KEY, "name").agg((-F.sum("clicks")).alias("fewer")))

    def ranked(dim: str) -> Column:
        rows = F.sort_array(F.collect_list(F.when(F.col("dim") == dim, F.struct("fewer", "catid", "name"))))
        return F.transform(rows, lambda x: F.struct(x["name"].alias("name"), (-x["fewer"]).alias("clicks")))

    counts = counts.groupBy("urlid").agg(*[ranked(dim).alias(name) for name, dim in CATEGORY_LISTS.items()])
    pages = read_links(spark, tables_dir).select("urlid", "userid", "alias").join(time, "urlid", "left").join(counts, "urlid", "left")
    lists = [F.coalesce(name, F.array()).alias(name) for name in (*GRAINS, *CATEGORY_LISTS)]
    return pages.select("urlid", "userid", "alias", F.coalesce("total", F.lit(0)).alias("total"), *lists)


_TIME_LIST = "(SELECT coalesce(list({{'date': date, 'clicks': clicks}} ORDER BY date), []) FROM t WHERE t.urlid = l.urlid AND type = {}) AS {}"
_NAME_LIST = "(SELECT coalesce(list({{'name': name, 'clicks': clicks}} ORDER BY clicks DESC, catid), []) FROM k WHERE k.urlid = l.urlid AND dim = '{}') AS {}"
LINK_STATISTICS_PAGES_SQL = f"""WITH t AS (SELECT urlid, type, date, CAST(sum(clicks) AS BIGINT) AS clicks FROM link_counts GROUP BY ALL),
n AS (SELECT DISTINCT dim, id AS catid, name FROM category_names),
k AS (SELECT dim, urlid, catid, name, CAST(sum(clicks) AS BIGINT) AS clicks FROM link_category_counts LEFT JOIN n USING (dim, catid) GROUP BY ALL)
SELECT urlid, userid, alias, (SELECT CAST(coalesce(sum(clicks), 0) AS BIGINT) FROM t WHERE t.urlid = l.urlid AND type = 3) AS total,
{", ".join(_TIME_LIST.format(code, name) for name, code in GRAINS.items())},
{", ".join(_NAME_LIST.format(dim, name) for name, dim in CATEGORY_LISTS.items())}
FROM short_links l"""


def site_statistics_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, clicked links and share of every day, month, year and category value over the whole site.

    Values whose id has no name share one row without a label.
    """
    section = F.element_at(F.create_map(*[F.lit(x) for pair in ((DAY, "day"), (MONTH, "month"), (YEAR, "year")) for x in pair]), F.col("type"))
    time = read_time_counters(spark, tables_dir).where(F.col("type").isin(*GRAINS.values())).select(
        section.alias("section"), F.date_format("date", "yyyy-MM-dd").alias("label"), "urlid", "clicks")
    names = read_dictionaries(spark, tables_dir).withColumnRenamed("id", "catid")
    categories = (read_category_counters(spark, tables_dir).where(F.col("dim").isin(*CATEGORY_LISTS.values())).join(names, ["dim", "catid"], "left")
                  .select(F.col("dim").alias("section"), F.col("name").alias("label"), "urlid", "clicks"))
    # Links are counted in a second step, so a common value is never gathered in one task.
    per_link = time.unionByName(categories).groupBy("section", "label", "urlid").agg(F.sum("clicks").alias("clicks"))
    labels = per_link.groupBy("section", "label").agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("links"))
    totals = labels.groupBy("section").agg(F.sum("clicks").alias("total"))
    # One row for each of the seven sections.
    return labels.join(F.broadcast(totals), "section").select(
        "section", "label", "clicks", "links", F.when(F.col("total") != 0, F.col("clicks") / F.col("total")).alias("share"))


SITE_STATISTICS_PANEL_SQL = """WITH r AS (
  SELECT CASE type WHEN 1 THEN 'day' WHEN 2 THEN 'month' ELSE 'year' END AS section, strftime(date, '%Y-%m-%d') AS label, urlid, clicks
  FROM link_counts WHERE type IN (1, 2, 3)
  UNION ALL SELECT c.dim, n.name, urlid, clicks FROM link_category_counts c
  LEFT JOIN (SELECT DISTINCT dim, id, name FROM category_names) n ON n.dim = c.dim AND n.id = c.catid
  WHERE c.dim IN ('browser', 'os', 'country', 'referrer')),
s AS (SELECT section, label, CAST(sum(clicks) AS BIGINT) AS clicks, count(DISTINCT urlid) AS links FROM r GROUP BY ALL)
SELECT *, clicks / nullif(sum(clicks) OVER (PARTITION BY section), 0) AS share FROM s"""
