"""Jobs that count the whole click log: time and category counters, dictionaries,
the backfill and its checks. Each job takes the folder of stored tables.

Where a job's result can be stated in plain SQL, the SQL sits beside it as a
constant; the tests run it in DuckDB over the same tables and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.functions import DIMENSIONS, referrer_origin
from clickfold.operators.batching import freeze_history, max_click_id
from clickfold.operators.categories import category_counts, distinct_values, spelling_variants
from clickfold.operators.categories import link_spellings, narrow_for_counting, spelling_totals
from clickfold.operators.dictionaries import build_dictionaries
from clickfold.operators.rollups import all_grains, daily_counts, monthly_counts, yearly_counts
from clickfold.plans.clock import run_clock
from clickfold.plans.pipelines import backfill
from clickfold.schema import CLICK_COLUMNS, TIME_COLUMNS
from clickfold.session import cut_lineage, new_work_dir, shuffles_sized_for
from clickfold.sources.clicks import distinct_clicks
from clickfold.sources.store import RollupStore
from clickfold.sources.tables import read_clicks

# Distinct clicks as DuckDB sees them: rows sharing an id are identical copies.
_DISTINCT = "WITH c AS (SELECT DISTINCT * FROM click_log)\n"


def _distinct(spark: SparkSession, tables_dir: str, cols=None) -> DataFrame:
    clicks = read_clicks(spark, tables_dir)
    clicks = narrow_for_counting(clicks) if cols is None else clicks.select(*cols)
    return distinct_clicks(clicks)


CLICKS_DAILY_SQL = _DISTINCT + """
SELECT CAST(arg_min(urluserid, id) AS INTEGER) AS userid, urlid, 1 AS type,
       CAST(date AS DATE) AS date, CAST(count(*) AS BIGINT) AS clicks
FROM c GROUP BY urlid, CAST(date AS DATE)
"""


def clicks_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per link and calendar day over the whole log."""
    clicks = _distinct(spark, tables_dir, ["id", "date", "urlid", "urluserid"])
    return daily_counts(clicks).select(*TIME_COLUMNS)


CLICKS_MONTHLY_SQL = _DISTINCT + """
SELECT CAST(arg_min(urluserid, id) AS INTEGER) AS userid, urlid, 2 AS type,
       CAST(date_trunc('month', date) AS DATE) AS date, CAST(count(*) AS BIGINT) AS clicks
FROM c GROUP BY urlid, date_trunc('month', date)
"""


def clicks_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day counts summed into months per link."""
    clicks = _distinct(spark, tables_dir, ["id", "date", "urlid", "urluserid"])
    return monthly_counts(daily_counts(clicks)).select(*TIME_COLUMNS)


CLICKS_YEARLY_SQL = _DISTINCT + """
SELECT CAST(arg_min(urluserid, id) AS INTEGER) AS userid, urlid, 3 AS type,
       CAST(date_trunc('year', date) AS DATE) AS date, CAST(count(*) AS BIGINT) AS clicks
FROM c GROUP BY urlid, date_trunc('year', date)
"""


def clicks_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month counts summed into years per link."""
    clicks = _distinct(spark, tables_dir, ["id", "date", "urlid", "urluserid"])
    return yearly_counts(monthly_counts(daily_counts(clicks))).select(*TIME_COLUMNS)


CLICKS_ALL_GRAINS_SQL = _DISTINCT + """
SELECT * FROM (
  SELECT CAST(arg_min(urluserid, id) AS INTEGER) AS userid, urlid, 1 AS type,
         CAST(date AS DATE) AS date, CAST(count(*) AS BIGINT) AS clicks
  FROM c WHERE CAST(date AS DATE) >= DATE '2025-12-02' GROUP BY urlid, CAST(date AS DATE)
  UNION ALL
  SELECT CAST(arg_min(urluserid, id) AS INTEGER), urlid, 2,
         CAST(date_trunc('month', date) AS DATE), CAST(count(*) AS BIGINT)
  FROM c GROUP BY urlid, date_trunc('month', date)
  UNION ALL
  SELECT CAST(arg_min(urluserid, id) AS INTEGER), urlid, 3,
         CAST(date_trunc('year', date) AS DATE), CAST(count(*) AS BIGINT)
  FROM c GROUP BY urlid, date_trunc('year', date))
"""


def clicks_all_grains(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Backfill time counters from raw rows: years, months and the last 30 days."""
    clicks = _distinct(spark, tables_dir, ["id", "date", "urlid", "urluserid"])
    return all_grains(clicks, run_clock(spark, as_of))


def backfill_rollups(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Build and store all rollup state from the whole history.

    Dictionaries, category counters keyed by dictionary id, time counters
    stored by type and a new ledger holding the checkpoint are committed
    together as the first version of a store; the time counters are returned
    as read back. Purging the counted raw rows is a separate, explicit step.
    """
    state, checkpoint = backfill(read_clicks(spark, tables_dir), run_clock(spark, as_of))
    store = RollupStore(spark, f"{new_work_dir(spark, 'backfill')}/state")
    store.commit(state, applied_through=checkpoint)
    return store.read().time_counters


BACKFILL_ROLLUPS_SQL = CLICKS_ALL_GRAINS_SQL


def backfill_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history frozen at the maximum id when the job starts."""
    clicks = read_clicks(spark, tables_dir)
    return freeze_history(clicks, max_click_id(clicks)).select(*CLICK_COLUMNS)


BACKFILL_SNAPSHOT_SQL = "SELECT * FROM click_log WHERE id <= (SELECT max(id) FROM click_log)"


# Category values in DuckDB: origin before the third '/', cut to 100; other
# dimensions cut to 50; the comparison key ignores case, accents, trailing spaces.
_CATEGORY_ROWS = _DISTINCT + """, v AS (
  SELECT 'browser' AS dim, id, urlid, urluserid, left(browser, 50) AS value FROM c
  UNION ALL SELECT 'os', id, urlid, urluserid, left(os, 50) FROM c
  UNION ALL SELECT 'country', id, urlid, urluserid, left(country, 50) FROM c
  UNION ALL SELECT 'referrer', id, urlid, urluserid,
         left(CASE WHEN referer IS NULL THEN NULL
                   ELSE array_to_string(string_split(referer, '/')[1:3], '/') END, 100) FROM c),
k AS (SELECT *, strip_accents(lower(rtrim(value))) AS fkey FROM v WHERE value IS NOT NULL),
names AS (SELECT dim, fkey, arg_min(value, id) AS name, min(id) AS first_id,
                 CAST(count(DISTINCT value) AS INTEGER) AS spellings, CAST(count(*) AS BIGINT) AS clicks
          FROM k GROUP BY dim, fkey)
"""


def _category_sql(dim: str) -> str:
    return _CATEGORY_ROWS + f"""
SELECT CAST(arg_min(k.urluserid, k.id) AS INTEGER) AS userid, k.urlid, n.name,
       CAST(count(*) AS BIGINT) AS clicks
FROM k JOIN names n USING (dim, fkey) WHERE k.dim = '{dim}'
GROUP BY k.urlid, n.name
"""


# All four dimensions at once, as the category counters hold them.
CATEGORY_COUNTS_SQL = _CATEGORY_ROWS + """
SELECT k.dim, CAST(arg_min(k.urluserid, k.id) AS INTEGER) AS userid, k.urlid, n.name,
       CAST(count(*) AS BIGINT) AS clicks
FROM k JOIN names n USING (dim, fkey)
GROUP BY k.dim, k.urlid, n.name
"""

CLICKS_BY_BROWSER_SQL = _category_sql("browser")
CLICKS_BY_OS_SQL = _category_sql("os")
CLICKS_BY_COUNTRY_SQL = _category_sql("country")
CLICKS_BY_REFERRER_SQL = _category_sql("referrer")


def _by_dim(spark: SparkSession, tables_dir: str, dim: str) -> DataFrame:
    return category_counts(_distinct(spark, tables_dir), dims=(dim,)).select(
        "userid", "urlid", "name", "clicks"
    )


def clicks_by_browser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time clicks per link and browser, spellings folded."""
    return _by_dim(spark, tables_dir, "browser")


def clicks_by_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time clicks per link and operating system, spellings folded."""
    return _by_dim(spark, tables_dir, "os")


def clicks_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time clicks per link and country, spellings folded."""
    return _by_dim(spark, tables_dir, "country")


def clicks_by_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time clicks per link and referrer origin, spellings folded."""
    return _by_dim(spark, tables_dir, "referrer")


DISTINCT_CATEGORIES_SQL = _CATEGORY_ROWS + """
SELECT dim, name, first_id, spellings, clicks FROM names
"""


def distinct_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values per dimension with their first id, spellings and clicks."""
    return distinct_values(_distinct(spark, tables_dir))


CATEGORY_SPELLING_VARIANTS_SQL = _CATEGORY_ROWS + """
SELECT k.dim, k.value AS spelling, n.name, CAST(count(*) AS BIGINT) AS clicks
FROM k JOIN names n USING (dim, fkey) GROUP BY k.dim, k.value, n.name
"""


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw spelling of each value and the name it folds into."""
    return spelling_variants(_distinct(spark, tables_dir))


DICTIONARY_BUILD_SQL = _CATEGORY_ROWS + """
SELECT dim, CAST(row_number() OVER (PARTITION BY dim ORDER BY upper(name), name) AS INTEGER) AS id, name
FROM names
"""


def dictionary_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First dictionaries from the whole log, ids from 1 in name order."""
    return build_dictionaries(spelling_totals(link_spellings(_distinct(spark, tables_dir))))


REFERRER_ORIGINS_SQL = """
SELECT id, urlid, left(CASE WHEN referer IS NULL THEN NULL
                            ELSE array_to_string(string_split(referer, '/')[1:3], '/') END, 100) AS referrer
FROM click_log
"""


def referrer_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored row's referrer origin."""
    clicks = read_clicks(spark, tables_dir)
    return clicks.select("id", "urlid", referrer_origin(F.col("referer")).alias("referrer"))


ROLLUP_CONSERVATION_CHECK_SQL = _DISTINCT + """
SELECT 'year' AS "check", CAST(count(*) AS BIGINT) AS counted, CAST(count(*) AS BIGINT) AS expected, true AS ok FROM c
UNION ALL SELECT 'month', count(*), count(*), true FROM c
UNION ALL SELECT 'browser', count(browser), count(browser), true FROM c
UNION ALL SELECT 'os', count(os), count(os), true FROM c
UNION ALL SELECT 'country', count(country), count(country), true FROM c
UNION ALL SELECT 'referrer', count(referer), count(referer), true FROM c
"""


def rollup_conservation_check(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Backfilled counters conserve clicks: years and months sum to all clicks,
    each category to its clicks with a value."""
    as_of = run_clock(spark, as_of)
    distinct = _distinct(spark, tables_dir)
    time = all_grains(distinct, as_of)
    counted_time = time.where(F.col("type").isin(2, 3)).groupBy(
        F.when(F.col("type") == 3, "year").otherwise("month").alias("check")
    ).agg(F.sum("clicks").alias("counted"))
    counted_cats = category_counts(distinct).groupBy(F.col("dim").alias("check")).agg(
        F.sum("clicks").alias("counted")
    )
    source = {"browser": "browser", "os": "os", "country": "country", "referrer": "referer"}
    expected = distinct.agg(
        F.count(F.lit(1)).alias("year"), F.count(F.lit(1)).alias("month"),
        *[F.count(F.col(c)).alias(d) for d, c in source.items()],
    )
    names = ["year", "month"] + list(source)
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    expected = expected.selectExpr(f"stack({len(names)}, {stack}) AS (check, expected)")
    checks = expected.join(counted_time.unionByName(counted_cats), "check", "left")
    return checks.select(
        "check", F.coalesce("counted", F.lit(0)).cast("long").alias("counted"),
        F.col("expected").cast("long"),
        (F.coalesce("counted", F.lit(0)) == F.col("expected")).alias("ok"),
    )


STORAGE_REDUCTION_RATIO_SQL = _CATEGORY_ROWS + """,
t AS (SELECT DISTINCT urlid, CAST(date AS DATE) AS d FROM c WHERE CAST(date AS DATE) >= DATE '2025-12-02'
      UNION ALL SELECT DISTINCT urlid, CAST(date_trunc('month', date) AS DATE) FROM c
      UNION ALL SELECT DISTINCT urlid, CAST(date_trunc('year', date) AS DATE) FROM c),
cat AS (SELECT DISTINCT k.dim, k.urlid, n.name FROM k JOIN names n USING (dim, fkey)),
s AS (SELECT (SELECT count(*) FROM c) AS raw_rows, (SELECT count(*) FROM t) AS time_rows,
             (SELECT count(*) FROM cat) AS category_rows, (SELECT count(*) FROM names) AS dictionary_rows)
SELECT raw_rows, time_rows, category_rows, dictionary_rows,
       raw_rows / (time_rows + category_rows + dictionary_rows) AS ratio FROM s
"""


def storage_reduction_ratio(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """How many raw click rows each rollup row replaces.

    The number of tasks grows with the log, so none needs more memory on a longer one.
    """
    as_of = run_clock(spark, as_of)
    with shuffles_sized_for(spark, read_clicks(spark, tables_dir).count()):
        distinct = _distinct(spark, tables_dir)
        per_link = link_spellings(distinct)
        parts = [
            distinct.select(F.lit("raw_rows").alias("k")),
            all_grains(distinct, as_of).select(F.lit("time_rows").alias("k")),
            category_counts(distinct).select(F.lit("category_rows").alias("k")),
            build_dictionaries(spelling_totals(per_link)).select(F.lit("dictionary_rows").alias("k")),
        ]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        counts = cut_lineage(union.groupBy().pivot("k", ["raw_rows", "time_rows", "category_rows", "dictionary_rows"]).count())
    filled = counts.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                             for c in ["raw_rows", "time_rows", "category_rows", "dictionary_rows"]])
    rollup = F.col("time_rows") + F.col("category_rows") + F.col("dictionary_rows")
    return filled.withColumn(
        "ratio", F.when(rollup > 0, F.col("raw_rows") / rollup).cast("double")
    )


def parquet_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Parquet data files under ``path`` with their sizes: ``path, length``.

    The binary-file source lists files; the file contents are not selected, so
    they are never read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path).select("path", "length"))
    return files


def storage_reduction_bytes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Raw click log against the stored rollup state, in Parquet bytes.

    The backfilled state (time counters, category counters, dictionaries and
    ledger) is written as stored tables and the sizes of both sides' data files
    are summed. One row: ``raw_bytes, rollup_bytes, ratio``.
    """
    from clickfold.sources.store import parts_for, write_rollup_tables
    from clickfold.sources.tables import table_path

    state, _ = backfill(read_clicks(spark, tables_dir), run_clock(spark, as_of))
    out = f"{new_work_dir(spark, 'storage')}/tables"
    write_rollup_tables(state, out, parts_for(state.time_counters))
    raw = parquet_bytes(spark, table_path(tables_dir, "click_log")).agg(F.sum("length").alias("b"))
    rolled = parquet_bytes(spark, out).agg(F.sum("length").alias("b"))
    both = raw.select(F.col("b").alias("raw_bytes")).unionByName(
        rolled.select(F.col("b").alias("rollup_bytes")), allowMissingColumns=True
    ).agg(F.max("raw_bytes").cast("long").alias("raw_bytes"),
          F.max("rollup_bytes").cast("long").alias("rollup_bytes"))
    return both.withColumn("ratio", (F.col("raw_bytes") / F.col("rollup_bytes")).cast("double"))
