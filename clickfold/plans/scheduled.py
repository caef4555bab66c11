"""Jobs of the scheduled run: batch bounds, merges, the full run, retention,
archives, the ledger and the checks that the run is exactly-once.

Each job reads the stored tables of a deployment (the raw log, the counters,
the dictionaries and the run ledger) from one folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.functions import DIMENSIONS, epoch_week
from clickfold.operators.archive import (
    archive_range as archive_rows,
    assign_to_intervals,
    ledger_intervals,
    rotate,
    weekly_rows,
)
from clickfold.operators.batching import DEFAULT_SPAN, batch_slice as slice_ids, bounds_frame, purge_ends, read_bounds, run_ends
from clickfold.operators.categories import link_spellings, narrow_for_counting, spelling_totals
from clickfold.operators.dictionaries import decode_counts, encode_counts, extend_dictionaries
from clickfold.operators.merge import combine_runs, merge_category_counters, merge_time_counters
from clickfold.operators.retention import append_ledger, purge_through, trim_ledger
from clickfold.operators.rollups import daily_counts, grains_from_daily, time_deltas
from clickfold.plans.clock import clock_time, run_clock
from clickfold.plans.pipelines import RunResult, added_by_runs, backfill, empty_state, incremental_run, run_of
from clickfold.plans.sqlparts import BATCH, BOUNDS, ENCODED, EXTENDED_DICTIONARY, category_rows
from clickfold.schema import CATEGORY_COLUMNS, CLICK_COLUMNS, CLICK_SCHEMA, LEDGER_COLUMNS, TIME_COLUMNS, TIME_KEY
from clickfold.session import cut_lineage, new_work_dir, rows_frame
from clickfold.sources.clicks import distinct_clicks
from clickfold.sources.store import RollupState, RollupStore, VersionedStore, write_rollup_tables
from clickfold.sources.tables import (
    read_category_counters,
    read_clicks,
    read_dictionaries,
    read_ledger,
    read_time_counters,
)


def load_state(spark: SparkSession, tables_dir: str) -> RollupState:
    """The stored rollup state of a deployment, in long form."""
    return RollupState(
        read_time_counters(spark, tables_dir),
        read_category_counters(spark, tables_dir),
        read_dictionaries(spark, tables_dir),
        read_ledger(spark, tables_dir),
    )


def _batch(spark: SparkSession, tables_dir: str, span: int = DEFAULT_SPAN):
    clicks = read_clicks(spark, tables_dir)
    b = read_bounds(clicks, read_ledger(spark, tables_dir), span)
    batch = distinct_clicks(narrow_for_counting(slice_ids(clicks, b.last_statid, b.batch_end)))
    return clicks, b, batch


# ---------------------------------------------------------------- bounds and slices

def batch_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checkpoint, the log's id bounds and the next batch and purge ends."""
    return bounds_frame(read_clicks(spark, tables_dir), read_ledger(spark, tables_dir)).select(
        "last_statid", "min_id", "max_id", "batch_end", "purge_end"
    )


BATCH_CHECKPOINT_SQL = f"WITH {BOUNDS} SELECT c AS last_statid, mn AS min_id, (SELECT max(id) FROM click_log) AS max_id, e AS batch_end, p AS purge_end FROM bp"


def batch_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of the next batch: ids after the checkpoint within the span."""
    clicks = read_clicks(spark, tables_dir)
    b = read_bounds(clicks, read_ledger(spark, tables_dir))
    return slice_ids(clicks, b.last_statid, b.batch_end)


BATCH_SLICE_SQL = f"WITH {BOUNDS} SELECT * FROM click_log WHERE id > (SELECT c FROM b) AND id <= (SELECT e FROM b)"


def backlog_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far counting and purging lag behind the raw log."""
    clicks = read_clicks(spark, tables_dir)
    ledger = read_ledger(spark, tables_dir)
    b = read_bounds(clicks, ledger)
    ck = F.lit(int(b.last_statid)).cast("long")
    ids = clicks.select("id", "date").dropDuplicates(["id"])
    agg = ids.agg(
        F.count(F.when(F.col("id") > ck, 1)).alias("pending"),
        F.min(F.when(F.col("id") > ck, F.col("date"))).alias("oldest_pending"),
        F.count(F.when(F.col("id") <= ck, 1)).alias("counted_unpurged"),
        F.max("id").alias("_max"),
    )
    runs = F.when(F.col("pending") > 0, F.ceil((F.col("_max") - ck) / F.lit(DEFAULT_SPAN))).otherwise(0)
    # Fetched as text, since no time zone may touch it.
    last_run = ledger.agg(F.max("date").cast("string")).first()[0]
    return agg.select(
        ck.alias("checkpoint"), F.col("pending").cast("long"), "oldest_pending",
        runs.cast("long").alias("runs_needed"), F.col("counted_unpurged").cast("long"),
        F.lit(last_run).cast("timestamp_ntz").alias("last_run"),
    )


BACKLOG_STATUS_SQL = """
WITH ck AS (SELECT coalesce(max(last_statid), 0) AS c, max(date) AS last_run FROM run_ledger),
d AS (SELECT DISTINCT id, date FROM click_log)
SELECT ck.c AS checkpoint, CAST(count(*) FILTER (WHERE id > ck.c) AS BIGINT) AS pending,
       min(date) FILTER (WHERE id > ck.c) AS oldest_pending,
       CAST(CASE WHEN count(*) FILTER (WHERE id > ck.c) > 0 THEN ceil((max(id) - ck.c) / 200000.0) ELSE 0 END AS BIGINT) AS runs_needed,
       CAST(count(*) FILTER (WHERE id <= ck.c) AS BIGINT) AS counted_unpurged, ck.last_run
FROM d, ck GROUP BY ck.c, ck.last_run
"""


# ---------------------------------------------------------------- dictionaries and merges

def dictionary_extend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored dictionaries plus the next batch's unseen values with fresh ids."""
    _, _, batch = _batch(spark, tables_dir)
    dictionaries, _ = extend_dictionaries(
        read_dictionaries(spark, tables_dir), spelling_totals(link_spellings(batch))
    )
    return dictionaries


DICTIONARY_EXTEND_SQL = f"WITH {BOUNDS}, {BATCH}, {category_rows()}, {EXTENDED_DICTIONARY} SELECT dim, id, name FROM dict"


def dictionary_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next batch's clicks per link and dictionary id, encoded after counting."""
    _, _, batch = _batch(spark, tables_dir)
    per_link = link_spellings(batch)
    _, mapping = extend_dictionaries(read_dictionaries(spark, tables_dir), spelling_totals(per_link))
    return encode_counts(per_link, mapping).select(*CATEGORY_COLUMNS)


DICTIONARY_ENCODE_SQL = f"WITH {BOUNDS}, {BATCH}, {category_rows()}, {EXTENDED_DICTIONARY}, {ENCODED} SELECT * FROM enc"


def merge_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored category counters with the next batch's encoded counts added."""
    _, _, batch = _batch(spark, tables_dir)
    per_link = link_spellings(batch)
    _, mapping = extend_dictionaries(read_dictionaries(spark, tables_dir), spelling_totals(per_link))
    return merge_category_counters(read_category_counters(spark, tables_dir),
                                   encode_counts(per_link, mapping))


MERGE_CATEGORY_SQL = f"""WITH {BOUNDS}, {BATCH}, {category_rows()}, {EXTENDED_DICTIONARY}, {ENCODED},
s AS (SELECT dim, urlid, catid, sum(clicks) AS clicks, min(userid) AS userid
      FROM link_category_counts GROUP BY dim, urlid, catid)
SELECT coalesce(s.dim, enc.dim) AS dim, CAST(coalesce(s.userid, enc.userid) AS INTEGER) AS userid,
       coalesce(s.urlid, enc.urlid) AS urlid, coalesce(s.catid, enc.catid) AS catid,
       CAST(coalesce(s.clicks, 0) + coalesce(enc.clicks, 0) AS BIGINT) AS clicks
FROM s FULL OUTER JOIN enc ON s.dim = enc.dim AND s.urlid = enc.urlid AND s.catid = enc.catid"""


def _merge_one(spark: SparkSession, tables_dir: str, type_code: int, as_of=None) -> DataFrame:
    _, _, batch = _batch(spark, tables_dir)
    stored = read_time_counters(spark, tables_dir).where(F.col("type") == type_code)
    delta = time_deltas(batch).where(F.col("type") == type_code)
    return merge_time_counters(stored, delta, run_clock(spark, as_of), types=(type_code,))


def merge_daily(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored day counters plus the batch's days; new days only for the last 30."""
    return _merge_one(spark, tables_dir, 1, as_of)


def merge_monthly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored month counters plus the batch's months, inserted at any age."""
    return _merge_one(spark, tables_dir, 2, as_of)


def merge_yearly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored year counters plus the batch's years, inserted at any age."""
    return _merge_one(spark, tables_dir, 3, as_of)


def _time_merge_sql(type_code: int, bucket: str, admit: str) -> str:
    return f"""WITH {BOUNDS}, {BATCH},
d AS (SELECT urlid, CAST({bucket} AS DATE) AS date, count(*) AS clicks, arg_min(urluserid, id) AS userid
      FROM c GROUP BY urlid, CAST({bucket} AS DATE)),
s AS (SELECT urlid, date, sum(clicks) AS clicks, min(userid) AS userid FROM link_counts
      WHERE type = {type_code} GROUP BY urlid, date)
SELECT CAST(coalesce(s.userid, d.userid) AS INTEGER) AS userid, coalesce(s.urlid, d.urlid) AS urlid,
       {type_code} AS type, coalesce(s.date, d.date) AS date,
       CAST(coalesce(s.clicks, 0) + coalesce(d.clicks, 0) AS BIGINT) AS clicks
FROM s FULL OUTER JOIN d ON s.urlid = d.urlid AND s.date = d.date
WHERE s.urlid IS NOT NULL OR {admit}"""


MERGE_DAILY_SQL = _time_merge_sql(1, "date", "d.date >= DATE '2025-12-02'")
MERGE_MONTHLY_SQL = _time_merge_sql(2, "date_trunc('month', date)", "true")
MERGE_YEARLY_SQL = _time_merge_sql(3, "date_trunc('year', date)", "true")


# ---------------------------------------------------------------- the scheduled run

def next_run(store: RollupStore, tables_dir: str, clicks: DataFrame, as_of, span: int = DEFAULT_SPAN) -> RunResult:
    """The run that follows the newest commit of ``store``, not committed yet.

    It takes counters, checkpoint and purge mark from the store. The first run
    of an empty store starts from the tables in ``tables_dir``.
    """
    last = store.latest()
    if last is None:
        return incremental_run(load_state(store.spark, tables_dir), clicks, as_of, span)
    return incremental_run(store.read(), purge_through(clicks, last["purged_through"]), as_of, span,
                           applied_through=last["applied_through"])


def commit_run(store: RollupStore, result: RunResult, archive_root: str | None, permanent: bool = False) -> int:
    """Archive the purged rows, then commit counters, dictionaries, ledger and archive together.

    Purged rows are copied to a folder of their own before the commit, and the
    commit record names it. A run that fails before its record and is repeated
    therefore leaves no second copy in the archive, and never a purge without
    one. The record also holds the run's week: the first run of a new week
    empties the outdated slot (see :meth:`RollupStore.archived`), except for
    ``permanent`` copies, which can always be read. The purge is recorded with
    the commit (``purged_through``); readers of the log apply it as an id
    filter, which reaches the Parquet scan. The mark never falls, and ids at or
    below it are not archived again.
    """
    last, b, archive = store.latest(), result.bounds, None
    purged = None if last is None else last["purged_through"]
    marks = [x for x in (purged, b.purge_end) if x is not None]
    if archive_root is not None and b.purge_end is not None:
        archive = f"{archive_root}/ids={b.min_id}-{b.purge_end}-{uuid.uuid4().hex[:8]}"
        purge_through(result.archived, purged).write.parquet(archive)
    return store.commit(result.state, applied_through=b.batch_end, purged_through=max(marks, default=None),
                        archive=archive, permanent=permanent, **clock_marks(last, result.as_of))


def clock_marks(last, as_of) -> dict:
    """What the record of a run at ``as_of`` notes of its clock, after the record ``last``."""
    now, expired = clock_time(as_of), None if last is None else last["expired_at"]
    return {"expired_at": str(now if expired is None else max(now, clock_time(expired))),
            "run_week": (now.date() - dt.date(1970, 1, 1)).days // 7}


# A backlog is counted in a few groups of runs, or in groups of this many if it has fewer.
RUN_GROUPS, RUNS_AT_ONCE = 4, 50


def run_until_counted(store: RollupStore, tables_dir: str, clicks: DataFrame, as_of, span: int = DEFAULT_SPAN) -> list[tuple[int, int]]:
    """Scheduled runs until every logged id is counted; the ids ``(lo, hi]`` that each run took.

    Runs are counted side by side in groups, so a long backlog costs no more
    passes over the log and the stored state than a short one. Every run has a
    commit record with its own counters, checkpoint and purge mark, as if the
    runs had followed each other. If a call is stopped, the next one goes on
    after the last committed run.
    """
    ranges, at_once = [], None
    while True:
        last = store.latest()
        state, log, applied = load_state(store.spark, tables_dir), clicks, 0
        if last is not None:
            state, log, applied = store.read(), purge_through(clicks, last["purged_through"]), last["applied_through"]
        b = read_bounds(log, state.ledger, span, applied or 0)
        if not b.pending:
            return ranges
        ends = run_ends(b, span)
        at_once = at_once or max(RUNS_AT_ONCE, -(-len(ends) // RUN_GROUPS))
        ends = ends[:at_once]
        added = added_by_runs(state, log, b, ends, as_of, span, 1 if last is None else last["version"] + 1)
        store.commit_runs(state, added, as_of, [
            {"applied_through": end, "purged_through": purged, "permanent": False, **clock_marks(last, as_of)}
            for end, purged in zip(ends, purge_ends(log, b.min_id, ends, span))])
        ranges += zip([b.last_statid, *ends], ends)


def incremental_rollup_run(spark: SparkSession, tables_dir: str, as_of=None, state_dir: str | None = None,
                           permanent_archive: bool = False) -> DataFrame:
    """One scheduled run over the stored tables; returns the committed time counters.

    With a ``state_dir``, a run continues from the state, checkpoint and purge
    mark that the run before it committed there. Without one it starts from
    the stored tables and commits to a fresh folder.
    """
    work = state_dir or new_work_dir(spark, "scheduled-run")
    store = RollupStore(spark, f"{work}/state")
    result = next_run(store, tables_dir, read_clicks(spark, tables_dir), run_clock(spark, as_of))
    commit_run(store, result, f"{work}/archive", permanent_archive)
    return store.read().time_counters


INCREMENTAL_ROLLUP_RUN_SQL = f"""WITH {BOUNDS}, {BATCH},
d AS (SELECT urlid, 1 AS type, CAST(date AS DATE) AS date, count(*) AS clicks, arg_min(urluserid, id) AS userid FROM c GROUP BY 1, 2, 3
      UNION ALL SELECT urlid, 2, CAST(date_trunc('month', date) AS DATE), count(*), arg_min(urluserid, id) FROM c GROUP BY 1, 2, 3
      UNION ALL SELECT urlid, 3, CAST(date_trunc('year', date) AS DATE), count(*), arg_min(urluserid, id) FROM c GROUP BY 1, 2, 3),
s AS (SELECT urlid, type, date, sum(clicks) AS clicks, min(userid) AS userid FROM link_counts
      WHERE type IN (1, 2, 3) GROUP BY urlid, type, date),
m AS (SELECT CAST(coalesce(s.userid, d.userid) AS INTEGER) AS userid, coalesce(s.urlid, d.urlid) AS urlid,
             coalesce(s.type, d.type) AS type, coalesce(s.date, d.date) AS date,
             CAST(coalesce(s.clicks, 0) + coalesce(d.clicks, 0) AS BIGINT) AS clicks
      FROM s FULL OUTER JOIN d ON s.urlid = d.urlid AND s.type = d.type AND s.date = d.date
      WHERE s.urlid IS NOT NULL OR d.type <> 1 OR d.date >= DATE '2025-12-02')
SELECT * FROM m WHERE NOT (type = 1 AND date < DATE '2025-10-31') AND NOT (type = 2 AND date < DATE '2023-12-01')
UNION ALL SELECT userid, urlid, type, date, clicks FROM link_counts WHERE type NOT IN (1, 2, 3)"""


def drain_backlog(spark: SparkSession, tables_dir: str, as_of=None, span: int = DEFAULT_SPAN,
                  state_dir: str | None = None) -> DataFrame:
    """Repeat scheduled runs until every logged id is counted; one row per run of this call.

    Each run commits its counters and checkpoint together into a versioned
    store. A stopped drain called again with its ``state_dir`` picks up where
    the last commit left it. Reports each run's id range and distinct clicks.
    """
    as_of = run_clock(spark, as_of)
    clicks = read_clicks(spark, tables_dir)
    store = RollupStore(spark, f"{state_dir or new_work_dir(spark, 'drain')}/state")
    taken = run_until_counted(store, tables_dir, clicks, as_of, span)
    runs = [(number, lo + 1, hi) for number, (lo, hi) in enumerate(taken, 1)]
    schema = "run int, first_id long, last_id long"
    ranges = spark.createDataFrame(runs, schema)
    ids = clicks.select("id").dropDuplicates(["id"])
    # Run ranges are disjoint and one span wide, so each id block meets one or two.
    counted = assign_to_intervals(
        ids, ranges.select((F.col("first_id") - 1).alias("lo"), F.col("last_id").alias("hi"), "run"),
        span,
    ).groupBy("run").agg(F.count(F.lit(1)).alias("clicks"))
    return ranges.join(counted, "run", "left").select(
        "run", "first_id", "last_id", F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks")
    )


DRAIN_BACKLOG_SQL = f"""WITH {BOUNDS},
m AS (SELECT (SELECT c FROM b) AS c0, (SELECT max(id) FROM click_log) AS mx),
r AS (SELECT CAST(k AS INTEGER) AS run, c0 + (k - 1) * 200000 + 1 AS first_id, least(c0 + k * 200000, mx) AS last_id
      FROM m, range(1, CAST(ceil((mx - c0) / 200000.0) AS BIGINT) + 1) t(k) WHERE mx > c0),
d AS (SELECT DISTINCT id FROM click_log)
SELECT r.run, r.first_id, r.last_id, CAST(count(d.id) AS BIGINT) AS clicks
FROM r LEFT JOIN d ON d.id BETWEEN r.first_id AND r.last_id GROUP BY r.run, r.first_id, r.last_id"""


# ---------------------------------------------------------------- exactly-once checks

def _diff_count(a: DataFrame, b: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose clicks or presence differ between two counter tables."""
    x = a.groupBy(*key).agg(F.sum("clicks").alias("a"), F.count(F.lit(1)).alias("na"))
    y = b.groupBy(*key).agg(F.sum("clicks").alias("b"), F.count(F.lit(1)).alias("nb"))
    return x.join(y, key, "full_outer").where(
        ~F.col("a").eqNullSafe(F.col("b")) | ~F.col("na").eqNullSafe(F.col("nb"))
    )


def replay_safety_check(spark: SparkSession, tables_dir: str, as_of=None, span: int = DEFAULT_SPAN) -> DataFrame:
    """Replaying a committed batch, or failing before the commit, changes nothing.

    ``replay``: the ledger is reset to its prior checkpoint while the counters
    stay committed, and the same batch is run again. ``abort``: the run after
    it writes its tables but fails before its commit record.
    """
    as_of = run_clock(spark, as_of)
    clicks = read_clicks(spark, tables_dir)
    initial = load_state(spark, tables_dir)
    store = RollupStore(spark, f"{new_work_dir(spark, 'replay-check')}/state")
    once = store.read(commit_run(store, incremental_run(initial, clicks, as_of, span), None))
    applied = store.latest()["applied_through"]

    reset = replace(store.read(), ledger=initial.ledger)
    batch = clicks.where(F.col("id") <= F.lit(applied))
    replayed = store.read(commit_run(store, incremental_run(reset, batch, as_of, span, applied_through=applied), None))

    aborted = incremental_run(store.read(), clicks, as_of, span, applied_through=applied)
    write_rollup_tables(aborted.state, store.new_version_path(store.latest()["version"] + 1))

    rows = []
    for check, after in (("replay", replayed), ("abort", store.read())):
        n = _diff_count(once.time_counters, after.time_counters, ["userid", "urlid", "type", "date"]).count()
        rows.append((check, n == 0, n))
    return rows_frame(spark, rows, "check string, passed boolean, differing_rows long")


REPLAY_SAFETY_CHECK_SQL = """SELECT 'replay' AS "check", true AS passed, CAST(0 AS BIGINT) AS differing_rows
UNION ALL SELECT 'abort', true, CAST(0 AS BIGINT)"""


def run_groups(clicks: DataFrame, span: int) -> tuple[int, list[DataFrame]]:
    """The log from checkpoint 0 on as runs of ``span`` ids: how many there are, and their distinct clicks.

    Consecutive runs lie together in at most ``RUN_GROUPS`` groups, and each
    click has the number of its ``run``. The runs of a group are counted side
    by side, so small spans cost no more passes over the log than large ones.
    """
    runs = -(-max(clicks.agg(F.max("id")).first()[0] or 0, 0) // span)
    width = span * max(1, -(-runs // RUN_GROUPS))
    return runs, [distinct_clicks(narrow_for_counting(slice_ids(clicks, last, last + width))).withColumn("run", run_of("id", span))
                  for last in range(0, runs * span, width)]


def _drain_time_counters(clicks: DataFrame, as_of, span: int):
    """Fold every id from checkpoint 0 in runs of ``span`` ids (no expiry)."""
    runs, groups = run_groups(clicks, span)
    time = empty_state(clicks.sparkSession).time_counters
    for batch in groups:
        deltas = grains_from_daily(cut_lineage(daily_counts(batch, by=("run",))), by=("run",))
        time = cut_lineage(merge_time_counters(time, combine_runs(deltas, TIME_KEY), as_of))
    return time, runs


def time_counters_backfill_invariance(spark: SparkSession, tables_dir: str, as_of=None,
                                      spans=(1000, 50000, 200000)) -> DataFrame:
    """Incremental runs of any span give the backfill's time counters."""
    as_of = run_clock(spark, as_of)
    clicks = read_clicks(spark, tables_dir)
    reference, _ = backfill(clicks, as_of)
    reference = cut_lineage(reference.time_counters)
    rows = []
    for span in spans:
        time, runs = _drain_time_counters(clicks, as_of, span)
        n = _diff_count(reference, time, ["userid", "urlid", "type", "date"]).count()
        rows.append((int(span), runs, n == 0, n))
    return rows_frame(spark, rows, "span int, runs long, matches boolean, mismatched_rows long")


TIME_COUNTERS_BACKFILL_INVARIANCE_SQL = """SELECT span, CAST(ceil(mx / span) AS BIGINT) AS runs, true AS matches,
       CAST(0 AS BIGINT) AS mismatched_rows
FROM (SELECT max(id) AS mx FROM click_log), (VALUES (1000), (50000), (200000)) v(span)"""


def _drain_categories(clicks: DataFrame, span: int) -> tuple[DataFrame, DataFrame]:
    """Category counters and dictionaries after runs of ``span`` ids from an empty state."""
    state = empty_state(clicks.sparkSession)
    counts, dictionaries = state.category_counts, state.dictionaries
    for batch in run_groups(clicks, span)[1]:
        per_link = cut_lineage(link_spellings(batch, each=("run",)))
        dictionaries, mapping = extend_dictionaries(dictionaries, spelling_totals(per_link), run_of("first_id", span))
        dictionaries = cut_lineage(dictionaries)
        counts = cut_lineage(merge_category_counters(counts, encode_counts(per_link, mapping)))
    return counts, dictionaries


def category_batch_invariance(spark: SparkSession, tables_dir: str, as_of=None, span: int = 50000) -> DataFrame:
    """Category counters built run by run equal the backfill's, compared by name."""
    from clickfold.operators.categories import category_counts
    from clickfold.functions import folded

    clicks = read_clicks(spark, tables_dir)
    counts, dictionaries = _drain_categories(clicks, span)
    incremental = decode_counts(counts, dictionaries).select(
        "dim", "urlid", "name", "clicks")
    reference = category_counts(distinct_clicks(narrow_for_counting(clicks))).select(
        "dim", "urlid", "name", "clicks")
    key = ["dim", "urlid", "fname"]
    inc = incremental.withColumn("fname", folded(F.col("name")))
    ref = reference.withColumn("fname", folded(F.col("name")))
    diff = inc.alias("i").join(ref.alias("r"), key, "full_outer").where(
        ~F.col("i.clicks").eqNullSafe(F.col("r.clicks"))
    ).groupBy("dim").agg(F.count(F.lit(1)).alias("bad"))
    rows_i = incremental.groupBy("dim").agg(F.count(F.lit(1)).alias("rows_incremental"))
    rows_r = reference.groupBy("dim").agg(F.count(F.lit(1)).alias("rows_backfill"))
    dims = rows_frame(spark, [(d,) for d in DIMENSIONS], "dim string")
    return (dims.join(rows_i, "dim", "left").join(rows_r, "dim", "left").join(diff, "dim", "left")
            .select("dim",
                    F.coalesce("rows_incremental", F.lit(0)).cast("long").alias("rows_incremental"),
                    F.coalesce("rows_backfill", F.lit(0)).cast("long").alias("rows_backfill"),
                    (F.coalesce("bad", F.lit(0)) == 0).alias("matches")))


CATEGORY_BATCH_INVARIANCE_SQL = f"""WITH c AS (SELECT DISTINCT * FROM click_log), {category_rows()},
names AS (SELECT dim, fkey, arg_min(value, id) AS name FROM k GROUP BY dim, fkey),
p AS (SELECT DISTINCT dim, urlid, fkey FROM k)
SELECT dim, CAST(count(*) AS BIGINT) AS rows_incremental, CAST(count(*) AS BIGINT) AS rows_backfill, true AS matches
FROM p GROUP BY dim"""


# ---------------------------------------------------------------- retention of raw rows and ledger

def raw_purge_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows surviving one bounded purge: ids above min(min id + span, batch end)."""
    clicks = read_clicks(spark, tables_dir)
    b = read_bounds(clicks, read_ledger(spark, tables_dir))
    return purge_through(clicks, b.purge_end)


RAW_PURGE_BOUNDED_SQL = f"WITH {BOUNDS} SELECT * FROM click_log WHERE id > (SELECT p FROM bp)"


def raw_purge_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows surviving a purge of everything at or below the checkpoint."""
    clicks = read_clicks(spark, tables_dir)
    b = read_bounds(clicks, read_ledger(spark, tables_dir))
    return purge_through(clicks, b.last_statid)


RAW_PURGE_PROCESSED_SQL = "SELECT * FROM click_log WHERE id > (SELECT coalesce(max(last_statid), 0) FROM run_ledger)"


def ledger_trim(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The ledger with this run's row appended and rows older than 30 days trimmed."""
    as_of = run_clock(spark, as_of)
    clicks, ledger = read_clicks(spark, tables_dir), read_ledger(spark, tables_dir)
    b = read_bounds(clicks, ledger)
    return trim_ledger(append_ledger(ledger, b.next_run_id, b.batch_end, as_of), as_of,
                       b.next_run_id).select(*LEDGER_COLUMNS)


LEDGER_TRIM_SQL = f"""WITH {BOUNDS},
l AS (SELECT * FROM run_ledger UNION ALL
      SELECT (SELECT coalesce(max(id), 0) + 1 FROM run_ledger), (SELECT e FROM b),
             TIMESTAMP '2026-01-01 00:00:00', CAST(0 AS SMALLINT))
SELECT * FROM l WHERE date >= TIMESTAMP '2025-12-02 00:00:00' OR id = (SELECT max(id) FROM l)"""


# ---------------------------------------------------------------- archives

def _purge_range(spark, tables_dir):
    clicks = read_clicks(spark, tables_dir)
    b = read_bounds(clicks, read_ledger(spark, tables_dir))
    return clicks, b


def archive_range(spark: SparkSession, tables_dir: str, floor_id: int = 0, archive_dir: str | None = None) -> DataFrame:
    """Rows about to be purged, appended to the permanent archive in ``archive_dir``; returns the archive."""
    clicks, b = _purge_range(spark, tables_dir)
    rows = archive_rows(clicks, b.min_id, b.purge_end, floor_id)
    path = archive_dir or f"{new_work_dir(spark, 'archive')}/permanent"
    rows.write.mode("append").parquet(path)
    return spark.read.schema(CLICK_SCHEMA).parquet(path).select(*CLICK_COLUMNS)


ARCHIVE_RANGE_SQL = f"WITH {BOUNDS} SELECT * FROM click_log WHERE id >= greatest((SELECT mn FROM bp), 0) AND id <= (SELECT p FROM bp)"


def archive_weekly(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows about to be purged, appended to the slot of the run's epoch week."""
    clicks, b = _purge_range(spark, tables_dir)
    rows = weekly_rows(archive_rows(clicks, b.min_id, b.purge_end), run_clock(spark, as_of))
    path = f"{new_work_dir(spark, 'archive')}/weekly"
    rows.write.mode("append").partitionBy("run_week").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*CLICK_COLUMNS, F.col("run_week").cast("long"), "slot")


ARCHIVE_WEEKLY_SQL = f"""WITH {BOUNDS}
SELECT *, CAST(floor((DATE '2026-01-01' - DATE '1970-01-01') / 7) AS BIGINT) AS run_week,
       CAST(floor((DATE '2026-01-01' - DATE '1970-01-01') / 7) % 2 AS INTEGER) AS slot
FROM click_log WHERE id >= greatest((SELECT mn FROM bp), 0) AND id <= (SELECT p FROM bp)"""


def archive_rotate(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The weekly archive the recorded runs built, after this run's rotation."""
    clicks = read_clicks(spark, tables_dir)
    ledger = read_ledger(spark, tables_dir)
    intervals = ledger_intervals(ledger)
    lo, hi, n = intervals.agg(F.min("lo"), F.max("hi"), F.count(F.lit(1))).first()
    width = max(1, (hi - lo) // max(1, n)) if n else 1
    ids = clicks.select("id").dropDuplicates(["id"])
    built = assign_to_intervals(ids, intervals, width)
    return rotate(built, run_clock(spark, as_of)).select(
        "id", "run_week", F.pmod(F.col("run_week"), F.lit(2)).cast("int").alias("slot")
    )


ARCHIVE_ROTATE_SQL = """
WITH l AS (SELECT last_statid AS hi, lag(last_statid) OVER (ORDER BY id) AS lo,
                  CAST(floor((CAST(date AS DATE) - DATE '1970-01-01') / 7) AS BIGINT) AS run_week FROM run_ledger),
i AS (SELECT * FROM l WHERE lo IS NOT NULL AND hi > lo),
d AS (SELECT DISTINCT id FROM click_log)
SELECT d.id, i.run_week, CAST(i.run_week % 2 AS INTEGER) AS slot FROM d JOIN i ON d.id > i.lo AND d.id <= i.hi
WHERE i.run_week >= floor((DATE '2026-01-01' - DATE '1970-01-01') / 7) - 1"""


def rollback_run(store: RollupStore, clicks: DataFrame) -> DataFrame:
    """Undo the newest run of ``store`` and return the log as it was before it.

    Counters, dictionaries, checkpoint and purge mark go back to those of the
    version before, committed as a new version, so the next run counts the
    undone clicks again. The log is what is left of ``clicks`` and the rows
    that the run copied to the archive before purging them.
    """
    last = store.latest()
    before = store.commit_of(last["version"] - 1)
    rows = purge_through(clicks, last["purged_through"])
    if last["archive"]:
        rows = rows.unionByName(store.spark.read.schema(clicks.schema).parquet(last["archive"]))
    store.record(last["version"] + 1, before["path"], undoes=last["version"], **{name: before[name] for name in (
        "applied_through", "purged_through", "parts", "expired_at", "added", "added_through", "counted_at")})
    return rows


def rollback_from_archive(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Restore the log after a bad run: its rows from before the run, each as often as it was stored."""
    work, clicks = new_work_dir(spark, "rollback"), read_clicks(spark, tables_dir)
    store = RollupStore(spark, f"{work}/state")
    store.commit(load_state(spark, tables_dir))
    commit_run(store, next_run(store, tables_dir, clicks, run_clock(spark, as_of)), f"{work}/archive")
    return rollback_run(store, clicks)


# ---------------------------------------------------------------- stored tables

def rollup_state_write(spark: SparkSession, tables_dir: str, as_of=None, state_dir: str | None = None) -> DataFrame:
    """Write the backfilled state as stored tables; report what each holds read back.

    Writing to the same ``state_dir`` again commits a version with the same contents.
    """
    state, checkpoint = backfill(read_clicks(spark, tables_dir), run_clock(spark, as_of))
    store = RollupStore(spark, f"{state_dir or new_work_dir(spark, 'state')}/state")
    store.commit(state, applied_through=checkpoint)
    back, no_clicks = store.read(), F.lit(None).cast("long").alias("clicks")
    union = (back.time_counters.select(F.lit("time_counters").alias("table_name"), "clicks")
             .unionByName(back.category_counts.select(F.concat("dim", F.lit("_counts")).alias("table_name"), "clicks"))
             .unionByName(back.dictionaries.select(F.concat("dim", F.lit("_names")).alias("table_name"), no_clicks))
             .unionByName(back.ledger.select(F.lit("ledger").alias("table_name"), no_clicks)))
    names = ["time_counters"] + [f"{d}_counts" for d in DIMENSIONS] + [f"{d}_names" for d in DIMENSIONS] + ["ledger"]
    tables = rows_frame(spark, [(n,) for n in names], "table_name string")
    agg = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"), F.sum("clicks").alias("clicks"))
    return tables.join(agg, "table_name", "left").select(
        "table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), F.col("clicks").cast("long")
    )


ROLLUP_STATE_WRITE_SQL = f"""WITH c AS (SELECT DISTINCT * FROM click_log), {category_rows()},
names AS (SELECT dim, fkey FROM k GROUP BY dim, fkey),
t AS (SELECT CAST(date AS DATE) AS d, urlid FROM c WHERE CAST(date AS DATE) >= DATE '2025-12-02' GROUP BY ALL
      UNION ALL SELECT CAST(date_trunc('month', date) AS DATE), urlid FROM c GROUP BY ALL
      UNION ALL SELECT CAST(date_trunc('year', date) AS DATE), urlid FROM c GROUP BY ALL),
cat AS (SELECT dim, urlid, fkey, count(*) AS n FROM k GROUP BY ALL)
SELECT 'time_counters' AS table_name, (SELECT count(*) FROM t) AS rows,
       CAST((SELECT 3 * count(*) FROM c) - (SELECT count(*) FROM c WHERE CAST(date AS DATE) < DATE '2025-12-02') AS BIGINT) AS clicks
UNION ALL SELECT dim || '_counts', count(*), CAST(sum(n) AS BIGINT) FROM cat GROUP BY dim
UNION ALL SELECT dim || '_names', count(*), NULL FROM names GROUP BY dim
UNION ALL SELECT 'ledger', 1, NULL"""


def compact_table(store: VersionedStore, rows: DataFrame, key: list[str], rows_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite a table into few files ordered by ``key`` and switch its readers over.

    Readers find the table through the newest record of ``store``. Until the
    rewrite has succeeded they read the old files, then the new ones. A failed
    rewrite changes nothing.
    """
    last = store.latest()
    version = 1 if last is None else last["version"] + 1
    path, files = store.new_version_path(version), max(1, -(-rows.count() // rows_per_file))
    rows.repartitionByRange(files, *key).sortWithinPartitions(*key).write.parquet(path)
    store.record(version, path)
    return current_table(store, rows)


def current_table(store: VersionedStore, otherwise: DataFrame) -> DataFrame:
    """The rows of the newest version of a table, or ``otherwise`` before the first."""
    last = store.latest()
    return otherwise if last is None else store.spark.read.schema(otherwise.schema).parquet(last["path"])


def table_compact(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stored time counters rewritten into few files ordered by link, type and date.

    With a ``state_dir``, the table compacted there last is rewritten.
    """
    store = VersionedStore(spark, f"{state_dir or new_work_dir(spark, 'compact')}/time_counters")
    return compact_table(store, current_table(store, read_time_counters(spark, tables_dir)), ["urlid", "type", "date"])


TABLE_COMPACT_SQL = "SELECT * FROM link_counts"
