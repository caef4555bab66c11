"""Moving a deployment from scheduled runs to a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.operators.categories import link_counts_one_pass, narrow_for_counting
from clickfold.operators.merge import CORE_TYPES, combine_repeats
from clickfold.operators.retention import expire_counters
from clickfold.operators.rollups import day_admitted, grains_from_daily
from clickfold.plans.clock import run_clock
from clickfold.plans.scheduled import load_state
from clickfold.plans.sqlparts import BOUNDS, STORED_COUNTERS, counters_after_run
from clickfold.schema import CATEGORY_KEY, TIME_COLUMNS, TIME_KEY
from clickfold.session import new_work_dir
from clickfold.sources.store import RollupState
from clickfold.streaming.categories import add_categories
from clickfold.streaming.common import WrittenIds, click_stream, run_available
from clickfold.streaming.rollup import StreamedTable, StreamingCounters


class TakenOver:
    """The counters and dictionaries of a stream that continues scheduled runs, stored under ``work``."""

    def __init__(self, spark: SparkSession, work: str):
        self.ids = WrittenIds(spark, f"{work}/counted")
        self.times = StreamingCounters(spark, f"{work}/time_counters")
        self.categories = StreamingCounters(spark, f"{work}/category_counts", CATEGORY_KEY)
        self.names = StreamedTable(spark, f"{work}/dictionaries", table="names")

    def start_from(self, state: RollupState) -> int:
        """Store what the scheduled runs left, unless done already; returns the highest click id they counted.

        Stored rows take that id as their first, so they keep owners and names
        whatever the stream brings.
        """
        if self.times.store.latest() is None:
            checkpoint = state.ledger.agg(F.max("last_statid")).first()[0] or 0
            first = F.lit(checkpoint).cast("long").alias("first_id")
            if self.names.store.latest() is None:
                self.names.commit(state.dictionaries.select("*", first), -1)
            if self.categories.store.latest() is None:
                self.categories.add(combine_repeats(state.category_counts, CATEGORY_KEY).select("*", first), -1)
            core = state.time_counters.where(F.col("type").isin(*CORE_TYPES))
            self.times.add(combine_repeats(core, TIME_KEY).select("*", first), -1, applied_through=checkpoint)
        return self.times.store.commit_of(0)["applied_through"]

    def count(self, batch: DataFrame, batch_id: int, as_of) -> None:
        """Add a micro-batch to all tables. The time counters come last and mark it as counted."""
        if self.times.latest_version() >= batch_id + 1:
            return
        fresh = self.ids.write(self.ids.keep_new(narrow_for_counting(batch), batch_id), batch_id)
        daily, per_link = link_counts_one_pass(fresh)
        add_categories(self.names, self.categories, per_link, batch_id)
        self.times.add(grains_from_daily(daily), batch_id, day_admitted(as_of))


def take_over(spark: SparkSession, state: RollupState, source_dir: str, work: str, as_of=None,
              file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Count the clicks above the last run's checkpoint from a stream of files; returns the time counters.

    Called again with the same ``work`` folder, it goes on with the files that
    arrived since. Stop the scheduled runs first: they and the stream would
    count the same clicks.
    """
    as_of, tables = run_clock(spark, as_of), TakenOver(spark, work)
    checkpoint = tables.start_from(state)
    clicks = click_stream(spark, source_dir, file_glob, files_per_batch).where(F.col("id") > checkpoint)
    run_available(clicks, lambda batch, batch_id: tables.count(batch, batch_id, as_of), f"{work}/checkpoint")
    return expire_counters(tables.times.read(), as_of).select(*TIME_COLUMNS)


def stream_takeover(spark: SparkSession, tables_dir: str, as_of=None, work: str | None = None) -> DataFrame:
    """Stored time counters kept current by a stream of the click log, from the ledger's checkpoint on."""
    return take_over(spark, load_state(spark, tables_dir), tables_dir, work or new_work_dir(spark, "takeover"),
                     as_of, file_glob="click_log.parquet")


STREAM_TAKEOVER_SQL = f"""WITH {BOUNDS}, {STORED_COUNTERS},
{counters_after_run("one", "s", "(SELECT c FROM b)", "(SELECT max(id) FROM click_log)", "2026-01-01")}
SELECT * FROM one"""
