"""Streaming time counters and site-wide daily totals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.operators.rollups import DAY_ADMIT_DAYS, day_admitted, time_deltas
from clickfold.plans.clock import run_clock
from clickfold.plans.counting import BACKFILL_ROLLUPS_SQL
from clickfold.schema import TIME_COLUMNS, TIME_KEY
from clickfold.session import new_work_dir, rows_frame
from clickfold.sources.store import VersionedStore
from clickfold.streaming.common import WrittenIds, click_stream, run_available

COUNTER_COLUMNS = TIME_COLUMNS + ["first_id"]

# After this many micro-batches a counter table is written as one folder again.
FOLD_AFTER = 20


class StreamedTable:
    """A small stored table, written whole by every micro-batch."""

    def __init__(self, spark: SparkSession, root: str, table: str = "counters"):
        self.store = VersionedStore(spark, root)
        self.table = table

    def latest_version(self) -> int:
        last = self.store.latest()
        return 0 if last is None else last["version"]

    def read(self, version: int | None = None) -> DataFrame | None:
        record = self.store.latest() if version is None else self.store.commit_of(version)
        if record is None:
            return None
        return self.store.spark.read.parquet(*[f"{folder}/{self.table}" for folder in record["parts"]])

    def commit(self, df: DataFrame, batch_id: int, others: tuple[str, ...] = (), **fields) -> None:
        """Write ``df`` for micro-batch ``batch_id`` to a fresh folder; with the folders ``others`` it makes up the table.

        What a stream starts from is committed as batch -1.
        """
        version = int(batch_id) + 1
        path = self.store.new_version_path(version)
        df.write.mode("errorifexists").parquet(f"{path}/{self.table}")
        self.store.record(version, path, stream_batch=batch_id, parts=[*others, path], **fields)


class StreamingCounters(StreamedTable):
    """Stored click counters, to which a micro-batch writes only what it adds.

    Readers add up the folders that the newest commit record names. Each row
    keeps its lowest click id, ``first_id``, and the owner is that of the
    lowest, since files can arrive out of id order. ``opens`` says whether a
    row may create its counter. A counter exists once any of its rows may: days
    only grow too old, so clicks that came before that row may open it too.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str] = TIME_KEY):
        super().__init__(spark, root)
        self.key = key

    def _total(self, rows: DataFrame) -> DataFrame:
        return (rows.groupBy(*self.key)
                .agg(F.min_by("userid", "first_id").alias("userid"), F.sum("clicks").alias("clicks"),
                     F.min("first_id").alias("first_id"), F.bool_or("opens").alias("opens"))
                .where("opens"))

    def read(self, version: int | None = None) -> DataFrame | None:
        rows = super().read(version)
        return None if rows is None else self._total(rows)

    def add(self, delta: DataFrame, batch_id: int, opens: Column | None = None, **fields) -> None:
        """Add the counts of micro-batch ``batch_id``: the key, userid, clicks and first_id."""
        rows = delta.select(*self.key, "userid", "clicks", "first_id", (F.lit(True) if opens is None else opens).alias("opens"))
        last = self.store.latest()
        folders = [] if last is None else last["parts"]
        if len(folders) < FOLD_AFTER:
            self.commit(rows, batch_id, tuple(folders), **fields)
        else:
            self.commit(self._total(super().read().unionByName(rows)), batch_id, **fields)


def _time_counter_handler(spark: SparkSession, work: str, as_of, admit_days: int):
    """The foreachBatch function of the time-counter stream.

    ``as_of`` fixes the run clock; ``None`` reads the wall clock (UTC) at each
    micro-batch, as a scheduled run would.
    """
    ids = WrittenIds(spark, f"{work}/counted")
    counters = StreamingCounters(spark, f"{work}/time_counters")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if counters.latest_version() >= batch_id + 1:
            return
        clock = as_of or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        fresh = ids.write(ids.keep_new(batch.select("id", "date", "urlid", "urluserid"), batch_id),
                          batch_id)
        counters.add(time_deltas(fresh).select(*COUNTER_COLUMNS), batch_id, day_admitted(clock, admit_days))

    return handle, counters


def stream_time_counters(spark: SparkSession, source_dir: str, work: str, as_of,
                         file_glob: str | None = None, files_per_batch: int | None = None,
                         admit_days: int = DAY_ADMIT_DAYS) -> DataFrame:
    """Run the time-counter stream over what is available; return the counters.

    Re-running with the same ``work`` folder resumes from the committed
    stream position.
    """
    handle, counters = _time_counter_handler(spark, work, as_of, admit_days)
    run_available(click_stream(spark, source_dir, file_glob, files_per_batch), handle,
                  f"{work}/checkpoint")
    final = counters.read()
    if final is None:
        return rows_frame(spark, [], "userid int, urlid long, type int, date date, clicks long")
    return final.select(*TIME_COLUMNS)


def start_time_counter_stream(spark: SparkSession, source_dir: str, work: str, as_of=None,
                              interval: str = "5 minutes", file_glob: str | None = None,
                              files_per_batch: int = 100, admit_days: int = DAY_ADMIT_DAYS):
    """Start the time-counter stream on a fixed trigger and return the query.

    This is the continuous form of the scheduled run: every ``interval`` the
    files that arrived are counted and committed, at most ``files_per_batch``
    at a time so a backlog drains in bounded steps. The stored counters are
    read with :class:`StreamingCounters` on ``<work>/time_counters``.
    """
    handle, _ = _time_counter_handler(spark, work, as_of, admit_days)
    return (click_stream(spark, source_dir, file_glob, files_per_batch).writeStream
            .foreachBatch(handle).option("checkpointLocation", f"{work}/checkpoint")
            .trigger(processingTime=interval).start())


def stream_rollup(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Time counters kept current from the click log read as a stream of files."""
    return stream_time_counters(spark, tables_dir, new_work_dir(spark, "stream-rollup"),
                                run_clock(spark, as_of), file_glob="click_log.parquet")


# Once every file is read, the stream holds what the backfill computes.
STREAM_ROLLUP_SQL = BACKFILL_ROLLUPS_SQL


def stream_daily_totals(spark: SparkSession, source_dir: str, work: str,
                        file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Site-wide clicks per calendar day from a click stream; late clicks included."""
    ids = WrittenIds(spark, f"{work}/counted")
    totals = StreamedTable(spark, f"{work}/daily_totals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if totals.latest_version() >= batch_id + 1:
            return
        fresh = ids.write(ids.keep_new(batch.select("id", "date"), batch_id), batch_id)
        delta = fresh.groupBy(F.to_date("date").alias("day")).agg(F.count(F.lit(1)).alias("clicks"))
        stored = totals.read()
        merged = delta if stored is None else stored.unionByName(delta).groupBy("day").agg(
            F.sum("clicks").alias("clicks"))
        totals.commit(merged, batch_id)

    run_available(click_stream(spark, source_dir, file_glob, files_per_batch), handle,
                  f"{work}/checkpoint")
    final = totals.read()
    if final is None:
        return rows_frame(spark, [], "day date, clicks long")
    return final.select("day", F.col("clicks").cast("long"))


def stream_site_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site-wide clicks per day kept current from the click log read as a stream."""
    return stream_daily_totals(spark, tables_dir, new_work_dir(spark, "stream-daily"),
                               file_glob="click_log.parquet")


STREAM_SITE_DAILY_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT id, date FROM click_log)
SELECT CAST(date AS DATE) AS day, CAST(count(*) AS BIGINT) AS clicks FROM c GROUP BY 1
"""
