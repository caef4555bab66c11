"""Streaming ingest: raw click files into the conformed log and its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.plans.clock import run_clock
from clickfold.plans.ingest import CLICK_LOG_INGEST_SQL
from clickfold.schema import CLICK_COLUMNS, CLICK_SCHEMA
from clickfold.session import new_work_dir, rows_frame
from clickfold.sources.clicks import conform_clicks, rejection_reason
from clickfold.streaming.common import WrittenIds, click_stream, run_available


def stream_ingest(spark: SparkSession, source_dir: str, work: str, as_of,
                  file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ingest available click files; return the conformed log written so far.

    Valid rows go to ``<work>/click_log``, invalid ones with their reason to
    ``<work>/quarantine``, each written once per click id across batches and
    restarts.
    """
    log = WrittenIds(spark, f"{work}/click_log")
    quarantine = WrittenIds(spark, f"{work}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = conform_clicks(batch).withColumn("reason", rejection_reason(as_of)).persist()
        try:
            log.write(log.keep_new(checked.where(F.col("reason").isNull()).select(*CLICK_COLUMNS),
                                   batch_id), batch_id)
            quarantine.write(
                quarantine.keep_new(checked.where(F.col("reason").isNotNull())
                                    .select("id", "date", "urlid", "reason"), batch_id), batch_id)
        finally:
            checked.unpersist()

    run_available(click_stream(spark, source_dir, file_glob, files_per_batch), handle,
                  f"{work}/checkpoint")
    written = log.all()
    if written is None:
        return rows_frame(spark, [], CLICK_SCHEMA)
    return written.select(*CLICK_COLUMNS)


def stream_click_ingest(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The conformed log built by streaming the raw click files."""
    return stream_ingest(spark, tables_dir, new_work_dir(spark, "stream-ingest"),
                         run_clock(spark, as_of), file_glob="click_log.parquet")


# Once every file is read, the written log equals the batch ingest of the whole log.
STREAM_CLICK_INGEST_SQL = CLICK_LOG_INGEST_SQL
