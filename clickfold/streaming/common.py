"""Shared pieces of the streaming jobs: the file source, replay-safe id
de-duplication and the foreachBatch runner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.schema import CLICK_SCHEMA
from clickfold.sources.clicks import distinct_clicks
from clickfold.sources.store import VersionedStore


# Bytes of click files that a micro-batch takes, and one file at least.
BATCH_BYTES = 512 * 1024 * 1024


def click_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Click files as a stream, read under the declared schema (no inference).

    A micro-batch takes files of ``BATCH_BYTES`` together, or ``files_per_batch``
    files if given. Every micro-batch has a fixed cost for its commits, so their
    number follows the size of the log and not the number of its files.
    ``file_glob`` picks one file of ``source_dir``. A table stored under that
    name as a folder of part files is read part by part.
    """
    if file_glob:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{source_dir}/{file_glob}")
        files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        if files.exists(path) and files.getFileStatus(path).isDirectory():
            source_dir, file_glob = f"{source_dir}/{file_glob}", None
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", int(files_per_batch))
    reader = spark.readStream.schema(CLICK_SCHEMA).option(*limit)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


class WrittenIds:
    """Rows a stream has already written, one recorded folder per micro-batch.

    Each attempt at batch ``k`` writes a fresh folder and then records it;
    readers take the newest recorded folder of each batch. A batch compares
    itself only with earlier batches, so every attempt writes the same rows,
    and a retried batch never writes over an earlier attempt's files. Each
    record carries the folder's id span, so a batch opens only the earlier
    folders whose ids can overlap its own, not every folder ever written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log = VersionedStore(spark, self.path)

    def _paths(self, below: int | None = None, id_span=None) -> list[str]:
        commits = self.log.commits()
        if commits is None:
            return []
        if below is not None:
            commits = commits.where(F.col("stream_batch") < F.lit(int(below)))
        # One folder per batch: the newest attempt that was recorded.
        newest = commits.groupBy("stream_batch").agg(
            F.max_by(F.struct("path", "min_id", "max_id"), "committed_at").alias("f")
        ).select("f.*")
        if id_span is not None:
            # Folders whose recorded id span misses the wanted ids are not
            # listed or opened; a folder without a recorded span is kept.
            lo, hi = int(id_span[0]), int(id_span[1])
            newest = newest.where(
                F.col("min_id").isNull() | F.col("max_id").isNull()
                | ((F.col("min_id") <= F.lit(hi)) & (F.col("max_id") >= F.lit(lo)))
            )
        return [r["path"] for r in newest.collect()]

    def earlier(self, batch_id: int, id_span=None) -> DataFrame | None:
        """Rows of batches before ``batch_id``; only folders overlapping ``id_span`` if given."""
        paths = self._paths(below=batch_id, id_span=id_span)
        return self.spark.read.parquet(*paths) if paths else None

    def all(self) -> DataFrame | None:
        paths = self._paths()
        return self.spark.read.parquet(*paths) if paths else None

    def keep_new(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Distinct rows of this batch whose id no earlier batch wrote.

        The earlier ids are read only within the batch's id range, which
        row-group statistics on the sorted files turn into a narrow scan.
        """
        lo, hi = rows.agg(F.min("id"), F.max("id")).first()
        rows = distinct_clicks(rows)
        if lo is None:
            return rows
        prior = self.earlier(batch_id, (lo, hi))
        if prior is None:
            return rows
        seen = prior.where(F.col("id").between(lo, hi)).select("id")
        return rows.join(seen, "id", "left_anti")

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        target = self.log.new_version_path(int(batch_id) + 1)
        rows.sortWithinPartitions("id").write.mode("errorifexists").parquet(target)
        written = self.spark.read.schema(rows.schema).parquet(target)
        span = tuple(written.agg(F.min("id"), F.max("id")).first())
        self.log.record(int(batch_id) + 1, target, stream_batch=batch_id,
                        id_span=None if span[0] is None else span)
        return written


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every file available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
