"""Session settings and the shared work folder.

Stored state, archives, stream sinks and lineage cuts all live under the folder
the cluster names in ``spark.checkpoint.dir``. It is read from the session; only
a local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every clickfold job relies on. Timestamps are zone-free, so the session
# zone only matters for display; AQE re-plans joins and partition counts at run
# time from real sizes instead of estimates.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="clickfold-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/clickfold/{job}-{uuid.uuid4().hex[:12]}"


# Clicks in a task after a shuffle.
ROWS_PER_TASK = 500_000


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run within deal ``rows`` rows into more tasks than the session's setting if tasks would grow too large."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), -(-rows // ROWS_PER_TASK))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


# Whole texts that travel to a Python worker together.
TEXTS_PER_BATCH = 1_000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run within send Python workers few rows at a time. Long texts in the session's usual
    batches take memory several times over: in the executor, on the way and in the worker."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    spark.conf.set(name, str(min(before, TEXTS_PER_BATCH) if before > 0 else TEXTS_PER_BATCH))
    try:
        yield
    finally:
        spark.conf.set(name, str(before))


def cut_lineage(df):
    """Materialise ``df`` as a table in the shared checkpoint folder and read it back.

    The result no longer depends on its lineage, so a lost executor cannot
    force a recomputation that might lay rows out differently. Unlike an RDD
    checkpoint, the plan is computed once: the write is the only job.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "cut")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_frame(spark: SparkSession, rows, schema):
    """A DataFrame of a few driver-side rows, built from literals in the JVM.

    ``spark.createDataFrame`` on a Python list ships the rows through Python
    workers on every read; for the handful of rows of a commit record, a
    report or an empty table, literal expressions over a one-row range stay in
    the JVM. ``schema`` is a ``StructType`` or a DDL string.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    import datetime as _dt

    def value(v, data_type):
        # A wall-clock time into a zone-less column goes in as text, so neither
        # the machine's nor the session's time zone can shift it.
        if isinstance(v, _dt.datetime) and isinstance(data_type, T.TimestampNTZType):
            return F.lit(v.replace(tzinfo=None).isoformat(sep=" ")).cast(data_type)
        return F.lit(v).cast(data_type)

    fields = schema.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [
        F.struct(*[value(v, f.dataType).alias(f.name) for v, f in zip(tuple(row), fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
