"""Stored rollup state: versioned folders with a commit log.

Plain Parquet has no transactions, so every commit writes a new folder and then
appends one record to ``_commits`` naming it. A version is visible only once its
record exists; readers take the newest recorded version. Every attempt writes a
folder of its own (the version number plus a random suffix), so a retried
commit never writes over, or deletes, what an earlier attempt left. Within a
version the ledger is written last. One writer at a time per store.

Counters are kept in parts by a hash of the link. A run writes only the parts
that its clicks belong to, and its record names the folder of every part, so
the other parts' files stay in place. Expiry needs no write at all: the record
holds the clock that counters were last expired by, and readers apply it.

Runs that were counted side by side are committed together, each with a record
of its own. The tables of the last one are stored like those of any run. For the
others only what each run added is kept, and readers add it to the tables that
the runs started from.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from clickfold.operators.merge import combine_runs, merge_category_counters, merge_time_counters
from clickfold.operators.retention import expire_counters
from clickfold.session import rows_frame
from clickfold.schema import (
    CATEGORY_COLUMNS,
    CATEGORY_COUNTER_SCHEMA,
    CATEGORY_KEY,
    CLICK_SCHEMA,
    DICTIONARY_COLUMNS,
    DICTIONARY_SCHEMA,
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    TIME_COLUMNS,
    TIME_COUNTER_SCHEMA,
    TIME_KEY,
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("applied_through", T.LongType(), True),
        T.StructField("purged_through", T.LongType(), True),
        T.StructField("stream_batch", T.LongType(), True),
        T.StructField("committed_at", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        # Smallest and largest click id in the folder, where the writer knows
        # them: readers skip folders whose id span misses the ids they want.
        T.StructField("min_id", T.LongType(), True),
        T.StructField("max_id", T.LongType(), True),
        # The folder that holds each part of the counters, by part number, and
        # the latest run clock that counters were expired by.
        T.StructField("parts", T.ArrayType(T.StringType()), True),
        T.StructField("expired_at", T.StringType(), True),
        # Where the run copied the rows it purged, the run's epoch week, and
        # whether the copy is kept for good.
        T.StructField("archive", T.StringType(), True),
        T.StructField("run_week", T.LongType(), True),
        T.StructField("permanent", T.BooleanType(), True),
        # The version that this one takes back.
        T.StructField("undoes", T.LongType(), True),
        # Where what several runs added is kept, the last run that the version
        # includes, and the run clock that their new days were admitted by.
        T.StructField("added", T.StringType(), True),
        T.StructField("added_through", T.LongType(), True),
        T.StructField("counted_at", T.StringType(), True),
    ]
)

STATE_TABLES = {"time_counters": TIME_COUNTER_SCHEMA, "category_counts": CATEGORY_COUNTER_SCHEMA,
                "dictionaries": DICTIONARY_SCHEMA, "ledger": LEDGER_SCHEMA}

# Time counters in a part when a state is first stored.
ROWS_PER_PART = 5_000_000


@dataclass
class RollupState:
    """Everything a run reads and writes, as long-format DataFrames."""

    time_counters: DataFrame  # userid, urlid, type, date, clicks
    category_counts: DataFrame  # dim, userid, urlid, catid, clicks
    dictionaries: DataFrame  # dim, id, name
    ledger: DataFrame  # id, last_statid, date, errors
    parts: list[int] | None = None  # the stored parts the counters come from; None: they are complete

    def of_links(self, links: DataFrame | None) -> RollupState:
        """A state that covers at least the counters of ``links`` (a column ``urlid``; None: of no link)."""
        return self

    def plus(self, added: RollupState, as_of) -> RollupState:
        """This state after further runs, given what each ``run`` added and the ledger that they left."""
        return RollupState(
            merge_time_counters(self.time_counters, combine_runs(added.time_counters, TIME_KEY), as_of),
            merge_category_counters(self.category_counts, combine_runs(added.category_counts, CATEGORY_KEY)),
            self.dictionaries.unionByName(added.dictionaries.select(*DICTIONARY_COLUMNS)),
            added.ledger.select(*LEDGER_COLUMNS), self.parts)


@dataclass
class StoredState(RollupState):
    """A state read from a store, which can be narrowed to the parts of some links."""

    store: RollupStore | None = None
    version: int | None = None

    def of_links(self, links: DataFrame | None) -> RollupState:
        record = self.store.commit_of(self.version)
        if record["added"] is not None:
            return self
        count = len(record["parts"])
        # At most one row for each part.
        parts = [] if links is None else sorted(r.part for r in links.select(part_of(F.col("urlid"), count).alias("part")).distinct().collect())
        counters = self.store.read(self.version, parts)
        return replace(self, time_counters=counters.time_counters, category_counts=counters.category_counts, parts=parts)


def part_of(urlid: Column, parts: int) -> Column:
    """The number of the part that holds a link's counters."""
    return F.pmod(F.xxhash64(urlid), F.lit(parts)).cast("int")


def parts_for(time_counters: DataFrame) -> int:
    """The number of parts that counters stored whole are dealt into."""
    return max(1, -(-time_counters.count() // ROWS_PER_PART))


def _exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_rollup_tables(state: RollupState, path: str, parts: int = 1) -> None:
    """Store the state as tables under ``path``, ledger last.

    Counters are partitioned by part and then by type or dimension, so one part
    or one grain is read alone, and sorted by link, so a per-link read skips to
    its rows. ``path`` must not hold tables yet: nothing already stored is
    replaced.
    """
    def counters(df: DataFrame, kind: str) -> DataFrame:
        return (df.withColumn("part", part_of(F.col("urlid"), parts)).repartition("part", kind)
                .sortWithinPartitions("part", kind, "urlid"))

    writes = [
        (counters(state.time_counters.select(*TIME_COLUMNS), "type"), "time_counters", ["part", "type"]),
        (counters(state.category_counts.select(*CATEGORY_COLUMNS), "dim"), "category_counts", ["part", "dim"]),
        (state.dictionaries.select(*DICTIONARY_COLUMNS).repartition("dim"), "dictionaries", ["dim"]),
    ]
    # Independent tables: submitted as concurrent jobs so small writes overlap.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(lambda d, n, by: d.write.mode("errorifexists").partitionBy(*by).parquet(f"{path}/{n}"), *w) for w in writes]:
            done.result()
    state.ledger.select(*LEDGER_COLUMNS).coalesce(1).write.mode("errorifexists").parquet(f"{path}/ledger")


class VersionedStore:
    """A folder of numbered versions and the log of committed ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_version_path(self, version: int) -> str:
        """A folder no attempt has used before, for writing ``version``."""
        return f"{self.root}/v{int(version):08d}-{uuid.uuid4().hex[:8]}"

    def commit_of(self, version: int | None = None):
        """The newest record of a committed ``version``, or of the newest version."""
        log = self.commits()
        if log is not None and version is not None:
            log = log.where(F.col("version") == F.lit(int(version)))
        row = None if log is None else log.orderBy(F.desc("version"), F.desc("committed_at")).limit(1).first()
        if row is None:
            raise FileNotFoundError(f"version {version or 1} is not committed under {self.root}")
        return row

    def version_path(self, version: int) -> str:
        """The folder recorded for a committed ``version``."""
        return self.commit_of(version)["path"]

    def commits(self) -> DataFrame | None:
        return _exists(self.spark, f"{self.root}/_commits", COMMIT_SCHEMA)

    def latest(self):
        """The newest commit record as a Row, or None before the first commit."""
        log = self.commits()
        if log is None:
            return None
        return log.orderBy(F.col("version").desc()).limit(1).first()

    def record(self, version: int, path: str, id_span=None, **fields):
        """Append the commit record that makes ``version`` (stored at ``path``) visible.

        ``id_span`` is ``(min_id, max_id)`` of the rows at ``path``, if known.
        ``fields`` are further columns of the record.
        """
        fields["min_id"], fields["max_id"] = id_span or (None, None)
        self.record_all([fields | {"version": int(version), "path": path}])

    def record_all(self, records: list[dict]):
        """Append commit records in one file, so that all of them become visible or none."""
        unknown = {name for fields in records for name in fields} - set(COMMIT_SCHEMA.names)
        if unknown:
            raise TypeError(f"a commit record has no {', '.join(sorted(unknown))}")
        now = _dt.datetime.now(_dt.timezone.utc).isoformat()
        rows = [tuple((fields | {"committed_at": now}).get(name) for name in COMMIT_SCHEMA.names) for fields in records]
        (rows_frame(self.spark, rows, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_commits"))


class RollupStore(VersionedStore):
    """Versioned rollup state: counters, dictionaries and ledger move together.

    ``parts`` is the number of parts of a state that is stored for the first
    time or stored whole; by default they hold about ``ROWS_PER_PART`` time
    counters each.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int | None = None):
        super().__init__(spark, root)
        self.parts = parts

    def commit(self, state: RollupState, **fields) -> int:
        """Write the state, or the parts of it that ``state`` covers, as the next version."""
        last = self.latest()
        version = 1 if last is None else last["version"] + 1
        path = self.new_version_path(version)
        if state.parts is None:
            parts = [path] * (self.parts or parts_for(state.time_counters))
        else:
            parts = [path if part in state.parts else folder for part, folder in enumerate(last["parts"])]
        write_rollup_tables(state, path, len(parts))
        self.record(version, path, parts=parts, **fields)
        return version

    def commit_runs(self, before: RollupState, added: RollupState, as_of, runs: list[dict]) -> None:
        """Write the states after consecutive runs as the next versions.

        ``before`` is the newest state, or the first one of an empty store.
        ``added`` holds what the runs added to it, and ``run`` is the version
        of each. ``runs`` has the further columns of every run's record.
        """
        last = self.latest()
        first = 1 if last is None else last["version"] + 1
        path = self.new_version_path(first + len(runs) - 1)
        for name in STATE_TABLES:
            getattr(added, name).write.mode("errorifexists").parquet(f"{path}/added/{name}")
        added = self.added(f"{path}/added", first + len(runs) - 1)
        if len(runs) > 1 and (last is None or last["added"] is not None):
            start = [f"{path}/before"] * (self.parts or parts_for(before.time_counters))
            write_rollup_tables(before, start[0], len(start))
            base = {"path": start[0], "parts": start}
        else:
            base = {} if last is None else {"path": last["path"], "parts": last["parts"]}
        after = before.of_links(added.time_counters).plus(added, as_of)
        after.time_counters = expire_counters(after.time_counters, as_of)
        if after.parts is None:
            parts = [path] * (self.parts or parts_for(after.time_counters))
        else:
            parts = [path if part in after.parts else folder for part, folder in enumerate(last["parts"])]
        write_rollup_tables(after, path, len(parts))
        between = [fields | base | {"version": version, "added": f"{path}/added", "added_through": version, "counted_at": str(as_of)}
                   for version, fields in enumerate(runs[:-1], first)]
        self.record_all([*between, runs[-1] | {"version": first + len(runs) - 1, "path": path, "parts": parts}])

    def added(self, folder: str, through: int) -> RollupState:
        """What the runs up to ``through`` added, each row with its ``run``."""
        tables = {name: self.spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.LongType())])).parquet(f"{folder}/{name}")
                  for name, schema in STATE_TABLES.items()}
        return RollupState(**{name: table.where(F.col("run") <= through) for name, table in tables.items()})

    def read(self, version: int | None = None, parts: list[int] | None = None) -> StoredState:
        """The state of a version, or the newest one; with ``parts``, only the counters of these parts."""
        record = self.commit_of(version)
        state = self.tables(record, parts)
        if record["added"] is not None:
            state = state.plus(self.added(record["added"], record["added_through"]), record["counted_at"])
        time = state.time_counters
        if record["expired_at"] is not None:
            time = expire_counters(time, record["expired_at"])
        return StoredState(time, state.category_counts, state.dictionaries, state.ledger, parts, self, record["version"])

    def tables(self, record, parts: list[int] | None = None) -> RollupState:
        """The tables that a commit record names, before expiry and without what runs added to them."""
        folders: dict[str, list[int]] = {}
        for part, folder in enumerate(record["parts"]):
            if parts is None or part in parts:
                folders.setdefault(folder, []).append(part)

        def counters(table: str, schema: T.StructType) -> DataFrame:
            stored = T.StructType([*schema.fields, T.StructField("part", T.IntegerType())])
            tables = [self.spark.read.schema(stored).parquet(f"{folder}/{table}").where(F.col("part").isin(held)).select(*schema.names)
                      for folder, held in folders.items()]
            return reduce(DataFrame.unionByName, tables) if tables else rows_frame(self.spark, [], schema)

        table = lambda name, schema: self.spark.read.schema(schema).parquet(f"{record['path']}/{name}").select(*schema.names)
        return RollupState(counters("time_counters", TIME_COUNTER_SCHEMA), counters("category_counts", CATEGORY_COUNTER_SCHEMA),
                           table("dictionaries", DICTIONARY_SCHEMA), table("ledger", LEDGER_SCHEMA), parts)

    def archived(self, weeks: int | None = 2) -> DataFrame:
        """Rows that committed runs copied before purging them, with ``run_week`` and ``slot``.

        By default those of the newest run's week and the week before, which is
        how the archive of an older week empties with the first run of a new
        one. ``weeks=None`` gives the copies that are kept for good.
        """
        log = self.commits()
        schema = T.StructType([*CLICK_SCHEMA.fields, T.StructField("run_week", T.LongType()), T.StructField("slot", T.IntegerType())])
        rows = [] if log is None else log.select("version", "archive", "run_week", "permanent", "undoes").collect()
        undone = {r.undoes for r in rows}
        rows = [r for r in rows if r.run_week is not None and r.version not in undone]
        newest = max((r.run_week for r in rows), default=0)
        kept = [r.archive for r in rows if r.archive and (r.permanent if weeks is None else r.run_week > newest - weeks)]
        return self.spark.read.option("mergeSchema", "true").parquet(*kept) if kept else rows_frame(self.spark, [], schema)
