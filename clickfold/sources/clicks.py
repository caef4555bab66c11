"""The raw click log: scan under the declared schema, conform, validate, ingest."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfold.functions import CATEGORY_WIDTH, bounded, ntz
from clickfold.schema import CLICK_COLUMNS, CLICK_SCHEMA

# Integer widths a stored file may use for a declared column: narrower integers
# are widened on read, anything else is a mismatch.
_WIDENABLE = {
    T.LongType(): (T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
}


# File footers read at the same time.
FOOTERS_AT_ONCE = 32


class SchemaMismatch(ValueError):
    """Raised when stored click files do not carry the declared columns."""


def check_click_schema(found: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` matches the declared log schema."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in CLICK_SCHEMA.fields:
        got = by_name.get(field.name)
        allowed = _WIDENABLE.get(field.dataType, (field.dataType,))
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got not in allowed:
            problems.append(f"column {field.name} is {got.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    extra = sorted(set(by_name) - set(CLICK_COLUMNS))
    if extra:
        problems.append("unexpected columns " + ", ".join(extra))
    if problems:
        raise SchemaMismatch("; ".join(problems))


def scan_clicks(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Read the raw click log under the declared eight-column schema.

    With ``validate`` the footer of every file is checked against the declared
    schema before any row is read. A merged schema would not do: it hides a file
    that lacks a column which another file has. Rows come back exactly as stored.
    """
    clicks = spark.read.schema(CLICK_SCHEMA).parquet(path)
    if validate:
        files = [unquote(x) for x in clicks.inputFiles()]
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            for schema in pool.map(lambda x: spark.read.parquet(x).schema, files):
                check_click_schema(schema)
    return clicks


def conform_clicks(raw: DataFrame) -> DataFrame:
    """64-bit ids and category strings bounded to their stored width of 50.

    Referers are left whole: the origin is cut later, once, to 100 characters.
    No trimming or case change.
    """
    return raw.select(
        F.col("id").cast("long").alias("id"),
        F.col("date").cast("timestamp_ntz").alias("date"),
        F.col("urlid").cast("long").alias("urlid"),
        F.col("urluserid").cast("int").alias("urluserid"),
        bounded(F.col("country"), CATEGORY_WIDTH).alias("country"),
        bounded(F.col("browser"), CATEGORY_WIDTH).alias("browser"),
        bounded(F.col("os"), CATEGORY_WIDTH).alias("os"),
        F.col("referer"),
    )


# Clicks dated before this are rejected as clock errors on the tracker.
EARLIEST_VALID_DATE = "2000-01-01 00:00:00"
# Clicks may be dated up to this long after the run clock (client clock skew).
FUTURE_GRACE_DAYS = 1


def rejection_reason(as_of, earliest=EARLIEST_VALID_DATE, grace_days=FUTURE_GRACE_DAYS) -> Column:
    """The first failing validation rule of a raw row, NULL for a valid row."""
    latest = ntz(as_of) + F.expr(f"INTERVAL {int(grace_days)} DAYS")
    return (
        F.when(
            F.col("id").isNull() | F.col("date").isNull() | F.col("urlid").isNull()
            | F.col("urluserid").isNull(),
            F.lit("null_field"),
        )
        .when((F.col("id") <= 0) | (F.col("urlid") <= 0), F.lit("bad_id"))
        .when(F.col("date") < ntz(earliest), F.lit("date_too_old"))
        .when(F.col("date") > latest, F.lit("date_in_future"))
    )


def distinct_clicks(clicks: DataFrame) -> DataFrame:
    """One row per click id. Rows sharing an id are replayed copies of one click.

    This is a shuffle on ``id`` alone, so no link or day can skew it; callers
    select the columns they need first so the shuffle stays narrow.
    """
    return clicks.dropDuplicates(["id"])


def ingest_clicks(raw: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Split a raw log into the conformed log and its quarantine.

    Returns ``(valid, rejected)``: ``valid`` has one conformed row per distinct
    valid click id; ``rejected`` has one row per distinct invalid id with
    ``id, date, urlid, reason``.
    """
    checked = conform_clicks(raw).withColumn("reason", rejection_reason(as_of))
    valid = distinct_clicks(checked.where(F.col("reason").isNull())).select(*CLICK_COLUMNS)
    rejected = distinct_clicks(checked.where(F.col("reason").isNotNull())).select(
        "id", "date", "urlid", "reason"
    )
    return valid, rejected


def write_clicks(clicks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a click log clustered by id, so id-range filters skip row groups.

    Files are range-partitioned and sorted on ``id``; the Parquet min/max
    statistics then let a batch slice or purge read only the files it touches.
    """
    (clicks.repartitionByRange("id").sortWithinPartitions("id")
     .write.mode(mode).parquet(path))
