"""Batch bounds: the checkpoint, the next id batch and the purge range.

The id high-water mark in the run ledger plays the role of a stream offset.
A batch is a span of ids, not a count of rows: gaps make it shorter.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest id span folded in or purged by one scheduled run.
DEFAULT_SPAN = 200_000


def bounds_frame(clicks: DataFrame, ledger: DataFrame, span: int = DEFAULT_SPAN,
                 counted_through: int = 0) -> DataFrame:
    """One row: ``last_statid, min_id, max_id, batch_end, purge_end, last_run_id``.

    ``last_statid`` is the largest checkpoint in the ledger, or
    ``counted_through`` if the stored counters are ahead of the ledger. The
    batch ends at ``min(last_statid + span, max_id)``, or stays at the
    checkpoint when nothing is pending; the purge range ends at
    ``min(min_id + span, batch_end)``, NULL on an empty log. Both inputs are
    reduced by one partial aggregate over a single column each.
    """
    ids = clicks.select(
        F.lit(None).cast("long").alias("ck"), F.col("id").alias("lo"), F.col("id").alias("hi"),
        F.lit(None).cast("long").alias("run"),
    )
    runs = ledger.select(
        F.col("last_statid").alias("ck"), F.lit(None).cast("long").alias("lo"),
        F.lit(None).cast("long").alias("hi"), F.col("id").alias("run"),
    )
    agg = ids.unionByName(runs).agg(
        F.greatest(F.max("ck"), F.lit(int(counted_through)).cast("long")).alias("last_statid"),
        F.min("lo").alias("min_id"),
        F.max("hi").alias("max_id"),
        F.max("run").alias("last_run_id"),
    )
    last, lo, hi = F.col("last_statid"), F.col("min_id"), F.col("max_id")
    batch_end = F.when(hi.isNull() | (hi <= last), last).otherwise(F.least(last + F.lit(span), hi))
    return agg.select(
        "last_statid", "min_id", "max_id",
        batch_end.alias("batch_end"),
        F.when(lo.isNull(), F.lit(None).cast("long"))
        .otherwise(F.least(lo + F.lit(span), batch_end)).alias("purge_end"),
        "last_run_id",
    )


@dataclass(frozen=True)
class Bounds:
    last_statid: int
    min_id: int | None
    max_id: int | None
    batch_end: int
    purge_end: int | None
    last_run_id: int | None

    @property
    def pending(self) -> bool:
        return self.max_id is not None and self.max_id > self.last_statid

    @property
    def next_run_id(self) -> int:
        return (self.last_run_id or 0) + 1


def read_bounds(clicks: DataFrame, ledger: DataFrame, span: int = DEFAULT_SPAN,
                counted_through: int = 0) -> Bounds:
    """Collect the one-row bounds to the driver (a handful of scalars)."""
    row = bounds_frame(clicks, ledger, span, counted_through).first()
    return Bounds(**row.asDict())


def run_ends(b: Bounds, span: int = DEFAULT_SPAN) -> list[int]:
    """The checkpoints of the runs that count every pending id, one after the other."""
    return [min(last + span, b.max_id) for last in range(b.last_statid, b.max_id, span)] if b.pending else []


def purge_ends(clicks: DataFrame, min_id: int, ends: list[int], span: int = DEFAULT_SPAN) -> list[int]:
    """The id that each run purges through, given the log's lowest id and the runs' checkpoints ``ends``.

    Every purge starts from the lowest id that the one before it left. Without
    gaps these ids lie ``span + 1`` apart, so a few ids from each such place on
    are fetched at once. The log is read again only where gaps have moved the
    start of a purge past them.
    """
    step, near = span + 1, max(1, min(256, span // 100))
    purged, low, origin, ids = [], min_id, min_id, []
    for end in ends:
        purged.append(min(low + span, end))
        low = purged[-1] + 1
        # A purge that reached its checkpoint is followed by one that reaches the next, whatever id it starts from.
        if purged[-1] == end or end == ends[-1]:
            continue
        at = bisect_left(ids, low)
        if at == len(ids) or (low - origin) % step + ids[at] - low >= near:
            origin = clicks.where(F.col("id") >= low).agg(F.min("id")).first()[0]
            places = clicks.where(F.col("id").between(origin, ends[-1]) & (F.pmod(F.col("id") - origin, F.lit(step)) < near))
            ids, at = sorted(r.id for r in places.select("id").distinct().collect()), 0
        low = ids[at]
    return purged


def batch_slice(clicks: DataFrame, last_id: int, end_id: int) -> DataFrame:
    """Rows with ``last_id < id <= end_id``, repeats kept; pushed to the scan."""
    return clicks.where((F.col("id") > F.lit(int(last_id))) & (F.col("id") <= F.lit(int(end_id))))


def freeze_history(clicks: DataFrame, upto_id: int | None) -> DataFrame:
    """Rows with ``id <= upto_id``, so every backfill output sees the same rows."""
    if upto_id is None:
        return clicks.limit(0)
    return clicks.where(F.col("id") <= F.lit(int(upto_id)))


def max_click_id(clicks: DataFrame) -> int | None:
    return clicks.agg(F.max("id")).first()[0]
