"""Additive upserts of batch counts into stored counters.

"Update the matches, insert the rest" is one full outer join per table. The
stored side is first combined on its key (a run applied twice leaves repeated
keys), and that aggregate's hash partitioning is reused by the join, so the
stored counters are exchanged once and the batch delta once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.operators.rollups import DAY_ADMIT_DAYS, day_admitted
from clickfold.schema import CATEGORY_COLUMNS, CATEGORY_KEY, TIME_COLUMNS, TIME_KEY

CORE_TYPES = (1, 2, 3)


def combine_repeats(stored: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: clicks added, smallest owner kept."""
    return stored.groupBy(*key).agg(
        F.sum("clicks").alias("clicks"), F.min("userid").alias("userid")
    )


def combine_runs(deltas: DataFrame, key: list[str]) -> DataFrame:
    """What several runs add, each marked by ``run``, as merging them in run order would: clicks added, the earliest owner kept."""
    owned = F.when(F.col("userid").isNotNull(), F.col("run"))
    return deltas.groupBy(*key).agg(F.sum("clicks").alias("clicks"), F.min_by("userid", owned).alias("userid"))


def add_counts(
    stored: DataFrame, delta: DataFrame, key: list[str], admit: Column | None = None
) -> DataFrame:
    """Add ``delta`` clicks to ``stored`` rows with the same key.

    A match keeps the stored owner; stored rows without a delta are unchanged;
    a delta without a stored row is inserted with its own owner, only when
    ``admit`` (evaluated on the key columns) holds if one is given. Output ``key + [userid, clicks]``.
    """
    s = stored.select(*key, F.col("userid").alias("_s_user"), F.col("clicks").alias("_s_clicks"))
    d = delta.select(*key, F.col("userid").alias("_d_user"), F.col("clicks").alias("_d_clicks"))
    joined = s.join(d, key, "full_outer")
    if admit is not None:
        joined = joined.where(F.col("_s_clicks").isNotNull() | admit)
    return joined.select(
        *key,
        F.coalesce("_s_user", "_d_user").alias("userid"),
        (F.coalesce("_s_clicks", F.lit(0)) + F.coalesce("_d_clicks", F.lit(0))).alias("clicks"),
    )


def merge_time_counters(
    stored: DataFrame, delta: DataFrame, as_of, admit_days: int = DAY_ADMIT_DAYS,
    types=CORE_TYPES,
) -> DataFrame:
    """Fold day, month and year deltas into stored time counters.

    Any delta adds to an existing row whatever its age; a new day row is only
    created for dates on or after ``today - admit_days`` (future days too);
    new month and year rows of any age are created. Stored rows of types outside
    ``types`` (leftovers of interrupted runs) pass through unchanged.
    """
    core = stored.where(F.col("type").isin(*types))
    others = stored.where(~F.col("type").isin(*types))
    merged = add_counts(
        combine_repeats(core, TIME_KEY),
        delta.where(F.col("type").isin(*types)),
        TIME_KEY,
        admit=day_admitted(as_of, admit_days),
    ).select(*TIME_COLUMNS)
    return merged.unionByName(others.select(*TIME_COLUMNS))


def merge_category_counters(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold encoded batch counts into the all-time category counters."""
    return add_counts(combine_repeats(stored, CATEGORY_KEY), delta, CATEGORY_KEY).select(
        *CATEGORY_COLUMNS
    )
