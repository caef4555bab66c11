"""Joins of raw clicks on a key that a few values dominate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key holding more than this share of a table's rows is spread over tasks.
HOT_KEY_SHARE = 0.01
# Number of tasks a hot key is spread over.
HOT_KEY_WAYS = 32


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Keys holding more than ``share`` of the rows of ``df``.

    At most ``1 / share`` keys can qualify, so the list collected to the driver
    is bounded by the threshold, whatever the data.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    if total == 0:
        return []
    rows = counts.where(F.col("_n") > F.lit(share * total)).select(key).collect()
    return [r[0] for r in rows]


def salted_join(big: DataFrame, small: DataFrame, key: str, spread_by: str, how: str = "inner",
                share: float = HOT_KEY_SHARE, ways: int = HOT_KEY_WAYS) -> DataFrame:
    """Equi-join on ``key`` that splits hot keys of ``big`` over ``ways`` tasks.

    Rows of a hot key in ``big`` take a salt from ``spread_by`` (for example
    the click id); the matching ``small`` rows are repeated once per salt.
    Other keys keep salt 0, so only the hot keys' lookup rows are copied.
    """
    hot = hot_keys(big, key, share)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    salted_big = big.withColumn("_salt", F.when(is_hot, F.pmod(F.hash(F.col(spread_by)), F.lit(ways)))
                                .otherwise(F.lit(0)))
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(ways - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_salt", F.explode(salts))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
