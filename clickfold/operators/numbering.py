"""Dense numbering of rows in a sort order, without a single-partition window.

A global ``row_number()`` sorts everything in one task. Instead the rows are
range-partitioned and sorted, each row takes its position inside its partition,
and a tiny table of per-partition counts turns positions into global numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.session import cut_lineage


# Rows per range partition.
ROWS_PER_PARTITION = 2_000_000


def number_rows(
    df: DataFrame, group: str, order: list[Column], num_partitions: int | None = None
) -> DataFrame:
    """Add ``rank``: 1, 2, ... within each ``group`` value, following ``order``.

    ``order`` must be unique within a group. ``df`` is materialised first, since
    it is read to count it, to choose the ranges and to lay it out. It is
    range-partitioned, and the partition-count table, at most
    ``num_partitions`` rows per group (a bound fixed here), is broadcast. The
    laid-out rows are materialised because positions depend on the layout.
    """
    spark, df = df.sparkSession, cut_lineage(df)
    n = num_partitions or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_PARTITION)
    )
    keys = [F.col(group)] + list(order)
    pid = F.spark_partition_id().cast("long")
    laid = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", pid)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
    )
    laid = cut_lineage(laid)
    spans = laid.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_start")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        laid.join(F.broadcast(spans.select("_part", group, "_before", "_start")), ["_part", group])
        .withColumn("rank", F.col("_before") + F.col("_pos") - F.col("_start") + F.lit(1))
        .drop("_part", "_pos", "_before", "_start")
    )
