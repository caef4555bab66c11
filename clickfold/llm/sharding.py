"""Shards laid out along a Hilbert curve.

Several properties of a row are quantised to a grid and the rows are sorted by
their place on the Hilbert curve through it. Cutting the order into runs gives
shards whose rows are alike in every property, so a reader that filters on any
of them can skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.session import cut_lineage

BITS = 8


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of rows of ``cells``, an (n, dimensions) array of integers below 2**bits.

    Works on all rows at once: undo the rotations from the highest bit down,
    Gray-encode, then interleave the bits.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit = 1 << level
        for axis in x:
            turned = (axis & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ axis) & (bit - 1))
            x[0] ^= np.where(turned, bit - 1, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] & (1 << level)) > 0, (1 << level) - 1, 0)
    x ^= flips
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | axis >> level & 1
    return index


def curve_position(*properties: Column) -> Column:
    """The place on the curve of properties that are already integers below 2**BITS."""
    @F.pandas_udf("long")
    def place(*cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(cells)))

    return place(*properties)


def category_cell(column: str) -> Column:
    """A cell for a text value. Nulls share cell 0 with whatever hashes there."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("binary")), F.lit(1 << BITS)), F.lit(0)).cast("int")


def size_cell(size: Column) -> Column:
    """Eight cells for each doubling of a size."""
    return F.least(F.floor(F.log2(size + 1) * 8), F.lit((1 << BITS) - 1)).cast("int")


def cut_into_shards(df: DataFrame, order: list[Column], shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``: ``shards`` runs of the order whose row counts differ by one at most.

    Slots count from 0 within a shard. No task sees more than a range of the
    order. The laid-out rows are written once, since their numbers depend on
    the layout. Incoming columns named shard or slot are replaced.
    """
    keys = [f"key{i}" for i in range(len(order))]
    part = F.spark_partition_id().cast("long")
    laid = cut_lineage(
        df.select(F.struct(*[df[c] for c in df.columns if c not in ("shard", "slot")]).alias("row"), *[o.alias(k) for o, k in zip(order, keys)])
        .repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys).sortWithinPartitions(*keys)
        .select("row", part.alias("part"), (F.monotonically_increasing_id() - F.shiftleft(part, 33)).alias("at"))
    )
    counts = laid.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    total = laid.count()
    rank = F.col("start") + F.col("at")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (laid.join(F.broadcast(starts), "part").withColumn("shard", F.expr(f"int((start + at) * {shards} div {max(total, 1)})"))
            .select("row.*", "shard", (rank - first).cast("long").alias("slot")))


def document_order(size: Column) -> list[Column]:
    """Documents along the curve through language, source and size; equal texts lie together."""
    return [curve_position(category_cell("lang"), category_cell("source"), size_cell(size)),
            F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(-1)), F.xxhash64("doc_id"), F.col("doc_id")]


def text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document. Rows without a text count as empty."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    slim = documents.select("doc_id", (text_bytes() + 16).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                            *[k.alias(f"order{i}") for i, k in enumerate(document_order(text_bytes()))])
    placed = cut_into_shards(slim, [F.col(f"order{i}") for i in range(4)], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
