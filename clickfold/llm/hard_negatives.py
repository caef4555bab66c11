"""Hard negatives: rows of another label that score almost as high as a positive.

A tile of the table is stored by dimension. Each anchor reads the dimensions in
the order of its largest components first. The smallest and largest values of
the dimensions still unread bound every inner product, and rows whose bounds
leave all wanted score windows drop out, so most rows are never read to the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfold.llm.vectors import matrix
from clickfold.session import cut_lineage

#: Bytes of vectors in a tile, anchors that meet a tile in one task, and dimensions read between two looks at the bounds.
TILE_BYTES, TILE_ANCHORS, READ_AT_ONCE = 32_000_000, 8_192, 8

WINDOWS = "array<struct<positive_id: bigint, low: bigint, high: bigint>>"


def best_in_windows(dims: np.ndarray, ids: np.ndarray, able: np.ndarray, anchor: np.ndarray, windows: list[tuple[int, int]], k: int):
    """For each window (low, high), the ids and scores of the ``k`` best rows with a score in it.

    ``dims`` has one row for each dimension, ``able`` marks the rows that may
    answer. Higher scores come first, and of equal scores the smaller id.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([dims.min(axis=1), dims.max(axis=1)]) * anchor
    # What the dimensions from each place of the order on add at least and at most.
    least, most = (np.append(np.cumsum(x[order][::-1])[::-1], 0) for x in (ends.min(axis=0), ends.max(axis=0)))
    alive, score = np.flatnonzero(able), np.zeros(int(able.sum()), dtype=np.int64)
    for at in range(0, len(order), READ_AT_ONCE):
        read = order[at:at + READ_AT_ONCE]
        score = score + anchor[read] @ dims[np.ix_(read, alive)]
        after = min(at + READ_AT_ONCE, len(order))
        below, above = score + least[after], score + most[after]
        wanted = np.zeros(len(alive), dtype=bool)
        for low, high in windows:
            near = (above >= low) & (below <= high)
            sure = below[(below >= low) & (above <= high)]
            if len(sure) > k:
                near &= above >= np.partition(sure, -k)[-k]
            wanted |= near
        alive, score = alive[wanted], score[wanted]
    for low, high in windows:
        found = np.flatnonzero((score >= low) & (score <= high))
        found = found[np.lexsort((ids[alive[found]], -score[found]))[:k]]
        yield ids[alive[found]], score[found]


def best_rows(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for every anchor and window: anchor_id, positive_id, rank, vec_id, score.

    ``rows`` has vec_id, label and vector; ``anchors`` also has ``windows``. Rows
    answer anchors of their own label, or only those of other labels.
    """
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    n, size = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    tiles = max(parallel, -(-n * (size or 0) * 8 // TILE_BYTES))
    parts = -(-max(anchors.count(), 1) // TILE_ANCHORS)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["size", "tile", "part"]
    table = rows.withColumns({"size": F.size("vector"), "tile": dealt(tiles)}).withColumn("part", spread(parts))
    # Renamed, since the two sides of a cogroup must not share columns.
    asked = anchors.toDF(*anchors.columns).withColumns({"size": F.size("vector"), "part": dealt(parts)}).withColumn("tile", spread(tiles))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {x: [] for x in ("anchor_id", "positive_id", "vec_id", "score")}
        if len(left) and len(right):
            dims, ids, labels = np.ascontiguousarray(matrix(left["vector"]).T), left["vec_id"].to_numpy(), left["label"].to_numpy()
            for own, label, anchor, windows in zip(right["vec_id"].to_pylist(), right["label"].to_pylist(),
                                                   matrix(right["vector"]), right["windows"].to_pylist()):
                able = ((labels == label) == same_label) & (ids != own)
                spans = [(w["low"], w["high"]) for w in windows]
                for w, (found, scores) in zip(windows, best_in_windows(dims, ids, able, anchor, spans, k)):
                    for name, values in zip(out, ([own] * len(found), [w["positive_id"]] * len(found), found.tolist(), scores.tolist())):
                        out[name] += values
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    found = table.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "anchor_id long, positive_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor, k: int = 5, positives: int = 5, least_percent: int = 80) -> DataFrame:
    """Negatives for every anchor and each of its best positives: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    ``rows`` has vec_id, label and ``vector``, an array of long; ``is_anchor``
    is a condition on vec_id. Scores are inner products. An anchor's positives
    are its best other rows of the same label. Negatives have another label and
    score at most as high as the positive, and at least ``least_percent`` of it,
    so a positive with a score below zero has none.

    Rows with a null, or a null in the vector, take no part, rows repeated in
    full count once, and vectors are compared only with vectors of their own
    length. Anchors without a positive or a negative give no row.
    """
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").where(known).distinct()
    anchors = rows.where(is_anchor)
    any_score = F.array(F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(-2**63).alias("low"), F.lit(2**63 - 1).alias("high")))
    best = cut_lineage(best_rows(rows, anchors.withColumn("windows", any_score.cast(WINDOWS)), True, positives)
                       .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    window = F.struct("positive_id", F.expr(f"(positive_score * {least_percent} + 99) div 100").alias("low"), F.col("positive_score").alias("high"))
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).cast(WINDOWS).alias("windows"))
    found = best_rows(rows, anchors.join(windows, "vec_id"), False, k)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
