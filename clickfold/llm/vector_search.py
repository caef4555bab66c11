"""Exact top-k search by inner product over quantised vectors.

Each tile of the table keeps a vector-approximation file: every component as
one of 256 cells. A scan of the cells bounds each inner product from above and
below. Exact vectors are then read in the order of their upper bounds until no
unread vector can enter the best k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 256
#: Vectors in a tile, and queries that meet a tile in one task.
TILE_ROWS, QUERY_ROWS = 65_536, 8_192
READ_AT_ONCE = 64


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cells of integer vectors, and the lower edge and width of the cells of each component."""
    low = vectors.min(axis=0).astype(float)
    width = (vectors.max(axis=0) - low) / (CELLS - 1) + 1e-9
    return np.minimum((vectors - low) // width, CELLS - 1).astype(np.uint8), low, width


def best_of_tile(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Yield (query id, ids, scores) of each query's k best rows, ties to the smaller id."""
    cells, low, width = approximate(vectors)
    edges = cells * width + low
    for start in range(0, len(queries), 256):
        part = queries[start:start + 256].astype(float)
        base = part @ edges.T
        slack = 1e-6 * (1 + np.abs(base).max(initial=0))
        above = base + (np.maximum(part, 0) @ width)[:, None] + slack
        for row, query in enumerate(queries[start:start + 256]):
            bound = above[row]
            bound[ids == query_ids[start + row]] = -np.inf
            # At least k rows reach the k-th largest lower bound; only rows that may reach it too are read.
            span = np.abs(query.astype(float)) @ width + 2 * slack
            floor = np.partition(bound, -k)[-k] - span if len(bound) > k else -np.inf
            order = np.flatnonzero((bound >= floor) & (bound > -np.inf))
            order = order[np.argsort(-bound[order], kind="stable")]
            found, scores = np.array([], dtype=np.int64), np.array([], dtype=np.int64)
            for at in range(0, len(order), READ_AT_ONCE):
                if len(scores) == k and bound[order[at]] < scores[-1]:
                    break
                read = order[at:at + READ_AT_ONCE]
                found, scores = np.concatenate([found, ids[read]]), np.concatenate([scores, vectors[read] @ query])
                best = np.lexsort((found, -scores))[:k]
                found, scores = found[best], scores[best]
            yield query_ids[start + row], found, scores


def top_k_inner_product(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The ``k`` rows of highest inner product for every query row: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and ``vector``, an array of long; ``is_query`` is a
    condition on vec_id. A row never answers itself. Rows that are null or hold
    a null take no part, repeated rows count once, and vectors are compared
    only with vectors of their own length. An empty table gives no rows.

    Of equal vectors only the k + 1 smallest ids are searched: ties go to the
    smaller id, so no other copy can be among the best k of any query.
    """
    spark = vectors.sparkSession
    rows = (vectors.select("vec_id", "vector").where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .where(~F.exists("vector", lambda x: x.isNull())).withColumn("size", F.size("vector")).distinct())
    copies = Window.partitionBy("vector").orderBy("vec_id")
    table = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    queries = rows.where(is_query)
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tiles = max(parallel, -(-rows.count() // TILE_ROWS))
    groups = -(-max(queries.count(), 1) // QUERY_ROWS)
    # Both sides of a cogroup must hash keys of one type.
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    table = table.withColumn("tile", dealt(tiles)).withColumn("part", spread(groups))
    queries = queries.withColumn("part", dealt(groups)).withColumn("tile", spread(tiles))
    keys = ["size", "tile", "part"]

    def matrix(table: pa.Table) -> np.ndarray:
        column = table.column("vector").combine_chunks()
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [] if not len(left) or not len(right) else list(best_of_tile(
            left.column("vec_id").to_numpy(), matrix(left), right.column("vec_id").to_numpy(), matrix(right), k))
        sizes = [len(ids) for _, ids, _ in found]
        joined = lambda i: np.concatenate([x[i] for x in found] or [np.array([], dtype=np.int64)])
        return pa.table({"query_id": pa.array(np.repeat([q for q, *_ in found], sizes).astype(np.int64)),
                         "vec_id": pa.array(joined(1)), "score": pa.array(joined(2))})

    near = table.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding, in integers of 1/1024."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = table.where(finite).select("vec_id", scaled.alias("vector"))
    return top_k_inner_product(vectors, F.col("vec_id") % 100 == 0)
