"""Documents that share most of their 5-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of 0.8 or
more. Such sets must share one of the first shingles in any order common to all
documents, so documents with no such shingle in common are never compared. The
rest form groups, which are cut into tiles. In a tile the documents are sorted
by size, bitmaps of their shingles bound each difference from below, and the
sorted arrays of what is left are intersected exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.llm.components import connected_components
from clickfold.session import cut_lineage, small_batches

SHINGLE, PERCENT = 5, 80
#: A shingle that so many documents share comes last in the common order.
FREQUENT = 4
#: Shingles below this part of the hash range come first in the order.
FIRST_PART = 0.3
#: Bytes of text in a block of a tile.
BLOCK_BYTES = 8_000_000

BASE, MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(MIX)
    return (x ^ (x >> np.uint64(29))) * np.uint64(BASE)


class Shingler:
    """Hashes the shingles of whole texts with array operations."""

    def __init__(self):
        self.letters = mixed(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def grow(self, size: int) -> None:
        if size > len(self.powers):
            size = 1 << size.bit_length()
            inverse = pow(BASE, -1, 1 << 64)
            for name, base in (("powers", BASE), ("inverses", inverse)):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))

    def __call__(self, text: str | None) -> np.ndarray:
        """The sorted, distinct hashes of a text's shingles. Words end at ASCII
        white space, and A-Z equal a-z. Fewer than five words are one shingle."""
        words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
        if not words:
            return np.array([], dtype=np.uint64)
        codes = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
        self.grow(len(codes))
        sums = np.cumsum(self.letters[codes] * self.powers[:len(codes)], dtype=np.uint64)
        ends = np.flatnonzero(codes == 32)
        starts = np.concatenate([[0], ends[:-1] + 1])
        before = np.concatenate([np.zeros(1, dtype=np.uint64), sums[ends[:-1]]])
        hashed = mixed((sums[ends] - before) * self.inverses[starts])
        width = min(SHINGLE, len(words))
        count = len(words) - width + 1
        total = np.full(count, width, dtype=np.uint64)
        for i in range(width):
            total = mixed(total + hashed[i:i + count])
        return np.unique(total)


def least_overlap(size):
    """How many of its ``size`` shingles a document shares at least with any document it links to."""
    return -(-size * PERCENT // 100)


def describe(documents: DataFrame) -> DataFrame:
    """Size, digest and first shingles of every document: doc_id, n_shingles, digest, first."""
    def run(parts):
        shingle, bar = Shingler(), np.uint64(int(FIRST_PART * 2**64))
        for part in parts:
            rows = []
            for text in part["text"]:
                found = shingle(text)
                n = len(found)
                first = max(int(np.searchsorted(found, bar)), n - least_overlap(n) + 1 if n else 0)
                digest = [int(np.bitwise_xor.reduce(found).view(np.int64)), int(mixed(found).sum(dtype=np.uint64).view(np.int64))] if n else [0, 0]
                rows.append((n, digest, found[:first].view(np.int64)))
            yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "n_shingles": [r[0] for r in rows],
                                "digest": [r[1] for r in rows], "first": [r[2] for r in rows]})

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, n_shingles long, digest array<long>, first array<long>")


def meet_by_size(postings: DataFrame) -> DataFrame:
    """Edges (a, b) that connect documents with a common shingle and sizes that allow a link.

    Linked sizes differ by a quarter at most, so they lie in one band or in
    neighbours. The documents of a band meet at its smallest id, and the
    smallest ids of neighbouring bands meet: n documents make n - 1 edges at most.
    """
    band = F.floor(F.log("n_shingles") / math.log(100 / PERCENT) + 1e-9).alias("band")
    bands = Window.partitionBy("shingle").orderBy("band")
    least, below = F.min("doc_id").over(bands.rangeBetween(0, 0)), F.min("doc_id").over(bands.rangeBetween(-1, -1))
    met = postings.select("doc_id", "shingle", band).select(F.col("doc_id").alias("a"), least.alias("least"), below.alias("below"))
    ends = F.array("least", F.when(F.col("a") == F.col("least"), F.col("below")))
    return met.select("a", F.explode(ends).alias("b")).where("a <> b").distinct()


def candidate_edges(described: DataFrame) -> DataFrame:
    """Edges (a, b) that connect any two different sets which may link, each by its smallest id.

    Linked documents have a shingle in common among the first of both, in any
    order of shingles. Frequent shingles come last in the order: they only
    count for documents that have too few others to fill their part of it.

    A document that links shares all but a fifth of its shingles with one
    other. If more than that many of its first shingles are its own, it is left out.

    The first shingles are dealt out once by shingle, and only those that
    several documents have are dealt out again, by document.
    """
    different = described.groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "n_shingles").distinct()
    spare = F.col("n_shingles") - F.ceil(F.col("n_shingles") * PERCENT / 100)
    holders, own = Window.partitionBy("shingle"), Window.partitionBy("doc_id", "n_shingles")
    frequent = F.col("n") >= FREQUENT
    postings = (described.select("doc_id", "n_shingles", (F.size("first") - spare).alias("needed"), F.explode("first").alias("shingle"))
                .withColumn("n", F.count(F.lit(1)).over(holders)).where("n > 1")
                .join(different, ["doc_id", "n_shingles"])
                .withColumns({"shared": F.count(F.lit(1)).over(own), "frequent": F.count(F.when(frequent, 1)).over(own)})
                .where((F.col("shared") >= F.col("needed")) & (~frequent | (F.col("frequent") >= F.col("needed")))))
    return meet_by_size(postings)


def linked_in_tile(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Edges that join all linked documents of a tile, none of them within a component already known."""
    order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    if not len(sizes) or not sizes[-1]:
        return []
    bits = 64 << max(0, math.ceil(math.log2(sizes[-1] / 64)))
    marks = np.zeros((len(sets), bits // 64), dtype=np.uint64)
    for row, found in zip(marks, sets):
        # A bit tells whether an odd number of shingles fall on it, so each shingle that differs changes one bit at most.
        counts = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
        row[:] = np.packbits(counts.astype(np.uint8)).view(np.uint64)
    group, edges = np.arange(len(sets)), []
    for i in range(1, len(sets)):
        start = int(np.searchsorted(sizes, least_overlap(int(sizes[i]))))
        near = np.arange(start, i)
        near = near[group[near] != group[i]]
        if not len(near):
            continue
        differ = np.bitwise_count(marks[near] ^ marks[i]).sum(axis=1, dtype=np.int64)
        # Overlap is at most (a + b - differ) / 2, and the union is a + b less the overlap.
        both = sizes[near] + sizes[i]
        most = (both - differ) // 2
        for j in near[100 * most >= PERCENT * (both - most)]:
            if group[j] == group[i]:
                continue
            small, large = sets[j], sets[i]
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            overlap = int((large[at] == small).sum())
            if 100 * overlap >= PERCENT * (len(small) + len(large) - overlap):
                edges.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return edges


def verified_edges(documents: DataFrame, described: DataFrame, groups: DataFrame) -> DataFrame:
    """Edges (a, b) between linked documents of each candidate group, with equal sets represented once.

    A group is dealt into blocks of bounded size, and each pair of blocks is one tile.
    """
    members = described.select("doc_id", "n_shingles", "digest").join(groups.withColumnRenamed("id", "doc_id"), "doc_id")
    kinds = members.groupBy("component", "n_shingles", "digest").agg(F.min("doc_id").alias("doc_id"))
    sizes = kinds.groupBy("component").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n_shingles").alias("total")).where("kinds > 1")
    blocks = F.ceil(F.col("total") * 8 / BLOCK_BYTES).cast("int")
    placed = (kinds.join(sizes, "component").withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
              .select("doc_id", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    tiles = placed.select("doc_id", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        shingle = Shingler()
        return pd.DataFrame(linked_in_tile(tile["doc_id"].to_numpy(), [shingle(t) for t in tile["text"]]), columns=["a", "b"])

    return (documents.select("doc_id", "text").join(tiles, "doc_id").select("doc_id", "text", "component", "i", "j")
            .groupBy("component", "i", "j").applyInPandas(link, "a long, b long"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Null texts and texts without words have no shingles and link with nothing.
    Rows without an id keep a null component. Rows that repeat an id count as
    one document with all their links.
    """
    with small_batches(documents.sparkSession):
        described = cut_lineage(describe(documents))
    known = described.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    groups = cut_lineage(connected_components(candidate_edges(known)))
    equal = (known.join(known.groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1"),
                        ["n_shingles", "digest"]).select(F.col("doc_id").alias("a"), "b"))
    found = connected_components(verified_edges(documents, known, groups).unionByName(equal))
    return (described.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, with all its columns.

    A repeated id leaves one row. Rows without an id stay.
    """
    groups = cut_lineage(near_duplicates(documents))
    extra = cut_lineage(groups.where("doc_id <> component_id").select("doc_id").distinct())
    again = cut_lineage(groups.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1").select("doc_id"))
    kept = documents.join(extra, "doc_id", "left_anti")
    once = kept.join(again, "doc_id", "left_anti").unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return once.select(documents.columns)



def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
