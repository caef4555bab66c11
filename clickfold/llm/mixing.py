"""Mix sources to target weights.

Sources form a tree: domain, language, source. A token budget flows down it by
weight. A node that cannot fill its share leaves the rest to its siblings, and
only what a whole family cannot use goes back to the families around it. Each
source then gives a prefix of its documents in a seeded order. A source whose
share exceeds its size is read again in a new order, up to ``max_epochs`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.session import cut_lineage

LEVELS = ["domain", "lang", "source"]
#: The domain of a source; every other source is ``curated``.
DOMAINS = {"src0": "crawl"}
#: Weights of nodes by path. A node that is not listed has weight 1 among its siblings.
WEIGHTS = {"crawl": 0.3, "curated": 0.7, "crawl/en": 2.0, "curated/en": 3.0}
#: Documents of one source in a bucket of the seeded order.
BUCKET_DOCUMENTS = 20_000


def lookup(table: dict, key: Column, default) -> Column:
    """A small dictionary as an expression."""
    pairs = [F.lit(x) for pair in table.items() for x in pair]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(default)) if pairs else F.lit(default)


def path_of(levels: list[str]) -> Column:
    return F.concat_ws("/", *[F.col(x) for x in levels])


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split ``budget`` among the children of each parent by ``weight``, none above its ``capacity``.

    Children are filled in the order of capacity for weight. A child is full
    if its capacity is at most its share of what the children before it left.
    """
    ratio = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf"))
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    ahead = family.orderBy("ratio", "path")
    return (
        nodes.withColumn("ratio", ratio).withColumn("path", path_of(LEVELS[:len(parent) + 1]))
        .withColumn("used", F.sum("capacity").over(ahead.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("rest_weight", F.sum("weight").over(ahead.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("full", F.col("ratio") * F.col("rest_weight") <= F.col("budget") - F.coalesce("used", F.lit(0)))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(family), F.lit(0)))
        .withColumn("open_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(family))
        .withColumn("budget", F.when(F.col("full"), F.col("capacity")).when(F.col("weight") <= 0, 0)
                    .otherwise(F.floor(F.col("left") * F.col("weight") / F.col("open_weight"))).cast("long"))
        .drop("ratio", "path", "used", "rest_weight", "full", "left", "open_weight")
    )


def leaf_budgets(leaves: DataFrame, weights: dict[str, float], budget: int, max_epochs: int) -> DataFrame:
    """The token budget of every leaf. ``leaves`` has the levels and ``tokens``."""
    weight = lambda depth: lookup(weights, path_of(LEVELS[:depth]), 1.0)
    open_path = weight(1) * weight(2) * weight(3) > 0
    nodes = leaves.withColumn("capacity", F.when(open_path, F.col("tokens") * max_epochs).otherwise(0))
    planned = None
    for depth in range(1, len(LEVELS) + 1):
        level = nodes.groupBy(*LEVELS[:depth]).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight(depth))
        parent = LEVELS[:depth - 1]
        level = level.join(planned, parent) if parent else level.withColumn("budget", F.lit(budget).cast("long"))
        planned = share_out(level, parent).select(*LEVELS[:depth], "budget")
    return leaves.join(planned, LEVELS)


def mix_documents(documents: DataFrame, weights: dict[str, float], domains: dict[str, str], budget_share: float = 1.0,
                  max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """Choose documents to the target weights: doc_id, domain, lang, source, tokens, epoch.

    The budget is ``budget_share`` of all tokens, and a token is a run of
    characters without white space. One row stands for each reading of a
    document. Null languages and sources form leaves named by an empty text.
    Null and empty texts hold no tokens and come with their source's prefix.
    """
    source = F.coalesce("source", F.lit(""))
    rows = cut_lineage(documents.select(
        "doc_id", lookup(domains, source, "curated").alias("domain"), F.coalesce("lang", F.lit("")).alias("lang"), source.alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens")))
    leaves = cut_lineage(rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("documents")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = (leaf_budgets(leaves, weights, int(total * budget_share), max_epochs)
            .withColumn("whole", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1).cast("int"))
            .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))
            .withColumn("buckets", F.ceil(F.col("documents") / BUCKET_DOCUMENTS)).select(*LEVELS, "whole", "rest", "buckets"))
    dealt = rows.join(cut_lineage(plan), LEVELS)
    full = (dealt.where(F.col("whole") > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("whole") - 1))))

    # The last epoch ends within one bucket of the seeded order; only its rows are sorted.
    place = F.xxhash64(F.lit(seed), F.col("whole"), F.col("doc_id"))
    last = (dealt.where(F.col("rest") > 0).withColumn("place", place)
            .withColumn("bucket", F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("buckets"))))
    bucket = [*LEVELS, "bucket"]
    before = Window.partitionBy(*LEVELS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (last.groupBy(*bucket).agg(F.sum("tokens").alias("held"))
            .withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0))))
    last = last.join(ends, bucket).where(F.col("before") < F.col("rest"))
    inside = F.col("before") + F.col("held") <= F.col("rest")
    so_far = Window.partitionBy(*bucket).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cut = last.where(~inside).withColumn("so_far", F.sum("tokens").over(so_far)).where(F.col("before") + F.col("so_far") <= F.col("rest"))
    out = ["doc_id", *LEVELS, "tokens"]
    return full.select(*out, "epoch").unionByName(last.where(inside).select(*out, F.col("whole").alias("epoch"))).unionByName(
        cut.select(*out, F.col("whole").alias("epoch")))


def keep_mix(documents: DataFrame, weights: dict[str, float], domains: dict[str, str], budget_share: float) -> DataFrame:
    """The documents that the mix reads once, with all their columns. Rows without an id stay."""
    chosen = mix_documents(documents, weights, domains, budget_share)
    left_out = cut_lineage(documents.select("doc_id").join(chosen.select("doc_id"), "doc_id", "left_anti"))
    return documents.join(left_out, "doc_id", "left_anti").select(documents.columns)



def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of all documents: as many tokens as there are, no source read more than twice."""
    return mix_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), WEIGHTS, DOMAINS, max_epochs=2)
