"""From raw documents to training shards.

Each stage takes the documents that the stage before it kept. Stages are
written as Parquet, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfold.llm.contamination import drop_contaminated
from clickfold.llm.mixing import DOMAINS, WEIGHTS, keep_mix
from clickfold.llm.sharding import cut_into_shards, document_order, text_bytes
from clickfold.llm.shingle_join import keep_one_of_each
from clickfold.llm.toxicity import drop_toxic
from clickfold.session import new_work_dir

#: The part of all tokens that the mix may use, and the number of shards.
MIX_SHARE, SHARDS = 0.95, 40


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold questions and answers of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Trim sources that exceed their target weight."""
    return keep_mix(docs, WEIGHTS, DOMAINS, MIX_SHARE)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out along the Hilbert curve and cut them into shards."""
    return cut_into_shards(docs, document_order(text_bytes()), SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
