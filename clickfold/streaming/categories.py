"""Streaming all-time category counters with dictionaries extended on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.functions import folded
from clickfold.operators.categories import link_spellings, narrow_for_counting, spelling_totals
from clickfold.operators.dictionaries import name_order
from clickfold.operators.numbering import number_rows
from clickfold.plans.clock import run_clock
from clickfold.plans.counting import CATEGORY_COUNTS_SQL
from clickfold.schema import CATEGORY_KEY
from clickfold.session import cut_lineage, new_work_dir, rows_frame
from clickfold.streaming.common import WrittenIds, click_stream, run_available
from clickfold.streaming.rollup import StreamedTable, StreamingCounters


def extend_named(stored: DataFrame | None, spellings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extend a dictionary that also tracks each value's lowest click id.

    ``stored``: ``dim, id, name, first_id``. Values keep their ids forever; a
    value's name follows the spelling of its lowest click id seen so far,
    since files may arrive out of id order. Returns the new dictionary and the
    batch's ``dim, value, catid`` mapping.
    """
    batch = spellings.select("dim", "value", F.lit(None).cast("int").alias("stored_id"),
                             F.col("first_id").cast("long"), F.lit(True).alias("in_batch"))
    rows = batch
    if stored is not None:
        rows = stored.where(F.col("name").isNotNull()).select(
            "dim", F.col("name").alias("value"), F.col("id").alias("stored_id"),
            F.col("first_id").cast("long"), F.lit(False).alias("in_batch"),
        ).unionByName(batch)
    cls = Window.partitionBy("dim", folded(F.col("value")))
    classes = (rows.withColumn("class_id", F.max("stored_id").over(cls))
               .withColumn("class_name", F.min_by("value", "first_id").over(cls))
               .withColumn("class_first", F.min("first_id").over(cls)))
    fresh = classes.where(F.col("class_id").isNull()).select(
        "dim", F.col("class_name").alias("name")).distinct()
    if stored is None:
        base = fresh.select("dim").distinct().withColumn("base", F.lit(0))
    else:
        base = stored.groupBy("dim").agg(F.max("id").alias("base"))
    added = (number_rows(fresh, "dim", name_order()).join(base, "dim", "left")
             .select("dim", F.col("name").alias("class_name"),
                     (F.coalesce("base", F.lit(0)) + F.col("rank")).cast("int").alias("new_id")))
    resolved = classes.join(added, ["dim", "class_name"], "left").withColumn(
        "catid", F.coalesce("class_id", "new_id").cast("int"))
    dictionary = resolved.select("dim", F.col("catid").alias("id"), F.col("class_name").alias("name"),
                                 F.col("class_first").alias("first_id")).distinct()
    if stored is not None:
        touched = dictionary.select("dim", "id")
        dictionary = stored.join(touched, ["dim", "id"], "left_anti").unionByName(dictionary)
    mapping = resolved.where("in_batch").select("dim", "value", "catid")
    return dictionary, mapping


def add_categories(names: StreamedTable, counters: StreamingCounters, per_link: DataFrame, batch_id: int) -> None:
    """Store what a micro-batch adds to the dictionaries and category counters.

    ``per_link`` has its clicks per link and spelling. The dictionary is
    committed before the counters that use it. A batch delivered again adds
    only what it had not stored.
    """
    dictionary, mapping = extend_named(names.read(), spelling_totals(per_link))
    mapping = cut_lineage(mapping)
    if names.latest_version() < batch_id + 1:
        names.commit(dictionary, batch_id)
    if counters.latest_version() < batch_id + 1:
        counters.add(per_link.join(mapping, ["dim", "value"]).groupBy(*CATEGORY_KEY)
                     .agg(F.sum("clicks").alias("clicks"), F.min_by("userid", "first_id").alias("userid"),
                          F.min("first_id").alias("first_id")), batch_id)


def stream_categories(spark: SparkSession, source_dir: str, work: str, file_glob: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Run the category stream over what is available; return named counters."""
    ids = WrittenIds(spark, f"{work}/counted")
    counters = StreamingCounters(spark, f"{work}/category_counts", CATEGORY_KEY)
    names = StreamedTable(spark, f"{work}/dictionaries", table="names")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if counters.latest_version() >= batch_id + 1:
            return
        fresh = ids.write(ids.keep_new(narrow_for_counting(batch), batch_id), batch_id)
        add_categories(names, counters, link_spellings(fresh), batch_id)

    run_available(click_stream(spark, source_dir, file_glob, files_per_batch), handle,
                  f"{work}/checkpoint")
    final, dictionary = counters.read(), names.read()
    if final is None:
        return rows_frame(spark, [], "dim string, userid int, urlid long, name string, clicks long")
    dictionary = names.read(counters.latest_version())
    return final.join(dictionary.select("dim", F.col("id").alias("catid"), "name"), ["dim", "catid"]).select(
        "dim", "userid", "urlid", "name", F.col("clicks").cast("long"))


def stream_category_rollup(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """All-time category counters kept current from the click log as a stream."""
    run_clock(spark, as_of)
    return stream_categories(spark, tables_dir, new_work_dir(spark, "stream-categories"),
                             file_glob="click_log.parquet")


# Once every file is read, the counters equal those counted from the whole log.
STREAM_CATEGORY_ROLLUP_SQL = CATEGORY_COUNTS_SQL
