"""Dictionaries: stable integer ids for category values.

Ids are never reused or changed. The first build numbers values from 1 in
ascending order of their upper-cased name, then the name itself; later runs give
unseen values the next ids in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.functions import folded
from clickfold.operators.categories import canonical_names
from clickfold.operators.numbering import number_rows
from clickfold.schema import DICTIONARY_COLUMNS
from clickfold.session import cut_lineage

def name_order():
    """Ascending upper-cased name, then the name itself (code-point order)."""
    return [F.upper(F.col("name")), F.col("name")]


def build_dictionaries(spellings: DataFrame) -> DataFrame:
    """First dictionaries from distinct spellings (``dim, value, first_id``).

    One row per dimension and value: ``dim, id, name`` with ``name`` the spelling
    of the value's lowest click id and ids dense from 1.
    """
    values = canonical_names(spellings).select("dim", "name").distinct()
    return number_rows(values, "dim", name_order()).select(
        "dim", F.col("rank").cast("int").alias("id"), "name"
    )


def extend_dictionaries(stored: DataFrame, spellings: DataFrame, run: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Add a batch's unseen values to the stored dictionaries.

    ``stored``: ``dim, id, name``. ``spellings``: the batch's distinct spellings,
    ``dim, value, first_id``. A spelling matches a stored name of its dimension
    once folded; a NULL stored name matches nothing. Returns
    ``(dictionaries, mapping)``: every stored row plus one row per new value
    (named by its lowest batch id, numbered after the dimension's largest id),
    and ``dim, value, catid`` for every batch spelling.

    A batch may hold several runs. ``run`` then gives the run that counted the
    click ``first_id``, and values are numbered run by run.
    """
    known = stored.where(F.col("name").isNotNull()).select(
        "dim", F.col("name").alias("value"), F.col("id").alias("stored_id"),
        F.lit(None).cast("long").alias("first_id"),
    )
    batch = spellings.select(
        "dim", "value", F.lit(None).cast("int").alias("stored_id"), F.col("first_id").cast("long")
    )
    cls = Window.partitionBy("dim", folded(F.col("value")))
    # One row per batch spelling, read by the numbering, the new names and the
    # mapping; materialised once instead of recomputing the batch for each.
    classes = cut_lineage(
        known.unionByName(batch)
        .withColumn("class_id", F.max("stored_id").over(cls))
        .withColumn("class_name", F.min_by("value", "first_id").over(cls))
        .where(F.col("first_id").isNotNull())
    )
    fresh = classes.where(F.col("class_id").isNull()).groupBy("dim", F.col("class_name").alias("name")).agg(
        F.min("first_id").alias("first_id")
    )
    base = stored.groupBy("dim").agg(F.max("id").alias("base"))
    added = (
        number_rows(fresh, "dim", name_order() if run is None else [run, *name_order()])
        .join(base, "dim", "left")
        .select("dim", (F.coalesce("base", F.lit(0)) + F.col("rank")).cast("int").alias("id"), "name")
    )
    dictionaries = stored.select(*DICTIONARY_COLUMNS).unionByName(added)
    mapping = cut_lineage(
        classes.join(
            added.select("dim", F.col("name").alias("class_name"), F.col("id").alias("new_id")),
            ["dim", "class_name"], "left",
        )
        .select("dim", "value", F.coalesce("class_id", "new_id").cast("int").alias("catid"))
    )
    return dictionaries, mapping


def encode_counts(per_link: DataFrame, mapping: DataFrame, each: tuple[str, ...] = ()) -> DataFrame:
    """Replace spellings by dictionary ids after counting.

    ``per_link``: ``dim, urlid, value, clicks, userid, first_id``; ``mapping``:
    ``dim, value, catid``. Output ``dim, userid, urlid, catid, clicks, first_id``;
    spellings of one value add up and the owner is that of the lowest click id.
    ``each`` names columns that the counts stay split by.
    """
    return (
        per_link.join(mapping, ["dim", "value"])
        .groupBy("dim", "urlid", "catid", *each)
        .agg(
            F.sum("clicks").alias("clicks"),
            F.min_by("userid", "first_id").alias("userid"),
            F.min("first_id").alias("first_id"),
        )
        .select("dim", "userid", "urlid", "catid", "clicks", "first_id", *each)
    )


def decode_counts(counts: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add ``name`` to category counters; NULL when the id has no name."""
    names = dictionaries.select("dim", F.col("id").alias("catid"), "name")
    return counts.join(names, ["dim", "catid"], "left")
