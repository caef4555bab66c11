"""Category counters: all-time clicks per link and browser, OS, country, referrer.

Two spellings of a category are one value when they match ignoring case, accents
and trailing spaces. Raw clicks are aggregated on the exact spelling, which
hashes; only the distinct spellings are folded, and the value
is named by the spelling of its lowest click id over all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfold.functions import CATEGORY_WIDTH, DIMENSIONS, bounded, folded, referrer_origin
from clickfold.session import cut_lineage


def category_value(dim: str):
    """The stored value of ``dim`` for a raw click row."""
    if dim == "referrer":
        return referrer_origin(F.col("referer"))
    return bounded(F.col(dim), CATEGORY_WIDTH)


def narrow_for_counting(clicks: DataFrame) -> DataFrame:
    """The columns counting reads, with category values already cut.

    Cutting to 50 characters and taking the referrer origin are idempotent, so
    applying them before de-duplication gives the same values afterwards,
    while the shuffle on ``id`` carries at most 100 characters of referer
    instead of whole URLs.
    """
    return clicks.select(
        "id", "date", "urlid", "urluserid",
        bounded(F.col("browser"), CATEGORY_WIDTH).alias("browser"),
        bounded(F.col("os"), CATEGORY_WIDTH).alias("os"),
        bounded(F.col("country"), CATEGORY_WIDTH).alias("country"),
        referrer_origin(F.col("referer")).alias("referer"),
    )


def category_rows(clicks: DataFrame, dims=DIMENSIONS, each: tuple[str, ...] = ()) -> DataFrame:
    """One row per click and dimension with a non-NULL value.

    Columns ``dim, value, id, urlid, urluserid``. A generator, so the clicks are
    read once for all dimensions. ``each`` names further columns to keep.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dim"), category_value(d).alias("value")) for d in dims])
    return (
        clicks.select("id", "urlid", "urluserid", *each, F.inline(pairs))
        .where(F.col("value").isNotNull())
    )


def link_spellings(clicks: DataFrame, dims=DIMENSIONS, each: tuple[str, ...] = ()) -> DataFrame:
    """Clicks per dimension, link and exact spelling, from distinct clicks.

    Columns ``dim, urlid, value, clicks, userid, first_id``, and ``each``, by
    which the counts are split.
    """
    return (
        category_rows(clicks, dims, each)
        .groupBy("dim", "urlid", "value", *each)
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.min_by("urluserid", "id").alias("userid"),
            F.min("id").alias("first_id"),
        )
    )


def spelling_totals(per_link: DataFrame) -> DataFrame:
    """Distinct spellings per dimension: ``dim, value, clicks, first_id``."""
    return per_link.groupBy("dim", "value").agg(
        F.sum("clicks").alias("clicks"), F.min("first_id").alias("first_id")
    )


def canonical_names(spellings: DataFrame) -> DataFrame:
    """Map each spelling to its value's name: the spelling with the lowest id.

    Input ``dim, value, first_id`` (plus anything else); output adds ``name`` and
    ``value_first_id``. The window partitions by the folded spelling.
    """
    cls = Window.partitionBy("dim", folded(F.col("value")))
    return spellings.withColumn("name", F.min_by("value", "first_id").over(cls)).withColumn(
        "value_first_id", F.min("first_id").over(cls)
    )


def counts_by_value(per_link: DataFrame, names: DataFrame, each: tuple[str, ...] = ()) -> DataFrame:
    """Fold per-spelling counts into per-value counts.

    ``names`` maps ``dim, value`` to ``name``. Output ``dim, urlid, name, clicks,
    userid, first_id``; the owner is that of the group's lowest click id.
    ``each`` names columns that the counts stay split by.
    """
    mapping = names.select("dim", "value", "name")
    return (
        per_link.join(mapping, ["dim", "value"])
        .groupBy(*each, "dim", "urlid", "name")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.min_by("userid", "first_id").alias("userid"),
            F.min("first_id").alias("first_id"),
        )
    )


def category_counts(clicks: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """All-time clicks per dimension, link and value, named by lowest-id spelling.

    Input: distinct clicks. Output ``dim, userid, urlid, name, clicks``.
    """
    per_link = cut_lineage(link_spellings(clicks, dims))
    names = cut_lineage(canonical_names(spelling_totals(per_link)).select("dim", "value", "name"))
    return counts_by_value(per_link, names).select("dim", "userid", "urlid", "name", "clicks")


def distinct_values(clicks: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Distinct values per dimension: ``dim, name, first_id, spellings, clicks``."""
    spellings = canonical_names(spelling_totals(link_spellings(clicks, dims)))
    return spellings.groupBy("dim", "name").agg(
        F.min("value_first_id").alias("first_id"),
        F.count(F.lit(1)).cast("int").alias("spellings"),
        F.sum("clicks").alias("clicks"),
    )


def spelling_variants(clicks: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Every exact spelling with the value it folds into: ``dim, spelling, name, clicks``."""
    spellings = canonical_names(spelling_totals(link_spellings(clicks, dims)))
    return spellings.select("dim", F.col("value").alias("spelling"), "name", "clicks")


def link_counts_one_pass(clicks: DataFrame, dims=DIMENSIONS, by: tuple[str, ...] = (),
                         each: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Day counts and per-spelling counts of distinct clicks in one aggregate.

    Each click becomes one day row and one row per dimension with a value;
    a single partially aggregated shuffle counts them all, and the result is
    materialised. Returns ``(daily, per_link)`` as :func:`daily_counts` and
    :func:`link_spellings` would, reading the clicks once instead of twice.
    ``by`` names date columns that the day counts are split by as well, and
    ``each`` names columns that both results are split by.
    """
    from clickfold.schema import DAY

    none = lambda kind: F.lit(None).cast(kind)
    entries = [F.struct(F.lit("day").alias("dim"), F.to_date("date").alias("day"), none("string").alias("value"), *by)]
    entries += [F.struct(F.lit(d).alias("dim"), none("date").alias("day"), category_value(d).alias("value"),
                         *[none("date").alias(c) for c in by]) for d in dims]
    rows = clicks.select("id", "urlid", "urluserid", *each, F.inline(F.array(*entries))).where(
        (F.col("dim") == "day") | F.col("value").isNotNull()
    )
    both = cut_lineage(
        rows.groupBy("dim", "urlid", "day", "value", *by, *each).agg(
            F.count(F.lit(1)).alias("clicks"),
            F.min_by("urluserid", "id").alias("userid"),
            F.min("id").alias("first_id"),
        )
    )
    daily = both.where(F.col("dim") == "day").select(
        "urlid", F.col("day").alias("date"), "clicks", "userid", "first_id", F.lit(DAY).alias("type"), *by, *each
    )
    per_link = both.where(F.col("dim") != "day").select(
        "dim", "urlid", "value", "clicks", "userid", "first_id", *each
    )
    return daily, per_link
