"""Which category values count as one, and which click files are rejected."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickfold.functions import folded
from clickfold.plans.reports import approx_active_links_per_day
from clickfold.plans.scheduled import compact_table
from clickfold.sources.clicks import SchemaMismatch, scan_clicks
from clickfold.sources.store import VersionedStore


@pytest.mark.parametrize("a,b,same", [
    ("Réunion", "REUNION ", True), ("Réunion", "reunion", True), ("ΆΣ", "ας", True), ("Ёж", "еж", True), ("ấ", "A", True),
    ("あ", "ア", False), ("²", "2", False), ("Ⅳ", "IV", False), (" x", "x", False), ("ß", "ss", False), ("", "  ", True)])
def test_only_case_accents_and_trailing_spaces_are_ignored(spark, a, b, same):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(folded(F.col("a")) == folded(F.col("b"))).first()
    assert row[0] == same


def test_a_file_without_a_column_is_rejected_even_if_another_has_it(spark, data_root, tmp_path):
    log = spark.read.parquet(str(data_root / "sf0.001" / "click_log.parquet"))
    path = str(tmp_path / "click log")
    log.coalesce(1).write.parquet(path)
    assert scan_clicks(spark, path).count() == log.count()
    log.drop("country").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="country"):
        scan_clicks(spark, path)


def test_days_with_under_a_thousand_links_are_estimated_within_two(spark, tmp_path):
    days = [dt.datetime(2025, 12, d) for d in range(1, 31)]
    clicks = spark.range(800 * len(days)).select(
        "id", F.element_at(F.array(*[F.lit(d).cast("timestamp_ntz") for d in days]), (F.col("id") % len(days) + 1).cast("int")).alias("date"),
        (F.col("id") * 7919).alias("urlid"), F.lit(1).alias("urluserid"), *[F.lit("x").alias(c) for c in ("country", "browser", "os", "referer")])
    clicks.write.parquet(str(tmp_path / "click_log.parquet"))
    got = approx_active_links_per_day(spark, str(tmp_path)).collect()
    assert len(got) == len(days) and all(abs(r.links_est - 800) <= 2 for r in got)


def test_readers_switch_to_the_compacted_table(spark, tmp_path):
    store, rows = VersionedStore(spark, str(tmp_path / "table")), spark.range(100).select(F.col("id") % 7, "id").toDF("a", "b").repartition(9)
    for _ in range(2):
        got = compact_table(store, rows, ["a", "b"])
        assert len(got.inputFiles()) == 1 and [tuple(r) for r in got.collect()] == sorted(tuple(r) for r in rows.collect())
    with pytest.raises(Exception):
        compact_table(store, rows.withColumn("b", F.raise_error(F.lit("broken"))), ["a", "b"])
    assert store.latest()["version"] == 2
