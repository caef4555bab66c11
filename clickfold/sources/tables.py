"""Readers for the stored tables of a deployment, given their folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.schema import (
    CATEGORY_COLUMNS,
    DICTIONARY_COLUMNS,
    LEDGER_COLUMNS,
    TIME_COLUMNS,
)
from clickfold.sources.clicks import scan_clicks


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_clicks(spark: SparkSession, tables_dir: str, validate: bool = False) -> DataFrame:
    return scan_clicks(spark, table_path(tables_dir, "click_log"), validate=validate)


def read_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the collector received each click: id, arrived."""
    return spark.read.parquet(table_path(tables_dir, "click_arrivals")).select(F.col("id").cast("long"), "arrived")


def read_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "short_links"))


def read_time_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, "link_counts"))
    return df.select(
        F.col("userid").cast("int"), F.col("urlid").cast("long"), F.col("type").cast("int"),
        F.col("date").cast("date"), F.col("clicks").cast("long"),
    ).select(*TIME_COLUMNS)


def read_category_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, "link_category_counts"))
    return df.select(
        F.col("dim"), F.col("userid").cast("int"), F.col("urlid").cast("long"),
        F.col("catid").cast("int"), F.col("clicks").cast("long"),
    ).select(*CATEGORY_COLUMNS)


def read_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, "category_names"))
    # Rows equal in (dim, id) are copies, so one of each is kept.
    return df.select(F.col("dim"), F.col("id").cast("int"), F.col("name")).dropDuplicates(
        ["dim", "id"]
    ).select(*DICTIONARY_COLUMNS)


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, "run_ledger"))
    return df.select(
        F.col("id").cast("long"), F.col("last_statid").cast("long"),
        F.col("date").cast("timestamp_ntz"), F.col("errors").cast("short"),
    ).select(*LEDGER_COLUMNS)
