"""Boundary cases of merges, retention, batching, archives and dictionaries.

All rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F
from clickfold.operators.batching import batch_slice, read_bounds
from clickfold.operators.dictionaries import extend_dictionaries
from clickfold.operators.merge import merge_time_counters
from clickfold.operators.retention import expire_days, expire_months
from clickfold.operators.rollups import time_deltas
from clickfold.schema import (
    CLICK_SCHEMA,
    DICTIONARY_SCHEMA,
    LEDGER_SCHEMA,
    TIME_COUNTER_SCHEMA,
)
from clickfold.sources.store import RollupState
from tests.test_edge_fixture import ROWS

AS_OF = "2024-03-15 00:00:00"
D = dt.date


def _click(spark, when):
    return spark.createDataFrame([(100, when, 10, 1, "Greece", "Chrome", "Linux", "direct")], CLICK_SCHEMA)


def _counters(spark, rows):
    return spark.createDataFrame(rows, TIME_COUNTER_SCHEMA)


def test_late_click_adds_to_existing_day(spark):
    stored = _counters(spark, [(1, 10, 1, D(2024, 2, 1), 5)])
    merged = merge_time_counters(stored, time_deltas(_click(spark, dt.datetime(2024, 2, 1, 8))), AS_OF)
    got = {(r.type, r.date): r.clicks for r in merged.collect()}
    assert got == {(1, D(2024, 2, 1)): 6, (2, D(2024, 2, 1)): 1, (3, D(2024, 1, 1)): 1}


def test_late_click_without_day_row_counts_only_in_month_and_year(spark):
    stored = _counters(spark, [])
    merged = merge_time_counters(stored, time_deltas(_click(spark, dt.datetime(2024, 2, 1, 8))), AS_OF)
    assert {r.type for r in merged.collect()} == {2, 3}


def test_day_expiry_keeps_the_cutoff_day(spark):
    stored = _counters(spark, [(1, 10, 1, D(2024, 1, 12), 1), (1, 10, 1, D(2024, 1, 13), 1)])
    assert [r.date for r in expire_days(stored, AS_OF).collect()] == [D(2024, 1, 13)]


def test_month_expiry_is_not_month_aligned(spark):
    stored = _counters(spark, [(1, 10, 2, D(2022, 2, 1), 1)])
    assert expire_months(stored, "2024-03-01 00:00:00").count() == 1
    assert expire_months(stored, "2024-03-02 00:00:00").count() == 0


def _ledger(spark, checkpoint):
    return spark.createDataFrame([(1, checkpoint, dt.datetime(2024, 3, 1), 0)], LEDGER_SCHEMA)


def test_batch_is_an_id_span_not_a_row_count(spark):
    clicks = spark.createDataFrame(ROWS, CLICK_SCHEMA)
    b = read_bounds(clicks, _ledger(spark, 6), span=3)
    assert b.batch_end == 9
    assert sorted(r.id for r in batch_slice(clicks, b.last_statid, b.batch_end).collect()) == [7, 9]


def test_new_values_get_the_next_ids(spark):
    stored = spark.createDataFrame(
        [("browser", 1, "Chrome"), ("browser", 2, "Firefox"), ("browser", 3, "Safari")], DICTIONARY_SCHEMA)
    spellings = spark.createDataFrame([("browser", "FIREFOX", 20), ("browser", "Brave", 21)],
                                      "dim string, value string, first_id long")
    dictionaries, mapping = extend_dictionaries(stored, spellings)
    assert sorted((r.id, r.name) for r in dictionaries.collect()) == [
        (1, "Chrome"), (2, "Firefox"), (3, "Safari"), (4, "Brave")]
    assert {r.value: r.catid for r in mapping.collect()} == {"FIREFOX": 2, "Brave": 4}


def _empty_state(spark, ledger):
    return RollupState(
        spark.createDataFrame([], TIME_COUNTER_SCHEMA),
        spark.createDataFrame([], "dim string, userid int, urlid long, catid int, clicks long"),
        spark.createDataFrame([], DICTIONARY_SCHEMA),
        ledger,
    )


def test_ledger_trim_keeps_the_newest_row(spark):
    from clickfold.operators.retention import append_ledger, trim_ledger

    old = spark.createDataFrame([(1, 5, dt.datetime(2023, 1, 1), 0)], LEDGER_SCHEMA)
    trimmed = trim_ledger(append_ledger(old, 2, 5, "2023-01-01 00:00:00"), "2024-01-01 00:00:00", 2)
    assert [r.id for r in trimmed.collect()] == [2]
    assert trimmed.where(F.col("id") == 2).count() == 1
