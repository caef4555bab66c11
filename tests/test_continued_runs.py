"""Runs that continue from a stored state, ledgers that were rolled back, and logs stored as folders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from clickfold.session import rows_frame
from clickfold.streaming import rollup


def _clicks(spark, ids):
    day = dt.datetime(2025, 12, 30, 12)
    rows = [(i, day, 7, 1, "France", "Firefox", "Linux", "direct") for i in ids]
    return rows_frame(spark, rows, "id long, date timestamp_ntz, urlid long, urluserid int, country string, "
                                   "browser string, os string, referer string")


def _years(state):
    return state.time_counters.where("type = 3").agg(F.sum("clicks")).first()[0]


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_a_log_stored_as_a_folder(spark, data_root, tmp_path, parts):
    log = spark.read.parquet(str(data_root / "sf0.001" / "click_log.parquet"))
    log.repartition(parts).write.parquet(str(tmp_path / "click_log.parquet"))
    got = rollup.stream_site_daily_totals(spark, str(tmp_path))
    assert got.agg(F.sum("clicks")).first()[0] == log.select("id").distinct().count()
