"""Plan properties: no Python UDFs, no cartesian products, id filters reach the scan."""

import pytest

from clickfold.plans import counting, reports, scheduled
from clickfold.sources.clicks import write_clicks
from clickfold.sources.tables import read_clicks


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    counting.clicks_all_grains, counting.clicks_by_referrer, counting.distinct_categories,
    reports.late_click_report, reports.site_daily_totals, reports.top_referrers_per_link,
    scheduled.merge_daily, scheduled.dictionary_encode,
])
def test_no_python_and_no_cartesian(spark, data_root, job):
    plan = _plan(job(spark, str(data_root / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_batch_filter_is_pushed_to_parquet(spark, data_root, tmp_path):
    stored = str(tmp_path / "log")
    write_clicks(read_clicks(spark, str(data_root / "sf0.001")), stored)
    from clickfold.operators.batching import batch_slice

    plan = _plan(batch_slice(spark.read.parquet(stored), 100, 200))
    assert "PushedFilters" in plan and "GreaterThan(id,100)" in plan


def test_small_frames_stay_in_the_jvm(spark):
    import datetime as dt

    from clickfold.schema import LEDGER_SCHEMA
    from clickfold.session import rows_frame

    rows = [(1, 0, dt.datetime(2025, 12, 31, 23, 55), 0), (2, 41421, None, None)]
    got = rows_frame(spark, rows, LEDGER_SCHEMA)
    assert [f.dataType for f in got.schema.fields] == [f.dataType for f in LEDGER_SCHEMA.fields]
    assert [tuple(r) for r in got.orderBy("id").collect()] == rows
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert [tuple(r) for r in rows_frame(spark, rows, LEDGER_SCHEMA).orderBy("id").collect()] == rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    plan = _plan(got)
    assert "ExistingRDD" not in plan and "Python" not in plan
    empty = rows_frame(spark, [], "check string, passed boolean")
    assert empty.count() == 0 and empty.columns == ["check", "passed"]
