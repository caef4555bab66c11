"""Rollback restores the log exactly; the forecast beats a zero forecast on held-out days."""

import duckdb

from clickfold.plans import reports, scheduled


def test_rollback_restores_the_log(spark, data_root):
    tables = str(data_root / "odd")
    restored = scheduled.rollback_from_archive(spark, tables)
    original = spark.read.parquet(f"{tables}/click_log.parquet")
    assert restored.count() == original.count()
    assert restored.exceptAll(original.select(*restored.columns)).count() == 0
    assert original.select(*restored.columns).exceptAll(restored).count() == 0


def test_forecast_beats_zero_on_held_out_days(spark, data_root):
    tables = str(data_root / "sf0.01")
    as_of = "2025-12-25 00:00:00"
    got = reports.link_traffic_forecast(spark, tables, as_of=as_of).toPandas()
    con = duckdb.connect()
    # Held-out days measured from the same sources the forecast learns from:
    # stored day counters plus clicks above the checkpoint.
    actual = con.sql(f"""
        WITH ck AS (SELECT coalesce(max(last_statid), 0) AS c FROM '{tables}/run_ledger.parquet'),
        fresh AS (SELECT urlid, CAST(date AS DATE) AS day, count(DISTINCT id) AS clicks
                  FROM '{tables}/click_log.parquet', ck WHERE id > ck.c GROUP BY 1, 2),
        stored AS (SELECT urlid, date AS day, sum(clicks) AS clicks FROM '{tables}/link_counts.parquet'
                   WHERE type = 1 GROUP BY 1, 2),
        u AS (SELECT * FROM fresh UNION ALL SELECT * FROM stored)
        SELECT urlid, day, sum(clicks) AS clicks FROM u
        WHERE day BETWEEN DATE '2025-12-25' AND DATE '2025-12-31' GROUP BY 1, 2""").df()
    got["day"] = got["day"].astype("datetime64[us]")
    actual["day"] = actual["day"].astype("datetime64[us]")
    merged = got.merge(actual, on=["urlid", "day"], how="left").fillna({"clicks": 0})
    assert len(merged) > 0
    # Daily counts are sparse and bursty, so compare squared daily error and
    # the error of each link's seven-day total against forecasting nothing.
    daily = ((merged["clicks_est"] - merged["clicks"]) ** 2).mean()
    assert daily < (merged["clicks"] ** 2).mean()
    week = merged.groupby("urlid").agg(est=("clicks_est", "sum"), act=("clicks", "sum"))
    assert (week["est"] - week["act"]).abs().mean() < week["act"].abs().mean()
