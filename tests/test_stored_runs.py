"""Runs on one stored state, counters rebuilt by arrival, and state kept in parts.

The logs are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickfold import session
from clickfold.__main__ import main
from clickfold.operators.batching import purge_ends
from clickfold.operators.categories import link_counts_one_pass
from clickfold.plans import counting, scheduled
from clickfold.plans.arrivals import counters_by_arrival, with_arrival
from clickfold.plans.scheduled import commit_run, replay_safety_check, rollup_state_write
from clickfold.session import rows_frame
from clickfold.sources import store as stores
from clickfold.sources.store import RollupStore
from clickfold.sources.tables import read_clicks

LOG = "id long, date timestamp_ntz, urlid long, urluserid int, country string, browser string, os string, referer string"
TODAY = dt.datetime(2026, 1, 1)


def log(spark, rows):
    return rows_frame(spark, [(i, day, link, owner, "France", "Firefox", "Linux", "direct") for i, day, link, owner in rows], LOG)


def counters(df):
    return sorted((r.urlid, r.type, r.date, r.clicks, r.userid) for r in df.collect())


def day_by_day(rows, arrived):
    """Counters after a run on every arrival day, one after the other."""
    stored = {}
    for today in sorted(set(arrived.values())):
        for i, day, link, owner in sorted(r for r in rows if arrived[r[0]] == today):
            day = day.date()
            for key in ((link, 1, day), (link, 2, day.replace(day=1)), (link, 3, day.replace(month=1, day=1))):
                if key in stored:
                    stored[key][0] += 1
                elif key[1] != 1 or day >= today - dt.timedelta(days=30):
                    stored[key] = [1, owner]
    return sorted((*key, clicks, owner) for key, (clicks, owner) in stored.items())


def test_rebuilt_counters_equal_a_run_on_every_day(spark):
    rng = random.Random(4)
    rows = [(i, TODAY - dt.timedelta(days=rng.randint(0, 90), hours=3), rng.choice([1, 1, 2]), rng.randint(1, 9)) for i in range(1, 150)]
    arrived = {i: (day + dt.timedelta(days=rng.choice([-1, 0, 0, 29, 30, 31, 60]))).date() for i, day, _, _ in rows}
    arrivals = rows_frame(spark, [(i, day) for i, day in arrived.items()], "id long, arrived date")
    daily, _ = link_counts_one_pass(with_arrival(log(spark, rows + rows[:20]), arrivals), by=("arrived",))
    assert counters(counters_by_arrival(daily)) == day_by_day(rows, arrived)


def test_replays_are_safe_on_a_log_of_several_batches(spark, data_root):
    got = replay_safety_check(spark, str(data_root / "sf0.001"), span=1000)
    assert [tuple(r) for r in got.collect()] == [("replay", True, 0), ("abort", True, 0)]


@pytest.mark.parametrize("times", [1, 2])
def test_writing_the_state_again_keeps_its_contents(spark, data_root, tmp_path, times):
    for _ in range(times):
        got = rollup_state_write(spark, str(data_root / "sf0.001"), state_dir=str(tmp_path))
    years = RollupStore(spark, f"{tmp_path}/state").read().time_counters.where("type = 3").agg(F.sum("clicks")).first()[0]
    assert years == read_clicks(spark, str(data_root / "sf0.001")).select("id").distinct().count() and got.count() == 10


def test_scheduled_runs_from_the_command_line_continue(spark, data_root, tmp_path):
    for _ in range(2):
        main(["incremental_rollup_run", str(data_root / "sf0.001"), "--state-dir", str(tmp_path), "--as-of", "2026-01-01 00:00:00"])
    store = RollupStore(spark, f"{tmp_path}/state")
    years = lambda version: store.read(version).time_counters.where("type = 3").agg(F.sum("clicks")).first()[0]
    assert store.latest()["version"] == 2 and years(1) == years(2)
    with pytest.raises(SystemExit):
        main(["clicks_daily", str(data_root / "sf0.001"), "--state-dir", str(tmp_path)])


def test_stored_bytes_are_measured_on_tables_in_parts(spark, data_root, monkeypatch):
    written = []
    monkeypatch.setattr(stores, "ROWS_PER_PART", 1000)
    monkeypatch.setattr(stores, "write_rollup_tables", lambda state, path, parts=1, write=stores.write_rollup_tables: (written.append(parts), write(state, path, parts)))
    row = counting.storage_reduction_bytes(spark, str(data_root / "sf0.001")).first()
    assert written[0] > 1 and row.rollup_bytes > 0


def test_a_backlog_counted_side_by_side_leaves_the_versions_of_single_runs(spark, data_root, tmp_path, monkeypatch):
    tables, rows = str(data_root / "sf0.001"), lambda df: sorted(tuple(r) for r in df.collect())
    clicks = read_clicks(spark, tables).where(F.col("id") % 40 != 9)
    one, many = RollupStore(spark, str(tmp_path / "one")), RollupStore(spark, str(tmp_path / "many"), parts=3)
    while (result := scheduled.next_run(one, tables, clicks, "2026-01-01 00:00:00", 600)).bounds.pending:
        commit_run(one, result, None)
    # The second group starts from the state that the first one left.
    monkeypatch.setattr(scheduled, "RUNS_AT_ONCE", 4)
    taken = scheduled.run_until_counted(many, tables, clicks, "2026-01-01 00:00:00", 600)
    assert len(taken) == one.latest()["version"] == many.latest()["version"] == 6
    for version in range(1, 7):
        a, b = one.commit_of(version), many.commit_of(version)
        assert [a[c] for c in ("applied_through", "purged_through", "expired_at")] == [b[c] for c in ("applied_through", "purged_through", "expired_at")]
        if version in (1, 3, 4, 5, 6):
            a, b = one.read(version), many.read(version)
            for name in stores.STATE_TABLES:
                assert rows(getattr(a, name)) == rows(getattr(b, name)), (version, name)


def test_a_long_backlog_is_counted_in_a_few_groups(spark, data_root, tmp_path, monkeypatch):
    written, write = [], stores.write_rollup_tables
    monkeypatch.setattr(stores, "write_rollup_tables", lambda state, path, parts=1: (written.append(path), write(state, path, parts)))
    got = scheduled.drain_backlog(spark, str(data_root / "sf0.001"), span=100, state_dir=str(tmp_path))
    # 33 runs; the tables before them and after the last one are stored, not those of every run.
    assert got.count() == 33 and len(written) == 2


@pytest.mark.parametrize("gap", [1, 3, 900])
def test_purges_of_runs_start_at_the_lowest_id_left(spark, gap):
    ids = [i for i in range(5, 6000) if i % 1000 >= gap or i == 5]
    clicks, low, expected = log(spark, [(1, TODAY, 1, 1)]).select(F.explode(F.lit(ids)).alias("id")), 5, []
    ends = list(range(2500, 5999, 500)) + [5999]
    for end in ends:
        expected.append(min(low + 500, end))
        low = min((i for i in ids if i > expected[-1]), default=None)
    assert purge_ends(clicks, 5, ends, 500) == expected


def test_a_longer_log_is_dealt_into_more_tasks(spark, data_root, monkeypatch):
    seen, cut = [], counting.cut_lineage
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(counting, "cut_lineage", lambda df: (seen.append(spark.conf.get("spark.sql.shuffle.partitions")), cut(df))[1])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    row = counting.storage_reduction_ratio(spark, str(data_root / "sf0.001")).first()
    assert row.raw_rows == 3200 and seen == ["33"] and spark.conf.get("spark.sql.shuffle.partitions") == before
