"""Streaming jobs give the batch result however the files are split and restarted."""

import uuid

import pytest
from pyspark.sql import functions as F

from clickfold.operators.categories import category_counts
from clickfold.plans.scheduled import load_state
from clickfold.schema import CLICK_COLUMNS
from clickfold.sources.clicks import distinct_clicks, ingest_clicks
from clickfold.streaming.categories import stream_categories
from clickfold.streaming.ingest import stream_ingest
from clickfold.streaming.rollup import stream_daily_totals, stream_time_counters
from clickfold.streaming.takeover import take_over

AS_OF = "2026-01-01 00:00:00"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split(spark, data_root, tmp_path, parts=4):
    """The odd click log cut into files by a hash of the id, out of id order."""
    clicks = spark.read.parquet(str(data_root / "odd" / "click_log.parquet")).select(*CLICK_COLUMNS)
    staged = str(tmp_path / f"staged-{uuid.uuid4().hex[:6]}")
    clicks.withColumn("part", F.pmod(F.hash("id"), F.lit(parts))).write.partitionBy("part").parquet(staged)
    return clicks, staged


def _land(spark, staged, source, part):
    spark.read.parquet(f"{staged}/part={part}").write.mode("append").parquet(source)


def test_daily_totals_and_categories_match_batch(spark, data_root, tmp_path):
    clicks, staged = _split(spark, data_root, tmp_path, parts=3)
    source = str(tmp_path / "landing")
    for part in range(3):
        _land(spark, staged, source, part)
    daily = stream_daily_totals(spark, source, str(tmp_path / "daily"), files_per_batch=1)
    want = distinct_clicks(clicks).groupBy(F.to_date("date").alias("day")).agg(F.count(F.lit(1)).alias("clicks"))
    assert _rows(daily) == _rows(want)
    cats = stream_categories(spark, source, str(tmp_path / "cats"), files_per_batch=1)
    want = category_counts(distinct_clicks(clicks)).select("dim", "userid", "urlid", "name", "clicks")
    assert _rows(cats) == _rows(want)


STREAMS = {
    "categories": lambda spark, tables, source, work: stream_categories(spark, source, work),
    "takeover": lambda spark, tables, source, work: take_over(spark, load_state(spark, tables), source, work, AS_OF),
    "ingest": lambda spark, tables, source, work: stream_ingest(spark, source, work, AS_OF),
    "time counters": lambda spark, tables, source, work: stream_time_counters(spark, source, work, AS_OF),
    "daily totals": lambda spark, tables, source, work: stream_daily_totals(spark, source, work),
}


@pytest.mark.parametrize("job", STREAMS)
def test_small_files_share_a_micro_batch(spark, data_root, tmp_path, job):
    tables, source, work = str(data_root / "odd"), str(tmp_path / "landing"), tmp_path / "work"
    spark.read.parquet(f"{tables}/click_log.parquet").select(*CLICK_COLUMNS).repartition(6).write.parquet(source)
    assert STREAMS[job](spark, tables, source, str(work)).count() > 0
    assert [f.name for f in (work / "checkpoint" / "offsets").iterdir() if f.name.isdigit()] == ["0"]


def test_ingest_writes_each_click_once(spark, data_root, tmp_path):
    clicks, staged = _split(spark, data_root, tmp_path, parts=2)
    source, work = str(tmp_path / "landing"), str(tmp_path / "work")
    _land(spark, staged, source, 0)
    stream_ingest(spark, source, work, AS_OF, files_per_batch=1)
    _land(spark, staged, source, 1)
    # A replayed export: the first file lands again.
    _land(spark, staged, source, 0)
    got = stream_ingest(spark, source, work, AS_OF, files_per_batch=1)
    valid, _ = ingest_clicks(clicks, AS_OF)
    assert got.count() == got.select("id").distinct().count()
    assert _rows(got) == _rows(valid)


def test_written_ids_open_only_overlapping_folders(spark, tmp_path):
    from clickfold.streaming.common import WrittenIds

    ids = WrittenIds(spark, str(tmp_path / "ids"))

    def batch(values):
        return spark.createDataFrame([(v,) for v in values], "id long")

    # A repeated id, an empty batch and batches whose spans interleave.
    ids.write(ids.keep_new(batch([1, 5, 5, 10]), 0), 0)
    ids.write(ids.keep_new(batch([100, 110]), 1), 1)
    ids.write(ids.keep_new(batch([]), 2), 2)
    ids.write(ids.keep_new(batch([7, 120]), 3), 3)

    assert len(ids._paths(below=4)) == 4
    # Batches 1 (100..110) and 3 (7..120) and the empty folder, which records
    # no span, overlap 101..105; batch 0 (1..10) does not.
    assert len(ids._paths(below=4, id_span=(101, 105))) == 3
    assert len(ids._paths(below=2, id_span=(101, 105))) == 1
    # Batches 0 and 3 and the empty folder overlap 6..8; batch 1 does not.
    assert len(ids._paths(below=4, id_span=(6, 8))) == 3
    fresh = ids.keep_new(batch([5, 7, 105, 110, 121]), 4)
    assert _rows(fresh) == [(105,), (121,)]
    assert _rows(ids.all()) == [(1,), (5,), (7,), (10,), (100,), (110,), (120,)]
