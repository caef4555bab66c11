"""Properties of the rollups on small generated logs.

The logs are made up for the tests: a few links (one of them hot), spellings
that differ by case, accents and surrounding spaces, NULLs, empty strings and
replayed rows.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickfold.operators.batching import read_bounds
from clickfold.operators.categories import category_counts
from clickfold.operators.retention import purge_through
from clickfold.operators.batching import batch_slice
from clickfold.schema import CLICK_SCHEMA, LEDGER_SCHEMA
from clickfold.session import cut_lineage

AS_OF = "2026-01-01 00:00:00"
SETTINGS = settings(max_examples=3, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

BROWSERS = ["Chrome", "chrome", "Chrome ", " Chrome", "Firefox", "FIREFOX", "", None]
COUNTRIES = ["Réunion", "Reunion", "REUNION ", "Greece", "", None]
REFERERS = ["https://a.example/x", "HTTPS://A.EXAMPLE/y", "direct", "", None, "b.example/p/q/r"]
DATES = [dt.datetime(2023, 5, 1, 8), dt.datetime(2025, 12, 1, 23, 59), dt.datetime(2025, 12, 2),
         dt.datetime(2025, 12, 31, 12), dt.datetime(2026, 1, 2, 9), dt.datetime(1970, 1, 1)]


@st.composite
def click_logs(draw):
    ids = draw(st.lists(st.integers(1, 120), min_size=1, max_size=30, unique=True))
    rows = []
    for i in ids:
        rows.append((i, draw(st.sampled_from(DATES)), draw(st.sampled_from([1, 2, 42, 42, 42])),
                     draw(st.sampled_from([7, 8])), draw(st.sampled_from(COUNTRIES)),
                     draw(st.sampled_from(BROWSERS)), draw(st.sampled_from(["Linux", "linux", None])),
                     draw(st.sampled_from(REFERERS))))
    replays = draw(st.lists(st.sampled_from(rows), max_size=5))
    return rows + replays


def _tuples(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=click_logs(), checkpoint=st.integers(0, 130), span=st.sampled_from([5, 100, 200000]))
def test_purge_never_removes_uncounted_ids(spark, rows, checkpoint, span):
    clicks = spark.createDataFrame(rows, CLICK_SCHEMA)
    ledger = spark.createDataFrame([(1, checkpoint, dt.datetime(2025, 12, 31), 0)], LEDGER_SCHEMA)
    b = read_bounds(clicks, ledger, span)
    survivors = {r.id for r in purge_through(clicks, b.purge_end).collect()}
    assert {r[0] for r in rows if r[0] > b.batch_end} <= survivors
