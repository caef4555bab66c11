"""A hand-made ten-row log with every edge the rollups care about.

All rows are made up for the test. Id 8 is missing on purpose; LONG is an
origin longer than the 100 characters a referrer name holds.
"""

import datetime as dt

import pytest

from clickfold.operators.categories import category_counts
from clickfold.schema import CLICK_SCHEMA
from clickfold.sources.clicks import distinct_clicks

AS_OF = "2024-03-15 00:00:00"
LONG = "https://" + "x" * 100 + ".example/p"
T = dt.datetime

ROWS = [
    (1, T(2021, 12, 31, 23, 59, 59), 10, 1, "Greece", "Chrome", "Linux", "https://a.example/x/y"),
    (2, T(2022, 2, 28, 12), 10, 1, "Greece", "chrome", "Linux", "https://a.example/z"),
    (3, T(2022, 3, 1), 10, 1, "Réunion", "Chrome ", "Linux", "http://a.example/"),
    (4, T(2024, 2, 13, 23, 59, 59), 10, 1, "Reunion", "Firefox", None, "direct"),
    (5, T(2024, 2, 14), 10, 1, None, None, "Linux", None),
    (6, T(2024, 2, 29, 8), 20, 2, "Greece", "Firefox", "Android", "https://b.example?q=1"),
    (7, T(2024, 3, 1), 20, 2, "Greece", "Firefox", "Android", "b.example/p/q/r"),
    (9, T(2024, 3, 15, 9), 20, 2, "", "Safari", "iOS", ""),
    (10, T(2024, 3, 15, 10), 20, 3, "Greece", "Safari", "iOS", LONG),
    (11, T(2024, 2, 14, 18), 10, 1, "Greece", "Chrome", "Linux", "HTTPS://A.EXAMPLE/late"),
]


@pytest.fixture(scope="module")
def clicks(spark):
    return spark.createDataFrame(ROWS, CLICK_SCHEMA)


def test_category_counts_fold_spellings(clicks):
    got = {(r.dim, r.urlid, r.name): (r.clicks, r.userid)
           for r in category_counts(distinct_clicks(clicks)).collect()}
    assert got[("browser", 10, "Chrome")] == (4, 1)
    assert got[("browser", 10, "Firefox")] == (1, 1)
    assert got[("country", 10, "Réunion")] == (2, 1)
    assert got[("country", 20, "")] == (1, 2)
    assert got[("os", 10, "Linux")] == (5, 1)
    assert got[("referrer", 10, "https://a.example")] == (3, 1)
    assert got[("referrer", 20, LONG[:100])] == (1, 3)
    assert ("browser", 10, None) not in got
    assert sum(v[0] for k, v in got.items() if k[0] == "browser") == 9
