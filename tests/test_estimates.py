"""Estimating jobs against exact answers computed in DuckDB, within their bounds."""

import duckdb
import pytest

from clickfold.plans import reports
from clickfold.plans.sqlparts import category_rows

TABLES = ["click_log", "short_links"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, data_root):
    tables = str(data_root / request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    return tables, con


def _within(est, exact, rel, small):
    if exact >= small[1]:
        return abs(est - exact) <= rel * exact
    return abs(est - exact) <= small[0]


def test_active_links_per_day(spark, setup):
    tables, con = setup
    exact = dict(con.sql("SELECT CAST(date AS DATE), count(DISTINCT urlid) FROM click_log GROUP BY 1").fetchall())
    got = {r.day: r.links_est for r in reports.approx_active_links_per_day(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d], 0.05, (2, 1000)) for d in exact)


def test_distinct_referrers_per_link(spark, setup):
    tables, con = setup
    sql = f"WITH c AS (SELECT * FROM click_log), {category_rows()} " \
          "SELECT urlid, count(DISTINCT fkey) FROM k WHERE dim = 'referrer' GROUP BY urlid"
    exact = dict(con.sql(sql).fetchall())
    got = {r.urlid: r.origins_est for r in reports.approx_distinct_referrers_per_link(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[u], exact[u], 0.05, (2, 100)) for u in exact)


def test_top_referrers_site(spark, setup):
    tables, con = setup
    sql = f"WITH c AS (SELECT DISTINCT * FROM click_log), {category_rows()} " \
          "SELECT fkey, arg_min(value, id), count(*) FROM k WHERE dim = 'referrer' GROUP BY fkey"
    rows = con.sql(sql).fetchall()
    n = sum(r[2] for r in rows)
    got = {r.name: r.clicks_est for r in reports.approx_top_referrers_site(spark, tables).collect()}
    by_name = {r[1]: r[2] for r in rows}
    assert {name for _, name, c in rows if c >= 0.01 * n} <= set(got)
    assert all(by_name[name] >= 0.009 * n and abs(got[name] - by_name[name]) <= 0.001 * n for name in got)


def test_link_click_quantiles(spark, setup):
    tables, con = setup
    values = sorted(r[0] for r in con.sql(
        "SELECT count(DISTINCT id) FROM click_log GROUP BY urlid").fetchall())
    n = len(values)
    for r in reports.approx_link_click_quantiles(spark, tables).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value_est]
        assert ranks, r
        target = r.q * n
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1
