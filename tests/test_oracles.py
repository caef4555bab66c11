"""Each job against the DuckDB statement beside it, on the small and the odd tables."""

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest

from clickfold.plans import  reports
from clickfold.streaming import rollup as stream_rollup

TABLES = ["click_log", "click_arrivals", "short_links", "link_counts", "link_category_counts", "category_names", "run_ledger"]


def _value(v):
    """One text form per value, whichever library produced it."""
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_value(x) for x in v])
    if isinstance(v, dict):
        return str([_value(x) for x in v.values()])
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (float, np.floating)) and float(v).is_integer():
        return str(int(v))
    if isinstance(v, (float, np.floating)):
        return f"{float(v):.9g}"
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    return str(v)


def _frame(df: pd.DataFrame, cols) -> pd.DataFrame:
    out = pd.DataFrame({c: [_value(v) for v in df[c].astype(object).tolist()] for c in cols})
    return out.sort_values(cols, na_position="first").reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_clicks_with_many_small_blocks(spark, data_root, folder, monkeypatch):
    """The block scan gives the same rows when every block holds only a few ids."""
    monkeypatch.setattr(reports, "LATE_BLOCK_IDS", 7)
    tables = str(data_root / folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW click_log AS SELECT * FROM '{tables}/click_log.parquet'")
    got = reports.late_click_report(spark, tables).toPandas()
    want = con.sql(reports.LATE_CLICK_REPORT_SQL).df()
    cols = list(got.columns)
    pd.testing.assert_frame_equal(_frame(got, cols), _frame(want, cols))
