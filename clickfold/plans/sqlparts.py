"""Shared fragments of the DuckDB statements that state what jobs return."""

# Bounds of the next scheduled batch: checkpoint c, batch end e, purge end p.
BOUNDS = """b AS (
  SELECT c, CASE WHEN mx IS NULL OR mx <= c THEN c ELSE least(c + 200000, mx) END AS e, mn
  FROM (SELECT (SELECT coalesce(max(last_statid), 0) FROM run_ledger) AS c,
               (SELECT max(id) FROM click_log) AS mx, (SELECT min(id) FROM click_log) AS mn)),
bp AS (SELECT c, e, mn, CASE WHEN mn IS NULL THEN NULL ELSE least(mn + 200000, e) END AS p FROM b)"""

BATCH = "c AS (SELECT DISTINCT * FROM click_log WHERE id > (SELECT c FROM b) AND id <= (SELECT e FROM b))"


def category_rows(source: str = "c") -> str:
    """CTEs v (value per dimension), k (with the folding key) over distinct clicks."""
    return f"""v AS (
  SELECT 'browser' AS dim, id, urlid, urluserid, left(browser, 50) AS value FROM {source}
  UNION ALL SELECT 'os', id, urlid, urluserid, left(os, 50) FROM {source}
  UNION ALL SELECT 'country', id, urlid, urluserid, left(country, 50) FROM {source}
  UNION ALL SELECT 'referrer', id, urlid, urluserid,
         left(CASE WHEN referer IS NULL THEN NULL
                   ELSE array_to_string(string_split(referer, '/')[1:3], '/') END, 100) FROM {source}),
k AS (SELECT *, strip_accents(lower(rtrim(value))) AS fkey FROM v WHERE value IS NOT NULL)"""


# The batch's dictionaries: stored names plus the batch's unseen values.
EXTENDED_DICTIONARY = """bn AS (SELECT dim, fkey, arg_min(value, id) AS name FROM k GROUP BY dim, fkey),
sd AS (SELECT dim, id, name, strip_accents(lower(rtrim(name))) AS fkey
       FROM (SELECT DISTINCT dim, id, name FROM category_names)),
fresh AS (SELECT n.dim, n.name, n.fkey FROM bn n
          WHERE NOT EXISTS (SELECT 1 FROM sd WHERE sd.dim = n.dim AND sd.fkey = n.fkey)),
base AS (SELECT dim, max(id) AS base FROM sd GROUP BY dim),
dict AS (SELECT dim, id, name, fkey FROM sd
         UNION ALL
         SELECT f.dim, CAST(coalesce(base.base, 0)
                + row_number() OVER (PARTITION BY f.dim ORDER BY upper(f.name), f.name) AS INTEGER),
                f.name, f.fkey
         FROM fresh f LEFT JOIN base USING (dim))"""

ENCODED = """enc AS (SELECT k.dim, CAST(arg_min(k.urluserid, k.id) AS INTEGER) AS userid, k.urlid,
                    d.id AS catid, CAST(count(*) AS BIGINT) AS clicks
             FROM k JOIN dict d ON d.dim = k.dim AND d.fkey = k.fkey
             GROUP BY k.dim, k.urlid, d.id)"""

STORED_COUNTERS = "s AS (SELECT urlid, type, date, sum(clicks) AS clicks, min(userid) AS userid FROM link_counts WHERE type IN (1, 2, 3) GROUP BY ALL)"


def counters_after_run(name: str, stored: str, lo: str, hi: str, today: str) -> str:
    """CTEs for one run: the counters ``name`` after ids above ``lo`` up to ``hi`` were added to ``stored``."""
    delta = " UNION ALL ".join(
        f"SELECT urlid, {code} AS type, CAST({day} AS DATE) AS date, count(*) AS clicks, arg_min(urluserid, id) AS userid FROM c{name} GROUP BY 1, 2, 3"
        for code, day in ((1, "date"), (2, "date_trunc('month', date)"), (3, "date_trunc('year', date)")))
    return f"""c{name} AS (SELECT DISTINCT * FROM click_log WHERE id > {lo} AND id <= {hi}),
d{name} AS ({delta}),
{name} AS (SELECT CAST(coalesce(s.userid, d.userid) AS INTEGER) AS userid, urlid, type, date, CAST(coalesce(s.clicks, 0) + coalesce(d.clicks, 0) AS BIGINT) AS clicks
  FROM {stored} s FULL OUTER JOIN d{name} d USING (urlid, type, date)
  WHERE (s.clicks IS NOT NULL OR type <> 1 OR date >= DATE '{today}' - 30)
    AND (type <> 1 OR date >= DATE '{today}' - 62) AND (type <> 2 OR date >= DATE '{today}' - INTERVAL 25 MONTH))"""
