"""DuckDB reference SQL of the whole-history jobs (row-level restatements)."""

from simtally.plans.sql_parts import FEED_CTE, MASTER_CTE, PERIOD_CTE, clean_category_sql, clean_id_sql, partner_dim_cte, pct_sql

_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS market, CAST(date_trunc('month', activation_date) AS DATE) AS month, count(*) AS n "
    f"FROM {m}_activations WHERE activation_date IS NOT NULL GROUP BY 2"
    for m in ("eu", "usa", "tha")
)

MONTHLY_ACTIVATION_TREND_SQL = f"""WITH c AS ({_COUNTS})
SELECT c.market, c.month, c.n AS activations, coalesce(p.n, 0) AS prior_year_activations,
       c.n - coalesce(p.n, 0) AS gap, {pct_sql('c.n - coalesce(p.n, 0)', 'coalesce(p.n, 0)')} AS pct_change
FROM c LEFT JOIN c p ON p.market = c.market AND CAST(p.month + INTERVAL 12 MONTH AS DATE) = c.month"""

_HIST_JOINED = f"""{MASTER_CTE},
h AS (SELECT {clean_id_sql('sim_no')} AS sim_no, CAST(date_trunc('month', activation_date) AS DATE) AS month
      FROM eu_activations WHERE activation_date IS NOT NULL),
j AS (SELECT h.sim_no, h.month, m.country FROM h LEFT JOIN master m ON h.sim_no = m.sim_no
      WHERE NOT coalesce(m.in_segment, false))"""

EU_COUNTRY_MONTHLY_SQL = f"""WITH {_HIST_JOINED}
SELECT month, country, count(*) AS activations FROM j GROUP BY month, country"""

APPROX_DISTINCT_SIMS_BY_COUNTRY_MONTH_SQL = f"""WITH {_HIST_JOINED}
SELECT month, country, count(*) AS activations, count(DISTINCT sim_no) AS distinct_sims
FROM j GROUP BY month, country"""

FEED_HISTORY_RECONCILIATION_SQL = f"""WITH {FEED_CTE}, {PERIOD_CTE},
fs AS (SELECT DISTINCT sim_no AS k, ga_date AS d FROM feed, period
       WHERE sim_no <> '' AND ga_date BETWEEN period.month_start AND period.anchor),
hs AS (SELECT DISTINCT {clean_id_sql('a.sim_no')} AS k, CAST(a.activation_date AS DATE) AS d
       FROM eu_activations a, period
       WHERE CAST(a.activation_date AS DATE) BETWEEN period.month_start AND period.anchor
         AND {clean_id_sql('a.sim_no')} <> ''),
days AS (SELECT d FROM fs UNION SELECT d FROM hs)
SELECT days.d AS day_date,
       (SELECT count(*) FROM fs WHERE fs.d = days.d) AS feed_sims,
       (SELECT count(*) FROM hs WHERE hs.d = days.d) AS history_sims,
       (SELECT count(*) FROM fs JOIN hs ON fs.k = hs.k AND fs.d = hs.d WHERE fs.d = days.d) AS both_sims
FROM days"""

_LOADED = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS market, {clean_id_sql('sim_no')} AS sim_no, activation_date, loaded_at FROM {m}_activations"
    for m in ("eu", "usa", "tha")
)

ACTIVATION_HISTORY_STORE_SQL = f"""SELECT market, sim_no, activation_date, min(loaded_at) AS first_loaded_at, count(*) AS copies
FROM ({_LOADED}) WHERE sim_no <> '' AND activation_date IS NOT NULL GROUP BY ALL"""


def _partner_months(market: str) -> str:
    """Country and month of each history row of a partner market."""
    k = clean_id_sql("a.sim_no")
    return f"""SELECT '{market}' AS market, CAST(date_trunc('month', a.activation_date) AS DATE) AS month,
       {clean_category_sql("CASE WHEN d1.k IS NOT NULL THEN d1.country WHEN d2.k IS NOT NULL THEN d2.country END")} AS country
FROM {market}_activations a LEFT JOIN {market}_dim d1 ON {k} = d1.k
LEFT JOIN {market}_dim d2 ON length({k}) > 0 AND substr({k}, 1, length({k}) - 1) = d2.k
WHERE a.activation_date IS NOT NULL"""


COUNTRY_DASHBOARD_SQL = f"""WITH {_HIST_JOINED},
{partner_dim_cte('usa').replace('dim AS', 'usa_dim AS', 1)}, {partner_dim_cte('tha').replace('dim AS', 'tha_dim AS', 1)},
a AS (SELECT 'eu' AS market, month, {clean_category_sql('country')} AS country FROM j
      UNION ALL {_partner_months('usa')} UNION ALL {_partner_months('tha')}),
latest AS (SELECT max(month) AS month FROM (SELECT month FROM h UNION ALL SELECT month FROM a)),
sides AS (SELECT market, month, country, 1 AS now, 0 AS before FROM a
          UNION ALL SELECT market, CAST(month + INTERVAL 12 MONTH AS DATE), country, 0, 1 FROM a),
g AS (SELECT market, month, country, sum(now)::BIGINT AS n, sum(before)::BIGINT AS p, grouping(market) AS gm, grouping(country) AS gc
      FROM sides WHERE month <= (SELECT month FROM latest)
      GROUP BY GROUPING SETS ((market, month, country), (market, month), (month)))
SELECT CASE WHEN gm = 1 THEN 'all' WHEN gc = 1 THEN 'market' ELSE 'country' END AS level, market, month, country,
       n AS activations, p AS prior_year_activations, n - p AS gap, {pct_sql('(n - p)', 'p')} AS pct_change
FROM g"""
