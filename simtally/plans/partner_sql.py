"""DuckDB reference SQL of the partner-market jobs (row-level restatements)."""

from simtally.operators.matrix import USA_MATRIX_COUNTRIES
from simtally.plans.sql_parts import (
    FEED_CTE, PERIOD_CTE, clean_category_sql, clean_id_sql, partner_detail_ctes, partner_dim_cte, pct_sql,
)


def _dimension(market: str) -> str:
    return f"""WITH {partner_dim_cte(market)}
SELECT k AS sim_no, seq, country FROM dim"""


USA_COUNTRY_DIMENSION_SQL = _dimension("usa")
THA_COUNTRY_DIMENSION_SQL = _dimension("tha")

USA_PARTNER_DETAIL_SQL = f"WITH {partner_detail_ctes('usa', 'ICCID')} SELECT sim_no, ga_date, country FROM detail"
THA_PARTNER_DETAIL_SQL = f"WITH {partner_detail_ctes('tha', 'SIM_NO')} SELECT sim_no, ga_date, country FROM detail"

USA_COUNTRY_DAY_COUNTS_SQL = f"""WITH {partner_detail_ctes('usa', 'ICCID')}
SELECT ga_date, country, count(*) AS count FROM detail WHERE ga_date IS NOT NULL GROUP BY ga_date, country"""

THA_COUNTRY_DAY_COUNTS_SQL = f"""WITH {partner_detail_ctes('tha', 'SIM_NO')}
SELECT ga_date, country, count(*) AS count FROM detail WHERE ga_date IS NOT NULL GROUP BY ga_date, country"""

THA_MATRIX_COLUMNS_SQL = f"""WITH {partner_detail_ctes('tha', 'SIM_NO')}
SELECT country, CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS position
FROM (SELECT DISTINCT country FROM detail)"""

_LISTED = ", ".join("'" + c + "'" for c in dict.fromkeys([*USA_MATRIX_COUNTRIES, "Unknown"]))

USA_UNLISTED_COUNTRIES_SQL = f"""WITH {partner_detail_ctes('usa', 'ICCID')}
SELECT country, count(ga_date) AS dated_rows, count(*) - count(ga_date) AS undated_rows
FROM detail WHERE country NOT IN ({_LISTED}) GROUP BY country"""


def _audit(market: str, id_col: str) -> str:
    return f"""SELECT '{market}' AS market, r.match_kind, count(*) AS feed_rows,
       count(*) FILTER (WHERE r.k IN (SELECT k FROM hist WHERE k IS NOT NULL)) AS with_history,
       count(*) FILTER (WHERE r.country = 'Unknown') AS unknown_country
FROM resolved r GROUP BY r.match_kind"""


PARTNER_MATCH_AUDIT_SQL = f"""SELECT * FROM (WITH {partner_detail_ctes('usa', 'ICCID')} {_audit('usa', 'ICCID')})
UNION ALL
SELECT * FROM (WITH {partner_detail_ctes('tha', 'SIM_NO')} {_audit('tha', 'SIM_NO')})"""


def _history_yoy(market: str) -> str:
    return f"""WITH {FEED_CTE}, {PERIOD_CTE}, {partner_dim_cte(market)},
rows AS (
  SELECT {clean_id_sql('a.sim_no')} AS k,
         CASE WHEN a.activation_date >= CAST(p.month_start AS TIMESTAMP)
                   AND a.activation_date < CAST(p.anchor AS TIMESTAMP) + INTERVAL 1 DAY THEN 'current'
              WHEN a.activation_date >= CAST(p.prior_start AS TIMESTAMP)
                   AND a.activation_date < CAST(p.prior_end AS TIMESTAMP) + INTERVAL 1 DAY THEN 'prior' END AS side
  FROM {market}_activations a, period p WHERE a.sim_no IS NOT NULL),
lookup AS (
  SELECT r.side,
         {clean_category_sql("CASE WHEN d1.k IS NOT NULL THEN d1.country WHEN d2.k IS NOT NULL THEN d2.country ELSE 'Unknown' END")} AS country
  FROM rows r
  LEFT JOIN dim d1 ON r.k = d1.k
  LEFT JOIN dim d2 ON length(r.k) > 0 AND substr(r.k, 1, length(r.k) - 1) = d2.k
  WHERE r.side IS NOT NULL),
aligned AS (
  SELECT country, count(*) FILTER (WHERE side = 'current') AS current_count,
         count(*) FILTER (WHERE side = 'prior') AS prior_count
  FROM lookup GROUP BY country),
t AS (
  SELECT country, current_count, prior_count, current_count - prior_count AS gap, false AS is_total FROM aligned
  UNION ALL
  SELECT NULL, coalesce(sum(current_count), 0), coalesce(sum(prior_count), 0),
         coalesce(sum(current_count - prior_count), 0), true FROM aligned)
SELECT country, CAST(current_count AS BIGINT) AS current_count, CAST(prior_count AS BIGINT) AS prior_count,
       CAST(gap AS BIGINT) AS gap, {pct_sql('gap', 'prior_count')} AS pct_change, is_total,
       CAST(row_number() OVER (ORDER BY is_total, gap, country) AS INTEGER) AS position
FROM t"""


USA_HISTORY_COUNTRY_YOY_SQL = _history_yoy("usa")
THA_HISTORY_COUNTRY_YOY_SQL = _history_yoy("tha")
