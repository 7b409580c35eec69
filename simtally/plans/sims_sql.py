"""DuckDB reference SQL of the SIM stock report and the id suggestions."""

from simtally.plans.sql_parts import MASTER_CTE, clean_category_sql, clean_id_sql, partner_dim_cte


def _stock(market: str) -> str:
    main = market == "eu"
    ctes = MASTER_CTE if main else partner_dim_cte(market)
    source = "SELECT sim_no AS k, country FROM master" if main else "SELECT k, country FROM dim"
    owner = "h.k" if main else "CASE WHEN h.k IN (SELECT k FROM sims) THEN h.k ELSE substr(h.k, 1, length(h.k) - 1) END"
    return f"""SELECT * FROM (WITH {ctes},
sims AS (SELECT DISTINCT k, {clean_category_sql('country')} AS country FROM ({source}) WHERE k <> ''),
h AS (SELECT {clean_id_sql('sim_no')} AS k, activation_date FROM {market}_activations WHERE activation_date IS NOT NULL),
o AS (SELECT {owner} AS k, activation_date FROM h WHERE h.k <> ''),
l AS (SELECT k, max(activation_date) AS t FROM o GROUP BY k)
SELECT '{market}' AS market, country, count(*) AS sims, count(t) AS activated_sims, max(t) AS last_activation
FROM sims LEFT JOIN l USING (k) GROUP BY country)"""


SIM_STOCK_REPORT_SQL = "\nUNION ALL\n".join(_stock(m) for m in ("eu", "usa", "tha"))


def _suggestions(market: str, id_column: str) -> str:
    known = "k IN (SELECT k FROM m)" + ("" if market == "eu" else " OR substr(k, 1, length(k) - 1) IN (SELECT k FROM m)")
    return f"""SELECT * FROM (WITH m AS (SELECT DISTINCT {clean_id_sql('sim_no')} AS k FROM {market}_sim_master WHERE {clean_id_sql('sim_no')} <> ''),
f AS (SELECT {clean_id_sql(id_column)} AS k, count(*) AS n FROM {market}_feed WHERE {clean_id_sql(id_column)} <> '' GROUP BY 1),
u AS (SELECT * FROM f WHERE NOT ({known}))
SELECT '{market}' AS market, u.k AS feed_sim, m.k AS master_sim,
       CASE WHEN length(m.k) > length(u.k) THEN 'insert' WHEN length(m.k) < length(u.k) THEN 'delete' ELSE 'replace' END AS edit, n AS feed_rows
FROM u JOIN m ON abs(length(u.k) - length(m.k)) <= 1 AND levenshtein(u.k, m.k) = 1)"""


UNMATCHED_SIM_SUGGESTIONS_SQL = "\nUNION ALL\n".join(
    _suggestions(m, c) for m, c in (("eu", "ICCID"), ("usa", "ICCID"), ("tha", "SIM_NO"))
)
