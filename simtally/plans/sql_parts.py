"""Shared SQL fragments of the DuckDB reference queries.

Each reference query restates a job's result as plain row-level SQL (joins
of raw rows, no pre-aggregation), so comparing it with the Spark job checks
the job's shortcuts.
"""

from __future__ import annotations

from simtally.functions.ids import clean_category_sql, clean_id_sql, normalize_label_sql

__all__ = [
    "clean_category_sql", "clean_id_sql", "normalize_label_sql", "parse_date_sql",
    "FEED_CTE", "MASTER_CTE", "PERIOD_CTE", "PRIOR_CTE", "pct_sql", "partner_detail_ctes", "partner_dim_cte",
]


def parse_date_sql(expr: str) -> str:
    """DuckDB form of the strict ``yyyy-MM-dd[ HH:mm:ss]`` date parse."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d %H:%M:%S') AS DATE) END"
    )


def pct_sql(gap: str, base: str) -> str:
    """Percentage change, half-to-even to 2 places, 0.0 on a zero base."""
    return (
        f"(CASE WHEN {base} = 0 THEN 0.0 "
        f"ELSE round_even(CAST({gap} AS DOUBLE) / CAST({base} AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 END + 0.0)"
    )


FEED_CTE = f"""feed AS (
  SELECT ICCID AS iccid, GA_DATE AS ga_date_text,
         {clean_id_sql('ICCID')} AS sim_no, {parse_date_sql('GA_DATE')} AS ga_date
  FROM eu_feed)"""

MASTER_CTE = f"""master AS (
  SELECT {clean_id_sql('sim_no')} AS sim_no, country, group_name,
         {normalize_label_sql('group_name')} AS group_key,
         coalesce({normalize_label_sql('group_name')} = 'TLSVCAS', false) AS in_segment
  FROM eu_sim_master)"""

PERIOD_CTE = """period AS (
  SELECT anchor, make_date(year(anchor), month(anchor), 1) AS month_start,
         make_date(year(anchor) - 1, month(anchor), 1) AS prior_start,
         make_date(year(anchor) - 1, month(anchor),
                   CASE WHEN month(anchor) = 2 AND day(anchor) = 29 THEN 28 ELSE day(anchor) END) AS prior_end,
         day(anchor) AS cutoff_day
  FROM (SELECT max(ga_date) AS anchor FROM feed))"""

PRIOR_CTE = f"""prior AS (
  SELECT {clean_id_sql('a.sim_no')} AS sim_no, a.activation_date, CAST(a.activation_date AS DATE) AS activation_day
  FROM eu_activations a, period p
  WHERE a.activation_date >= CAST(p.prior_start AS TIMESTAMP)
    AND a.activation_date < CAST(p.prior_end AS TIMESTAMP) + INTERVAL 1 DAY)"""


def partner_dim_cte(market: str) -> str:
    """CTE ``dim``: the latest master row per cleaned id of a partner market."""
    return f"""dim AS (
  SELECT k, seq, country FROM (
    SELECT {clean_id_sql('sim_no')} AS k, seq, country,
           row_number() OVER (PARTITION BY {clean_id_sql('sim_no')} ORDER BY seq DESC) AS rn
    FROM {market}_sim_master) WHERE rn = 1 AND k IS NOT NULL)"""


def partner_detail_ctes(market: str, id_col: str) -> str:
    """CTEs ``dim``, ``pfeed``, ``resolved``, ``hist`` and ``detail`` of a partner market, row by row."""
    return f"""{partner_dim_cte(market)},
pfeed AS (SELECT {clean_id_sql(id_col)} AS k FROM {market}_feed),
resolved AS (
  SELECT f.k,
         {clean_category_sql("CASE WHEN d1.k IS NOT NULL THEN d1.country WHEN d2.k IS NOT NULL THEN d2.country ELSE 'Unknown' END")} AS country,
         CASE WHEN d1.k IS NOT NULL THEN 'exact' WHEN d2.k IS NOT NULL THEN 'fallback' ELSE 'none' END AS match_kind
  FROM pfeed f
  LEFT JOIN dim d1 ON f.k = d1.k
  LEFT JOIN dim d2 ON length(f.k) > 0 AND substr(f.k, 1, length(f.k) - 1) = d2.k),
hist AS (SELECT {clean_id_sql('sim_no')} AS k, CAST(activation_date AS DATE) AS d FROM {market}_activations),
detail AS (
  SELECT r.k AS sim_no, h.d AS ga_date, r.country FROM resolved r LEFT JOIN hist h ON r.k = h.k)"""
