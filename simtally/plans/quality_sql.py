"""DuckDB reference SQL of the data-quality jobs (row-level restatements)."""

from simtally.plans.sql_parts import FEED_CTE, MASTER_CTE, PERIOD_CTE, clean_id_sql, parse_date_sql

_MARKETS = (("eu", False), ("usa", True), ("tha", True))

EU_FEED_QUARANTINE_SQL = f"""WITH {FEED_CTE}, {MASTER_CTE}
SELECT iccid, ga_date_text, sim_no, ga_date,
       CASE WHEN iccid IS NULL THEN 'null_id' WHEN sim_no = '' THEN 'empty_id'
            WHEN ga_date IS NULL THEN 'bad_date'
            WHEN sim_no NOT IN (SELECT sim_no FROM master WHERE sim_no IS NOT NULL) THEN 'not_in_master' END AS reason
FROM feed"""

FEED_MASTER_FANOUT_SQL = f"""WITH {FEED_CTE}, {MASTER_CTE},
f AS (SELECT sim_no, count(*) AS feed_rows FROM feed WHERE sim_no IS NOT NULL GROUP BY sim_no),
m AS (SELECT sim_no, count(*) AS master_rows, count(*) FILTER (WHERE in_segment) AS segment_rows,
             count(DISTINCT country) AS countries FROM master WHERE sim_no IS NOT NULL GROUP BY sim_no)
SELECT f.sim_no, f.feed_rows, m.master_rows, m.segment_rows, m.countries
FROM f JOIN m ON f.sim_no = m.sim_no WHERE m.master_rows >= 2"""

MASTER_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS market, k AS sim_no, count(*) AS master_rows, count(DISTINCT country) AS countries,
       bool_or(country IS NULL) AS has_null_country
FROM (SELECT {clean_id_sql('sim_no')} AS k, country FROM {m}_sim_master) WHERE k IS NOT NULL
GROUP BY k HAVING count(*) >= 2"""
    for m, _ in _MARKETS
)

HISTORY_REPEATED_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS market, sim_no, activation_date, loaded_at, count(*) AS copies
FROM {m}_activations GROUP BY sim_no, activation_date, loaded_at HAVING count(*) >= 2"""
    for m, _ in _MARKETS
)

REACTIVATED_SIMS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS market, k AS sim_no, count(DISTINCT activation_date) AS activations,
       min(activation_date) AS first_activation, max(activation_date) AS last_activation
FROM (SELECT {clean_id_sql('sim_no')} AS k, activation_date FROM {m}_activations)
WHERE k IS NOT NULL AND activation_date IS NOT NULL
GROUP BY k HAVING count(DISTINCT activation_date) >= 2"""
    for m, _ in _MARKETS
)


def _orphans(m: str, fallback: bool) -> str:
    short = (
        " OR (length(h.k) > 0 AND substr(h.k, 1, length(h.k) - 1) IN (SELECT k FROM mk))" if fallback else ""
    )
    return f"""SELECT * FROM (
  WITH mk AS (SELECT DISTINCT {clean_id_sql('sim_no')} AS k FROM {m}_sim_master WHERE sim_no IS NOT NULL),
  h AS (SELECT {clean_id_sql('sim_no')} AS k, CAST(date_trunc('month', activation_date) AS DATE) AS month
        FROM {m}_activations WHERE activation_date IS NOT NULL)
  SELECT '{m}' AS market, month, count(*) AS rows,
         count(*) FILTER (WHERE h.k IS NULL OR NOT (h.k IN (SELECT k FROM mk){short})) AS orphan_rows
  FROM h GROUP BY month)"""


HISTORY_ORPHAN_COUNTS_SQL = "\nUNION ALL\n".join(_orphans(m, fb) for m, fb in _MARKETS)

LATE_LOADS_BY_MONTH_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS market, CAST(date_trunc('month', activation_date) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at > activation_date + INTERVAL 7 DAY) AS late_rows,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(activation_date)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM {m}_activations WHERE activation_date IS NOT NULL GROUP BY 2"""
    for m, _ in _MARKETS
)

TEST_SIM_SHARE_SQL = f"""WITH h AS (
  SELECT {clean_id_sql('sim_no')} AS k, CAST(date_trunc('month', activation_date) AS DATE) AS month
  FROM eu_activations WHERE activation_date IS NOT NULL),
h2 AS (SELECT * FROM h WHERE k IS NOT NULL),
top AS (SELECT k FROM h2 GROUP BY k ORDER BY count(*) DESC, k LIMIT 1)
SELECT month, count(*) AS rows, count(*) FILTER (WHERE k = (SELECT k FROM top)) AS top_rows,
       (SELECT k FROM top) AS top_sim
FROM h2 GROUP BY month"""


def _validation(m: str, main: bool, id_col: str) -> str:
    keyed = f"""SELECT *, {clean_id_sql(f'"{id_col}"')} AS k
    {', ' + parse_date_sql('GA_DATE') + ' AS d' if main else ''} FROM {m}_feed"""
    short = "" if main else " AND NOT (length(k) > 0 AND substr(k, 1, length(k) - 1) IN (SELECT k FROM mk))"
    dates = (
        "count(*) FILTER (WHERE d IS NULL) AS bad_dates, "
        "count(*) FILTER (WHERE d < (SELECT month_start FROM period)) AS earlier_month_rows,"
        if main else "CAST(NULL AS BIGINT) AS bad_dates, CAST(NULL AS BIGINT) AS earlier_month_rows,"
    )
    return f"""SELECT * FROM (
  WITH {FEED_CTE}, {PERIOD_CTE},
  mk AS (SELECT DISTINCT {clean_id_sql('sim_no')} AS k FROM {m}_sim_master WHERE sim_no IS NOT NULL),
  hk AS (SELECT DISTINCT {clean_id_sql('sim_no')} AS k FROM {m}_activations WHERE sim_no IS NOT NULL),
  f AS ({keyed})
  SELECT '{m}_feed' AS table_name, count(*) AS rows,
         count(*) FILTER (WHERE "{id_col}" IS NULL) AS null_ids,
         count(*) FILTER (WHERE k = '') AS empty_ids,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {m}_feed)) AS repeated_rows,
         {dates}
         count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM mk){short}) AS not_in_master,
         count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM hk)) AS not_in_history
  FROM f)"""


FEED_VALIDATION_SUMMARY_SQL = "\nUNION ALL\n".join(
    [_validation("eu", True, "ICCID"), _validation("usa", False, "ICCID"), _validation("tha", False, "SIM_NO")]
)
