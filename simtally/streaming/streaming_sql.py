"""DuckDB reference SQL of the streaming jobs' final results, computed in one batch."""

from simtally.plans.sql_parts import FEED_CTE, MASTER_CTE, PERIOD_CTE, clean_id_sql

ACTIVATION_STREAM_DAILY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS market, CAST(activation_date AS DATE) AS activation_day, count(*) AS activations "
    f"FROM {m}_activations WHERE activation_date IS NOT NULL GROUP BY 2"
    for m in ("eu", "usa", "tha")
)

FEED_STREAM_INGEST_SQL = f"""WITH {FEED_CTE}
SELECT sim_no, ga_date, iccid FROM feed
WHERE iccid IS NOT NULL AND sim_no <> '' AND ga_date IS NOT NULL"""

MTD_COUNTRY_COUNTS_STREAM_SQL = f"""WITH {FEED_CTE}, {MASTER_CTE}, {PERIOD_CTE},
h AS (SELECT {clean_id_sql('a.sim_no')} AS sim_no FROM eu_activations a, period p
      WHERE a.activation_date >= CAST(p.month_start AS TIMESTAMP)
        AND a.activation_date < CAST(p.anchor AS TIMESTAMP) + INTERVAL 1 DAY)
SELECT m.country, count(*) AS current_count
FROM h LEFT JOIN master m ON h.sim_no = m.sim_no
WHERE NOT coalesce(m.in_segment, false) AND m.country IS NOT NULL
GROUP BY m.country"""

_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS market, {clean_id_sql('sim_no')} AS sim_no, activation_date, loaded_at FROM {m}_activations"
    for m in ("eu", "usa", "tha")
)

SIM_STATE_STREAM_SQL = f"""SELECT market, sim_no, min(activation_date) AS first_activation, max(activation_date) AS last_activation,
       max(loaded_at) AS last_loaded_at, count(*) AS history_rows
FROM ({_ROWS}) WHERE sim_no <> '' AND activation_date IS NOT NULL GROUP BY market, sim_no"""
