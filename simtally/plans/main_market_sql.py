"""DuckDB reference SQL of the main-market jobs (row-level restatements)."""

from simtally.plans.sql_parts import FEED_CTE, MASTER_CTE, PERIOD_CTE, PRIOR_CTE, pct_sql

CLEAN_EU_FEED_SQL = f"WITH {FEED_CTE} SELECT iccid, ga_date_text, sim_no, ga_date FROM feed"

CLEAN_EU_MASTER_SQL = f"WITH {MASTER_CTE} SELECT sim_no, country, group_name, group_key, in_segment FROM master"

REPORT_PERIOD_SQL = f"""WITH {FEED_CTE}, {PERIOD_CTE}
SELECT anchor, CAST(year(anchor) AS INTEGER) AS report_year, CAST(month(anchor) AS INTEGER) AS report_month,
       CAST(cutoff_day AS INTEGER) AS cutoff_day, prior_start, prior_end,
       strftime(anchor, '%b-%y') || ' (1-' || cutoff_day || ')' AS current_label,
       strftime(prior_start, '%b-%y') || ' (1-' || cutoff_day || ')' AS prior_label,
       strftime(anchor, '%b-%y') AS current_month_label,
       strftime(prior_start, '%b-%y') AS prior_month_label,
       strftime(anchor, '%d.%m.%Y') AS stamp
FROM period"""

_JOINED = """joined AS (
  SELECT f.sim_no, f.ga_date, m.country, coalesce(m.in_segment, false) AS in_segment
  FROM feed f LEFT JOIN master m ON f.sim_no = m.sim_no)"""

_PRIOR_JOINED = """prior_joined AS (
  SELECT p.sim_no, p.activation_day, m.country, coalesce(m.in_segment, false) AS in_segment
  FROM prior p LEFT JOIN master m ON p.sim_no = m.sim_no)"""

MAIN_DETAIL_SQL = f"""WITH {FEED_CTE}, {MASTER_CTE}, {_JOINED}
SELECT sim_no, ga_date, country FROM joined WHERE NOT in_segment"""

SEGMENT_DETAIL_SQL = f"""WITH {FEED_CTE}, {MASTER_CTE}, {_JOINED}
SELECT sim_no, ga_date, country FROM joined WHERE in_segment"""

PRIOR_PERIOD_SCAN_SQL = f"""WITH {FEED_CTE}, {PERIOD_CTE}, {PRIOR_CTE}
SELECT sim_no, activation_date, activation_day FROM prior"""


def _country_yoy(segment_filter: str) -> str:
    return f"""WITH {FEED_CTE}, {MASTER_CTE}, {PERIOD_CTE}, {PRIOR_CTE}, {_JOINED}, {_PRIOR_JOINED},
cur AS (SELECT country, count(*) AS n FROM joined WHERE {segment_filter} AND country IS NOT NULL GROUP BY country),
pri AS (SELECT country, count(*) AS n FROM prior_joined WHERE {segment_filter} AND country IS NOT NULL GROUP BY country),
aligned AS (
  SELECT coalesce(c.country, p.country) AS country, coalesce(c.n, 0) AS current_count, coalesce(p.n, 0) AS prior_count
  FROM cur c FULL OUTER JOIN pri p ON c.country = p.country),
t AS (
  SELECT country, current_count, prior_count, current_count - prior_count AS gap, false AS is_total FROM aligned
  UNION ALL
  SELECT NULL, coalesce(sum(current_count), 0), coalesce(sum(prior_count), 0),
         coalesce(sum(current_count - prior_count), 0), true FROM aligned)
SELECT country, CAST(current_count AS BIGINT) AS current_count, CAST(prior_count AS BIGINT) AS prior_count,
       CAST(gap AS BIGINT) AS gap, {pct_sql('gap', 'prior_count')} AS pct_change, is_total,
       CAST(row_number() OVER (ORDER BY is_total, gap, country) AS INTEGER) AS position
FROM t"""


COUNTRY_YOY_SQL = _country_yoy("NOT in_segment")
SEGMENT_COUNTRY_YOY_SQL = _country_yoy("in_segment")


def _daily_yoy(segment_filter: str) -> str:
    return f"""WITH {FEED_CTE}, {MASTER_CTE}, {PERIOD_CTE}, {PRIOR_CTE}, {_JOINED}, {_PRIOR_JOINED},
cur AS (SELECT day(ga_date) AS day, count(*) AS n FROM joined WHERE {segment_filter} AND ga_date IS NOT NULL GROUP BY 1),
pri AS (SELECT day(activation_day) AS day, count(*) AS n FROM prior_joined WHERE {segment_filter} GROUP BY 1),
aligned AS (
  SELECT coalesce(c.day, p.day) AS day, coalesce(c.n, 0) AS current_count, coalesce(p.n, 0) AS prior_count
  FROM cur c FULL OUTER JOIN pri p ON c.day = p.day, period
  WHERE coalesce(c.day, p.day) <= period.cutoff_day)
SELECT CAST(day AS INTEGER) AS day, CAST(current_count AS BIGINT) AS current_count,
       CAST(prior_count AS BIGINT) AS prior_count, CAST(current_count - prior_count AS BIGINT) AS diff,
       false AS is_total FROM aligned
UNION ALL
SELECT NULL, CAST(coalesce(sum(current_count), 0) AS BIGINT), CAST(coalesce(sum(prior_count), 0) AS BIGINT),
       CAST(coalesce(sum(current_count - prior_count), 0) AS BIGINT), true FROM aligned"""


DAILY_YOY_SQL = _daily_yoy("NOT in_segment")
SEGMENT_DAILY_YOY_SQL = _daily_yoy("in_segment")

DAILY_SUMMARY_SQL = f"""WITH {FEED_CTE},
c AS (SELECT ga_date, count(*) AS n FROM feed WHERE ga_date IS NOT NULL GROUP BY ga_date)
SELECT ga_date, CAST(n AS BIGINT) AS count, false AS is_total FROM c
UNION ALL SELECT NULL, CAST(coalesce(sum(n), 0) AS BIGINT), true FROM c"""

SEGMENT_DAILY_SUMMARY_SQL = f"""WITH {FEED_CTE}, {MASTER_CTE}, {_JOINED},
c AS (SELECT ga_date, count(*) AS n FROM joined WHERE in_segment AND ga_date IS NOT NULL GROUP BY ga_date)
SELECT ga_date, CAST(n AS BIGINT) AS count, false AS is_total FROM c
UNION ALL SELECT NULL, CAST(coalesce(sum(n), 0) AS BIGINT), true FROM c"""

DAILY_SUMMARY_EXPORT_SQL = f"""WITH {FEED_CTE},
c AS (SELECT ga_date, count(*) AS n FROM feed WHERE ga_date IS NOT NULL GROUP BY ga_date),
t AS (SELECT ga_date, n, false AS is_total FROM c
      UNION ALL SELECT NULL, coalesce(sum(n), 0), true FROM c)
SELECT coalesce(strftime(ga_date, '%d-%m-%Y'), 'Grand Total') AS "Date", CAST(n AS BIGINT) AS "Count",
       CAST(row_number() OVER (ORDER BY is_total, ga_date) AS INTEGER) AS position
FROM t"""

EU_COUNTRY_DAY_COUNTS_SQL = f"""WITH {FEED_CTE}, {MASTER_CTE}, {_JOINED}
SELECT ga_date, country, count(*) AS count FROM joined
WHERE NOT in_segment AND ga_date IS NOT NULL GROUP BY ga_date, country"""

SEGMENT_COUNTRY_DAY_COUNTS_SQL = f"""WITH {FEED_CTE}, {MASTER_CTE}, {_JOINED}
SELECT ga_date, country, count(*) AS count FROM joined
WHERE in_segment AND ga_date IS NOT NULL GROUP BY ga_date, country"""
