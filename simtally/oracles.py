"""Registry of DuckDB reference SQL, keyed by job name.

Each query runs over the job's input tables registered as views under their
table names.  Jobs whose result is an estimate or is only a written file have no
entry; streaming jobs are compared by their final result.
"""

from simtally.plans import history_sql as h
from simtally.plans import main_market_sql as m
from simtally.plans import partner_sql as p
from simtally.plans import quality_sql as q
from simtally.plans import sims_sql
from simtally.streaming import streaming_sql as s

ORACLE_SQL: dict[str, str] = {
    "clean_eu_feed": m.CLEAN_EU_FEED_SQL,
    "clean_eu_master": m.CLEAN_EU_MASTER_SQL,
    "report_period": m.REPORT_PERIOD_SQL,
    "main_detail": m.MAIN_DETAIL_SQL,
    "segment_detail": m.SEGMENT_DETAIL_SQL,
    "prior_period_scan": m.PRIOR_PERIOD_SCAN_SQL,
    "country_yoy": m.COUNTRY_YOY_SQL,
    "segment_country_yoy": m.SEGMENT_COUNTRY_YOY_SQL,
    "daily_yoy": m.DAILY_YOY_SQL,
    "segment_daily_yoy": m.SEGMENT_DAILY_YOY_SQL,
    "daily_summary": m.DAILY_SUMMARY_SQL,
    "segment_daily_summary": m.SEGMENT_DAILY_SUMMARY_SQL,
    "daily_summary_export": m.DAILY_SUMMARY_EXPORT_SQL,
    "eu_country_day_counts": m.EU_COUNTRY_DAY_COUNTS_SQL,
    "segment_country_day_counts": m.SEGMENT_COUNTRY_DAY_COUNTS_SQL,
    "usa_country_dimension": p.USA_COUNTRY_DIMENSION_SQL,
    "tha_country_dimension": p.THA_COUNTRY_DIMENSION_SQL,
    "usa_partner_detail": p.USA_PARTNER_DETAIL_SQL,
    "tha_partner_detail": p.THA_PARTNER_DETAIL_SQL,
    "usa_country_day_counts": p.USA_COUNTRY_DAY_COUNTS_SQL,
    "tha_country_day_counts": p.THA_COUNTRY_DAY_COUNTS_SQL,
    "tha_matrix_columns": p.THA_MATRIX_COLUMNS_SQL,
    "usa_unlisted_countries": p.USA_UNLISTED_COUNTRIES_SQL,
    "partner_match_audit": p.PARTNER_MATCH_AUDIT_SQL,
    "usa_history_country_yoy": p.USA_HISTORY_COUNTRY_YOY_SQL,
    "tha_history_country_yoy": p.THA_HISTORY_COUNTRY_YOY_SQL,
    "eu_feed_quarantine": q.EU_FEED_QUARANTINE_SQL,
    "feed_master_fanout": q.FEED_MASTER_FANOUT_SQL,
    "master_duplicate_keys": q.MASTER_DUPLICATE_KEYS_SQL,
    "history_repeated_rows": q.HISTORY_REPEATED_ROWS_SQL,
    "reactivated_sims": q.REACTIVATED_SIMS_SQL,
    "history_orphan_counts": q.HISTORY_ORPHAN_COUNTS_SQL,
    "late_loads_by_month": q.LATE_LOADS_BY_MONTH_SQL,
    "test_sim_share": q.TEST_SIM_SHARE_SQL,
    "feed_validation_summary": q.FEED_VALIDATION_SUMMARY_SQL,
    "monthly_activation_trend": h.MONTHLY_ACTIVATION_TREND_SQL,
    "eu_country_monthly": h.EU_COUNTRY_MONTHLY_SQL,
    "approx_distinct_sims_by_country_month": h.APPROX_DISTINCT_SIMS_BY_COUNTRY_MONTH_SQL,
    "activation_history_store": h.ACTIVATION_HISTORY_STORE_SQL,
    "country_dashboard": h.COUNTRY_DASHBOARD_SQL,
    "sim_stock_report": sims_sql.SIM_STOCK_REPORT_SQL,
    "unmatched_sim_suggestions": sims_sql.UNMATCHED_SIM_SUGGESTIONS_SQL,
    "feed_history_reconciliation": h.FEED_HISTORY_RECONCILIATION_SQL,
    "activation_stream_daily_counts": s.ACTIVATION_STREAM_DAILY_COUNTS_SQL,
    "feed_stream_ingest": s.FEED_STREAM_INGEST_SQL,
    "sim_state_stream": s.SIM_STATE_STREAM_SQL,
    "mtd_country_counts_stream": s.MTD_COUNTRY_COUNTS_STREAM_SQL,
}
