"""Physical plans: filters and column pruning reach the scans, no pair-producing joins, no per-row Python."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from simtally import jobs

# Jobs that write output or run streams while they are built; the rest are
# plain lazy plans and are checked here.
WRITING = {
    "activation_report", "main_market_report", "usa_market_report", "tha_market_report",
    "eu_feed_quarantine", "daily_summary_export", "activation_stream_daily_counts",
    "feed_stream_ingest", "mtd_country_counts_stream",
}

PLAN_JOBS = sorted(
    name for name in (
        "clean_eu_feed", "clean_eu_master", "report_period", "main_detail", "segment_detail",
        "prior_period_scan", "country_yoy", "segment_country_yoy", "daily_summary", "segment_daily_summary",
        "daily_yoy", "segment_daily_yoy", "eu_country_day_counts", "usa_country_dimension",
        "tha_country_dimension", "usa_partner_detail", "tha_partner_detail", "usa_country_matrix",
        "tha_country_matrix", "tha_matrix_columns", "tha_country_day_counts", "usa_country_day_counts",
        "usa_unlisted_countries", "partner_match_audit", "usa_history_country_yoy", "tha_history_country_yoy",
        "monthly_activation_trend", "eu_country_monthly", "approx_distinct_sims_by_country_month",
        "feed_history_reconciliation", "feed_validation_summary", "feed_master_fanout",
        "master_duplicate_keys", "history_repeated_rows", "reactivated_sims", "history_orphan_counts",
        "late_loads_by_month", "load_delay_quantiles", "test_sim_share",
    ) if name not in WRITING
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.01")


def test_prior_window_is_pushed_into_the_scan(spark, source):
    text = plan_text(jobs.prior_period_scan(spark, source))
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    assert "GreaterThanOrEqual(activation_date," in pushed
    assert "LessThan(activation_date," in pushed
    assert "ReadSchema: struct<sim_no:string,activation_date:timestamp_ntz>" in text


def test_country_comparison_reads_only_used_columns(spark, source):
    text = plan_text(jobs.country_yoy(spark, source))
    schemas = set(re.findall(r"ReadSchema: (struct<[^\n]*>)", text))
    assert "struct<sim_no:string,country:string,group_name:string>" in schemas
    assert "struct<sim_no:string,activation_date:timestamp_ntz>" in schemas
    assert all("loaded_at" not in s for s in schemas)
    assert text.count("PushedFilters: [IsNotNull(activation_date), GreaterThanOrEqual") >= 1


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_pair_joins_or_row_python(spark, source, name):
    text = plan_text(getattr(jobs, name)(spark, source))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert op not in text, f"{name} plans {op}"


def scanned_files(df) -> list[str]:
    """Files read by the final adaptive plan of an executed DataFrame, once per scan."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    final = out.getvalue().split("== Initial Plan ==")[0]
    return re.findall(r"InMemoryFileIndex\(\d+ paths?\)\[([^\]]*)\]", final)


def test_scan_count_sees_a_repeated_scan(spark, source):
    feed = spark.read.parquet(os.path.join(source, "eu_feed.parquet"))
    twice = feed.groupBy("ICCID").count().join(feed.groupBy("GA_DATE").count(), F.col("ICCID") == F.col("GA_DATE"))
    files = scanned_files(twice)
    assert len(files) == 2 and len(set(files)) == 1


@pytest.mark.parametrize("name", ["country_yoy", "segment_country_yoy", "daily_yoy", "segment_daily_yoy",
                                  "main_detail", "segment_detail", "segment_daily_summary",
                                  "eu_country_day_counts", "monthly_activation_trend", "history_orphan_counts",
                                  "usa_history_country_yoy", "tha_history_country_yoy", "partner_match_audit",
                                  "usa_partner_detail", "tha_country_day_counts", "feed_validation_summary"])
def test_each_input_is_scanned_once(spark, source, name):
    files = scanned_files(getattr(jobs, name)(spark, source))
    assert files and len(files) == len(set(files)), files
