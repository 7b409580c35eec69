"""The report bundle: every table as its own job computes it, text exports, atomic reruns."""

from __future__ import annotations

import csv
import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from simtally import jobs
from simtally.plans.main_market import MainMarket
from simtally.plans.report import activation_report as build_report
from simtally.plans.report import main_market_tables, write_report
from simtally.sources.bundle import committed_run, read_bundle, write_bundle
from simtally.sources.parquet import market_tables
from tests.oracle_check import normalise

TABLES = (
    "main_detail", "segment_detail", "country_yoy", "daily_summary", "segment_daily_summary", "daily_yoy",
    "usa_partner_detail", "tha_partner_detail", "usa_country_matrix", "tha_country_matrix",
)


@pytest.fixture(scope="module")
def report(spark, data_root, tmp_path_factory):
    source = os.path.join(data_root, "sf0.01")
    out = str(tmp_path_factory.mktemp("report"))
    written = {r["table_name"]: r for r in jobs.activation_report(spark, source, output_root=out).collect()}
    return source, f"{out}/activation_report", written


def _export_lines(run_dir: str, name: str) -> list[list[str]]:
    parts = sorted(glob.glob(f"{run_dir}/export/{name}/part-*.csv"))
    rows: list[list[str]] = []
    for i, p in enumerate(parts):
        with open(p, newline="", encoding="utf-8") as fh:
            lines = list(csv.reader(fh))
        rows.extend(lines if i == 0 else lines[1:])
    return rows


def test_counts_and_stamp(spark, report):
    source, _, written = report
    stamp = jobs.report_period(spark, source).first()["stamp"]
    assert set(written) == set(TABLES)
    for name in TABLES:
        assert written[name]["stamp"] == stamp
        assert written[name]["row_count"] == getattr(jobs, name)(spark, source).count(), name


@pytest.mark.parametrize("name", ["country_yoy", "daily_yoy", "segment_daily_summary", "tha_partner_detail",
                                  "tha_country_matrix"])
def test_tables_equal_their_jobs(spark, report, name):
    source, root, written = report
    stamp = written[name]["stamp"]
    stored = read_bundle(spark, root, stamp, [name])[name]
    alone = getattr(jobs, name)(spark, source)
    assert stored.columns == alone.columns
    assert normalise(stored.collect()) == normalise(alone.collect())


def test_text_exports(spark, report):
    source, root, written = report
    period = jobs.report_period(spark, source).first()
    run_dir = committed_run(spark, root, period["stamp"])
    daily = _export_lines(run_dir, "daily_summary")
    assert daily[0] == ["Date", "Count"]
    assert daily[-1][0] == "Grand Total"
    assert all(re.fullmatch(r"\d{2}-\d{2}-\d{4}", r[0]) for r in daily[1:-1])
    days = [tuple(reversed(r[0].split("-"))) for r in daily[1:-1]]
    assert days == sorted(days)
    yoy = _export_lines(run_dir, "country_yoy")
    assert yoy[0] == ["Country", period["current_label"], period["prior_label"], "Gap", "% Change"]
    assert yoy[-1][0] == "Grand Total"
    daily_yoy = _export_lines(run_dir, "daily_yoy")
    assert daily_yoy[0] == ["Day", period["current_month_label"], period["prior_month_label"], "Diff"]


def test_rerun_replaces_the_bundle_whole(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.01")
    out = str(tmp_path)
    first = jobs.tha_market_report(spark, source, output_root=out).collect()
    # A partner report has no period of its own; its bundle is kept under "latest".
    stamp = "latest"
    root = f"{out}/tha_market_report"
    run1 = committed_run(spark, root, stamp)
    second = jobs.tha_market_report(spark, source, output_root=out).collect()
    run2 = committed_run(spark, root, stamp)
    assert run1 != run2
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    tables = read_bundle(spark, root, stamp, ["tha_partner_detail", "tha_country_matrix"])
    run_id = run2.rstrip("/").rsplit("/", 1)[-1]
    files = [f for df in tables.values() for f in df.inputFiles()]
    assert files and all(f"/runs/{run_id}/" in f for f in files)


def test_missing_feed_column_fails_before_writing(spark, data_root, tmp_path):
    source = os.path.join(data_root, "odd")
    markets = {m: market_tables(spark, source, m) for m in ("eu", "usa", "tha")}
    feed, master, history = markets["eu"]
    id_col = next(c for c in feed.columns if c.upper().replace("_", "") in ("ICCID", "SIMNO"))
    markets["eu"] = (feed.withColumnRenamed(id_col, "serial"), master, history)
    with pytest.raises(ValueError, match="ICCID"):
        build_report(spark, markets, str(tmp_path / "bundle"))
    assert not os.path.exists(tmp_path / "bundle")


def test_exported_summary_holds_the_returned_lines(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.01")
    rows = jobs.daily_summary_export(spark, source, output_root=str(tmp_path)).orderBy("position").collect()
    run_dir = committed_run(spark, f"{tmp_path}/daily_summary_export", "latest")
    assert _export_lines(run_dir, "daily_summary") == [["Date", "Count"], *([r["Date"], str(r["Count"])] for r in rows)]


def test_a_stopped_run_leaves_the_earlier_result(spark, data_root, tmp_path):
    earlier = jobs.eu_feed_quarantine(spark, os.path.join(data_root, "odd"), output_root=str(tmp_path))
    rows, root = normalise(earlier.collect()), f"{tmp_path}/eu_feed_quarantine"
    run = committed_run(spark, root, "latest")
    stops = spark.range(1).select(F.raise_error(F.lit("stopped half-way")).cast("string").alias("reason"))
    with pytest.raises(Exception, match="stopped half-way"):
        write_bundle(spark, {"accepted": spark.range(1), "quarantined": stops}, root, "latest")
    assert committed_run(spark, root, "latest") == run
    assert normalise(earlier.collect()) == rows


@pytest.mark.parametrize(("report", "tables"), [
    ("main_market_report", TABLES[:6]), ("usa_market_report", ("usa_partner_detail", "usa_country_matrix")),
])
def test_market_reports_hold_their_tables(spark, data_root, tmp_path, report, tables):
    source = os.path.join(data_root, "sf0.01")
    written = getattr(jobs, report)(spark, source, output_root=str(tmp_path)).collect()
    assert {r["table_name"]: r["row_count"] for r in written} == {t: getattr(jobs, t)(spark, source).count() for t in tables}


def test_the_main_report_reads_its_feed_once(spark, sf001, tmp_path):
    feed, master, history = market_tables(spark, sf001, "eu")
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    main = MainMarket.from_tables(feed.mapInArrow(count, feed.schema), master, history, held=True)
    try:
        write_report(spark, main_market_tables(main), str(tmp_path), main.period.stamp, main.period)
    finally:
        main.unpersist()
    assert read.value == feed.count()
