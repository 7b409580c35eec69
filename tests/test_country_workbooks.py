"""Every activation is in the workbook of its market and country, once."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from simtally import jobs
from simtally.functions import clean_category
from simtally.plans.country_workbooks import export_workbooks
from simtally.sources.workbook import workbook_sheet_scan

DETAILS = {"eu": "main_detail", "usa": "usa_partner_detail", "tha": "tha_partner_detail"}


def test_large_workbooks_go_on_in_further_sheets(spark, tmp_path):
    day = dt.date(2026, 11, 3)
    # Invented counts: one SIM alone fills more than two sheets of ten rows.
    counts = [("eu", "France", "0089", day, 25), ("eu", "France", "77", None, 4), ("eu", "a/b", "1", day, 10), ("eu", "France", None, day, 2)]
    df = spark.createDataFrame(counts, "market string, country string, sim_no string, ga_date date, n long")
    listing = export_workbooks(spark, df, str(tmp_path / "out"), sheet_rows=10)
    assert sorted(map(tuple, listing.collect())) == [("eu", "France", 31, 27, 4), ("eu", "a/b", 10, 10, 1)]
    names = sorted(f.name for f in Path(tmp_path, "out", "eu").glob("*.xlsx"))
    assert names == ["France.xlsx", "a%2Fb.xlsx"]
    sheets = ["Activations", *[f"Activations ({i})" for i in (2, 3, 4)]]
    rows = workbook_sheet_scan(spark, str(tmp_path / "out" / "eu"), {"Activations": True}, "a*").collect()
    assert [(r.id_text, r.date_text) for r in rows] == [("1", "2026-11-03 00:00:00")] * 10
    rows = workbook_sheet_scan(spark, str(tmp_path / "out" / "eu"), dict.fromkeys(sheets, True), "F*").collect()
    assert Counter((r.id_text, r.date_text and r.date_text[:10]) for r in rows) == {("0089", "2026-11-03"): 25, ("77", None): 4, (None, "2026-11-03"): 2}
    assert max(Counter(r.sheet for r in rows).values()) == 10


def test_workbooks_hold_the_details(spark, sf001, tmp_path):
    listing = jobs.country_workbook_export(spark, sf001, output_root=str(tmp_path)).collect()
    root = (tmp_path / "country_workbooks" / "CURRENT").read_text()
    for market, job in DETAILS.items():
        detail = getattr(jobs, job)(spark, sf001)
        expected = {r.c: (r["count"], r.dated) for r in detail.groupBy(clean_category("country").alias("c")).agg(
            F.count(F.lit(1)).alias("count"), F.count("ga_date").alias("dated")).collect()}
        assert {r.country: (r.row_count, r.dated_rows) for r in listing if r.market == market} == expected
        rows = workbook_sheet_scan(spark, f"{root}/{market}", {"Activations": True})
        got = rows.select(F.coalesce("id_text", F.lit("")), F.substring("date_text", 1, 10))
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, detail.select(F.coalesce("sim_no", F.lit("")), F.col("ga_date").cast("string")).collect()))
