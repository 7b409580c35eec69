"""Feeds from spreadsheet workbooks: one clean table of them, and the monthly report straight from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.functions import clean_id, parse_date
from simtally.operators.enrich import KEY
from simtally.plans.report import activation_report
from simtally.sources.bundle import read_bundle, write_bundle
from simtally.sources.parquet import MARKETS, market_tables
from simtally.sources.workbook import workbook_sheet_scan

# The sheet of each market; only the main market's has dates.
SHEETS = {"eu": "EU", "usa": "USA", "tha": "THA"}


def load_feeds(spark: SparkSession, workbook_folder: str, root: str, file_glob: str = "*") -> DataFrame:
    """Store the cleaned activations of all workbooks as one table and return it: ``sheet, sim_no, ga_date``.

    A later load replaces the table as a whole.  A missing sheet or header
    fails the job, and the table stays as it was.
    """
    rows = workbook_sheet_scan(spark, workbook_folder, {SHEETS[m]: MARKETS[m].main for m in MARKETS}, file_glob)
    cleaned = rows.select("sheet", clean_id("id_text").alias(KEY), parse_date("date_text").alias("ga_date"))
    write_bundle(spark, {"feed_activations": cleaned}, root, "latest")
    return read_bundle(spark, root, "latest", ["feed_activations"])["feed_activations"]


def report_from_workbooks(spark: SparkSession, workbook_folder: str, source_dir: str, root: str, file_glob: str = "*") -> DataFrame:
    """The whole monthly report, with its feeds straight from workbooks; masters and histories are tables of ``source_dir``."""
    markets = {}
    for name, market in MARKETS.items():
        _, master, history = market_tables(spark, source_dir, name)
        sheet = workbook_sheet_scan(spark, workbook_folder, {SHEETS[name]: market.main}, file_glob)
        markets[name] = (sheet.select(F.col("id_text").alias("ICCID"), F.col("date_text").alias("GA_DATE")), master, history)
    return activation_report(spark, markets, root)
