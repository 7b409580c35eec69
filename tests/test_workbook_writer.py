"""Workbooks written by tasks are ordinary archives that read back cell by cell."""

from __future__ import annotations

import datetime as dt
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from simtally.plans.source_loads import load_feeds
from simtally.sources.workbook import workbook_sheet_scan
from simtally.sources.workbook_writer import date_cell, number_cell, text_cell, write_workbooks

HEADERS = {"EU": ["GA date", "Sim-No"], "USA": ["ICCID"], "THA": ["SIM_NO"]}
# Made-up cells with markup, escapes, control characters and spaces at the ends.
TEXTS = ["<a> & \"b\"", "_x0041_ stays", "bell\x07 and\r\nbreaks", "  spaces ", "é 你", "_x5F_", ""]


def sheet(df, name, cells, book="one", part=0):
    return df.select(F.lit(book).alias("book"), F.lit(name).alias("sheet"), F.lit(part).alias("part"), F.col("i").alias("place"), cells.alias("cells"))


@pytest.fixture
def workbooks(spark, tmp_path):
    texts = spark.createDataFrame([(i, t, dt.date(2026, 11, 1 + i)) for i, t in enumerate(TEXTS)], "i long, t string, d date")
    eu = sheet(texts, "EU", F.array(date_cell(F.col("d"), F.col("i") * 3661), text_cell(F.col("t"))))
    usa = sheet(texts, "USA", F.array(number_cell(F.col("i") + 100)))
    usa_more = sheet(texts, "USA", F.array(text_cell(F.col("t"))), part=1)
    no_rows = sheet(texts.limit(1), "THA", F.lit(None).cast("array<string>"))
    first = eu.unionByName(usa).unionByName(usa_more).unionByName(no_rows)
    second = first.where("part = 0").withColumn("book", F.lit("two"))
    write_workbooks(first.unionByName(second), HEADERS, str(tmp_path / "books"))
    return str(tmp_path / "books")


def test_each_workbook_is_one_sound_archive(workbooks):
    for book, sheets in (("one", 4), ("two", 3)):
        (file,) = Path(workbooks, f"book={book}").glob("part-*")
        with zipfile.ZipFile(file) as archive:
            assert archive.testzip() is None
            assert sum("worksheets" in name for name in archive.namelist()) == sheets


def test_cells_read_back(spark, workbooks):
    rows = workbook_sheet_scan(spark, f"{workbooks}/book=one", {"EU": True, "USA": False, "USA (2)": False, "THA": False}, "*").collect()
    cells = {(r.sheet, r.row_number): (r.id_text, r.date_text) for r in rows}
    for i, text in enumerate(TEXTS):
        time = dt.datetime(2026, 11, 1 + i) + dt.timedelta(seconds=3661 * i)
        assert cells["EU", i + 1] == (text or None, str(time))
        assert cells["USA", i + 1] == (str(i + 100), None)
        assert cells["USA (2)", i + 1] == (text or None, None)
    assert len(cells) == 3 * len(TEXTS)


def test_feeds_of_all_workbooks_are_loaded(spark, workbooks, tmp_path):
    got = load_feeds(spark, workbooks, str(tmp_path / "table"))
    assert got.count() == 4 * len(TEXTS)
    assert got.where("sheet = 'EU' AND ga_date IS NULL").count() == 0


def test_a_missing_sheet_fails_and_keeps_the_table(spark, workbooks, tmp_path):
    before = load_feeds(spark, workbooks, str(tmp_path / "table")).count()
    incomplete = spark.createDataFrame([(0, "8901")], "i long, t string")
    write_workbooks(sheet(incomplete, "USA", F.array(text_cell(F.col("t")))), HEADERS, str(tmp_path / "incomplete"))
    with pytest.raises(Exception, match="not found"):
        load_feeds(spark, str(tmp_path / "incomplete"), str(tmp_path / "table"))
    assert load_feeds(spark, workbooks, str(tmp_path / "table")).count() == before
