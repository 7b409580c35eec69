"""The month-to-date activations of all markets as spreadsheet workbooks, one per market and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simtally.operators.enrich import KEY
from simtally.session import reliable_checkpoint
from simtally.sources.workbook_writer import SHEET_ROWS, date_cell, name_workbooks, text_cell, write_workbooks

SHEET = "Activations"
SLOTS = 64


def dealt_to_sheets(counts: DataFrame, sheet_rows: int) -> DataFrame:
    """Deal counted rows to as few sheets per book as possible: adds ``part`` and makes ``n`` the rows in that part.

    Rows get their places slot by slot, and slots follow each other, so the
    rows of a large book are numbered by many tasks.
    """
    columns = [c for c in counts.columns if c != "n"]
    slotted = counts.withColumn("slot", F.pmod(F.xxhash64(*columns), F.lit(SLOTS)))
    slot = Window.partitionBy("book", "slot").orderBy(*[c for c in columns if c != "book"]).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("book").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slotted.groupBy("book", "slot").agg(F.sum("n").alias("rows")).select(
        "book", "slot", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")
    )
    placed = slotted.withColumn("end", F.sum("n").over(slot)).join(offsets, ["book", "slot"]).withColumn("end", F.col("end") + F.col("offset"))
    parts = F.explode(F.sequence(F.expr(f"(end - n) div {sheet_rows}"), F.expr(f"(end - 1) div {sheet_rows}")))
    split = placed.select(*columns, "n", "end", parts.alias("part"))
    first, last = F.greatest(F.col("end") - F.col("n"), F.col("part") * sheet_rows), F.least("end", (F.col("part") + 1) * sheet_rows)
    return split.select(*columns, F.col("part").cast("int").alias("part"), (last - first).alias("n"))


def export_workbooks(spark: SparkSession, counts: DataFrame, folder: str, sheet_rows: int = SHEET_ROWS) -> DataFrame:
    """Write the workbooks below a new ``folder``, as ``<market>/<country>.xlsx``, and list them.

    ``counts`` has ``market, country, sim_no, ga_date`` and ``n``, the number
    of equal rows.  File names escape what isn't safe in a file name.  Returns
    ``market, country, row_count, dated_rows, sheet_count``.
    """
    book = F.concat_ws("/", "market", F.replace(F.url_encode("country"), F.lit("+"), F.lit(" ")))
    booked = reliable_checkpoint(
        counts.groupBy("market", "country", KEY, "ga_date").agg(F.sum("n").alias("n")).withColumn("book", book)
    )
    dealt = dealt_to_sheets(booked.select("book", KEY, "ga_date", "n"), sheet_rows)
    # Counts of equal rows are spread out before they become rows again.
    rows = dealt.repartition("book", "part", KEY, "ga_date").withColumn("place", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    # Spreadsheets have no dates before March 1900; such a date stays text.
    day = F.when(F.col("ga_date") >= F.lit("1900-03-01").cast("date"), date_cell(F.col("ga_date"))).otherwise(text_cell(F.col("ga_date")))
    cells = F.array(text_cell(F.col(KEY)), day)
    write_workbooks(rows.select("book", F.lit(SHEET).alias("sheet"), "part", "place", cells.alias("cells")), {SHEET: [KEY, "ga_date"]}, f"{folder}/parts")
    name_workbooks(spark, f"{folder}/parts", folder)
    return booked.groupBy("market", "country").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("ga_date").isNotNull(), F.col("n"))), F.lit(0)).alias("dated_rows"),
        F.ceil(F.sum("n") / F.lit(sheet_rows)).cast("int").alias("sheet_count"),
    )
