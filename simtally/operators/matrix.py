"""Date-by-country matrices with row and column totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simtally.functions import blank_zero

UNKNOWN = "Unknown"

# The fixed country columns of the USA matrix, in display order as the report
# has always listed them.
USA_MATRIX_COUNTRIES = (
    "Morocco", "Peru", "Ecuador", "Ghana", "USA", "China", "Colombia", "Mexico", "EU",
    "Turkey", "India", "Senegal", "Argentina", "Equatorial Guinea", "South Africa",
    "Philippines", "Bolivia", "Chile",
)


def day_country_counts(detail: DataFrame, row: str = "ga_date", column: str = "country",
                       weight: str | None = None) -> DataFrame:
    """Long form of the matrix: rows (or the sum of ``weight``) per (date, country) over dated rows."""
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    return (
        detail.where(F.col(row).isNotNull())
        .groupBy(row, column)
        .agg(measure.cast("bigint").alias("count"))
    )


def distinct_categories(detail: DataFrame, column: str = "country") -> DataFrame:
    """Distinct values of ``column`` with ``position`` in ascending code-point order."""
    values = detail.select(column).where(F.col(column).isNotNull()).distinct()
    return values.withColumn("position", F.row_number().over(Window.orderBy(column)).cast("int"))


def matrix_columns(categories: Sequence[str], observed: Sequence[str], unknown: str = UNKNOWN) -> list[str]:
    """Listed values in order without repeats, then ``unknown`` if it was observed."""
    cols = list(dict.fromkeys(categories))
    if unknown in observed and unknown not in cols:
        cols.append(unknown)
    return cols


def pivot_matrix(long_counts: DataFrame, columns: Sequence[str], row: str = "ga_date",
                 column: str = "country") -> DataFrame:
    """Cross-tab of ``long_counts`` over the given column values.

    One row per date of ``long_counts`` (a date whose countries are all
    unlisted stays, totalling 0).  Cells count rows, blank (null) when zero;
    ``grand_total`` adds the displayed columns.  Then one total row with
    ``row`` null and ``is_total`` true holding the column sums (zeros kept).
    Columns are built by position, so values differing only in case stay
    separate columns.
    """
    slots = [f"_c{i}" for i in range(len(columns))]
    cells = [
        F.coalesce(F.sum(F.when(F.col(column) == F.lit(v), F.col("count"))), F.lit(0)).cast("bigint").alias(s)
        for v, s in zip(columns, slots)
    ]
    per_date = long_counts.groupBy(row).agg(*cells) if cells else long_counts.select(row).distinct()
    row_total = sum((F.col(s) for s in slots), F.lit(0)).cast("bigint")
    body = per_date.select(row, *slots, row_total.alias("grand_total"), F.lit(False).alias("is_total"))
    totals = body.agg(
        *[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in slots],
        F.coalesce(F.sum("grand_total"), F.lit(0)).cast("bigint").alias("grand_total"),
    ).select(F.lit(None).cast("date").alias(row), *slots, "grand_total", F.lit(True).alias("is_total"))
    shown = body.select(row, *[blank_zero(s).alias(s) for s in slots], "grand_total", "is_total")
    table = shown.unionByName(totals)
    return table.toDF(row, *columns, "grand_total", "is_total")


def tell_apart(names: Sequence[str], taken: Sequence[str]) -> list[str]:
    """``names`` with a number behind each that equals an earlier or a ``taken`` one when case is ignored."""
    used, given = {n.lower() for n in taken}, {n.lower() for n in names}
    out = []
    for name in names:
        new, number = name, 2
        while new.lower() in used or (number > 2 and new.lower() in given):
            new, number = f"{name}_{number}", number + 1
        used.add(new.lower())
        out.append(new)
    return out


def observed_values(df: DataFrame, column: str) -> list[str]:
    """Distinct values of a small categorical column, sorted (collected: one value per category)."""
    return [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()]
