"""The monthly activation report: every result table of the three markets, written as one bundle."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.functions import format_date
from simtally.operators.aggregate import expand_counts
from simtally.operators.matrix import USA_MATRIX_COUNTRIES
from simtally.plans.main_market import MainMarket
from simtally.plans.partner import dynamic_matrix, fixed_matrix, partner_counts
from simtally.plans.period import ReportPeriod
from simtally.sources.bundle import write_bundle

GRAND_TOTAL = "Grand Total"

MAIN_TABLES = ("main_detail", "segment_detail", "country_yoy", "daily_summary", "segment_daily_summary", "daily_yoy")


def main_market_tables(main: MainMarket) -> dict[str, DataFrame]:
    """The six main-market tables."""
    return {
        "main_detail": main.main_detail(),
        "segment_detail": main.segment_detail(),
        "country_yoy": main.country_yoy(),
        "daily_summary": main.daily_summary(),
        "segment_daily_summary": main.segment_daily_summary(),
        "daily_yoy": main.daily_yoy(),
    }


def partner_market_tables(market: str, feed: DataFrame, master: DataFrame, history: DataFrame,
                          categories: tuple[str, ...] | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Detail and matrix of one partner market, and the persisted counts behind both (caller unpersists).

    With ``categories`` the matrix has those country columns, otherwise every
    observed country.  Both tables come from the same per-(id, day, country)
    counts: the detail expands them, the matrix sums them.
    """
    counts = partner_counts(feed, master, history).persist(StorageLevel.MEMORY_AND_DISK)
    matrix = fixed_matrix(counts, categories) if categories else dynamic_matrix(counts)
    return {f"{market}_partner_detail": expand_counts(counts), f"{market}_country_matrix": matrix}, counts


def _label_total(key: str) -> F.Column:
    return F.when(F.col("is_total"), F.lit(GRAND_TOTAL))


# Sort columns of an export are carried under this prefix and dropped after
# sorting; names are compared case-insensitively, so a plain "day" would
# also remove the displayed "Day".
_SORT_PREFIX = "__sort_"


def _sort_names(*cols: str) -> list[str]:
    return [_SORT_PREFIX + c for c in cols]


def _sort_keys(*cols: str) -> list[F.Column]:
    return [F.col(c).alias(_SORT_PREFIX + c) for c in cols]


def export_view(name: str, df: DataFrame, period: ReportPeriod | None) -> tuple[DataFrame, bool, list[str] | None]:
    """Display text of a result table: dd-MM-yyyy dates, 'Grand Total' rows and period headers."""
    if name.endswith("_detail"):
        return df.select("sim_no", format_date("ga_date").alias("ga_date"), "country"), False, None
    if name in ("daily_summary", "segment_daily_summary"):
        date = F.coalesce(format_date("ga_date"), F.lit(GRAND_TOTAL))
        view = df.select(*_sort_keys("is_total", "ga_date"), date.alias("Date"), F.col("count").alias("Count"))
        return view, True, _sort_names("is_total", "ga_date")
    if name.endswith("country_yoy"):
        view = df.select(
            *_sort_keys("position"),
            F.coalesce(F.col("country"), F.lit(GRAND_TOTAL)).alias("Country"),
            F.col("current_count").alias(period.current_label),
            F.col("prior_count").alias(period.prior_label),
            F.col("gap").alias("Gap"),
            F.col("pct_change").alias("% Change"),
        )
        return view, True, _sort_names("position")
    if name.endswith("daily_yoy"):
        view = df.select(
            *_sort_keys("is_total", "day"),
            F.coalesce(F.col("day").cast("string"), F.lit(GRAND_TOTAL)).alias("Day"),
            F.col("current_count").alias(period.current_month_label),
            F.col("prior_count").alias(period.prior_month_label),
            F.col("diff").alias("Diff"),
        )
        return view, True, _sort_names("is_total", "day")
    if name.endswith("_matrix"):
        countries = [c for c in df.columns if c not in ("ga_date", "grand_total", "is_total")]
        slots = [f"_c{i}" for i in range(len(countries))]
        positional = df.toDF("ga_date", *slots, "grand_total", "is_total")
        view = positional.select(
            *_sort_keys("is_total", "ga_date"),
            F.coalesce(format_date("ga_date"), F.lit(GRAND_TOTAL)).alias("Date"),
            *slots, F.col("grand_total").alias(GRAND_TOTAL),
        )
        order = _sort_names("is_total", "ga_date")
        return view.toDF(*order, "Date", *countries, GRAND_TOTAL), True, order
    return df, False, None


def display_export(period: ReportPeriod | None):
    """Export builder for :func:`write_bundle`: the display view of each table, in display order."""
    def build(name: str, df: DataFrame):
        view, single, order = export_view(name, df, period)
        if order:
            view = view.orderBy(*order).drop(*order)
        return view, single, None
    return build


def write_report(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, stamp: str,
                 period: ReportPeriod | None) -> DataFrame:
    """Write tables and their text exports as one committed bundle; returns rows written per table."""
    return write_bundle(spark, tables, root, stamp, display_export(period))


def activation_report(spark: SparkSession, markets: Mapping[str, tuple[DataFrame, DataFrame, DataFrame]],
                      root: str, period: ReportPeriod | None = None) -> DataFrame:
    """All ten tables of the monthly report from one read of the nine tables.

    ``markets`` maps 'eu', 'usa' and 'tha' to (feed, master, history).
    Feed headers are resolved first, so a missing column fails the job
    before anything is written.  The three markets are prepared (report
    anchor, matrix column lists) concurrently, as independent Spark jobs.
    """
    eu_feed, eu_master, eu_history = markets["eu"]
    held: list = []
    with ThreadPoolExecutor(max_workers=3) as pool:
        main_f = pool.submit(lambda: MainMarket.from_tables(eu_feed, eu_master, eu_history, period, held=True))
        usa_f = pool.submit(partner_market_tables, "usa", *markets["usa"], categories=USA_MATRIX_COUNTRIES)
        tha_f = pool.submit(partner_market_tables, "tha", *markets["tha"])
        futures = (main_f, usa_f, tha_f)
        wait(futures)
    try:
        for f in futures:
            if f.exception() is None:
                held.append(f.result())
        for f in futures:
            f.result()
        main = main_f.result()
        usa_tables, _ = usa_f.result()
        tha_tables, _ = tha_f.result()
        tables = {**main_market_tables(main), **usa_tables, **tha_tables}
        return write_report(spark, tables, root, main.period.stamp, main.period)
    finally:
        for item in held:
            if isinstance(item, MainMarket):
                item.unpersist()
            else:
                item[1].unpersist()
