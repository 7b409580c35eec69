"""The main-market report kept current as feed deliveries arrive.

What a delivery adds to the report is small: its rows per date, country and
segment side.  These counts are kept, so earlier deliveries are never read
again, and only the dates that a delivery has rows for change.  The prior-year days are
counted once each, when the report date first reaches them.

A delivery's counts, the names of all deliveries and the new report are
committed together.  A run that stops before that changes nothing, and a
delivery that is given again finds its name and isn't counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.operators.aggregate import count_by, daily_table, with_total, yoy_table
from simtally.operators.enrich import KEY, clean_history, clean_master, enrich_counts, fact_counts
from simtally.operators.select import day_cutoff_filter, day_window
from simtally.plans.main_market import clean_main_feed, relevant_master_counts
from simtally.plans.period import ReportPeriod, report_anchor
from simtally.sources.bundle import POINTER, path_exists, read_bundle, write_bundle

STAMP = "latest"
REPORT_TABLES = ("country_yoy", "daily_summary", "segment_daily_summary", "daily_yoy")
# Kept between deliveries, by name: what was delivered, feed rows per date, and joined rows of both years.
KEPT_TABLES = {
    "deliveries": "delivery string",
    "feed_days": "ga_date date, n bigint",
    "current_counts": "ga_date date, country string, side string, n bigint",
    "prior_counts": "ga_date date, country string, side string, n bigint",
    "prior_days": "first_day date, last_day date",
}


def _added(before: DataFrame, new: DataFrame) -> DataFrame:
    keys = [c for c in before.columns if c != "n"]
    return before.unionByName(new).groupBy(*keys).agg(F.sum("n").alias("n"))


def _joined_counts(rows: DataFrame, master: DataFrame, sides: tuple[str, ...]) -> DataFrame:
    """Rows x matching master rows per date, country and segment side; ``rows`` has ``sim_no`` and ``ga_date``."""
    counts = fact_counts(rows, [KEY, "ga_date"])
    of_master = relevant_master_counts(clean_master(master), counts, null_ids_kept=True)
    parts = [enrich_counts(counts, of_master, side).withColumn("side", F.lit(side)) for side in sides]
    union = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return union.groupBy("ga_date", "country", "side").agg(F.sum("n").cast("bigint").alias("n"))


def _prior_counts(kept: dict[str, DataFrame], period: ReportPeriod, master: DataFrame, history: DataFrame) -> DataFrame:
    """Joined history rows of the prior-year days, reading only days not counted yet."""
    known = kept["prior_days"].first()
    first, before = period.prior_start, kept["prior_counts"].limit(0)
    if known and known.first_day == period.prior_start:
        first, before = known.last_day + dt.timedelta(days=1), kept["prior_counts"]
    if first > period.prior_end:
        return before
    days = clean_history(day_window(history, "activation_date", first, period.prior_end))
    return _added(before, _joined_counts(days.select(KEY, F.col("activation_day").alias("ga_date")), master, ("outside",)))


def _two_years(current: DataFrame, prior: DataFrame, key: str, value: F.Column) -> DataFrame:
    """``key, current_count, prior_count`` from the counts of both years outside the segment."""
    now = current.where("side = 'outside'").select(value.alias(key), F.col("n").alias("current_count"), F.lit(0).alias("prior_count"))
    then = prior.select(value.alias(key), F.lit(0).alias("current_count"), F.col("n").alias("prior_count"))
    return now.unionByName(then).where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("current_count").alias("current_count"), F.sum("prior_count").alias("prior_count")
    )


def report_tables(feed_days: DataFrame, current: DataFrame, prior: DataFrame, period: ReportPeriod) -> dict[str, DataFrame]:
    """The four tables of the report from the kept counts."""
    inside = count_by(current.where("side = 'inside'"), "ga_date", "count", weight="n")
    by_day = _two_years(current, prior, "day", F.dayofmonth("ga_date"))
    return {
        "country_yoy": yoy_table(_two_years(current, prior, "country", F.col("country")), "country"),
        "daily_summary": with_total(count_by(feed_days, "ga_date", "count", weight="n"), "ga_date", ["count"]),
        "segment_daily_summary": with_total(inside, "ga_date", ["count"]),
        "daily_yoy": daily_table(day_cutoff_filter(by_day, "day", period.cutoff_day), "day"),
    }


def add_delivery(spark: SparkSession, root: str, delivery: str, feed: DataFrame, master: DataFrame, history: DataFrame) -> None:
    """Count a delivery's feed rows and publish the report over all deliveries so far.

    The report needs a valid date: a first delivery without one is refused.
    """
    if path_exists(spark, f"{root.rstrip('/')}/{STAMP}/{POINTER}"):
        kept = read_bundle(spark, root, STAMP, list(KEPT_TABLES))
    else:
        kept = {name: spark.createDataFrame([], schema) for name, schema in KEPT_TABLES.items()}
    if kept["deliveries"].where(F.col("delivery") == delivery).count():
        return
    rows = clean_main_feed(feed).select(KEY, "ga_date").persist()
    new_counts = _joined_counts(rows, master, ("outside", "inside")).persist()
    try:
        feed_days = _added(kept["feed_days"], fact_counts(rows, ["ga_date"]))
        period = report_anchor(feed_days)
        current = _added(kept["current_counts"], new_counts)
        prior = _prior_counts(kept, period, master, history).persist()
        name = spark.createDataFrame([(delivery,)], KEPT_TABLES["deliveries"])
        tables = {
            "deliveries": kept["deliveries"].unionByName(name), "feed_days": feed_days, "current_counts": current, "prior_counts": prior,
            "prior_days": spark.createDataFrame([(period.prior_start, period.prior_end)], KEPT_TABLES["prior_days"]),
        }
        write_bundle(spark, tables | report_tables(feed_days, current, prior, period), root, STAMP)
        prior.unpersist()
    finally:
        new_counts.unpersist()
        rows.unpersist()


def current_report(spark: SparkSession, root: str) -> DataFrame:
    """The published report in one table: ``table_name, ga_date, day, country, current_count, prior_count, is_total``."""
    parts = []
    for name, table in read_bundle(spark, root, STAMP, list(REPORT_TABLES)).items():
        def column(kind: str, *names: str) -> F.Column:
            found = [n for n in names if n in table.columns]
            return (F.col(found[0]) if found else F.lit(None)).cast(kind).alias(names[0])

        parts.append(table.select(
            F.lit(name).alias("table_name"), column("date", "ga_date"), column("int", "day"), column("string", "country"),
            column("bigint", "current_count", "count"), column("bigint", "prior_count"), "is_total",
        ))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union
