"""Whole-history trends and feed-to-history reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simtally.functions import clean_category, clean_id, gap, month_start, pct_change
from simtally.operators.enrich import KEY, clean_master, enrich_counts, fact_counts, master_counts
from simtally.operators.select import day_window, outside_segment
from simtally.plans.main_market import clean_main_feed
from simtally.plans.partner import resolve_countries
from simtally.plans.period import ReportPeriod


def monthly_activations(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per market and calendar month (null ids count, null dates skipped)."""
    parts = [
        h.where(F.col("activation_date").isNotNull())
        .select(F.lit(m).alias("market"), month_start("activation_date").alias("month"))
        for m, h in histories.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("market", "month").agg(F.count(F.lit(1)).alias("activations"))


def monthly_trend(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Activations per market and month against the same month one year earlier.

    The earlier month is looked up by a window over the monthly counts, so the
    histories are read once.
    """
    months = F.year("month") * 12 + F.month("month")
    year_ago = Window.partitionBy("market").orderBy(months).rangeBetween(-12, -12)
    out = monthly_activations(histories).withColumn(
        "prior_year_activations", F.coalesce(F.sum("activations").over(year_ago), F.lit(0)).cast("bigint")
    )
    out = out.withColumn("gap", gap("activations", "prior_year_activations"))
    return out.select(
        "market", "month", "activations", "prior_year_activations", "gap",
        pct_change("gap", "prior_year_activations").alias("pct_change"),
    )


def _monthly_enriched(master: DataFrame, history: DataFrame) -> DataFrame:
    per_key = fact_counts(
        history.where(F.col("activation_date").isNotNull())
        .select(clean_id("sim_no").alias(KEY), month_start("activation_date").alias("month")),
        [KEY, "month"],
    )
    return enrich_counts(per_key, master_counts(clean_master(master)), "outside")


def country_monthly(master: DataFrame, history: DataFrame) -> DataFrame:
    """History activations per month and stored master country, outside the segment.

    Each matching master row counts; an id without a master row counts once
    under a null country.
    """
    return _monthly_enriched(master, history).groupBy("month", "country").agg(
        F.sum("n").cast("bigint").alias("activations")
    )


def distinct_sims_by_country_month(master: DataFrame, history: DataFrame) -> DataFrame:
    """As :func:`country_monthly`, plus the number of distinct non-null ids per group.

    After counting per (id, month) and per (id, country, segment), each id
    appears at most once per (month, country), so counting rows with a
    non-null id gives the exact distinct count without a sketch or a set.
    """
    return _monthly_enriched(master, history).groupBy("month", "country").agg(
        F.sum("n").cast("bigint").alias("activations"),
        F.count(KEY).alias("distinct_sims"),
    )


def feed_history_reconciliation(feed: DataFrame, history: DataFrame, period: ReportPeriod) -> DataFrame:
    """Per day of the report month to date: distinct feed ids, history ids and ids in both."""
    first_day = F.lit(period.month_start.isoformat()).cast("date")
    last_day = F.lit(period.anchor.isoformat()).cast("date")
    feed_pairs = (
        clean_main_feed(feed)
        .where((F.col(KEY) != F.lit("")) & F.col("ga_date").between(first_day, last_day))
        .select(KEY, F.col("ga_date").alias("day_date"))
        .distinct()
        .withColumn("_in_feed", F.lit(True))
    )
    hist_pairs = (
        day_window(history, "activation_date", period.month_start, period.anchor)
        .select(clean_id("sim_no").alias(KEY), F.to_date("activation_date").alias("day_date"))
        .where(F.col(KEY) != F.lit(""))
        .distinct()
        .withColumn("_in_history", F.lit(True))
    )
    both = feed_pairs.join(hist_pairs, [KEY, "day_date"], "full_outer")
    return both.groupBy("day_date").agg(
        F.count("_in_feed").alias("feed_sims"),
        F.count("_in_history").alias("history_sims"),
        F.count(F.when(F.col("_in_feed") & F.col("_in_history"), F.lit(1))).alias("both_sims"),
    )


def clean_activations(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Each activation once: ``market, sim_no, activation_date, first_loaded_at, copies``.

    An activation is a cleaned id and a time.  However often it was loaded,
    it is one row; ``copies`` counts the loads.  Rows without an id or a time are left out.
    """
    parts = [h.select(F.lit(m).alias("market"), clean_id("sim_no").alias(KEY), "activation_date", "loaded_at") for m, h in histories.items()]
    return (
        reduce(DataFrame.unionByName, parts)
        .where((F.col(KEY) != "") & F.col("activation_date").isNotNull())
        .groupBy("market", KEY, "activation_date")
        .agg(F.min("loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("copies"))
    )


def _country_months(market: str, master: DataFrame, history: DataFrame, main: bool) -> DataFrame:
    """Activations per month and cleaned country; the main market's segment counts as zero."""
    per_key = fact_counts(
        history.where(F.col("activation_date").isNotNull())
        .select(clean_id("sim_no").alias(KEY), month_start("activation_date").alias("month")),
        [KEY, "month"],
    )
    if main:
        rows = F.col("n") * F.coalesce("master_rows", F.lit(1))
        counted = per_key.join(master_counts(clean_master(master)), KEY, "left").withColumn("n", F.when(outside_segment(), rows).otherwise(0))
    else:
        counted = resolve_countries(per_key, master)
    return (
        counted.groupBy("month", clean_category("country").alias("country")).agg(F.sum("n").alias("n"))
        .select(F.lit(market).alias("market"), "month", "country", "n")
    )


def country_dashboard(markets: Mapping[str, tuple[DataFrame, DataFrame, bool]]) -> DataFrame:
    """Activations by month and country against a year earlier, with subtotals per market and over all.

    ``markets`` maps each market to its master, its history and whether it is
    the main one.  Every month is counted twice, for itself and for the same
    month a year later, so a group appears even if it is empty now, and each table is read once.
    """
    months = reduce(DataFrame.unionByName, [_country_months(m, *tables) for m, tables in markets.items()])
    # One row per month and country: the latest month is that of all histories, the segment's included.
    months = months.withColumn("latest", F.max("month").over(Window.partitionBy()))
    sides = F.explode(F.array(
        F.struct("month", F.col("n").alias("now"), F.lit(0).cast("bigint").alias("before")),
        F.struct(F.add_months("month", 12).alias("month"), F.lit(0).cast("bigint").alias("now"), F.col("n").alias("before")),
    ))
    counted = months.where("n > 0").select("market", "country", "latest", sides.alias("side")).where(F.col("side.month") <= F.col("latest"))
    keys = counted.select("market", F.col("side.month").alias("month"), "country", "side.now", "side.before")
    levels = [[F.col("market"), F.col("month"), F.col("country")], [F.col("market"), F.col("month")], [F.col("month")]]
    rolled = keys.groupingSets(levels, "market", "month", "country").agg(
        F.grouping("market").alias("no_market"), F.grouping("country").alias("no_country"),
        F.sum("now").alias("activations"), F.sum("before").alias("prior_year_activations"),
    )
    level = F.when(F.col("no_market") == 1, "all").when(F.col("no_country") == 1, "market").otherwise("country")
    return rolled.withColumn("gap", gap("activations", "prior_year_activations")).select(
        level.alias("level"), "market", "month", "country", "activations", "prior_year_activations", "gap",
        pct_change("gap", "prior_year_activations").alias("pct_change"),
    )
