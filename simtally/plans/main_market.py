"""Main-market reports: detail lists, segment split, year-over-year comparisons and summaries.

Inputs are the main feed (spreadsheet rows as text), the SIM master and the
activation history.  Feed ids and master ids are cleaned the same way and
joined; master rows whose group normalises to the segment label are
reported separately.  The current period is the whole feed; the prior
period is read from the history as the same days one year earlier.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simtally.functions import clean_id, parse_date
from simtally.operators.aggregate import count_by, daily_table, expand_counts, with_total, yoy_table
from simtally.operators.enrich import (
    KEY,
    clean_history,
    clean_master,
    enrich_counts,
    fact_counts,
    master_counts,
)
from simtally.operators.select import (
    DATE_CANDIDATES,
    ID_CANDIDATES,
    day_cutoff_filter,
    day_window,
    resolve_columns,
)
from simtally.plans.period import ReportPeriod, report_anchor

SEGMENT_SIDES = ("outside", "inside")


def clean_main_feed(feed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every feed row with its raw id and date cells, cleaned id and parsed date.

    Headers are bound by fuzzy match (``ValueError`` when missing); the feed's
    other columns are dropped unless named in ``carry``, so a feed column
    named like a master column cannot collide in later joins.
    """
    cols = resolve_columns(feed, {"id": ID_CANDIDATES, "date": DATE_CANDIDATES})
    iccid = F.col(f"`{cols['id']}`").cast("string")
    text = F.col(f"`{cols['date']}`").cast("string")
    return feed.select(
        *[F.col(f"`{c}`") for c in carry],
        iccid.alias("iccid"),
        text.alias("ga_date_text"),
        clean_id(iccid).alias(KEY),
        parse_date(text).alias("ga_date"),
    )


def prior_period_scan(history: DataFrame, period: ReportPeriod) -> DataFrame:
    """History rows on the prior-year days of the period, with cleaned ids.

    The window is a literal timestamp range on the stored column, so it is
    pushed into the scan and only the window is read.
    """
    window = day_window(history, "activation_date", period.prior_start, period.prior_end)
    return clean_history(window)


def side_counts(feed_clean: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Rows per (sim_no, day, current flag): the feed as the current side, the prior window as the other.

    Every main-market table is computed from this one small table, and the
    ids that trim the master are read from it too, so the feed and the
    prior-year window are each scanned once per job.  ``day`` is the feed's
    parsed date or the history row's calendar day (null when missing).
    """
    sides = feed_clean.select(KEY, F.col("ga_date").alias("day"), F.lit(True).alias("_current"))
    if prior is not None:
        sides = sides.unionByName(
            prior.select(KEY, F.col("activation_day").alias("day"), F.lit(False).alias("_current"))
        )
    return fact_counts(sides, [KEY, "day", "_current"])


def relevant_master_counts(master_clean: DataFrame, counts: DataFrame, null_ids_kept: bool = False) -> DataFrame:
    """Master rows per (id, country, segment flag), only for ids present in ``counts``.

    The ids are read from the counted rows (through their count), so the
    optimizer keeps the counting step intact and the shuffle that counts
    is shared with the tables that use ``counts``: the inputs are scanned
    once.  For that the id branch must carry the same filters as the table
    branch.  A table that joins like an inner join gets a null-id filter
    inferred on both branches.  A table whose outer join keeps null ids
    (``null_ids_kept``) must not get one here either, so its null ids are
    read as the empty id; that adds at most master rows of blank ids,
    which null facts never match.
    """
    ids = counts.where(F.col("n") > 0)
    if null_ids_kept:
        ids = ids.select(F.coalesce(F.col(KEY), F.lit("")).alias(KEY))
    return master_counts(master_clean, ids.select(KEY))


def _current_rows(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("_current")).select(KEY, F.col("day").alias("ga_date"), "n")


def detail_counts(counts: DataFrame, counts_of_master: DataFrame, segment: str = "outside") -> DataFrame:
    """The rows of a detail table counted per (sim_no, ga_date, country), as ``n``, without creating them."""
    return enrich_counts(_current_rows(counts), counts_of_master, segment).select(KEY, "ga_date", "country", "n")


def _detail(counts: DataFrame, counts_of_master: DataFrame, segment: str) -> DataFrame:
    """Feed rows x matching master rows of one segment side, as (sim_no, ga_date, country).

    Feed rows are counted per (id, date) and master rows per (id, country,
    segment flag) before the join; the joined counts are then expanded in
    bounded chunks, so an id repeated many times on either side is neither
    shuffled row by row nor expanded by a single task.
    """
    return expand_counts(detail_counts(counts, counts_of_master, segment))


def main_detail(counts: DataFrame, counts_of_master: DataFrame) -> DataFrame:
    """Feed rows with master country, outside the segment (unmatched rows included)."""
    return _detail(counts, counts_of_master, "outside")


def segment_detail(counts: DataFrame, counts_of_master: DataFrame) -> DataFrame:
    """Feed rows whose matching master row is in the segment."""
    return _detail(counts, counts_of_master, "inside")


def _two_period_counts(counts: DataFrame, key: str, mc: DataFrame, segment: str, key_expr: str) -> DataFrame:
    """``key, current_count, prior_count`` from one join of the side counts with the master counts.

    ``key_expr`` gives ``key`` from a side-count row (``"NULL"`` when the key
    is the master country); rows whose key is null are dropped.  Both
    periods share the one join.
    """
    tagged = counts.select(KEY, F.expr(key_expr).alias("_k"), "_current", "n")
    enriched = enrich_counts(tagged, mc, segment)
    if key == "country":
        enriched = enriched.drop("_k").withColumnRenamed("country", "_k")
    zero = F.lit(0).cast("bigint")
    return (
        enriched.where(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(
            F.coalesce(F.sum(F.when(F.col("_current"), F.col("n"))), zero).cast("bigint").alias("current_count"),
            F.coalesce(F.sum(F.when(~F.col("_current"), F.col("n"))), zero).cast("bigint").alias("prior_count"),
        )
        .withColumnRenamed("_k", key)
    )


def country_yoy(counts: DataFrame, counts_of_master: DataFrame, segment: str = "outside") -> DataFrame:
    """Activations per country this period (whole feed) against the prior-year window.

    ``segment`` is ``"outside"`` (the country comparison) or ``"inside"``
    (the segment's own comparison).  Null countries are dropped.
    """
    aligned = _two_period_counts(counts, "country", counts_of_master, segment, "NULL")
    return yoy_table(aligned, "country")


def _compared_day(period: ReportPeriod):
    """Rows a day-of-month comparison keeps, written as Catalyst writes the comparison's own filters.

    Stated on the count table, it matches the filters that the comparison
    pushes below the count, so the count's shuffle stays shared with the
    ids that trim the master.
    """
    day = F.dayofmonth("day")
    return day.isNotNull() & (day <= F.lit(period.cutoff_day))


def daily_yoy(counts: DataFrame, counts_of_master: DataFrame, period: ReportPeriod,
              segment: str = "outside") -> DataFrame:
    """Activations per day of month (days 1 to the cutoff) against the prior-year window."""
    aligned = _two_period_counts(counts, "day", counts_of_master, segment, "dayofmonth(day)")
    out = daily_table(day_cutoff_filter(aligned, "day", period.cutoff_day), "day")
    return out.withColumn("day", F.col("day").cast("int"))


def daily_summary(feed_clean: DataFrame) -> DataFrame:
    """Feed rows per valid date before any enrichment, with a grand total row."""
    counts = count_by(feed_clean, "ga_date", "count")
    return with_total(counts, "ga_date", ["count"]).select("ga_date", "count", "is_total")


def segment_daily_summary(counts: DataFrame, counts_of_master: DataFrame) -> DataFrame:
    """Segment detail rows per valid date, with a grand total row."""
    dated = _current_rows(counts).where(F.col("ga_date").isNotNull())
    enriched = enrich_counts(dated, counts_of_master, "inside")
    per_day = count_by(enriched, "ga_date", "count", weight="n")
    return with_total(per_day, "ga_date", ["count"]).select("ga_date", "count", "is_total")


def feed_only(feed_clean: DataFrame, master_clean: DataFrame, null_ids_kept: bool = False,
              dated_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """Side counts of the feed alone and the master counts of its ids, for feed-only tables.

    ``dated_only`` keeps rows with a valid date, for tables that drop the
    others; ``null_ids_kept`` is as in :func:`relevant_master_counts`.
    """
    counts = side_counts(feed_clean)
    if dated_only:
        counts = counts.where(F.col("day").isNotNull())
    return counts, relevant_master_counts(master_clean, counts, null_ids_kept)


@dataclass
class MainMarket:
    """Cleaned inputs of the main market, shared by every main-market report.

    ``counts`` holds rows per (id, day, side) of the feed and the prior-year
    window and ``counts_of_master`` the master rows of those ids; every
    table except the plain daily summary is computed from these two.
    ``persist`` keeps them, and the cleaned feed, for a multi-table report;
    blocks lost with an executor are recomputed from the source.
    """

    feed: DataFrame
    master: DataFrame
    period: ReportPeriod
    counts: DataFrame
    counts_of_master: DataFrame
    _cached: list[DataFrame] = field(default_factory=list)

    @classmethod
    def from_tables(cls, feed: DataFrame, master: DataFrame, history: DataFrame,
                    period: ReportPeriod | None = None, days_only: bool = False,
                    null_ids_kept: bool = False, held: bool = False) -> "MainMarket":
        """Cleaned inputs and shared counts of one run.

        A run that builds several tables is ``held``: the feed is persisted
        before its latest date is taken, so it is read once.

        ``days_only`` keeps only rows that a day-of-month comparison uses
        (dated, day 1 to the cutoff), for runs that build nothing else;
        ``null_ids_kept`` is as in :func:`relevant_master_counts`.
        """
        feed_clean = clean_main_feed(feed)
        if held:
            feed_clean.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            period = period or report_anchor(feed_clean)
            master_clean = clean_master(master)
            counts = side_counts(feed_clean, prior_period_scan(history, period))
            if days_only:
                counts = counts.where(_compared_day(period))
            mc = relevant_master_counts(master_clean, counts, null_ids_kept)
            market = cls(feed_clean, master_clean, period, counts, mc)
            return market.persist() if held else market
        except Exception:
            feed_clean.unpersist()
            raise

    def persist(self) -> "MainMarket":
        for name in ("feed", "counts", "counts_of_master"):
            df = getattr(self, name)
            if not df.is_cached:
                df.persist(StorageLevel.MEMORY_AND_DISK)
            self._cached.append(df)
        return self

    def unpersist(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    def main_detail(self) -> DataFrame:
        return main_detail(self.counts, self.counts_of_master)

    def segment_detail(self) -> DataFrame:
        return segment_detail(self.counts, self.counts_of_master)

    def country_yoy(self, segment: str = "outside") -> DataFrame:
        return country_yoy(self.counts, self.counts_of_master, segment)

    def daily_yoy(self, segment: str = "outside") -> DataFrame:
        return daily_yoy(self.counts, self.counts_of_master, self.period, segment)

    def daily_summary(self) -> DataFrame:
        return daily_summary(self.feed)

    def segment_daily_summary(self) -> DataFrame:
        return segment_daily_summary(self.counts, self.counts_of_master)


def country_day_counts(feed_clean: DataFrame, master_clean: DataFrame, side: str = "outside") -> DataFrame:
    """Detail rows per (date, stored country) over dated rows; a null country is its own group.

    ``side`` is ``outside`` for the main detail and ``inside`` for the segment's.
    """
    counts, mc = feed_only(feed_clean, master_clean, null_ids_kept=side == "outside", dated_only=True)
    dated = _current_rows(counts)
    enriched = enrich_counts(dated, mc, side)
    return enriched.groupBy("ga_date", "country").agg(F.sum("n").cast("bigint").alias("count"))
