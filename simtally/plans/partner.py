"""Partner-market reports: enriched detail, country lookups and date-by-country matrices.

A partner feed holds only SIM ids.  Each id takes every activation date
recorded for it in the history and a country from the master: the latest
master row of the exact id, else of the id without its last character (ids
are issued with a check digit the master may lack), else ``Unknown``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simtally.functions import clean_id
from simtally.operators.aggregate import expand_counts, yoy_table
from simtally.operators.enrich import (
    KEY,
    clean_history,
    country_dimension,
    fact_counts,
    fallback_lookup,
)
from simtally.operators.matrix import (
    UNKNOWN,
    day_country_counts,
    distinct_categories,
    matrix_columns,
    observed_values,
    pivot_matrix,
)
from simtally.operators.select import ID_CANDIDATES, in_days, resolve_column
from simtally.plans.period import ReportPeriod
from simtally.plans.quality import cleaned_keys, key_presence
from simtally.session import reliable_checkpoint


def clean_partner_feed(feed: DataFrame) -> DataFrame:
    """Feed rows reduced to the cleaned id (the id header is bound by fuzzy match)."""
    id_col = resolve_column(feed.columns, ID_CANDIDATES)
    return feed.select(clean_id(F.col(f"`{id_col}`").cast("string")).alias(KEY))


def resolve_countries(keys: DataFrame, master: DataFrame, kind_col: str | None = None) -> DataFrame:
    """Add the resolved country to rows keyed by cleaned id; both tables are read once."""
    return fallback_lookup(keys, country_dimension(master), kind_col=kind_col)


def partner_counts(feed: DataFrame, master: DataFrame, history: DataFrame) -> DataFrame:
    """Detail rows counted per (sim_no, ga_date, country), as ``n``, without creating them.

    Feed rows are counted per cleaned id and history rows per (id, day)
    before they meet, so an id repeated many times in the feed or the
    history is a single row on each side of the join.  ``n`` = feed rows x
    history rows of that day; an id without history (or a null id) has one
    null-day row with ``n`` = its feed rows.
    """
    resolved = resolve_countries(fact_counts(clean_partner_feed(feed), [KEY], "feed_rows"), master)
    days = fact_counts(clean_history(history), [KEY, "activation_day"], "hist_rows")
    n = F.col("feed_rows") * F.coalesce(F.col("hist_rows"), F.lit(1))
    return resolved.join(days, KEY, "left").select(
        KEY, F.col("activation_day").alias("ga_date"), "country", n.cast("bigint").alias("n")
    )


def partner_detail(feed: DataFrame, master: DataFrame, history: DataFrame) -> DataFrame:
    """One row per feed row and matching history row (a null-date row when none), with country.

    Built by expanding :func:`partner_counts` in bounded chunks, so a SIM
    holding a large share of the history does not land in one task.
    """
    return expand_counts(partner_counts(feed, master, history))


def matrix_long(counts: DataFrame) -> DataFrame:
    """Matrix cells in long form: detail rows per dated (ga_date, country), from :func:`partner_counts`."""
    return day_country_counts(counts, weight="n")


def matrix_cells(counts: DataFrame) -> DataFrame:
    """Rows per (ga_date, country) over all counted rows (undated rows under a null date), checkpointed.

    The matrix needs this small table three times (its column list, the
    ``Unknown`` check and the cells), so it is materialised once.
    """
    cells = counts.groupBy("ga_date", "country").agg(F.sum("n").cast("bigint").alias("count"))
    return reliable_checkpoint(cells)


def fixed_matrix(counts: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Date-by-country matrix over a fixed country list (``Unknown`` appended when it has dated rows).

    Unlisted countries are not filtered before the count, so their dates stay
    as rows (totalling 0 when nothing listed occurred that day).
    """
    long = matrix_cells(counts).where(F.col("ga_date").isNotNull())
    has_unknown = long.where(F.col("country") == F.lit(UNKNOWN)).limit(1).count() > 0
    cols = matrix_columns(categories, [UNKNOWN] if has_unknown else [])
    return pivot_matrix(long, cols)


def dynamic_matrix_columns(counts: DataFrame) -> DataFrame:
    """Country columns of the all-countries matrix: every distinct country, sorted."""
    return distinct_categories(counts, "country")


def dynamic_matrix(counts: DataFrame) -> DataFrame:
    """Date-by-country matrix over every observed country (dated or not) in code-point order."""
    cells = matrix_cells(counts)
    cols = observed_values(cells, "country")
    return pivot_matrix(cells.where(F.col("ga_date").isNotNull()), cols)


def unlisted_countries(counts: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Detail rows per country missing from ``categories``, split into dated and undated rows."""
    listed = list(dict.fromkeys([*categories, UNKNOWN]))
    zero = F.lit(0).cast("bigint")
    return (
        counts.where(~F.col("country").isin(listed))
        .groupBy("country")
        .agg(
            F.coalesce(F.sum(F.when(F.col("ga_date").isNotNull(), F.col("n"))), zero).cast("bigint").alias("dated_rows"),
            F.coalesce(F.sum(F.when(F.col("ga_date").isNull(), F.col("n"))), zero).cast("bigint").alias("undated_rows"),
        )
    )


def history_country_yoy(master: DataFrame, history: DataFrame, period: ReportPeriod) -> DataFrame:
    """History activations by resolved country, month to date against the prior-year days.

    The history is read once.  Its rows are counted per cleaned id first, so
    each id's country is resolved once however many activations it has.
    """
    current = in_days("activation_date", period.month_start, period.anchor)
    prior = in_days("activation_date", period.prior_start, period.prior_end)
    per_key = (
        history.where(current | prior)
        .select(clean_id("sim_no").alias(KEY), current.alias("is_current"))
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count_if("is_current").alias("current_count"), F.count_if(~F.col("is_current")).alias("prior_count"))
    )
    by_country = resolve_countries(per_key, master).groupBy("country").agg(
        F.sum("current_count").alias("current_count"), F.sum("prior_count").alias("prior_count")
    )
    return yoy_table(by_country, "country")


def match_audit(market: str, feed: DataFrame, master: DataFrame, history: DataFrame) -> DataFrame:
    """Feed rows by how their id was found in the master, with history hits and unknown countries.

    Feed rows are counted per cleaned id before they meet the other tables.
    """
    resolved = resolve_countries(fact_counts(clean_partner_feed(feed), [KEY]), master, kind_col="match_kind")
    flagged = key_presence(resolved, cleaned_keys(history), "in_history")

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return flagged.groupBy("match_kind").agg(
        F.sum("n").alias("feed_rows"),
        rows(F.col("in_history")).alias("with_history"),
        rows(F.col("country") == UNKNOWN).alias("unknown_country"),
    ).select(F.lit(market).alias("market"), "match_kind", "feed_rows", "with_history", "unknown_country")
