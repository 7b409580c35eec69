"""Data-quality jobs over feeds, masters and histories.

They explain the report's numbers: which feed rows are unusable, which ids
fan out over several master rows, which history rows are repeats, orphans
or late loads.  Each is a grouped aggregation; skew-prone groupings (a test
SIM holding a large share of the history) are aggregated in two levels so
the hot key is combined map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simtally.functions import clean_id, drop_last_char, month_start
from simtally.operators.enrich import KEY, clean_master, restrict_to_keys
from simtally.operators.select import ID_CANDIDATES, resolve_column
from simtally.plans.main_market import clean_main_feed
from simtally.plans.period import ReportPeriod


def quarantine_reason(in_master: str | None = None) -> Column:
    """First applicable reason a cleaned feed row is unusable, null when none applies."""
    reason = (
        F.when(F.col("iccid").isNull(), F.lit("null_id"))
        .when(F.col(KEY) == F.lit(""), F.lit("empty_id"))
        .when(F.col("ga_date").isNull(), F.lit("bad_date"))
    )
    if in_master:
        reason = reason.when(~F.col(in_master), F.lit("not_in_master"))
    return reason


def key_presence(df: DataFrame, table_keys: DataFrame, flag: str, probe: str = KEY,
                 short_flag: str | None = None) -> DataFrame:
    """Add boolean ``flag``: whether column ``probe`` of each row is a key of ``table_keys``.

    With ``short_flag``, also whether the probe without its last character
    (non-empty probes only) is a key.  ``table_keys`` (one ``sim_no`` column)
    is made distinct before it is joined, so a key with many rows costs one
    row, the join never multiplies rows, and both tables are read once.
    """
    found = table_keys.select(KEY).distinct()
    out = df.join(found.select(F.col(KEY).alias("_f1"), F.lit(True).alias(flag)), F.col(probe) == F.col("_f1"), "left")
    out = out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop("_f1")
    if short_flag:
        short = F.when(F.length(probe) > 0, drop_last_char(probe))
        out = out.join(found.select(F.col(KEY).alias("_f2"), F.lit(True).alias(short_flag)), short == F.col("_f2"), "left")
        out = out.withColumn(short_flag, F.coalesce(F.col(short_flag), F.lit(False))).drop("_f2")
    return out


def cleaned_keys(table: DataFrame, column: str = "sim_no") -> DataFrame:
    """Non-null cleaned ids of a master or history table."""
    return table.select(clean_id(column).alias(KEY)).where(F.col(KEY).isNotNull())


def classify_main_feed(feed: DataFrame, master: DataFrame) -> DataFrame:
    """Every main-feed row with cleaned values and its quarantine reason (null when accepted)."""
    flagged = key_presence(clean_main_feed(feed), cleaned_keys(master), "_in_master")
    return flagged.select("iccid", "ga_date_text", KEY, "ga_date", quarantine_reason("_in_master").alias("reason"))


def quarantine_tables(classified: DataFrame) -> dict[str, DataFrame]:
    """Accepted rows and quarantined rows (with their reason) as two tables."""
    return {
        "accepted": classified.where(F.col("reason").isNull()).drop("reason"),
        "quarantined": classified.where(F.col("reason").isNotNull()),
    }


def feed_validation(table_name: str, feed: DataFrame, master: DataFrame, history: DataFrame,
                    period: ReportPeriod | None = None, main: bool = False) -> DataFrame:
    """One validation row for a feed: null, blank and repeated ids, bad dates, unknown ids.

    Rows are first grouped by all their columns, which gives the repeat count
    and shrinks repeated rows to one; every measure is then a sum of copies.
    For partner feeds an id whose shortened form is in the master is not
    counted as missing.
    """
    raw = [F.col(f"`{c}`") for c in feed.columns]
    grouped = feed.groupBy(*raw).agg(F.count(F.lit(1)).alias("_copies"))
    if main:
        base = clean_main_feed(grouped, carry=("_copies",))
    else:
        id_col = resolve_column(feed.columns, ID_CANDIDATES)
        iccid = F.col(f"`{id_col}`").cast("string")
        base = grouped.select("_copies", iccid.alias("iccid"), clean_id(iccid).alias(KEY))
    flagged = key_presence(base, cleaned_keys(master), "_in_master",
                           short_flag=None if main else "_short_in_master")
    found_master = F.col("_in_master") if main else F.col("_in_master") | F.col("_short_in_master")
    flagged = key_presence(flagged, cleaned_keys(history), "_in_history")
    copies = F.col("_copies")

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).cast("bigint")

    has_key = F.col(KEY).isNotNull()
    measures = [
        F.coalesce(F.sum(copies), F.lit(0)).cast("bigint").alias("rows"),
        total(F.col("iccid").isNull()).alias("null_ids"),
        total(F.col(KEY) == F.lit("")).alias("empty_ids"),
        F.coalesce(F.sum(copies - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
    ]
    if main:
        first_day = F.lit(period.month_start.isoformat()).cast("date")
        measures += [
            total(F.col("ga_date").isNull()).alias("bad_dates"),
            total(F.col("ga_date") < first_day).alias("earlier_month_rows"),
        ]
    else:
        measures += [F.lit(None).cast("bigint").alias("bad_dates"),
                     F.lit(None).cast("bigint").alias("earlier_month_rows")]
    measures += [
        total(has_key & ~found_master).alias("not_in_master"),
        total(has_key & ~F.col("_in_history")).alias("not_in_history"),
    ]
    return flagged.agg(*measures).select(F.lit(table_name).alias("table_name"), "*")


def feed_master_fanout(feed: DataFrame, master: DataFrame) -> DataFrame:
    """Feed ids matching two or more master rows, with feed rows, master rows, segment rows and countries."""
    feed_counts = (
        clean_main_feed(feed).where(F.col(KEY).isNotNull())
        .groupBy(KEY).agg(F.count(F.lit(1)).alias("feed_rows"))
    )
    m = restrict_to_keys(clean_master(master).select(KEY, "country", "in_segment"), feed_counts)
    per_country = m.groupBy(KEY, "country", "in_segment").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_country.groupBy(KEY).agg(
        F.sum("_n").cast("bigint").alias("master_rows"),
        F.coalesce(F.sum(F.when(F.col("in_segment"), F.col("_n"))), F.lit(0)).cast("bigint").alias("segment_rows"),
        F.count_distinct("country").alias("countries"),
    )
    return (
        feed_counts.join(per_key.where(F.col("master_rows") >= 2), KEY, "inner")
        .select(KEY, "feed_rows", "master_rows", "segment_rows", "countries")
    )


def master_duplicate_keys(market: str, master: DataFrame) -> DataFrame:
    """Cleaned ids held by two or more master rows, with how far their countries disagree."""
    per_country = (
        master.select(clean_id("sim_no").alias(KEY), "country")
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, "country").agg(F.count(F.lit(1)).alias("_n"))
    )
    per_key = per_country.groupBy(KEY).agg(
        F.sum("_n").cast("bigint").alias("master_rows"),
        F.count("country").alias("countries"),
        F.max(F.col("country").isNull()).alias("has_null_country"),
    )
    return per_key.where(F.col("master_rows") >= 2).select(F.lit(market).alias("market"), "*")


def history_repeated_rows(market: str, history: DataFrame) -> DataFrame:
    """(sim_no, activation_date, loaded_at) combinations stored more than once, as stored."""
    return (
        history.groupBy("sim_no", "activation_date", "loaded_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(F.lit(market).alias("market"), "sim_no", "activation_date", "loaded_at", "copies")
    )


def reactivated_sims(market: str, history: DataFrame) -> DataFrame:
    """Cleaned ids with two or more distinct activation times: count, first and last.

    Distinct times are found by grouping on (id, time) first, so one id with
    a huge number of rows is spread over many tasks before the per-id step.
    """
    times = (
        history.select(clean_id("sim_no").alias(KEY), "activation_date")
        .where(F.col(KEY).isNotNull() & F.col("activation_date").isNotNull())
        .distinct()
    )
    per_key = times.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("activations"),
        F.min("activation_date").alias("first_activation"),
        F.max("activation_date").alias("last_activation"),
    )
    return per_key.where(F.col("activations") >= 2).select(F.lit(market).alias("market"), "*")


def history_orphans(market: str, master: DataFrame, history: DataFrame, fallback: bool) -> DataFrame:
    """History rows per month, and how many name an id missing from the master.

    Rows are counted per (cleaned id, month) before the master lookup.  With
    ``fallback`` an id whose shortened form is in the master counts as found.
    """
    per_key = (
        history.where(F.col("activation_date").isNotNull())
        .select(clean_id("sim_no").alias(KEY), month_start("activation_date").alias("month"))
        .groupBy(KEY, "month").agg(F.count(F.lit(1)).alias("_n"))
    )
    flagged = key_presence(per_key, cleaned_keys(master), "_found", short_flag="_short_found" if fallback else None)
    found = F.col("_found") | F.col("_short_found") if fallback else F.col("_found")
    orphan = F.col(KEY).isNull() | ~found
    return flagged.groupBy("month").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    ).select(F.lit(market).alias("market"), "month", "rows", "orphan_rows")


def delay_micros(history: DataFrame) -> Column:
    """Microseconds from activation to load (both timestamps without zone)."""
    return F.expr("timestampdiff(MICROSECOND, activation_date, loaded_at)")


def late_loads(market: str, history: DataFrame, late_after_days: float = 7.0) -> DataFrame:
    """Rows per activation month, rows loaded more than ``late_after_days`` late, and the longest delay."""
    limit = int(late_after_days * 86400 * 1_000_000)
    rows = history.where(F.col("activation_date").isNotNull()).select(
        month_start("activation_date").alias("month"), delay_micros(history).alias("_delay")
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > F.lit(limit), F.lit(1))).alias("late_rows"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    ).select(F.lit(market).alias("market"), "month", "rows", "late_rows", "max_delay_seconds")


def load_delay_quantiles(market: str, history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate 50th, 90th and 99th percentile load delay in seconds.

    ``percentile_approx`` merges quantile sketches map-side; with the default
    accuracy the rank error is at most rows / 10,000.
    """
    delays = history.where(F.col("activation_date").isNotNull()).select(
        (delay_micros(history) / F.lit(1_000_000.0)).alias("_delay")
    )
    q = F.percentile_approx("_delay", [0.5, 0.9, 0.99], accuracy)
    return delays.agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        F.lit(market).alias("market"), "rows",
        F.col("_q")[0].cast("double").alias("p50_seconds"),
        F.col("_q")[1].cast("double").alias("p90_seconds"),
        F.col("_q")[2].cast("double").alias("p99_seconds"),
    )


def busiest_sim_share(history: DataFrame) -> DataFrame:
    """Per month: history rows, rows of the single busiest cleaned id, and that id.

    One pass finds the busiest id from counts per id, which are combined
    map-side.  With the id known, the second pass shuffles only months.
    """
    rows = (
        history.select(clean_id("sim_no").alias(KEY), month_start("activation_date").alias("month"))
        .where(F.col(KEY).isNotNull() & F.col("month").isNotNull())
    )
    # The winner is one id; it is taken to the driver as a single value.
    winner = (
        rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("_total"))
        .orderBy(F.col("_total").desc(), F.col(KEY))
        .select(KEY)
        .first()
    )
    top_sim = winner[0] if winner else None
    is_top = F.col(KEY) == F.lit(top_sim)
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_top, F.lit(1))).alias("top_rows"),
    ).select("month", "rows", "top_rows", F.lit(top_sim).cast("string").alias("top_sim"))
