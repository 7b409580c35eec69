"""Enrichment joins: feed to master, feed to history, and the partner country lookup.

Counting reports never join raw fact rows to the master.  They first count
facts per cleaned key (map-side combined, so a test SIM holding a large
share of all rows collapses to a few rows before any shuffle) and count
master rows per key, country and segment, then join the two count tables and
multiply.  That gives exactly the fan-out of a row-level join while every
join input is bounded by distinct keys, not by rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simtally.functions import clean_category, clean_id, drop_last_char, normalize_label
from simtally.operators.select import SEGMENT, outside_segment

KEY = "sim_no"


def clean_master(master: DataFrame) -> DataFrame:
    """Main-market master rows with cleaned id, stored country, normalised group and segment flag."""
    return master.select(
        clean_id("sim_no").alias(KEY),
        F.col("country"),
        F.col("group_name"),
        normalize_label("group_name").alias("group_key"),
        F.coalesce(normalize_label("group_name") == F.lit(SEGMENT), F.lit(False)).alias("in_segment"),
    )


def restrict_to_keys(df: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``.

    A left-semi join: when the key set is small, adaptive execution
    broadcasts it and the large side is filtered before it is shuffled.
    """
    return df.join(keys.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")




def master_counts(master: DataFrame, keys: DataFrame | None = None, key: str = KEY) -> DataFrame:
    """Master rows per (key, country, segment flag); optionally only for keys in ``keys``."""
    m = master.where(F.col(key).isNotNull())
    if keys is not None:
        m = restrict_to_keys(m, keys, key)
    return m.groupBy(key, "country", "in_segment").agg(F.count(F.lit(1)).alias("master_rows"))


def enrich_counts(
    fact_counts: DataFrame,
    counts_of_master: DataFrame,
    segment: str = "outside",
    key: str = KEY,
    weight: str = "n",
) -> DataFrame:
    """Join per-key fact counts to per-key master counts and keep one segment side.

    Result rows carry every fact column, ``country`` and ``n`` = fact rows x
    matching master rows (x 1 for an unmatched key, whose country is null and
    which counts as outside the segment).  ``segment`` is ``"outside"`` or
    ``"inside"``.
    """
    joined = fact_counts.join(counts_of_master, key, "left")
    if segment == "outside":
        joined = joined.where(outside_segment("in_segment"))
    elif segment == "inside":
        joined = joined.where(F.col("in_segment"))
    else:
        raise ValueError(f"segment must be 'outside' or 'inside', not {segment!r}")
    n = F.col(weight) * F.coalesce(F.col("master_rows"), F.lit(1))
    keep = [c for c in fact_counts.columns if c != weight]
    return joined.select(*keep, "country", n.alias(weight))


def last_wins_dedup(dim: DataFrame, key: str, value: str, order_col: str) -> DataFrame:
    """One row per non-null key: the value of the row with the greatest ``order_col``.

    A null value on the winning row is kept.  ``max_by`` combines map-side,
    so a key repeated many times costs one row per partition in the shuffle.
    """
    return (
        dim.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(order_col).alias(order_col), F.max_by(value, order_col).alias(value))
    )


def country_dimension(master: DataFrame) -> DataFrame:
    """Partner lookup: cleaned id -> country of its latest master row (``seq`` orders rows)."""
    m = master.select(clean_id("sim_no").alias(KEY), "seq", "country")
    return last_wins_dedup(m, KEY, "country", "seq")


def fallback_lookup(
    df: DataFrame,
    dim: DataFrame,
    key: str = KEY,
    value: str = "country",
    default: str = "Unknown",
    kind_col: str | None = None,
) -> DataFrame:
    """Add ``value`` from ``dim`` by exact key, else by the key without its last character, else ``default``.

    Presence of the key decides: an exact hit whose value is null does not
    fall back.  The result is then cleaned: null becomes ``default`` and the
    ends are stripped of whitespace.  ``dim`` must be unique per key, so the
    row count of ``df`` is preserved.  With ``kind_col`` the match kind
    ('exact', 'fallback' or 'none') is added too.
    """
    exact = dim.select(F.col(key).alias("_k1"), F.col(value).alias("_v1"), F.lit(True).alias("_hit1"))
    short = dim.select(F.col(key).alias("_k2"), F.col(value).alias("_v2"), F.lit(True).alias("_hit2"))
    short_key = F.when(F.length(key) > 0, drop_last_char(key))
    out = (
        df.withColumn("_short", short_key)
        .join(exact, F.col(key) == F.col("_k1"), "left")
        .join(short, F.col("_short") == F.col("_k2"), "left")
    )
    hit1 = F.coalesce(F.col("_hit1"), F.lit(False))
    hit2 = F.coalesce(F.col("_hit2"), F.lit(False))
    raw = F.when(hit1, F.col("_v1")).when(hit2, F.col("_v2")).otherwise(F.lit(default))
    out = out.withColumn(value, clean_category(raw, default))
    if kind_col:
        out = out.withColumn(
            kind_col, F.when(hit1, F.lit("exact")).when(hit2, F.lit("fallback")).otherwise(F.lit("none"))
        )
    return out.drop("_short", "_k1", "_v1", "_hit1", "_k2", "_v2", "_hit2")


def clean_history(history: DataFrame) -> DataFrame:
    """History rows with cleaned id and the calendar day of the activation."""
    return history.select(
        clean_id("sim_no").alias(KEY),
        F.col("activation_date"),
        F.to_date("activation_date").alias("activation_day"),
    )




def fact_counts(df: DataFrame, keys: Sequence[str], weight: str = "n") -> DataFrame:
    """Rows per combination of ``keys`` (null keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(weight))
