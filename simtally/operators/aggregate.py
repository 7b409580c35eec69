"""Counts, period alignment, total rows and ordering of the comparison tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simtally.functions import gap, pct_change
from simtally.session import shuffle_partitions


def count_by(df: DataFrame, key: str | Column, name: str = "count", weight: str | None = None,
             alias: str | None = None) -> DataFrame:
    """Rows (or the sum of ``weight``) per non-null key; null keys are dropped."""
    k = F.col(key) if isinstance(key, str) else key
    out_name = alias or (key if isinstance(key, str) else "key")
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    return (
        df.select(k.alias(out_name), *([F.col(weight)] if weight else []))
        .where(F.col(out_name).isNotNull())
        .groupBy(out_name)
        .agg(measure.cast("bigint").alias(name))
    )


def with_total(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key``, ``columns`` and ``is_total``: the rows of ``df`` plus one total row.

    ``df`` holds one row per key.  Body and total come from one ``rollup``
    over ``df``, so the plan that produces ``df`` runs once (a separate total
    aggregation would run it a second time).  A zero seed row makes the total
    row exist, with zeros, when ``df`` is empty; the seed's own body group is
    dropped.
    """
    key_type = df.schema[key].dataType
    body = df.select(key, *[F.col(c).cast("bigint").alias(c) for c in columns], F.lit(False).alias("_seed"))
    seed = df.sparkSession.range(1).select(
        F.lit(None).cast(key_type).alias(key), *[F.lit(0).cast("bigint").alias(c) for c in columns],
        F.lit(True).alias("_seed"),
    )
    rolled = body.unionByName(seed).rollup(key).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in columns],
        F.grouping_id().alias("_level"),
        F.min("_seed").alias("_only_seed"),
    )
    is_total = F.col("_level") == F.lit(1)
    return rolled.where(is_total | ~F.col("_only_seed")).select(
        F.when(~is_total, F.col(key)).alias(key), *columns, is_total.alias("is_total")
    )


def total_ratio(df: DataFrame, gap_col: str, base_col: str, out: str = "pct_change") -> DataFrame:
    """Percentage recomputed from the (summed) gap and base of each row."""
    return df.withColumn(out, pct_change(gap_col, base_col))


def sort_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows from 1 in the given order.

    Used on small report tables (one row per country or day); the window has
    no partition because the numbering is global.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def yoy_table(aligned: DataFrame, key: str) -> DataFrame:
    """The gap and change columns of a table already holding ``key``, ``current_count`` and ``prior_count``."""
    aligned = aligned.withColumn("gap", gap("current_count", "prior_count"))
    table = with_total(aligned, key, ["current_count", "prior_count", "gap"])
    table = total_ratio(table, "gap", "prior_count")
    table = sort_position(table, [F.col("is_total"), F.col("gap"), F.col(key)])
    return table.select(key, "current_count", "prior_count", "gap", "pct_change", "is_total", "position")


def daily_table(aligned: DataFrame, key: str = "day") -> DataFrame:
    """The daily comparison of a table already holding ``key``, ``current_count`` and ``prior_count``."""
    aligned = aligned.withColumn("diff", gap("current_count", "prior_count"))
    table = with_total(aligned, key, ["current_count", "prior_count", "diff"])
    return table.select(key, "current_count", "prior_count", "diff", "is_total")


# Rows re-created by one task from one count: larger counts are cut into
# chunks of this size, and the chunks are spread over tasks before expanding.
EXPAND_CHUNK_ROWS = 100_000


def expand_counts(counts: DataFrame, weight: str = "n", chunk_rows: int = EXPAND_CHUNK_ROWS) -> DataFrame:
    """One row per unit of ``weight``: the rows that ``counts`` counted, without ``weight``.

    Counts are cut into chunks of at most ``chunk_rows`` and the chunks are
    hash-partitioned over ``spark.sql.shuffle.partitions`` tasks before they
    are expanded, so one key holding a large share of the rows is re-created
    by many tasks, not one.  Rows with a
    zero or null count produce nothing.
    """
    cols = [c for c in counts.columns if c != weight]
    w = F.col(weight).cast("bigint")
    last_chunk = F.floor((w - F.lit(1)) / F.lit(chunk_rows)).cast("bigint")
    chunks = counts.where(w > 0).select(
        *cols, w.alias("_w"), F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)).alias("_chunk")
    )
    # An explicit partition count: adaptive execution would otherwise merge
    # the few small chunk rows into one task before they are expanded.
    spread = chunks.repartition(shuffle_partitions(counts.sparkSession), *[F.col(c) for c in cols], F.col("_chunk"))
    size = F.least(F.lit(chunk_rows).cast("bigint"), F.col("_w") - F.col("_chunk") * F.lit(chunk_rows))
    return spread.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_i")).drop("_i")
