"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash.  A source takes the documents whose hash
lies below its threshold, so raising a budget only adds documents.  The
threshold is found from histograms: words are summed by source and leading
hash bits, the bucket in which the budget is reached is located by a running
sum over those few buckets, and only that boundary bucket is summed again by
the next bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simtally.llm.frames import WORD_PATTERN, read_table, stored

BITS_PER_LEVEL = 10
LEVELS = 4


def source_targets(sizes: DataFrame, weights: list[int], max_repeats: int) -> DataFrame:
    """Words each source should give: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``).  Sources in
    code-point order, null last, take ``weights`` in turn and share the sum
    of all sizes.  No target exceeds ``max_repeats`` times its source; what
    is cut off is shared again by weight.  That ends at one common level
    L with ``target = min(max_repeats * source_size, L * weight)``, found here by running
    sums over the sources ordered by the level at which each is full.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    full = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(
        full.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        sizes.withColumn("place", F.row_number().over(ordered) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * max_repeats)
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", level)
        # The first source that its level does not fill sets the common level.
        .withColumn(
            "common",
            F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(everything)["level"],
        )
        .select(
            "source",
            "source_size",
            F.least(F.col("most").cast("double"), F.col("common") * F.col("weight")).alias("target"),
        )
    )


def _prefix(level: int) -> Column:
    """The leading bits of a hash that name its bucket at ``level`` (1 is coarsest)."""
    return F.shiftrightunsigned(F.col("hash"), 64 - BITS_PER_LEVEL * level)


def hash_thresholds(items: DataFrame, budgets: DataFrame) -> DataFrame:
    """The hash prefix up to which each source is taken once more: ``source_key, below``.

    ``items`` has ``source_key, hash, size``; ``budgets`` has
    ``source_key, budget``.  After ``LEVELS`` rounds a bucket spans one part
    in 2**40 of the hashes, so it holds single documents; the boundary
    document is taken when that brings the sum nearer to the budget.
    """
    state = budgets.select(
        "source_key",
        F.col("budget").cast("double").alias("left"),
        F.lit(0).cast("long").alias("bucket"),
        F.lit(0).cast("long").alias("edge_words"),
    )
    for level in range(1, LEVELS + 1):
        rows = items.join(state, "source_key")
        if level > 1:
            rows = rows.where(_prefix(level - 1) == F.col("bucket"))
        sums = rows.groupBy("source_key", _prefix(level).alias("next")).agg(
            F.sum("size").alias("words"), F.first("left").alias("left")
        )
        running = Window.partitionBy("source_key").orderBy("next")
        sums = sums.withColumn("through", F.sum("words").over(running))
        # The first bucket in which the running sum reaches the budget.
        reached = F.min(F.when(F.col("through") >= F.col("left"), F.struct("next", "through", "words")))
        edges = sums.groupBy("source_key").agg(reached.alias("edge"), F.sum("words").alias("all"))
        finer = F.shiftleft("bucket", BITS_PER_LEVEL)
        past = F.shiftleft(F.col("bucket") + 1, BITS_PER_LEVEL)
        state = stored(
            state.join(edges, "source_key", "left").select(
                "source_key",
                (F.col("left") - F.coalesce(F.col("edge.through") - F.col("edge.words"), F.col("all"), F.lit(0))).alias("left"),
                # No edge: the budget takes all rows there are, or there are none.
                F.coalesce(F.col("edge.next"), F.when(F.col("all").isNull(), finer).otherwise(past)).alias("bucket"),
                F.coalesce(F.col("edge.words"), F.lit(0)).cast("long").alias("edge_words"),
            ),
            "mixing",
        )
    take_edge = F.when(F.col("left") * 2 >= F.col("edge_words"), 1).otherwise(0)
    return state.select("source_key", (F.col("bucket") + take_edge).alias("below"))


def mix_sources(
    docs: DataFrame, weights: list[int] | None = None, max_repeats: int = 3
) -> DataFrame:
    """How often each document enters the mix: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` counts the text's words (0 for a null or blank text), and
    ``taken`` is ``size * copies``.  A source with target 2.3 times its size
    takes every document twice and three tenths of them, by words, a third
    time.  Ties on the hash (rows that repeat a ``doc_id``) are taken or
    left together.  Other columns of ``docs`` are ignored, and an empty
    table gives an empty result.  The result depends on the rows alone.
    """
    weights = weights or [1, 2, 3]
    items = stored(
        docs.select(
            F.col("doc_id"),
            F.col("source"),
            # A null source is a source of its own; the key keeps it apart from every text.
            F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"),
            F.xxhash64(F.lit("mix"), F.col("doc_id")).alias("hash"),
            F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        ),
        "mixing",
    )
    sizes = items.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(
        source_targets(sizes, weights, max_repeats)
        .withColumn("source_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .drop("source"),
        "mixing",
    )
    budgets = targets.select("source_key", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    below = hash_thresholds(items, budgets)
    copies = F.col("whole") + F.when((_prefix(LEVELS) < F.col("below")) & (F.col("whole") < max_repeats), 1).otherwise(0)
    return (
        items.join(targets, "source_key")
        .join(below, "source_key")
        .withColumn("copies", copies.cast("int"))
        .select(
            "doc_id", "source", "size", "source_size", "target", "copies",
            (F.col("size") * F.col("copies")).alias("taken"),
        )
    )


def mix_documents_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that a mix of all sources takes."""
    mixed = mix_sources(read_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
