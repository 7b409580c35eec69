"""Find benchmark items that occur in documents, copied whole or slightly changed.

Documents are read through windows as long as the items.  A window is placed
wherever a document shares a five-word shingle with an item, where the
shingle's place in the item says; any other window has similarity 0 to it.
Items of which a document lacks too many shingles are dropped, and the
windows of the others are compared exactly by their weighted shingles, so no
item is lost to an estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.llm.frames import likely_among, lower_ascii, read_table, stored

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8


def words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased."""
    return F.filter(F.split(lower_ascii(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def shingles(column: str) -> Column:
    """Hashes of the five-word shingles of a column of words, in order; fewer words make one shingle."""
    # The outer transform binds the words once for all shingles.
    return F.expr(
        f"""transform(array({column}), w -> CASE
            WHEN size(w) >= {SHINGLE_WORDS} THEN
                transform(sequence(1, size(w) - {SHINGLE_WORDS - 1}), i -> xxhash64(slice(w, i, {SHINGLE_WORDS})))
            WHEN size(w) > 0 THEN array(xxhash64(w))
            ELSE array() END)[0]"""
    )


def weighted_similarity(left: str, right: str) -> Column:
    """Shared weight of two shingle lists over their joint weight; a shingle weighs as often as it occurs."""
    return F.expr(
        f"""transform(array(aggregate(array_distinct({left}), 0, (sum, s) -> sum +
            least(size(filter({left}, x -> x = s)), size(filter({right}, x -> x = s))))),
            shared -> shared / (size({left}) + size({right}) - shared))[0]"""
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, similarity, first_word, n_words``.

    One row per document and item, for the window most like the item:
    ``n_words`` words from word ``first_word`` (from 0) on.  Null and blank
    texts, on either side, match nothing.  An item of fewer than five words
    matches only a document that consists of it.  Rows that repeat a
    ``doc_id`` are one document.  Other columns are ignored and empty tables
    give an empty result.
    """
    items = stored(
        benchmark.select("item_id", words(F.col("text")).alias("item_words"))
        .where(F.size("item_words") > 0)
        .select("item_id", F.size("item_words").alias("item_size"), shingles("item_words").alias("item_shingles")),
        "decontaminate",
    )
    anchors = items.select(
        "item_id", "item_size", F.size("item_shingles").alias("weight"), F.posexplode("item_shingles").alias("place", "shingle")
    )
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    starts = stored(
        texts.select("doc_id", F.posexplode(shingles("words")).alias("at", "shingle"))
        .join(anchors, "shingle")
        .groupBy("doc_id", "item_id", "item_size", "weight")
        .agg(
            F.collect_set("place").alias("places"),
            F.collect_set(F.greatest(F.col("at") - F.col("place"), F.lit(0))).alias("first_words"),
        )
        # The joint weight is at least the item's own, so a window can't be similar enough with fewer shingles.
        .where(F.size("places") >= least_similarity * F.col("weight") - 1e-6)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "item_size", "first_words")).alias("found")),
        "decontaminate",
    )
    compared = (
        likely_among(docs.select("doc_id", "text"), starts)
        .join(starts, "doc_id")
        .select("doc_id", words(F.col("text")).alias("words"), "found")
        .select("doc_id", "words", F.inline("found"))
        .select("doc_id", "words", "item_id", "item_size", F.explode("first_words").alias("first_word"))
        .select("doc_id", "item_id", "first_word", F.expr("slice(words, first_word + 1, item_size)").alias("window_words"))
        .where(F.size("window_words") > 0)
        .select("doc_id", "item_id", "first_word", F.size("window_words").alias("n_words"), shingles("window_words").alias("window_shingles"))
        .join(items.select("item_id", "item_shingles"), "item_id")
        .withColumn("similarity", weighted_similarity("window_shingles", "item_shingles"))
        .where(F.col("similarity") >= least_similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), "n_words"))
    return (
        compared.groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"), "best.n_words")
    )


def benchmark_leaks_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
