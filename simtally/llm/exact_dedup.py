"""Exact deduplication with an extendible-hash index kept in shared files.

The index has one entry per distinct text.  A directory maps the leading
bits of an entry's 64-bit key to a bucket.  It starts with one bucket;
while a bucket is overfull the directory doubles and the bucket splits on
one more bit.  A bucket is therefore a range of keys, and one task owns it:
it chains the entries whose keys collide and writes the range, sorted, as
its part of the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simtally.llm.frames import read_table, stored

BUCKET_ENTRIES = 100_000
MAX_DEPTH = 40


def _slot(depth: int):
    """The directory slot of a key: its leading ``depth`` bits."""
    return F.shiftrightunsigned(F.col("key"), 64 - depth) if depth else F.lit(0).cast("long")


def build_directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> list[tuple[int, int]]:
    """Buckets as ``(depth, slot)``, none with more than ``bucket_entries`` distinct keys.

    One small sum per doubling, over the overfull buckets alone.  Only counts
    of buckets reach the driver: one number per ``bucket_entries`` texts.
    Entries with one key cannot be split and stay together as a chain.
    """
    keys = entries.select("key").distinct()
    buckets: list[tuple[int, int]] = []
    overfull, depth = [0], 0
    total = keys.count()
    if total <= bucket_entries:
        return [(0, 0)]
    # Hashes spread evenly, so no bucket fits before this depth.
    first = max(1, (total // (2 * bucket_entries)).bit_length())
    while overfull and depth < MAX_DEPTH:
        deeper = max(first, depth + 1)
        rows = keys if depth == 0 else keys.where(_slot(depth).isin(overfull))
        counts = dict(rows.groupBy(_slot(deeper).alias("slot")).count().collect())
        children = [(slot << (deeper - depth)) + i for slot in overfull for i in range(1 << (deeper - depth))]
        overfull = [s for s in children if counts.get(s, 0) > bucket_entries]
        depth = deeper
        buckets += [(depth, s) for s in children if counts.get(s, 0) <= bucket_entries]
    return buckets + [(depth, s) for s in overfull]


def build_index(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The index of all texts: ``bucket, key, chain, text_sha256, n_bytes, keep_id, group_size``.

    Grouping on the text itself compares bytes, so two texts with one key
    stay two entries; copies are combined before the shuffle, however many
    there are.  ``chain`` numbers the entries that share a key.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    entries = stored(
        docs.select(F.xxhash64(text).alias("key"), text.alias("text"), "doc_id")
        .groupBy("key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(
            "key", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
            F.octet_length("text").cast("long").alias("n_bytes"), "keep_id", "group_size",
        ),
        "exact_dedup",
    )
    buckets = build_directory(entries, bucket_entries)
    depth = max(d for d, _ in buckets)
    # Every slot of the doubled directory points to its bucket, named by the first of its slots.
    directory = docs.sparkSession.createDataFrame(
        [(d, s) for d, s in buckets], "depth int, first long"
    ).select(
        F.explode(F.expr(f"sequence(shiftleft(first, {depth} - depth), shiftleft(first + 1, {depth} - depth) - 1)")).alias("slot"),
        F.expr(f"shiftleft(first, {depth} - depth)").alias("bucket"),
    )
    chained = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    owned = (
        entries.withColumn("slot", _slot(depth))
        .join(directory, "slot")
        .repartition(F.col("bucket"))
        .withColumn("chain", F.row_number().over(chained))
        .select("bucket", "key", "chain", "text_sha256", "n_bytes", "keep_id", "group_size")
    )
    return stored(owned, "exact_dedup")


def mark_exact_copies(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their bytes are; a null text counts as empty.  Of
    equal texts the largest ``doc_id`` stays.  Rows that repeat both text
    and ``doc_id`` count as copies and are all marked as kept, because
    nothing tells them apart.  Other columns are ignored; an empty table
    gives an empty result.
    """
    index = build_index(docs, bucket_entries).select("key", "text_sha256", "keep_id", "group_size")
    text = F.coalesce(F.col("text"), F.lit(""))
    return (
        docs.select("doc_id", F.xxhash64(text).alias("key"), F.sha2(text.cast("binary"), 256).alias("text_sha256"))
        .join(index, ["key", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def exact_copies_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return mark_exact_copies(read_table(spark, source_dir, "documents"))
