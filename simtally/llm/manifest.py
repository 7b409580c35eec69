"""Merkle manifest of a table of documents: one root digest, and for each row a proof that leads to it.

A document's leaf is the digest of its columns.  The leaves of a source, in
the order of their ids, are hashed in runs of three until one digest is
left, the source's subroot; the subroots, in the order of their sources,
give the root in the same way.

A leaf's place, written in base three, says where it hangs.  Nodes are
grouped by all digits but the last, then by all but the last two, and so on,
each group nesting the nodes below it.  Six digits make a block of at most
729 nodes, the most that one row ever holds; the blocks' digests are the
nodes of the next round.  On the way back each block is opened from its top,
and every node inherits the path above it.

- Null columns have a mark of their own.  A null source comes first.
- Rows with equal ids are leaves of their own, in the order of their digests.
- An empty table gives no rows.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simtally.llm.frames import id_remainder, read_table, stored

RUN = 3
DIGITS = 6
BLOCK = RUN**DIGITS

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and itself, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, counted from 0 within each ``tree``, and ``size``, the rows of the tree.

    Rows are sorted across the cluster, so one tree may span many tasks; a
    row's place is its position in its partition, shifted by the rows before.
    """
    ordered = stored(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)),
        "manifest",
    )
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
        .select(
            "tree", "part", F.sum("n").over(tree).alias("size"),
            (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        )
    )
    return ordered.join(shifts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _nodes_at(level: int) -> Column:
    """Nodes of the whole tree at a level above its ``size`` lowest ones."""
    return F.ceil(F.col("size") / F.lit(RUN**level))


def roll_up(nodes: DataFrame) -> DataFrame:
    """Nest the nodes of each block: ``tree, block, size, node``.

    ``nodes`` has ``tree, size, place, digest`` and ``item``, whatever the
    node stands for.
    """
    digits = [f"digit{i}" for i in range(DIGITS)]
    held = nodes.select(
        "tree", "size", F.expr(f"place div {BLOCK}").alias("block"),
        *[F.expr(f"cast(place div {RUN**i} % {RUN} as tinyint)").alias(d) for i, d in enumerate(digits)],
        F.struct("digest", "item").alias("node"),
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        inner = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "node"))).alias("inner")
        joined = F.array_join(F.col("inner.node.digest"), "")
        # A node that is alone in its tree is the tree's root already.
        digest = F.when(_nodes_at(level) > 1, F.sha2(joined, 256)).otherwise(joined)
        rest = ["tree", "size", "block", *digits[level + 1 :]]
        held = held.groupBy(*rest).agg(inner).select(*rest, F.struct(digest.alias("digest"), "inner").alias("node"))
    return held


def grow(nodes: DataFrame) -> list[DataFrame]:
    """Stored blocks of every round, the last of which has one block per tree."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    rounds = [stored(roll_up(nodes), "manifest")]
    while largest > BLOCK:
        largest = -(-largest // BLOCK)
        tops = rounds[-1].select(
            "tree", F.ceil(F.col("size") / F.lit(BLOCK)).alias("size"), F.col("block").alias("place"),
            F.col("node.digest").alias("digest"), F.struct("block").alias("item"),
        )
        rounds.append(stored(roll_up(tops), "manifest"))
    return rounds


def open_blocks(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """One row per node of the blocks: its ``tree, digest, item``, ``roots`` and ``steps`` up to the root.

    ``above`` has the ``roots`` and ``steps`` of each block's top.  A block and
    its row of ``above`` meet as a group of two.
    """
    pairs = blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "block").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("size", "node", "roots", "steps")]
    )

    def below(alone: Column) -> Callable[[Column], Column]:
        def children(top: Column) -> Column:
            digests = top["node"]["inner"]["node"]["digest"]

            def inherit(child: Column, at: Column) -> Column:
                step = F.struct(
                    F.array_join(F.slice(digests, 1, at), "").alias("before"),
                    F.array_join(F.slice(digests, at + 2, RUN), "").alias("after"),
                )
                steps = F.when(alone, top["steps"]).otherwise(F.concat(F.array(step), top["steps"]))
                return F.struct(child["node"].alias("node"), steps.alias("steps"))

            return F.transform(top["node"]["inner"], inherit)

        return children

    opened = pairs.select("tree", "size", "roots", F.array(F.struct("node", "steps")).alias("tops"))
    for level in reversed(range(DIGITS)):
        tops = F.flatten(F.transform("tops", below(_nodes_at(level) == 1)))
        opened = opened.select("tree", "size", "roots", tops.alias("tops"))
    return opened.select("tree", "roots", F.explode("tops").alias("top")).select(
        "tree", "roots", F.col("top.node.digest").alias("digest"), F.col("top.node.item").alias("item"),
        F.col("top.steps").alias("steps"),
    )


def prove(leaves: DataFrame) -> DataFrame:
    """A proof for each leaf: ``item, leaf, subroot, root, steps``.

    ``leaves`` has ``tree, doc_id, leaf`` and ``item``, a struct of whatever
    the caller wants back.  ``steps`` lists, from the leaf upwards, the
    digests that stand before and after the path's node in its run.
    """
    leaf_rounds = grow(placed(leaves, "doc_id", "leaf").withColumnRenamed("leaf", "digest"))
    subroots = leaf_rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("node.digest").alias("digest"))
    root_rounds = grow(placed(subroots, "name").withColumn("item", F.struct("name")))

    above = root_rounds[-1].select(
        "tree", "block", F.struct(F.col("node.digest").alias("root"), F.lit(None).cast("string").alias("subroot")).alias("roots"),
        F.array().cast(STEPS).alias("steps"),
    )
    for blocks in reversed(root_rounds[1:]):
        above = open_blocks(blocks, above).select("tree", F.col("item.block").alias("block"), "roots", "steps")
    above = open_blocks(root_rounds[0], above).select(
        F.col("item.name").alias("tree"), F.lit(0).cast("long").alias("block"),
        F.struct("roots.root", F.col("digest").alias("subroot")).alias("roots"), "steps",
    )
    for blocks in reversed(leaf_rounds[1:]):
        above = open_blocks(blocks, above).select("tree", F.col("item.block").alias("block"), "roots", "steps")
    return open_blocks(leaf_rounds[0], above).select("item", F.col("digest").alias("leaf"), "roots.subroot", "roots.root", "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the digests beside its path lead to."""
    return F.aggregate(steps, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def tree_name(source: Column) -> Column:
    """A name for each source, the null one included, that sorts as the sources do."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def audit_copy(docs: DataFrame, copied: DataFrame | Column) -> DataFrame:
    """Prove every document and check a copy of its text against the root of the original table.

    ``copied`` is the text as the copy holds it.  Returns ``doc_id, leaf,
    subroot, root, proof_sha256, folded_root, verified`` and ``steps``:
    ``folded_root`` is what the copy's leaf leads to, and ``verified`` tells
    whether that is the root.
    """
    copy_leaf = leaf_digest(*[F.col(c) for c in COLUMNS[:-1]], copied)
    leaves = stored(
        docs.select(*COLUMNS).select(
            tree_name(F.col("source")).alias("tree"), "doc_id", leaf_digest(*map(F.col, COLUMNS)).alias("leaf"),
            F.when(~copied.eqNullSafe(F.col("text")), copy_leaf).alias("copy_leaf"),
        ),
        "manifest",
    )
    proofs = prove(leaves.select("tree", "doc_id", "leaf", F.struct("doc_id", "copy_leaf").alias("item")))
    beside = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    return proofs.select(
        "item.doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
        fold(F.coalesce("item.copy_leaf", "leaf"), F.col("steps")).alias("folded_root"), "steps",
    ).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"), "steps",
    )


def copy_audit_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit a copy of ``documents`` in which every other text has lost its line feeds."""
    docs = read_table(spark, source_dir, "documents")
    copied = F.when(id_remainder(F.col("doc_id"), 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return audit_copy(docs, copied).drop("steps")
