"""Prepare a training corpus from a table of documents, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents that
go on.  ``run`` writes every stage's result below the shared folder and reads
it back, so a lost executor costs at most one stage's work.

- Null and empty texts are documents like any other: the first of them stays.
- Rows that share a ``doc_id`` share their fate, and each stays one row.
- Very long texts pass through every stage whole.
- Other columns go along unchanged, whatever their names; only the last stage
  replaces a column named ``copies``.
- An empty table gives an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.llm.decontaminate import find_leaks
from simtally.llm.exact_dedup import mark_exact_copies
from simtally.llm.frames import read_table, stored
from simtally.llm.jaccard_join import group_similar
from simtally.llm.mixing import mix_sources
from simtally.llm.toxicity import score_toxicity, train_toxicity_model, training_labels


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = train_toxicity_model(docs, training_labels(read_table(spark, source_dir, "labels")))
    rejected = score_toxicity(docs, model).where("predicted = 1").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each distinct text."""
    dropped = mark_exact_copies(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    dropped = group_similar(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    # Written first, so that Spark sees how few they are and leaves the documents where they lie.
    leaks = stored(find_leaks(docs, read_table(spark, source_dir, "benchmark")).select("doc_id").distinct(), "corpus/leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents of the mix; ``copies`` says how often each one is to be read."""
    columns = [c for c in docs.columns if c.lower() != "copies"]
    mixed = mix_sources(docs).where("copies > 0").groupBy("doc_id", "source").agg(F.max("copies").alias("copies"))
    same = docs["doc_id"].eqNullSafe(mixed["doc_id"]) & docs["source"].eqNullSafe(mixed["source"])
    return docs.join(mixed, same).select(*[docs[c] for c in columns], mixed["copies"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_by_weight),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus/{name}")
    return docs
