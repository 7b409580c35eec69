"""Each stage of the pipeline removes what it should and nothing else."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copies string, `Key` int"


def test_stages_keep_clean_documents(spark, sf001):
    before = spark.read.parquet(f"{sf001}/documents.parquet")
    after = corpus_pipeline.run(spark, sf001)
    assert after.columns == [*before.columns, "copies"]
    kept = {r.doc_id for r in after.collect()}
    texts = {r.doc_id: r.text for r in before.collect()}
    assert kept <= set(texts) and len(kept) > len(texts) / 2
    assert len({texts[i] for i in kept}) == len(kept)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Invented prose with toxic, copied and leaked documents planted among it, and odd rows."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    clean = {i: prose(80) for i in range(400)}
    toxic = {i: f"{prose(20)} grumph {prose(20)} grumph snorkle {prose(5)}" for i in range(1000, 1100)}
    item = prose(40)
    near = clean[7].split()
    near[40] = "changed"
    planted = {2000: clean[5], 2001: " ".join(near), 2002: f"{prose(30)} {item} {prose(30)}", 2003: None, 2004: "", 2005: prose(60_000)}
    rows = [(i, t, "en", f"s{i % 3}", 0, "mine", 1) for i, t in (clean | toxic | planted).items()]
    rows += [rows[0], (3000, "no source at all", None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("planted"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 1000)) for i in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_planted_documents_go_stage_by_stage(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, planted)
        assert left.columns == docs.columns
        gone[name] = {r.doc_id for r in docs.collect()} - {r.doc_id for r in left.collect()}
        docs = corpus_pipeline.stored(left, "corpus/test")
    assert gone["toxicity"] == set(range(1000, 1100))
    # Of equal texts the last stays, and an empty text equals a missing one.
    assert gone["exact_dedup"] == {5, 2003}
    assert gone["near_dedup"] == {2001}
    assert gone["decontamination"] == {2002}
    mixed = corpus_pipeline.mix_by_weight(spark, docs, planted)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "Key", "copies"]
    rows = mixed.groupBy("doc_id").agg(F.count("*").alias("n")).collect()
    assert {r.doc_id: r.n for r in rows if r.n > 1} in ({}, {0: 2})


def test_an_empty_table_gives_an_empty_corpus(spark, planted, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{planted}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
