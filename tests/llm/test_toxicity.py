import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from simtally.llm.toxicity import marginals, score_toxicity, train_toxicity_model

# Words made up for the test; the second list plays the toxic ones.
CLEAN = ["river", "stone", "garden", "letter", "window", "morning", "quiet", "bridge", "market", "paper"]
BAD = ["grumph", "snorkle", "blarghish"]


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    scores, links = rng.normal(size=9), np.array([-0.7, 1.3])
    first = np.zeros(9, bool)
    first[[0, 4, 5]] = True
    total, ones, pairs = 0.0, np.zeros(9), np.zeros(9)
    for labels in itertools.product((0, 1), repeat=9):
        y = np.array(labels)
        weight = scores @ y
        for t in range(1, 9):
            if not first[t]:
                weight += links[1] * (y[t] and y[t - 1]) + links[0] * (y[t] != y[t - 1])
        weight = np.exp(weight)
        total += weight
        ones += weight * y
        pairs[1:] += weight * (y[1:] & y[:-1] & ~first[1:])
    one, pair = marginals(scores, first, links)
    assert np.allclose(one, ones / total) and np.allclose(pair, pairs / total)
    assert len(marginals(scores[:0], first[:0], links)[0]) == 0


def test_held_out_documents_and_spans(documents, spark):
    rng = random.Random(4)

    def text(toxic):
        words = rng.choices(CLEAN, k=rng.randint(5, 60))
        for _ in range(toxic * rng.randint(1, 4)):
            words.insert(rng.randint(0, len(words)), rng.choice(BAD))
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(500)]
    labelled = spark.createDataFrame(rows + [(999, None, 0), (998, "x", None)], "doc_id long, text string, toxic int")
    model = train_toxicity_model(labelled, labelled.where("doc_id < 300 or doc_id > 900"))
    got = {r.doc_id: r for r in score_toxicity(labelled.withColumn("score", F.lit("clash")), model).collect()}
    assert len(got) == 502
    assert sum(got[i].predicted == toxic for i, _, toxic in rows[300:]) >= 0.98 * 200
    odd = documents([(1, None), (2, ""), (3, "é – grumph, river"), (4, "river " * 60_000), (4, "12 34")])
    found = sorted((r.doc_id, r.predicted, [tuple(s) for s in r.spans]) for r in score_toxicity(odd, model).collect())
    assert found == [(1, 0, []), (2, 0, []), (3, 1, [(4, 10)]), (4, 0, []), (4, 0, [])]


def test_without_both_kinds_there_is_no_model(documents, spark):
    labelled = spark.createDataFrame([(1, "a", 0)], "doc_id long, text string, toxic int")
    assert train_toxicity_model(labelled, labelled) is None
    elsewhere = spark.createDataFrame([(1, 0), (7, 1)], "doc_id long, toxic int")
    assert train_toxicity_model(labelled, elsewhere) is None
    assert score_toxicity(documents([(1, "a")]), None).collect()[0].score == 0
    assert score_toxicity(documents([]), None).count() == 0


def test_the_sample_keeps_its_size(spark, monkeypatch):
    """Of many labels about as many documents of either kind are chosen, each time the same."""
    sizes = []
    monkeypatch.setattr("simtally.llm.toxicity.fit_toxicity", lambda parts: sizes.append(sum(len(p.starts) for p in parts)))
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), (F.col("id") % 50 == 0).cast("int").alias("toxic"))
    for _ in range(2):
        train_toxicity_model(docs, docs, training_documents=500)
    assert 900 < sizes[0] == sizes[1] < 1100
