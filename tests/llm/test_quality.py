import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from simtally.llm.frames import hash_share
from simtally.llm.quality import estimate_posteriors, score_quality


def test_em_finds_the_accurate_labellers():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.7
    votes = np.stack([np.where(rng.random(20_000) < a, truth, ~truth) for a in (0.95, 0.9, 0.85, 0.6)], 1).astype(int)
    votes[rng.random(votes.shape) < 0.2] = -1
    patterns, where, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior = estimate_posteriors(patterns, counts.astype(float), most_misfires=0.5)
    right = ((posterior[where.ravel()] >= 0.5) == truth).mean()
    majority = np.where((votes == 1).sum(1) == (votes == 0).sum(1), 0.5, ((votes == 1).sum(1) > (votes == 0).sum(1)) == truth).mean()
    assert right > 0.93 and right > majority


def test_scores_documents_without_labels(documents):
    rng = random.Random(5)
    words = ["river", "stone", "garden", "letter", "window", "morning", "quiet", "bridge", "market", "paper"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."
    junk = lambda n: rng.choice([
        " ".join(rng.choice(words) + "%%%" for _ in range(n)), " | ".join(rng.choice(words) for _ in range(n)), " ".join([rng.choice(words)] * n),
    ])
    rows = [(i, prose(rng.randint(8, 80)) if i % 4 else junk(rng.randint(8, 80))) for i in range(600)]
    odd = [(1000, None), (1001, ""), (1002, "word"), (1003, prose(30_000))]
    docs = documents(rows + odd).withColumn("tokens", F.lit(1)).withColumn("label", F.lit(1))
    got = {r.doc_id: r for r in score_quality(docs).collect()}
    assert len(got) == len(rows) + len(odd)
    assert sum(got[i].keep == bool(i % 4) for i, _ in rows) / len(rows) > 0.97
    assert got[1003].keep and all(0 <= r.score <= 1 for r in got.values())
    assert score_quality(docs.limit(0)).count() == 0


def test_a_tiny_share_still_gives_a_sample(spark):
    """A table of four billion rows asks for a share below one millionth."""
    share = hash_share("quality", F.col("id"))
    rows = spark.range(40_000_000)
    assert 2 <= rows.where(share <= 5e-7).count() <= 50
    low, high = rows.agg(F.min(share), F.max(share)).first()
    assert 0 <= low < 1e-6 and 1 - 1e-6 < high <= 1


def test_an_empty_sample_is_refused(documents):
    with pytest.raises(ValueError, match="none of 3 documents"):
        score_quality(documents([(1, "a"), (2, "b"), (3, "c")]), training_documents=0).count()
