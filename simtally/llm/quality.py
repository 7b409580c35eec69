"""Document quality without quality labels.

Simple heuristics vote on every document or abstain.  Expectation
maximisation over the counts of their vote patterns estimates how often each
heuristic is right, and so how likely a document with given votes is good.
Those posteriors are the soft labels of a linear scorer on hashed words and
word shapes, which then scores every document, also where heuristics abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.llm.frames import hash_share, read_table, stored
from simtally.llm.linear import fit_hashed, row_means, sigmoid
from simtally.llm.textbytes import IS_BREAK, TO_LOWER, Hasher, Slice, map_slices, word_spans

FEATURES = 1 << 18
# The scorer is fitted to about this many documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 4_000
# The thresholds below are set so wide that a heuristic condemns no more than this share of good texts.
MOST_MISFIRES = 0.002

# Each heuristic measures one share of the text: at most the first figure is a vote for
# good, more than the second a vote for bad, anything between is no vote.  Each looks for
# another kind of defect, because votes are taken as independent.
HEURISTICS = {
    "symbols": (0.005, 0.03),  # bytes that are one of # $ % & * | < > { } [ ] = ~ ^
    "capitals": (0.15, 0.4),  # letters A-Z among letters
    "repeats": (0.05, 0.25),  # words that equal the word before
    "sentences": (0.0, 0.5),  # 1 if hardly any word or every other word ends a sentence; 0.3, no vote, if under 8 words
}

# Byte classes; bytes from 128 on belong to letters of other scripts.
IS_SYMBOL = np.isin(np.arange(256), list(b"#$%&*|<>{}[]=~^"))
IS_UPPER = np.isin(np.arange(256), np.arange(65, 91))
IS_LETTER = IS_UPPER | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 128)
IS_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
IS_STOP = np.isin(np.arange(256), list(b".!?"))
# The shape of a word: A for capitals, a for other letters, 0 for digits, signs as they are.
TO_SHAPE = np.where(IS_UPPER, 65, np.where(IS_LETTER, 97, np.where(IS_DIGIT, 48, np.where(IS_BREAK, 32, np.arange(256))))).astype(np.uint8)


def _look(docs: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Votes by document, and the hashed features of its words with the document of each."""
    n, data = len(docs.starts), docs.data
    starts, ends = word_spans(data)
    owner = docs.owner(starts)
    words = Hasher(TO_LOWER[data]).of(starts, ends)
    twice = np.zeros(len(words), bool)
    twice[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[docs.ends] - sums[docs.starts]

    length = np.maximum(docs.ends - docs.starts, 1)
    letters = total(IS_LETTER[data])
    stops, count = row_means(IS_STOP[data[ends - 1]], owner, n), np.bincount(owner, minlength=n)
    shares = {
        "symbols": total(IS_SYMBOL[data]) / length,
        "capitals": total(IS_UPPER[data]) / np.maximum(letters, 1),
        "repeats": row_means(twice, owner, n),
        "sentences": np.where(count < 8, 0.3, (stops < 0.01) | (stops > 0.5)),
    }
    votes = np.stack([np.where(shares[k] > bad, 0, np.where(shares[k] <= good, 1, -1)) for k, (good, bad) in HEURISTICS.items()], 1)
    # Runs of one class count once, so a shape such as "Aa," stands for many words.
    shape = TO_SHAPE[data]
    shape = shape[np.concatenate(([True], shape[1:] != shape[:-1]))]
    shapes = Hasher(shape).of(*word_spans(shape))
    marks = np.where(twice, np.uint64(1), np.uint64(2))
    features = np.concatenate([words, shapes, marks]) % np.uint64(FEATURES)
    return votes, features.astype(np.int32), np.tile(owner, 3)


def estimate_posteriors(
    patterns: np.ndarray, counts: np.ndarray, most_misfires: float = MOST_MISFIRES, rounds: int = 100
) -> np.ndarray:
    """Chance of "good" for every vote pattern, by expectation maximisation.

    Heuristics are taken as independent given the class; each has its own
    chance of every vote in each class.  In the good class the chance of a
    vote for bad is held at ``most_misfires`` or less: bad texts mostly have
    one defect each, and without that bound a frequent defect that no other
    heuristic confirms would pass for a trait of good texts.
    """
    posterior = np.where((patterns == 0).any(1), 0.2, 0.9)
    for _ in range(rounds):
        good, bad = counts * posterior, counts * (1 - posterior)
        log_odds = np.full(len(patterns), np.log(good.sum() + 1) - np.log(bad.sum() + 1))
        for votes in patterns.T:
            for value in (-1, 0, 1):
                hit = votes == value
                in_good, in_bad = ((x[hit].sum() + 1) / (x.sum() + 3) for x in (good, bad))
                if value == 0:
                    in_good = min(in_good, most_misfires)
                log_odds[hit] += np.log(in_good) - np.log(in_bad)
        posterior = sigmoid(log_odds)
    return posterior


def train_quality_model(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> np.ndarray | None:
    """Weights of the scorer for ``doc_id, text``; None for an empty table.

    Votes are counted over all documents.  Only the fit of the linear scorer
    uses a sample, of about ``training_documents``.
    """

    def vote(parts: Iterator[Slice]) -> Iterator[dict]:
        for docs in parts:
            yield {"doc_id": docs.column("doc_id"), "votes": list(_look(docs)[0])}

    voted = stored(map_slices(docs, vote, "doc_id long, votes array<int>"), "quality")
    # At most 3 ** len(HEURISTICS) rows, whatever the size of the table.
    seen = voted.groupBy("votes").count().collect()
    if not seen:
        return None
    patterns, counts = np.array([r.votes for r in seen]), np.array([r["count"] for r in seen], float)
    posterior = {tuple(p): q for p, q in zip(patterns.tolist(), estimate_posteriors(patterns, counts))}

    def describe(parts: Iterator[Slice]) -> Iterator[dict]:
        for docs in parts:
            votes, features, owner = _look(docs)
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(1, len(votes)))
            yield {"good": [posterior[tuple(v)] for v in votes.tolist()], "features": np.split(features[order], cuts)}

    chosen = hash_share("quality", F.col("doc_id")) <= training_documents / counts.sum()
    sample = map_slices(docs.where(chosen), describe, "good double, features array<int>").toArrow()
    if not len(sample):
        raise ValueError(f"none of {counts.sum():.0f} documents was chosen for training; ask for more than {training_documents}")
    lengths = sample["features"].combine_chunks().value_lengths().to_numpy()
    features = sample["features"].combine_chunks().flatten().to_numpy()
    return fit_hashed(features, np.repeat(np.arange(len(lengths)), lengths), sample["good"].to_numpy(), FEATURES)


def score_quality(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """One row per document: ``doc_id, score, keep``.

    ``score`` is the chance that the text is good, ``keep`` is true from 0.5
    on.  A null text counts as empty.  Repeated rows are each scored, other
    columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    weights = train_quality_model(docs, training_documents)

    def score(parts: Iterator[Slice]) -> Iterator[dict]:
        for docs in parts:
            _, features, owner = _look(docs)
            scores = sigmoid(row_means(weights[features], owner, len(docs.starts)) + weights[-1])
            yield {"doc_id": docs.column("doc_id"), "score": scores, "keep": scores >= 0.5}

    return map_slices(docs, score, "doc_id long, score double, keep boolean")


def quality_scores_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, source_dir, "documents"))
