"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled, so token labels are derived first: a word
or word beginning that many toxic training documents share and clean ones
lack marks its tokens as toxic.  The field learns from those tokens how
hashed words, word beginnings and the label of the neighbour speak for a
toxic token.  Forward-backward marginals then give each token its chance of
being toxic; runs of likely tokens are the offending spans, and a small
logistic model turns a document's marginals into its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.llm.frames import hash_share, id_remainder, read_table
from simtally.llm.linear import fit_dense, sigmoid
from simtally.llm.textbytes import TO_LOWER, Hasher, Slice, map_slices, slices, word_spans

FEATURES = 1 << 20
# Byte lengths of word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6, 7)
# At most about this many labelled documents of either kind are used for training.
TRAINING_DOCUMENTS = 2_000
# A feature marks toxic tokens if this many toxic documents have it, and so many times the share of clean ones.
LEAST_DOCUMENTS = 5
LEAST_RATIO = 20.0
TRAINING_SLICE = 1 << 20

# Letters, and bytes from 128 on, which belong to letters of other scripts.
NOT_LETTER = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def _tokens(docs: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of each run of letters, and its features, one row per kind."""
    data = TO_LOWER[docs.data]
    starts, ends = word_spans(data, NOT_LETTER)
    hasher = Hasher(data)
    kinds = [hasher.of(starts, ends)]
    # A word shorter than the beginning stands for itself, as another feature.
    kinds += [hasher.of(starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in BEGINNINGS]
    return starts, ends, docs.owner(starts), (np.stack(kinds) % np.uint64(FEATURES)).astype(np.int32)


def _forward(step: np.ndarray) -> np.ndarray:
    """Row vectors ``v[t] = v[t-1] @ step[t]`` for 2x2 matrices, scaled to sum 1; ``v[-1]`` is (1, 1).

    The chain is cut into blocks that are multiplied side by side, then
    linked, so that numpy handles many tokens at a time.
    """
    n = step.shape[2]
    width = max(1, int(np.sqrt(n)))
    blocks = -(-n // width)
    padded = np.zeros((2, 2, blocks * width))
    padded[0, 0] = padded[1, 1] = 1
    padded[:, :, :n] = step
    m = np.ascontiguousarray(padded.reshape(2, 2, blocks, width).transpose(3, 0, 1, 2))
    product = np.zeros((2, 2, blocks))
    product[0, 0] = product[1, 1] = 1
    for t in range(width):
        product = product[:, 0, None] * m[t, 0] + product[:, 1, None] * m[t, 1]
        product /= product.sum((0, 1))
    v, carry = np.empty((2, blocks)), np.full(2, 0.5)
    for b in range(blocks):
        v[:, b] = carry
        carry = carry @ product[:, :, b]
        carry /= carry.sum()
    out = np.empty((width, 2, blocks))
    for t in range(width):
        v = v[0] * m[t, 0] + v[1] * m[t, 1]
        v /= v.sum(0)
        out[t] = v
    return out.transpose(1, 2, 0).reshape(2, -1)[:, :n]


def marginals(scores: np.ndarray, first: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 by token, and of both labels being 1 with the token before.

    ``scores`` are the log-odds each token speaks for label 1, ``first`` flags
    the tokens that begin a chain, and ``links`` are the log weights of a 1
    next to a 0 and of a 1 next to a 1.
    """
    if not len(scores):
        return np.zeros(0), np.zeros(0)
    own = np.exp(np.clip(scores, -30, 30))
    step = np.ones((2, 2, len(scores)))
    step[0, 1] = own * np.where(first, 1, np.exp(links[0]))
    step[1, 0] = np.where(first, 1, np.exp(links[0]))
    step[1, 1] = own * np.where(first, 1, np.exp(links[1]))
    ahead = _forward(step)
    behind = np.full((2, len(scores)), 0.5)
    # From the right the same recursion runs over transposed steps.
    behind[:, :-1] = _forward(step[:, :, :0:-1].transpose(1, 0, 2))[:, ::-1]
    both = ahead * behind
    pair = np.zeros(len(scores))
    joint = ahead[:, None, :-1] * step[:, :, 1:] * behind[None, :, 1:]
    pair[1:] = np.where(first[1:], 0, joint[1, 1] / joint.sum((0, 1)))
    return both[1] / both.sum(0), pair


def _begins(owner: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], owner[1:] != owner[:-1]))[: len(owner)]


class ToxicityModel:
    """Weights of the field's features, bias last, its links, and the document model."""

    def __init__(self, weights: np.ndarray, links: np.ndarray, document: np.ndarray):
        self.weights, self.links, self.document = weights, links, document

    def token_chances(self, features: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return marginals(self.weights[features].sum(0) + self.weights[-1], _begins(owner), self.links)[0]


def _document_features(chances: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Expected toxic tokens (on a log scale) and the highest chance of any, by document.

    Faint chances don't count, or those of a very long clean text would add up.
    """
    most = np.zeros(n)
    np.maximum.at(most, owner, chances)
    chances = np.where(chances > 0.1, chances, 0)
    return np.column_stack([np.log1p(np.bincount(owner, chances, n)), most])


def _derive_labels(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Toxic tokens of toxic documents, from how features spread over documents of either kind."""
    toxic_documents = sum(toxic.sum() for _, _, toxic in parts)
    clean_documents = sum((~toxic).sum() for _, _, toxic in parts)
    labels = [np.zeros(len(owner), bool) for _, owner, _ in parts]
    for kind in range(len(BEGINNINGS) + 1):
        bad, good = np.zeros((2, FEATURES), np.int32)
        for features, owner, toxic in parts:
            pairs = np.unique(owner * FEATURES + features[kind])
            in_toxic = toxic[pairs // FEATURES]
            np.add.at(bad, pairs[in_toxic] % FEATURES, 1)
            np.add.at(good, pairs[~in_toxic] % FEATURES, 1)
        marks = (bad >= LEAST_DOCUMENTS) & (bad / toxic_documents >= LEAST_RATIO * (good + 0.5) / (clean_documents + 1))
        for label, (features, owner, toxic) in zip(labels, parts):
            label |= marks[features[kind]] & toxic[owner]
    return labels


def fit_toxicity(texts: Iterator[Slice], rounds: int = 60) -> ToxicityModel:
    """Train on slices of documents with a column ``toxic``, one slice at a time so that memory stays small."""
    parts = []
    for docs in texts:
        _, _, owner, features = _tokens(docs)
        parts.append((features, owner, docs.column("toxic") == 1))
    labels = _derive_labels(parts)

    def links(one: np.ndarray, both: np.ndarray, first: np.ndarray) -> tuple[float, float]:
        """How many neighbours differ and how many are both 1."""
        inner = np.sum(one[~first]) + np.sum(one[:-1][~first[1:]])
        return inner - 2 * np.sum(both), np.sum(both)

    weights, mean, square = np.zeros((3, FEATURES + 3))
    weights[FEATURES] = -4.0
    for step in range(1, rounds + 1):
        slope = 0.1 * weights
        for (features, owner, _), label in zip(parts, labels):
            first = _begins(owner)
            joined = np.zeros(len(label))
            joined[1:] = label[1:] & label[:-1] & ~first[1:]
            chance, both = marginals(weights[features].sum(0) + weights[FEATURES], first, weights[-2:])
            for kind in features:
                np.add.at(slope, kind, chance - label)
            slope[FEATURES] += np.sum(chance - label)
            slope[-2:] += np.subtract(links(chance, both, first), links(label, joined, first))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
    model = ToxicityModel(weights[: FEATURES + 1].astype(np.float32), weights[-2:], np.zeros(3))
    found = [_document_features(model.token_chances(features, owner), owner, len(toxic)) for features, owner, toxic in parts]
    model.document = fit_dense(np.concatenate(found), np.concatenate([toxic for _, _, toxic in parts]).astype(float))
    return model


def train_toxicity_model(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel | None:
    """Fit the model to ``docs`` with the ``toxic`` column of ``labels``; None unless both kinds occur.

    The fit uses about ``training_documents`` of either kind, chosen by a
    hash of their id, so its size does not depend on the table's.  They are
    chosen among the labels alone: no other text is moved.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not (counts.get(0) and counts.get(1)):
        return None
    share = F.when(F.col("toxic") == 1, training_documents / counts[1]).otherwise(training_documents / counts[0])
    chosen = known.where(hash_share("toxicity", F.col("doc_id")) <= share)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()
    if len(pc.unique(sample["toxic"])) < 2:
        return None
    return fit_toxicity(slices(sample.to_batches(), TRAINING_SLICE))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """One row per document: ``doc_id, score, predicted, spans``.

    ``score`` is the chance that the document is toxic and ``predicted`` is 1
    from 0.5 on.  ``spans`` lists the offending stretches of the text as
    character offsets ``start, end``.  A null or empty text has no spans and
    the score of a text without toxic tokens; without a model every score is
    0.  Repeated rows are each scored and other columns ignored.
    """

    def score(parts: Iterator[Slice]) -> Iterator[dict]:
        for docs in parts:
            n = len(docs.starts)
            scores, spans = np.zeros(n), [[] for _ in range(n)]
            if model:
                starts, ends, owner, features = _tokens(docs)
                chances = model.token_chances(features, owner)
                scores = sigmoid(_document_features(chances, owner, n) @ model.document[:-1] + model.document[-1])
                hit = np.flatnonzero(chances >= 0.5)
                if len(hit):
                    # Bytes 128 to 191 continue a character.
                    chars = np.concatenate(([0], np.cumsum((docs.data & 192) != 128)))
                    new = np.concatenate(([True], (np.diff(hit) > 1) | (owner[hit[1:]] != owner[hit[:-1]])))
                    last = np.append(np.flatnonzero(new)[1:] - 1, len(hit) - 1)
                    for a, b in zip(hit[new], hit[last]):
                        zero = chars[docs.starts[owner[a]]]
                        spans[owner[a]].append({"start": int(chars[starts[a]] - zero), "end": int(chars[ends[b]] - zero)})
            yield {"doc_id": docs.column("doc_id"), "score": scores, "predicted": (scores >= 0.5).astype(np.int32), "spans": spans}

    schema = "doc_id long, score double, predicted int, spans array<struct<start: long, end: long>>"
    return map_slices(docs.select("doc_id", "text"), score, schema, limit=1 << 19)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels outside the held-out fifth."""
    return labels.where(id_remainder(F.col("doc_id"), 5) != 0)


def toxicity_scores_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs = read_table(spark, source_dir, "documents")
    model = train_toxicity_model(docs, training_labels(read_table(spark, source_dir, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted", "spans"
    )
