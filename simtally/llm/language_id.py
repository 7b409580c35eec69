"""Language identification by prediction by partial matching.

Every language has a context tree over bytes: how often each byte followed
the one or two before it.  A byte costs ``-log2 p`` bits under the longest
context that has seen it; each context that hasn't adds the cost of its
escape.  The statistics are frozen after training, so the code length of a
text is a sum of table entries, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.llm.frames import id_remainder, read_table
from simtally.llm.textbytes import Slice, map_slices

# Bytes with a symbol of their own; all rarer ones share the last symbol.
SYMBOLS = 128
# Contexts rarer than this share of a language's bytes are left out, so a tree has at most a million entries.
RAREST = 1e-6
BREAK = 10


def _triples(docs: Slice) -> np.ndarray:
    """Each byte with the two before it as one number; a document begins after line feeds."""
    before = np.concatenate((np.full(2, BREAK, np.uint32), docs.data.astype(np.uint32)))
    one, two = before[1:-1].copy(), before[:-2].copy()
    two[docs.starts] = BREAK
    two[np.minimum(docs.starts + 1, len(two) - 1)] = BREAK
    return (two << 16) | (one << 8) | before[2:]


def count_contexts(docs: DataFrame) -> DataFrame:
    """``lang, triple, n`` over all of ``lang, text``; each task adds up before it writes."""

    def count(parts: Iterator[Slice]) -> Iterator[dict]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(pieces: list) -> tuple[np.ndarray, np.ndarray]:
            keys, where = np.unique(np.concatenate([k for k, _ in pieces]), return_inverse=True)
            return keys, np.bincount(where, np.concatenate([n for _, n in pieces])).astype(np.int64)

        for docs in parts:
            triples, langs = _triples(docs), docs.column("lang")
            for lang in set(langs):
                texts = [triples[docs.starts[i] : docs.ends[i]] for i in np.flatnonzero(langs == lang)]
                pieces = held.setdefault(lang, [])
                pieces.append(np.unique(np.concatenate(texts), return_counts=True))
                if len(pieces) == 64:
                    pieces[:] = [merged(pieces)]
        for lang, pieces in held.items():
            keys, n = merged(pieces)
            yield {"lang": [lang] * len(keys), "triple": keys.astype(np.int32), "n": n}

    return map_slices(docs, count, "lang string, triple int, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each symbol after each pair of symbols, from counts ``[before, last, symbol]``."""
    bits = np.full(counts.shape[-1], np.log2(counts.shape[-1]))
    for seen in (counts.sum((0, 1)), counts.sum(0), counts):
        total = seen.sum(-1, keepdims=True)
        kinds = (seen > 0).sum(-1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            known = np.log2(total + kinds) - np.log2(seen)
            escape = np.where(total > 0, np.log2(total + kinds) - np.log2(kinds), 0.0)
        bits = np.where(seen > 0, known, escape + bits)
    return bits


class LanguageModel:
    """Frozen statistics of all learned languages: ``bits[triple of symbols, language]``."""

    def __init__(self, counts: list[tuple[str, int, int]]):
        self.langs = sorted({lang for lang, _, _ in counts})
        number = {lang: i for i, lang in enumerate(self.langs)}
        lang = np.array([number[r[0]] for r in counts], np.int64)
        triple, n = np.array([[r[1], r[2]] for r in counts], np.int64).reshape(-1, 2).T
        use = np.bincount(triple & 255, n, 256)
        own = [b for b in np.argsort(-use, kind="stable")[: SYMBOLS - 1] if use[b] > 0]
        self.symbol = np.full(256, len(own), np.int64)
        self.symbol[own] = np.arange(len(own))
        self.size = size = len(own) + 1
        at = self.places(triple >> 16, (triple >> 8) & 255, triple & 255)
        self.bits = np.empty((size**3, len(self.langs)), np.float32)
        for i in range(len(self.langs)):
            tree = np.bincount(at[lang == i], n[lang == i], size**3)
            self.bits[:, i] = code_lengths(tree.reshape(size, size, size)).ravel()

    def places(self, two: np.ndarray, one: np.ndarray, byte: np.ndarray) -> np.ndarray:
        return (self.symbol[two] * self.size + self.symbol[one]) * self.size + self.symbol[byte]

    def code_lengths(self, docs: Slice) -> np.ndarray:
        """Bits of each document under each language."""
        triples = _triples(docs)
        bits = self.bits[self.places(triples >> 16, (triples >> 8) & 255, triples & 255)]
        # The line feed after each document keeps every stretch non-empty; it is not counted.
        bits[docs.ends] = 0
        return np.add.reduceat(bits, docs.starts, axis=0, dtype=np.float64)


def train_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Learn from every row of ``lang, text`` with a language; None if there is none."""
    counts = count_contexts(labelled.where("lang is not null").select("lang", "text"))
    totals = {r.lang: r.total for r in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    least = F.create_map(*[F.lit(x) for lang, total in totals.items() for x in (lang, float(total * RAREST))]) if totals else None
    rows = counts.where(F.col("n") >= least[F.col("lang")]).collect() if totals else []
    return LanguageModel([tuple(r) for r in rows]) if rows else None


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score``.

    ``score`` is the chance of the language given the text, all languages
    being equally likely before.  A text that is null, empty or without any
    letter gets ``und`` and 0, as does every text without a model.  Repeated
    rows are each judged and other columns ignored.
    """
    langs = np.array([*(model.langs if model else []), "und"], object)

    def identify(parts: Iterator[Slice]) -> Iterator[dict]:
        for docs in parts:
            best, score = np.full(len(docs.starts), len(langs) - 1), np.zeros(len(docs.starts))
            if model:
                bits = model.code_lengths(docs)
                # Nearly all texts show a letter in their first bytes.
                known = np.array([
                    has_letter(docs.data[s : min(s + 64, e)].tobytes()) or has_letter(docs.data[s:e].tobytes())
                    for s, e in zip(docs.starts, docs.ends)
                ])
                odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
                best = np.where(known, bits.argmin(1), best)
                score = np.where(known, odds.max(1) / odds.sum(1), 0.0)
            yield {"doc_id": docs.column("doc_id"), "lang_pred": langs[best], "score": score}

    return map_slices(docs.select("doc_id", "text"), identify, "doc_id long, lang_pred string, score double")


def languages_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, source_dir, "documents")
    model = train_language_model(docs.where(id_remainder(F.col("doc_id"), 4) != 2))
    return identify_languages(docs, model).select(
        "doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score"
    )
