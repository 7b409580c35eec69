"""Remove long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would need many times its size, so only
suffixes that can repeat are ordered.  Every window of ``LENGTH`` bytes has an
anchor: the 48 bytes in it whose hash is least.  Equal windows have equal
anchors at the same place, so windows are only compared under their anchor.

1. Anchors that occur once are dropped, and nearly all unrepeated text with them.
2. The windows of one anchor occurrence lie side by side.  Where the whole
   stretch occurs again, all of its windows do.
3. Elsewhere the windows of an anchor are put in suffix order.  The previous
   and next smaller position in that order give each window's longest previous
   factor; where the first copy goes too, its neighbours in the order suffice.
4. An anchor with very many different stretches is no task of its own: it is
   made longer, which deals its windows out in ranges, and steps 2 and 3 follow
   for the longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.llm.frames import read_table, stored
from simtally.llm.textbytes import Hasher, Slice, map_batches, map_slices, mix, runs, window_minima

LENGTH = 200
ANCHOR = 48
# Different stretches of one anchor that a single task puts in suffix order.
CROWD = 250
# How often a crowded anchor's windows are parted before they are compared again.
HALVINGS = 2


def find_anchors(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``anchor, stretch, doc_id, first, last, at``: each anchor with the windows it stands for.

    Those start at bytes ``first`` to ``last`` of the document; ``stretch``
    hashes all the bytes they cover and the anchor's place ``at`` among them.
    """

    def find(parts: Iterator[Slice]) -> Iterator[dict]:
        for docs in parts:
            hasher = Hasher(docs.data)
            grams = hasher.every(anchor)
            at = window_minima(grams, length - anchor + 1)
            start = np.arange(len(at))
            owner = docs.owner(start)
            inside = start + length <= docs.ends[owner]
            start, at, owner = start[inside], at[inside], owner[inside]
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])
            head = np.flatnonzero(new)
            first, last = start[head], start[np.append(head[1:], len(start))[: len(head)] - 1]
            at, owner = at[head], owner[head]
            stretch = mix(hasher.of(first, last + length) + (at - first).astype(np.uint64))
            begin = docs.starts[owner]
            yield {
                "anchor": grams[at].view(np.int64), "stretch": stretch.view(np.int64), "doc_id": docs.column("doc_id")[owner],
                "first": first - begin, "last": last - begin, "at": at - begin,
            }

    return map_slices(docs.select("doc_id", "text"), find, "anchor long, stretch long, doc_id long, first int, last int, at int")


def previous_factors(matches: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Which suffixes, listed in suffix order, have a match at a smaller position.

    ``matches[i]`` tells whether suffix i agrees with the one before it in the
    order over the length looked for.  The nearest smaller positions on either
    side have the longest matches, so no other suffix needs a look.
    """
    found = np.zeros(len(position), bool)
    for step in (1, -1):
        stack: list[int] = []  # rising positions that match up to here
        order = range(len(position)) if step == 1 else range(len(position) - 1, -1, -1)
        for i in order:
            link = bool(matches[i]) if step == 1 else bool(i + 1 < len(position) and matches[i + 1])
            if not link:
                stack = []  # what came before agrees with nothing from here on
            while stack and stack[-1] > position[i]:
                stack.pop()
            found[i] |= bool(stack) and stack[-1] < position[i]
            stack.append(position[i])
    return found


def compare_windows(stretches: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``doc_id, first, last``: repeated windows among stretches that share an anchor but differ.

    ``stretches`` has ``anchor, doc_id, first, at, text``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for group in runs(batches):
            group.sort(key=lambda row: row[:2])  # positions in the corpus: by document, then place
            # In suffix order equal windows are neighbours; the anchor's place tells apart what cannot be equal.
            suffixes = sorted(
                (text[i : i + length], at - first - i, k)
                for k, (_, first, at, text) in enumerate(group)
                for i in range(len(text) - length + 1)
            )
            matches = np.array([False] + [a[1] == b[1] and a[0] == b[0] for a, b in zip(suffixes, suffixes[1:])])
            offset, owner = np.array([s[1:] for s in suffixes]).T
            # The longest match anywhere is one of the two neighbours.
            hit = previous_factors(matches, owner) if keep_first else matches | np.append(matches[1:], False)
            owner, offset = owner[hit], offset[hit]
            start = np.array([row[2] for row in group])[owner] - offset
            order = np.lexsort((start, owner))
            owner, start = owner[order], start[order]
            new = np.ones(len(start), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)
            head = np.flatnonzero(new)
            last = start[np.append(head[1:], len(start))[: len(head)] - 1]
            yield {"doc_id": np.array([row[0] for row in group])[owner[head]], "first": start[head], "last": last}

    stretches = stretches.select("anchor", "doc_id", "first", "at", "text")
    return map_batches(stretches.repartition("anchor").sortWithinPartitions("anchor"), compare, "doc_id long, first int, last int")


def narrow_anchors(stretches: DataFrame, length: int) -> DataFrame:
    """The same windows under longer anchors, in the columns of ``stretches`` with ``stretch`` and ``last``.

    Windows that start well before their anchor also hold bytes in front of
    it, and the others hold bytes behind it.  Each of the ``HALVINGS`` halves
    the bytes left to fill and at most doubles the rows, and equal windows
    still have equal anchors.
    """

    def narrow(parts: Iterator[Slice]) -> Iterator[dict]:
        for part in parts:
            hasher = Hasher(part.data)
            doc_id, first, at, width = (part.column(c).astype(np.int64) for c in ("doc_id", "first", "at", "width"))
            shift, last = part.starts - first, first + part.ends - part.starts - length
            for _ in range(HALVINGS):
                half = (length - width + 1) // 2
                middle = at - half
                before = doc_id, shift, first, np.minimum(last, middle), middle, width + half
                behind = doc_id, shift, np.maximum(first, middle + 1), last, at, length - half + 1
                rows = np.array([np.concatenate(x) for x in zip(before, behind)])
                doc_id, shift, first, last, at, width = rows[:, rows[2] <= rows[3]]
            start, end = first + shift, last + shift + length
            yield {
                "anchor": hasher.of(at + shift, at + shift + width).view(np.int64),
                "stretch": mix(hasher.of(start, end) + (at - first).astype(np.uint64)).view(np.int64),
                "doc_id": doc_id, "first": first, "last": last, "at": at, "width": width,
                "text": [part.data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())],
            }

    schema = "anchor long, stretch long, doc_id long, first int, last int, at int, width int, text binary"
    return map_slices(stretches, narrow, schema)


def compare_stretches(anchors: DataFrame, keep_first: bool, crowd: int) -> tuple[DataFrame, DataFrame]:
    """What recurs as a whole, as ``doc_id, first, last``, and one of each kind of stretch that needs a closer look.

    The latter have the columns of ``anchors`` in ``rep``, and ``crowded``
    where their anchor has more than ``crowd`` kinds.
    """
    place = F.struct("doc_id", "first", *[c for c in anchors.columns if c not in ("anchor", "stretch", "doc_id", "first")])
    kinds = stored(anchors.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(place).alias("rep")), "repeated_spans")
    several = kinds.where("n > 1").select("anchor", "stretch", F.col("rep.doc_id").alias("rep_id"), F.col("rep.first").alias("rep_first"))
    whole = anchors.join(several, ["anchor", "stretch"])
    if keep_first:
        whole = whole.where("doc_id <> rep_id or first <> rep_first")
    # Stretches that differ under one anchor may still share some windows.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where(
        "kinds > 1" if keep_first else "kinds > 1 and least = 1"
    )
    cuts = kinds.join(mixed.select("anchor", (F.col("kinds") > crowd).alias("crowded")), "anchor")
    return whole.select("doc_id", "first", "last"), cuts.select("anchor", "rep", "crowded")


def repeated_windows(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, crowd: int = CROWD) -> DataFrame:
    """``doc_id, first, last``: starts of the windows to remove, as ranges.

    With ``keep_first`` the first occurrence, by document and place, stays.
    """
    anchors = find_anchors(docs, length)
    often = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    # Stored first, so that Spark can split the rows of a very frequent anchor in the join.
    anchors = stored(anchors.join(stored(often, "repeated_spans"), "anchor"), "repeated_spans")
    found, cuts = compare_stretches(anchors, keep_first, crowd)
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def stretches(crowded: bool) -> DataFrame:
        wanted = (
            cuts.where(F.col("crowded") == crowded)
            .groupBy("rep.doc_id").agg(F.collect_list(F.struct("anchor", "rep.first", "rep.last", "rep.at")).alias("cuts"))
        )
        texts = source.join(wanted, "doc_id").select("doc_id", "text", "cuts")
        return map_batches(texts, cut, "anchor long, doc_id long, first int, at int, width int, text binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for doc_id, text, cuts in zip(*(c.to_pylist() for c in batch.columns)):
                yield {
                    "anchor": [c["anchor"] for c in cuts], "doc_id": [doc_id] * len(cuts), "first": [c["first"] for c in cuts],
                    "at": [c["at"] for c in cuts], "width": [ANCHOR] * len(cuts),
                    "text": [text[c["first"] : c["last"] + length] for c in cuts],
                }

    found = found.union(compare_windows(stretches(False), length, keep_first))
    crowds = stored(stretches(True), "repeated_spans")
    # Anchors grow until they fill a window, and then only equal stretches share one.
    while not crowds.isEmpty():
        anchors = stored(narrow_anchors(crowds, length), "repeated_spans")
        whole, cuts = compare_stretches(anchors, keep_first, crowd)
        cuts = cuts.select("anchor", "rep.doc_id", "rep.first", "rep.at", "rep.width", "rep.text", "crowded")
        found = found.union(whole).union(compare_windows(cuts.where("not crowded"), length, keep_first))
        crowds = stored(cuts.where("crowded").drop("crowded"), "repeated_spans")
    return found


def remove_repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, crowd: int = CROWD) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, spans, kept``.

    Every byte inside a string of ``length`` bytes that also starts elsewhere,
    in this or another document, is removed; with ``keep_first`` only from the
    second occurrence on.  Strings are judged on the input and may overlap
    each other.  ``spans`` lists the removed runs as byte offsets and ``kept``
    joins the remaining bytes.  Texts are read as UTF-8 and null is empty.
    ``doc_id`` must be unique; other columns are ignored, and an empty table
    gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    windows = repeated_windows(docs, length, keep_first, crowd)
    # Many windows repeat for several reasons; each range counts once, and runs are merged per document.
    marks = windows.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("windows"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for doc_id, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                text, spans, kept, end = text or b"", [], [], 0
                for first, last in sorted((w["first"], w["last"] + length) for w in found or ()):
                    if spans and first <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], last)
                    else:
                        spans.append({"start": first, "end": last})
                for span in spans:
                    kept.append(text[end : span["start"]])
                    end = span["end"]
                kept = b"".join([*kept, text[end:]])
                yield {"doc_id": [doc_id], "n_bytes": [len(text)], "n_removed": [len(text) - len(kept)], "spans": [spans], "kept": [kept]}

    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(marks, "doc_id", "left")
    return map_batches(texts.select("doc_id", "text", "windows"), remove, schema)


def repeated_bytes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    cleaned = remove_repeated_spans(read_table(spark, source_dir, "documents"), keep_first=False)
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
