"""Merkle proofs equal those of a plain recursive version, on made-up rows."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from simtally.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, tree string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    shown = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in shown])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of some digests and the steps of each."""
    steps = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [list(range(i, min(i + 3, len(nodes)))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for leaf in members[at]:
                    steps[leaf].append(("".join(nodes[i] for i in run if i < at), "".join(nodes[i] for i in run if i > at)))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [sha(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], steps


def expected(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        mine = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0], leaf_of(*r[:5])))
        trees.append((mine, *climb([leaf_of(*r[:5]) for r in mine])))
    root, upper = climb([t[1] for t in trees])
    out = []
    for (mine, subroot, steps), above in zip(trees, upper):
        for row, path in zip(mine, steps):
            path = path + above
            text = row[1]
            if zlib.crc32(str(row[0]).encode()) % 2 == 0 and text is not None:
                text = text.replace("\n", "")
            digest = leaf_of(row[0], text, *row[2:5])
            for before, after in path:
                digest = sha(before, digest, after)
            out.append((row[0], leaf_of(*row[:5]), subroot, root, sha(*[b + a for b, a in path]), digest, digest == root))
    return sorted(out)


def audited(df):
    copied = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    return manifest.audit_copy(df, copied.otherwise(F.col("text")))


def made_up(n, sources):
    rows = []
    for i in range(n):
        text = None if i % 11 == 5 else "" if i % 11 == 6 else f"line {i}\nand é more" if i % 3 else f"one line {i}"
        rows.append((i * 7 - 20, text, None if i % 5 == 0 else "en", sources[i * i % len(sources)], None if i % 7 == 0 else i, 1, "x"))
    return rows


@pytest.mark.parametrize(("n", "sources"), [(1, ["a"]), (4, ["a"]), (120, [None, "", "b", "é", "a", "a", "a"])])
def test_equals_a_plain_version(spark, n, sources):
    rows = made_up(n, sources)
    got = audited(spark.createDataFrame(rows, SCHEMA)).drop("steps")
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_several_rounds_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "DIGITS", 2)
    monkeypatch.setattr(manifest, "BLOCK", 9)
    rows = made_up(200, [f"s{i}" for i in range(12)] + ["big"] * 30)
    rows += rows[:3]  # repeated rows are leaves of their own
    got = audited(spark.createDataFrame(rows, SCHEMA)).drop("steps")
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert audited(spark.createDataFrame([], SCHEMA)).count() == 0


def test_steps_lead_from_the_leaf_to_the_root(spark):
    for row in audited(spark.createDataFrame(made_up(30, ["a", "b"]), SCHEMA)).collect():
        digest = row.leaf
        for step in row.steps:
            digest = sha(step.before, digest, step.after)
        assert digest == row.root


def test_the_query_proves_every_document(spark, sf001):
    got = manifest.copy_audit_query(spark, sf001)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars").collect()
    assert sorted(map(tuple, got.collect())) == expected([tuple(r) for r in docs])
