"""Phrase counts and scores equal a plain count and the reference SQL."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from simtally.llm.phrases import COLLOCATIONS_SQL, PLACES, PhraseTrie, chunks, collocations, collocations_query, count_phrases


def plain_counts(rows):
    counts = Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        counts[lang or "und", ""] += 0
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ""] += len(words)
            for length in (1, 2, 3):
                for i in range(len(words) - length + 1):
                    counts[lang or "und", " ".join(words[i : i + length])] += 1
    return {key: n for key, n in counts.items() if n}


# Invented words in which pairs and triples repeat.
TEXTS = [
    ("en", "New York is new. York new York\tCity! ÀB àb Àb"), ("en", None), ("en", ""), (None, "a b c a b c a b"),
    ("de", "x" * 50 + " y, " + "x" * 50 + " y"), ("en", "new york city; new york city\nnew york"), ("de", " . , ; "), ("en", "\x1cone two\x00 three"),
]


@pytest.mark.parametrize(("trie_phrases", "least"), [(1, 1), (10, 7), (1000, 1)])
def test_counts_equal_a_plain_count(spark, trie_phrases, least):
    df = spark.createDataFrame([(lang, text, 1) for lang, text in TEXTS * 3], "lang string, text string, n long")
    got = {(r.lang, r.phrase): r.a for r in count_phrases(df, least=least, trie_phrases=trie_phrases).collect()}
    assert got == {key: n for key, n in plain_counts(TEXTS * 3).items() if n >= least or not key[1]}


ALL_FREQUENT = np.full(PLACES // 8, 255, np.uint8)


def spilled(trie):
    got = Counter()
    for run in trie.spill():
        for phrase, n in zip(run["phrase"], run["n"]):
            got[(phrase if isinstance(phrase, bytes) else phrase.as_py()).decode()] += int(n)
    return got


def expected(texts, length):
    counts = plain_counts([("en", t) for t in texts])
    return {phrase: n for (_, phrase), n in counts.items() if len(phrase.split(" ")) == length or length == 1 and not phrase}


@pytest.mark.parametrize("length", [2, 3])
def test_burst_tables_count_the_same(length):
    trie = PhraseTrie("en", length, ALL_FREQUENT, burst=5)
    text = " ".join(f"the w{i} v{i % 3} . the w1" for i in range(40))
    trie.add(text.encode())
    trie.add(text.encode())
    assert trie.opened
    assert spilled(trie) == expected([text] * 2, length)


@pytest.mark.parametrize("length", [1, 2, 3])
def test_long_texts_are_counted_in_chunks(monkeypatch, length):
    monkeypatch.setattr("simtally.llm.phrases.CHUNK_BYTES", 40)
    texts = ["one two three. " * 30 + "no end here " * 20, "", "last", "x " * 60, "y" * 100 + " y"]
    trie, cut = PhraseTrie("en", length, ALL_FREQUENT), 0
    for chunk, seen in chunks([t.encode() for t in texts], length - 1):
        trie.add(chunk, seen)
        cut += 1
    assert cut > 10
    assert spilled(trie) == expected(texts, length)


def test_equals_reference_sql(spark, data_root):
    for folder in ("sf0.001", "odd"):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_root}/{folder}/documents.parquet')")
        expected = con.sql(COLLOCATIONS_SQL).fetchall()
        got = collocations_query(spark, f"{data_root}/{folder}")
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == sorted(expected)
        assert expected


def test_large_counts_stay_exact(spark):
    """Squares of these counts pass 64 bits."""
    expr = "cast((1000000 * cast(a as decimal(16)) * cast(a as decimal(16))) div (cast(l as decimal(19)) * cast(r as decimal(19))) as long)"
    a, l, r = 7_000_000_000_001, 9_000_000_000_007, 8_000_000_000_009
    got = spark.createDataFrame([(a, l, r)], "a long, l long, r long").selectExpr(f"{expr} as score").first().score
    assert got == 1_000_000 * a * a // (l * r)


def test_an_empty_table_gives_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
