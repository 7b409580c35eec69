import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from simtally.llm.repeated_spans import remove_repeated_spans, repeated_windows


def brute_force(rows, length, keep_first):
    texts = sorted((i, (t or "").encode()) for i, t in rows)
    count = Counter(t[s : s + length] for _, t in texts for s in range(len(t) - length + 1))
    seen, out = set(), {}
    for i, t in texts:
        gone = [False] * len(t)
        for s in range(len(t) - length + 1):
            window = t[s : s + length]
            if window in seen if keep_first else count[window] > 1:
                gone[s : s + length] = [True] * length
            seen.add(window)
        out[i] = bytes(b for b, g in zip(t, gone) if not g)
    return out


@pytest.mark.parametrize("crowd", [250, 1])
@pytest.mark.parametrize("keep_first", [True, False])
def test_equals_brute_force(documents, keep_first, crowd):
    rng = random.Random(7)
    some = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [some(rng.randint(150, 700)) for _ in range(6)]
    rows = []
    for i in range(60):
        text = some(rng.randint(0, 500))
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(passages)
            a = rng.randint(0, 60)
            text += passage[a : len(passage) - rng.randint(0, 60)] + some(rng.randint(0, 90))
        rows.append((i * 13 % 61, text))
    rows += [(100, None), (101, ""), (102, "ab" * 300), (103, "x" * 199), (104, "x" * 201), (105, passages[0]), (106, passages[0]), (107, passages[0])]
    docs = documents(rows).withColumn("first", F.lit("clash")).withColumn("anchor", F.lit("clash"))
    got = {r.doc_id: r for r in remove_repeated_spans(docs, keep_first=keep_first, crowd=crowd).collect()}
    want = brute_force(rows, 200, keep_first)
    assert {i: bytes(r.kept) for i, r in got.items()} == want
    for i, text in rows:
        data = (text or "").encode()
        assert got[i].n_bytes == len(data) and got[i].n_removed == len(data) - len(want[i]) == sum(s.end - s.start for s in got[i].spans)


def test_a_passage_in_many_documents_gives_ranges_not_windows(documents):
    rng = random.Random(3)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = some(300)
    rows = [(i, some(200) + passage + some(200)) for i in range(40)]
    found = repeated_windows(documents(rows), keep_first=False, crowd=10).distinct().collect()
    starts = {i: set() for i, _ in rows}
    for r in found:
        starts[r.doc_id].update(range(r.first, r.last + 1))
    assert all(set(range(200, 301)) <= s for s in starts.values())
    assert len(found) <= 12 * len(rows)


def test_empty_table(documents):
    assert remove_repeated_spans(documents([])).count() == 0
