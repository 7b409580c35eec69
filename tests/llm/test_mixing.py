import random

import pytest
from pyspark.sql import functions as F

from simtally.llm.mixing import mix_sources


def shared(sizes, weights, most):
    """Targets by handing out the rest again and again."""
    target = dict.fromkeys(sizes, 0.0)
    open_, rest = set(sizes), float(sum(sizes.values()))
    while rest > 1e-9 and open_:
        level = rest / sum(weights[s] for s in open_)
        rest = 0.0
        for s in list(open_):
            target[s] += level * weights[s]
            if target[s] >= most * sizes[s]:
                rest += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.remove(s)
    return target


def test_targets_and_taken_words(documents):
    rng = random.Random(3)
    counts = {"a": 900, "b": 400, "é": 30, "z": 300, None: 200}
    rows = [(s, " ".join(["w"] * rng.randint(0, 60))) for s, n in counts.items() for _ in range(n)]
    docs = documents([(i, t, "en", s) for i, (s, t) in enumerate(rows)]).withColumn("size", F.lit("clash"))
    got = mix_sources(docs).collect()
    sizes = {s: sum(len(t.split()) for x, t in rows if x == s) for s in counts}
    weights = dict(zip(sorted(counts, key=lambda s: (s is None, s or "")), [1, 2, 3, 1, 2]))
    want = shared(sizes, weights, 3)
    assert len(got) == len(rows)
    for s in counts:
        mine = [r for r in got if r.source == s]
        assert {r.source_size for r in mine} == {sizes[s]}
        assert mine[0].target == pytest.approx(want[s])
        assert abs(sum(r.taken for r in mine) - want[s]) <= 30
        assert all(0 <= r.taken <= 3 * r.size for r in mine)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)


def test_odd_tables(documents):
    assert mix_sources(documents([])).count() == 0
    got = mix_sources(documents([(1, None), (2, ""), (3, " \t")])).collect()
    assert [(r.size, r.taken, r.target) for r in got] == [(0, 0, 0.0)] * 3
    [one] = mix_sources(documents([(1, "five words make one document")])).collect()
    assert (one.taken, one.target) == (5, 5.0)
