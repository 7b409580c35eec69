import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from simtally.llm.language_id import LanguageModel, identify_languages, train_language_model
from simtally.llm.textbytes import slices

SYLLABLES = {"aa": ["tha", "ing", "er", "on"], "bb": ["ção", "los", "que", "er"], "cc": ["sch", "ung", "ein", "er"]}


def made_up(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_code_length_by_hand(documents):
    """The same sum, byte by byte, from counts held in dictionaries."""
    training, text = ["abracadabra", "cabbage"], "abacus bag"
    model = train_language_model(documents([(i, t) for i, t in enumerate(training)]))
    orders = [Counter(), Counter(), Counter()]
    for t in training:
        data = b"\n\n" + t.encode()
        for i in range(2, len(data)):
            for k in range(3):
                orders[k][data[i - k : i + 1]] += 1
    symbol = {b: i for i, b in enumerate({x[-1] for x in orders[0]})}
    # A byte never seen in training shares one symbol with all others of its kind.
    merge = lambda data: bytes(b if b in symbol else 0 for b in data)
    total = 0.0
    data = b"\n\n" + text.encode()
    for i in range(2, len(data)):
        for k in (2, 1, 0, -1):
            if k < 0:
                total += math.log2(len(symbol) + 1)
                break
            context, gram = merge(data[i - k : i]), merge(data[i - k : i + 1])
            after = {merge(g): n for g, n in orders[k].items() if merge(g[:-1]) == context}
            seen, kinds = sum(after.values()), len(after)
            if gram in after:
                total -= math.log2(after[gram] / (seen + kinds))
                break
            if seen:
                total -= math.log2(kinds / (seen + kinds))
    [part] = slices([pa.RecordBatch.from_pydict({"text": [text]})])
    assert isinstance(model, LanguageModel)
    assert model.code_lengths(part)[0][0] == pytest.approx(total, rel=1e-5)


def test_held_out_accuracy_and_odd_texts(documents):
    rng = random.Random(2)
    rows = [(i, made_up(rng, lang, rng.randint(3, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = documents([*rows, (900, "no language", None)]).withColumn("score", F.lit("clash"))
    model = train_language_model(docs.where("doc_id % 3 > 0 or doc_id < 90"))
    assert model.langs == ["aa", "bb", "cc"]
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    held = [r for r in rows if r[0] % 3 == 0 and r[0] >= 90]
    assert sum(got[i].lang_pred == lang for i, _, lang in held) >= 0.97 * len(held)
    odd = documents([(1, None), (2, ""), (3, "12 — 34!"), (4, "é"), (5, "." * 5000 + "x"), (6, made_up(rng, "bb", 90_000)), (6, None)])
    preds = sorted((r.doc_id, r.lang_pred, r.score) for r in identify_languages(odd, model).collect())
    assert [p[1] == "und" for p in preds] == [True, True, True, False, False, False, True]
    assert all(0 <= p[2] <= 1 for p in preds) and ("bb" in [p[1] for p in preds if p[0] == 6])


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "text", None)])
    assert train_language_model(docs) is None and train_language_model(documents([])) is None
    assert [tuple(r) for r in identify_languages(docs, None).collect()] == [(1, "und", 0.0)]
