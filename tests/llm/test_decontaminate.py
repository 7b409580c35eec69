import random
from collections import Counter

from pyspark.sql import functions as F

from simtally.llm.decontaminate import find_leaks


def similarity(a, b):
    grams = lambda w: Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) if len(w) >= 5 else Counter([tuple(w)])
    x, y = grams(a), grams(b)
    return sum((x & y).values()) / sum((x | y).values())


def test_finds_what_brute_force_finds(documents, spark):
    rng = random.Random(9)
    vocabulary = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "u", "an", "er")]
    some = lambda n: rng.choices(vocabulary, k=n)
    items = [some(rng.randint(12, 60)) for _ in range(30)] + [["two", "words"]]
    rows, planted = [], {}
    for i in range(120):
        text = some(rng.randint(0, 150))
        if i % 2:
            k = rng.randrange(30)
            copy = list(items[k])
            if i % 4 == 3:  # one changed word at the edge, or one more inside
                copy[0] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = copy
            planted[i] = k
        rows.append((i, rng.choice([" ", "\n ", "  "]).join(text).title()))
    odd = [(500, None), (501, " \t"), (502, "Two words"), (503, "say two words here please"), (504, " ".join(some(20_000) + items[3]))]
    docs = documents(rows + odd).withColumn("item_id", F.lit("clash")).withColumn("windows", F.lit(1))
    benchmark = spark.createDataFrame([(k, " ".join(w), 0) for k, w in enumerate(items)] + [(90, None, 0), (91, "", 0)], "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(docs, benchmark).collect()}
    want = {(502, 30): 1.0, (504, 3): 1.0}
    for i, text in rows:
        w = text.lower().split()
        for k, item in enumerate(items):
            if best := max((similarity(w[s : s + len(item)], item) for s in range(len(w) - len(item) + 1)), default=0):
                if best >= 0.8:
                    want[i, k] = best
    assert got == {key: sim for key, sim in want.items()}
    assert all((i, k) in got for i, k in planted.items() if i % 4 == 1)
    assert find_leaks(docs.limit(0), benchmark).count() == 0 and find_leaks(docs, benchmark.limit(0)).count() == 0


def test_changed_items_are_all_found(documents, spark):
    rng = random.Random(12)
    some = lambda n: ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n)]
    items, rows = [], []
    for i in range(900):
        item = some((15, 24, 400)[i % 3])
        copy = list(item)
        if i % 3 == 0:
            copy[0] = "changed"
        elif i % 3 == 1:  # as by quotation marks
            copy[0], copy[-1] = f'"{copy[0]}', f'{copy[-1]}"'
        else:  # one clause replaced
            copy[150:188] = some(38)
        assert similarity(copy, item) >= 0.8
        items.append((i, " ".join(item)))
        rows.append((i, " ".join(some(5) + copy + some(5))))
    found = find_leaks(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(900)]
