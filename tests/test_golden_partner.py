"""Hand-worked partner cases: exact and fallback lookups, last row wins, matrices."""

from __future__ import annotations

import datetime as dt

import pytest

from simtally.operators.aggregate import expand_counts
from simtally.plans.partner import dynamic_matrix, fixed_matrix, partner_counts

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def counts(spark):
    # Invented partner rows: a fallback id, a repeated master key, a null
    # country on an exact hit and an id missing from the history.
    feed = spark.createDataFrame(
        [("1001",), ("10029",), ("1003",), ("1004",), ("1005",), ("2006",), ("10079",)], "ICCID string"
    )
    master = spark.createDataFrame(
        [
            (1, "1001", "Peru"), (2, "1002", "Ghana"), (3, "1003", "Chile"), (4, "1003", " India "),
            (5, "1004", "Japan"), (6, "1007", "Mexico"), (7, "2006", None), (8, "200", "China"),
        ],
        "seq long, sim_no string, country string",
    )
    history = spark.createDataFrame(
        [
            ("1001", T(2024, 12, 15)), ("1001", T(2025, 3, 1)), ("10029", T(2025, 3, 1)),
            ("1003", T(2025, 3, 2)), ("1004", T(2025, 3, 4)), ("1005", T(2025, 3, 2)),
            ("2006", T(2025, 3, 2)), ("1007", T(2025, 3, 1)),
        ],
        "sim_no string, activation_date timestamp_ntz",
    )
    return partner_counts(feed, master, history).cache()


@pytest.fixture(scope="module")
def detail(counts):
    return expand_counts(counts)


def test_detail(detail):
    got = sorted((tuple(r) for r in detail.collect()), key=lambda r: (r[0], str(r[1])))
    assert got == [
        ("1001", D(2024, 12, 15), "Peru"),
        ("1001", D(2025, 3, 1), "Peru"),
        ("10029", D(2025, 3, 1), "Ghana"),
        ("1003", D(2025, 3, 2), "India"),
        ("1004", D(2025, 3, 4), "Japan"),
        ("1005", D(2025, 3, 2), "Unknown"),
        ("10079", None, "Mexico"),
        ("2006", D(2025, 3, 2), "Unknown"),
    ]


def test_fixed_matrix(counts):
    m = fixed_matrix(counts, ["Peru", "Ghana", "India", "Mexico", "Peru"])
    assert m.columns == ["ga_date", "Peru", "Ghana", "India", "Mexico", "Unknown", "grand_total", "is_total"]
    got = sorted((tuple(r) for r in m.collect()), key=lambda r: (r[-1], str(r[0])))
    assert got == [
        (D(2024, 12, 15), 1, None, None, None, None, 1, False),
        (D(2025, 3, 1), 1, 1, None, None, None, 2, False),
        (D(2025, 3, 2), None, None, 1, None, 2, 3, False),
        (D(2025, 3, 4), None, None, None, None, None, 0, False),
        (None, 2, 1, 1, 0, 2, 6, True),
    ]


def test_dynamic_matrix(counts):
    m = dynamic_matrix(counts)
    assert m.columns == ["ga_date", "Ghana", "India", "Japan", "Mexico", "Peru", "Unknown", "grand_total", "is_total"]
    got = sorted((tuple(r) for r in m.collect()), key=lambda r: (r[-1], str(r[0])))
    assert got == [
        (D(2024, 12, 15), None, None, None, None, 1, None, 1, False),
        (D(2025, 3, 1), 1, None, None, None, 1, None, 2, False),
        (D(2025, 3, 2), None, 1, None, None, None, 2, 3, False),
        (D(2025, 3, 4), None, None, 1, None, None, None, 1, False),
        (None, 1, 1, 1, 0, 2, 2, 7, True),
    ]


def test_hot_sim_repeats_multiply(spark):
    # Invented rows: one SIM three times in the feed and five times on one
    # day of the history, beside an ordinary SIM.
    feed = spark.createDataFrame([("77",), ("77",), ("077",), ("55",)], "SIM_NO string")
    master = spark.createDataFrame([(1, "77", "Laos"), (2, "55", "Peru")], "seq long, sim_no string, country string")
    history = spark.createDataFrame(
        [("77", T(2025, 3, 1))] * 5 + [("77", T(2025, 3, 2)), ("55", T(2025, 3, 2))],
        "sim_no string, activation_date timestamp_ntz",
    )
    counts = partner_counts(feed, master, history)
    got = sorted(tuple(r) for r in expand_counts(counts).collect())
    assert got == sorted([("77", D(2025, 3, 1), "Laos")] * 15 + [("77", D(2025, 3, 2), "Laos")] * 3
                         + [("55", D(2025, 3, 2), "Peru")])


def test_expand_counts_spreads_large_counts(spark):
    counts = spark.createDataFrame([("a", 7), ("b", 1), ("c", 0), ("d", 250_001)], "k string, n bigint")
    small = expand_counts(counts.where("k != 'd'"), chunk_rows=2)
    assert sorted(r[0] for r in small.collect()) == ["a"] * 7 + ["b"]
    big = expand_counts(counts.where("k = 'd'"), chunk_rows=100_000)
    per_task = big.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(per_task) == 250_001
    assert sum(1 for n in per_task if n) >= 2
