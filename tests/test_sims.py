"""Stored SIM tables join where they lie, and ids with one typing error find their master."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from simtally.plans.sims import stock_by_country, stock_tables, suggest_ids
from simtally.sources.sim_store import open_store, write_store

T = dt.datetime
# Invented SIMs: 1 has two countries, 2 is in the segment, 3 was never activated.
MASTER = [("01", "France", "x"), ("1", " France ", "y"), ("1", "Spain", "x"), ("2", None, "TLSVCAS"), ("3", "Spain", None), ("0", "Italy", None)]
HISTORY = [("1", T(2026, 3, 1, 8)), ("1", T(2026, 3, 1, 9)), ("2", T(2026, 4, 1)), ("3", None), (None, T(2026, 5, 1)), ("77", T(2026, 5, 1))]


@pytest.fixture
def tables(spark):
    master = spark.createDataFrame(MASTER, "sim_no string, country string, group_name string")
    history = spark.createDataFrame(HISTORY, "sim_no string, activation_date timestamp_ntz")
    partner = spark.createDataFrame([(1, "771", "Peru"), (2, "77", "Chile"), (3, "88", "Peru")], "seq long, sim_no string, country string")
    visits = spark.createDataFrame([("7712", T(2026, 1, 1)), ("771", T(2025, 1, 1)), ("8", T(2026, 1, 2))], "sim_no string, activation_date timestamp_ntz")
    return stock_tables("eu", master, history, True) | stock_tables("usa", partner, visits, False)


def test_stock_is_counted_from_the_store(spark, tables, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        open_store(spark, root)
    for _ in range(2):  # a second store takes the place of the first
        write_store(spark, tables, root, buckets=4)
    store = open_store(spark, root)
    assert sorted(map(tuple, stock_by_country("eu", store["eu_master"], store["eu_history"], True).collect())) == [
        ("eu", "France", 1, 1, T(2026, 3, 1, 9)), ("eu", "Spain", 2, 1, T(2026, 3, 1, 9)), ("eu", "Unknown", 1, 1, T(2026, 4, 1)),
    ]
    assert sorted(map(tuple, stock_by_country("usa", store["usa_master"], store["usa_history"], False).collect())) == [
        ("usa", "Chile", 1, 0, None), ("usa", "Peru", 2, 1, T(2026, 1, 1)),
    ]


def test_joins_by_sim_move_no_rows(spark, tables, tmp_path):
    write_store(spark, tables, str(tmp_path), buckets=4)
    store = open_store(spark, str(tmp_path))
    report = stock_by_country("eu", store["eu_master"].hint("merge"), store["eu_history"], True)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["country"]


def test_suggestions(spark):
    feed = spark.createDataFrame([(i,) for i in ("1234", "1234", "999", "12345x", "5551", "8888", None, "", "7" * 500)], "sim_no string")
    master = spark.createDataFrame([(i,) for i in ("1243", "12345", "0124", "1214", "999", "555", "888", "88888", None, "00")], "sim_no string")
    expected = {
        ("eu", "1234", "12345", "insert", 2), ("eu", "1234", "124", "delete", 2), ("eu", "1234", "1214", "replace", 2),
        ("eu", "12345x", "12345", "delete", 1), ("eu", "5551", "555", "delete", 1), ("eu", "8888", "888", "delete", 1),
        ("eu", "8888", "88888", "insert", 1),
    }
    assert {tuple(r) for r in suggest_ids("eu", feed, master, fallback=False).collect()} == expected
    known_without_check_digit = {"12345x", "5551", "8888"}
    assert {tuple(r) for r in suggest_ids("eu", feed, master, fallback=True).collect()} == {r for r in expected if r[1] not in known_without_check_digit}


def test_keys_of_ids_are_never_gathered_in_lists(spark):
    """Telling the keys in a list apart takes time with the square of an id's length."""
    ids = spark.createDataFrame([("1234",)], "sim_no string")
    plan = suggest_ids("eu", ids, ids, fallback=False)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_distinct" not in plan and "transform(" not in plan
