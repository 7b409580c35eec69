"""Total rows: one per table, zeros on empty input, computed from one pass over the body."""

from __future__ import annotations

import contextlib
import io

from simtally.operators.aggregate import with_total, yoy_table


def test_total_row_on_empty_input(spark):
    empty = spark.createDataFrame([], "day int, n bigint")
    assert [tuple(r) for r in with_total(empty, "day", ["n"]).collect()] == [(None, 0, True)]


def test_total_keeps_body_rows(spark):
    body = spark.createDataFrame([(1, 3), (2, 0), (5, 7)], "day int, n bigint")
    got = sorted((tuple(r) for r in with_total(body, "day", ["n"]).collect()), key=lambda r: (r[2], r[0] or 0))
    assert got == [(1, 3, False), (2, 0, False), (5, 7, False), (None, 10, True)]


def test_comparison_total_and_order(spark):
    aligned = spark.createDataFrame([("Peru", 5, 1), ("Chile", 1, 4), ("India", 0, 0)],
                                    "country string, current_count bigint, prior_count bigint")
    got = [tuple(r) for r in yoy_table(aligned, "country").orderBy("position").collect()]
    assert got == [
        ("Chile", 1, 4, -3, -75.0, False, 1),
        ("India", 0, 0, 0, 0.0, False, 2),
        ("Peru", 5, 1, 4, 400.0, False, 3),
        (None, 6, 5, 1, 20.0, True, 4),
    ]


def test_body_plan_runs_once(spark):
    source = spark.range(100).selectExpr("id % 7 AS day", "id AS v").groupBy("day").count()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        with_total(source, "day", ["count"]).explain()
    assert out.getvalue().count("Range (") == 2  # the body's range and the one-row seed
