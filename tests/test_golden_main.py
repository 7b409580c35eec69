"""Hand-worked main-market cases: dirty ids, segment spellings, fan-out and the prior window."""

from __future__ import annotations

import datetime as dt

import pytest

from simtally.plans.main_market import MainMarket

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def market(spark):
    # Invented feed, master and history rows covering quotes, zeros, inner
    # spaces, missing masters, repeated master keys, bad and earlier dates.
    feed = spark.createDataFrame(
        [
            ("'0089 001", "2025-03-01"),
            ("89002", "2025-03-01"),
            ('"89003"', "2025-03-02"),
            ("89004", "2025-03-03"),
            ("89005F", "2025-03-03"),
            ("89006", "pending"),
            ("89007", "2025-02-02"),
            ("89008", "2025-02-27"),
            (None, "2025-03-03"),
        ],
        "`icc id` string, `GA-Date` string",
    )
    master = spark.createDataFrame(
        [
            ("89001", "France", "Retail"),
            ("089002", "Spain", None),
            ("89003", "France", "tls-vcas"),
            ("89005f", "France", "Retail"),
            ("89005F", "Italy", "Retail"),
            ("89006", "Spain", "Retail"),
            ("89007", "France", "Retail"),
            ("89008", "Spain", "TLS VCAS"),
            ("79001", "France", "Retail"),
            ("79002", "Poland", "Retail"),
            ("79003", "Spain", "Retail"),
            ("79004", "Spain", "TLS_VCAS"),
            ("79005", "France", "Retail"),
        ],
        "sim_no string, country string, group_name string",
    )
    history = spark.createDataFrame(
        [
            ("79001", T(2024, 3, 1)),
            ("79002", T(2024, 3, 1)),
            ("79005", T(2024, 3, 2)),
            ("79003", T(2024, 3, 3, 23, 59, 59)),
            ("79004", T(2024, 3, 2)),
            ("79006", T(2024, 3, 2)),
            ("79005", T(2024, 3, 4)),
            ("79001", T(2023, 3, 1)),
        ],
        "sim_no string, activation_date timestamp_ntz",
    )
    return MainMarket.from_tables(feed, master, history)


def test_period(market):
    p = market.period
    assert p.anchor == D(2025, 3, 3)
    assert (p.current_label, p.prior_label) == ("Mar-25 (1-3)", "Mar-24 (1-3)")
    assert (p.current_month_label, p.prior_month_label, p.stamp) == ("Mar-25", "Mar-24", "03.03.2025")


def test_detail_split(market):
    assert market.main_detail().count() == 8
    seg = sorted(tuple(r) for r in market.segment_detail().collect())
    assert seg == [("89003", D(2025, 3, 2), "France"), ("89008", D(2025, 2, 27), "Spain")]


def test_country_yoy(market):
    got = [tuple(r) for r in market.country_yoy().orderBy("position").collect()]
    assert got == [
        ("Poland", 0, 1, -1, -100.0, False, 1),
        ("France", 3, 2, 1, 50.0, False, 2),
        ("Italy", 1, 0, 1, 0.0, False, 3),
        ("Spain", 2, 1, 1, 100.0, False, 4),
        (None, 6, 4, 2, 50.0, True, 5),
    ]


def test_daily_summary(market):
    got = sorted((tuple(r) for r in market.daily_summary().collect()), key=lambda r: (r[2], r[0]))
    assert got == [
        (D(2025, 2, 2), 1, False),
        (D(2025, 2, 27), 1, False),
        (D(2025, 3, 1), 2, False),
        (D(2025, 3, 2), 1, False),
        (D(2025, 3, 3), 3, False),
        (None, 8, True),
    ]


def test_segment_daily_summary(market):
    got = sorted((tuple(r) for r in market.segment_daily_summary().collect()), key=lambda r: (r[2], r[0]))
    assert got == [(D(2025, 2, 27), 1, False), (D(2025, 3, 2), 1, False), (None, 2, True)]


def test_daily_yoy(market):
    got = sorted((tuple(r) for r in market.daily_yoy().collect()), key=lambda r: (r[4], r[0]))
    assert got == [(1, 2, 2, 0, False), (2, 1, 2, -1, False), (3, 4, 1, 3, False), (None, 7, 5, 2, True)]
