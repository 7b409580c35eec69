"""Quality and history jobs on tables small enough to work out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from simtally import jobs

D, T = dt.date, dt.datetime
LAST_MARCH, FEBRUARY, MARCH = D(2025, 3, 1), D(2026, 2, 1), D(2026, 3, 1)
NINE, TEN = T(2026, 3, 10, 9), T(2026, 3, 10, 8)


def same(sim, time):
    """A history row that was loaded at once."""
    return sim, time, time


# Invented rows; the report date is 10 March 2026.
TABLES = {
    "eu_feed": ("ICCID string, GA_DATE string", [
        ("'01'", "2026-03-10"), ("1", "2026-03-10"), ("1", "2026-03-10"), ("2", "2026-02-27"), (None, "2026-03-02"),
        (" 00 ", "2026-03-02"), ("9", "pending"), ("7", "2026-03-03"),
    ]),
    "eu_sim_master": ("sim_no string, country string, group_name string", [
        ("1", "Spain", "x"), ("01", "Spain ", "TLS-VCAS"), ("1", None, "x"), ("2", "France", "x"), ("9", "Italy", "x"),
    ]),
    "eu_activations": ("sim_no string, activation_date timestamp_ntz, loaded_at timestamp_ntz", [
        ("1", TEN, NINE), ("1", TEN, NINE), ("01", T(2026, 3, 3, 10), T(2026, 3, 20, 10)), ("2", T(2025, 3, 5), T(2025, 3, 5, 0, 0, 1)),
        same("5", T(2026, 2, 1, 12)), same(None, T(2026, 3, 4)), ("2", None, T(2026, 3, 4)),
    ]),
    "usa_feed": ("ICCID string", [("771",), ("771",), ("885",), ("99",), ("5",), (None,)]),
    "usa_sim_master": ("seq long, sim_no string, country string", [(1, "771", "Peru"), (2, "88", "Wonderland"), (3, "99", None), (4, "771", " Chile ")]),
    "usa_activations": ("sim_no string, activation_date timestamp_ntz, loaded_at timestamp_ntz", [
        same("771", T(2026, 3, 1)), same("885", T(2025, 3, 10, 23, 59)), same("885", T(2026, 3, 11)), same("4", T(2026, 3, 2)), same(None, T(2026, 3, 2)),
    ]),
    "tha_feed": ("SIM_NO string", [("66",)]),
    "tha_sim_master": ("seq long, sim_no string, country string", [(1, "6", "Laos")]),
    "tha_activations": ("sim_no string, activation_date timestamp_ntz, loaded_at timestamp_ntz", [same("66", T(2026, 3, 5))]),
}

EXPECTED = {
    "feed_validation_summary": [
        ("eu_feed", 8, 1, 1, 1, 1, 1, 2, 3), ("usa_feed", 6, 1, 0, 1, None, None, 1, 2), ("tha_feed", 1, 0, 0, 0, None, None, 0, 0),
    ],
    "eu_feed_quarantine": [
        ("'01'", "2026-03-10", "1", D(2026, 3, 10), None), ("1", "2026-03-10", "1", D(2026, 3, 10), None), ("1", "2026-03-10", "1", D(2026, 3, 10), None),
        ("2", "2026-02-27", "2", D(2026, 2, 27), None), (None, "2026-03-02", None, D(2026, 3, 2), "null_id"),
        (" 00 ", "2026-03-02", "", D(2026, 3, 2), "empty_id"), ("9", "pending", "9", None, "bad_date"), ("7", "2026-03-03", "7", D(2026, 3, 3), "not_in_master"),
    ],
    "feed_master_fanout": [("1", 3, 3, 1, 2)],
    "master_duplicate_keys": [("eu", "1", 3, 2, True), ("usa", "771", 2, 2, False)],
    "history_repeated_rows": [("eu", "1", TEN, NINE, 2)],
    "reactivated_sims": [("eu", "1", 2, T(2026, 3, 3, 10), TEN), ("usa", "885", 2, T(2025, 3, 10, 23, 59), T(2026, 3, 11))],
    "history_orphan_counts": [
        ("eu", LAST_MARCH, 1, 0), ("eu", FEBRUARY, 1, 1), ("eu", MARCH, 4, 1), ("usa", LAST_MARCH, 1, 0), ("usa", MARCH, 4, 2), ("tha", MARCH, 1, 0),
    ],
    "late_loads_by_month": [
        ("eu", LAST_MARCH, 1, 0, 1), ("eu", FEBRUARY, 1, 0, 0), ("eu", MARCH, 4, 1, 17 * 86_400),
        ("usa", LAST_MARCH, 1, 0, 0), ("usa", MARCH, 4, 0, 0), ("tha", MARCH, 1, 0, 0),
    ],
    "test_sim_share": [(LAST_MARCH, 1, 0, "1"), (FEBRUARY, 1, 0, "1"), (MARCH, 3, 3, "1")],
    "monthly_activation_trend": [
        ("eu", LAST_MARCH, 1, 0, 1, 0.0), ("eu", FEBRUARY, 1, 0, 1, 0.0), ("eu", MARCH, 4, 1, 3, 300.0),
        ("usa", LAST_MARCH, 1, 0, 1, 0.0), ("usa", MARCH, 4, 1, 3, 300.0), ("tha", MARCH, 1, 0, 1, 0.0),
    ],
    # Each of SIM 1's three rows meets two master rows outside the segment.
    "eu_country_monthly": [(LAST_MARCH, "France", 1), (FEBRUARY, None, 1), (MARCH, "Spain", 3), (MARCH, None, 4)],
    "approx_distinct_sims_by_country_month": [(LAST_MARCH, "France", 1, 1), (FEBRUARY, None, 1, 1), (MARCH, "Spain", 3, 1), (MARCH, None, 4, 1)],
    "feed_history_reconciliation": [(D(2026, 3, 3), 1, 1, 0), (D(2026, 3, 10), 1, 1, 1)],
    "partner_match_audit": [("usa", "exact", 3, 2, 1), ("usa", "fallback", 1, 1, 0), ("usa", "none", 2, 0, 2), ("tha", "fallback", 1, 1, 0)],
    "usa_unlisted_countries": [("Wonderland", 2, 0)],
    "usa_history_country_yoy": [
        ("Wonderland", 0, 1, -1, -100.0, False, 1), ("Chile", 1, 0, 1, 0.0, False, 2), ("Unknown", 1, 0, 1, 0.0, False, 3), (None, 2, 1, 1, 100.0, True, 4),
    ],
    "tha_history_country_yoy": [("Laos", 1, 0, 1, 0.0, False, 1), (None, 1, 0, 1, 0.0, True, 2)],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", EXPECTED)
def test_rows_worked_out_by_hand(spark, source, job):
    assert sorted(map(tuple, getattr(jobs, job)(spark, source).collect()), key=str) == sorted(EXPECTED[job], key=str)
