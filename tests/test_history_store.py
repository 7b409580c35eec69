"""The stored activation table and the dashboard, on hand-made rows, and the catalogue of report bundles."""

from __future__ import annotations

import datetime as dt

import pytest

from simtally import jobs
from simtally.plans.history import clean_activations, country_dashboard
from simtally.sources.bundle import bundle_catalogue, committed_run, read_bundle, write_bundle, write_run

T, D = dt.datetime, dt.date
HISTORY = "sim_no string, activation_date timestamp_ntz, loaded_at timestamp_ntz"
LOADED = T(2026, 3, 9)


def test_an_activation_is_one_row_however_often_it_was_loaded(spark):
    eu = spark.createDataFrame([
        ("0089 1", T(2026, 3, 1, 8), T(2026, 3, 2)), ("'891'", T(2026, 3, 1, 8), T(2026, 3, 1)), ("891", T(2026, 3, 1, 9), LOADED),
        (None, T(2026, 3, 1), LOADED), (" 00", T(2026, 3, 1), LOADED), ("892", None, LOADED),
    ], HISTORY)
    usa = spark.createDataFrame([("891", T(2026, 3, 1, 8), LOADED)], HISTORY)
    assert sorted(map(tuple, clean_activations({"eu": eu, "usa": usa}).collect())) == [
        ("eu", "891", T(2026, 3, 1, 8), T(2026, 3, 1), 2),
        ("eu", "891", T(2026, 3, 1, 9), LOADED, 1),
        ("usa", "891", T(2026, 3, 1, 8), LOADED, 1),
    ]


def test_one_month_reads_only_its_own_files(spark, sf01, tmp_path):
    first = jobs.activation_history_store(spark, sf01, output_root=str(tmp_path)).count()
    root = str(tmp_path / "activation_history_store")
    stored = read_bundle(spark, root, "latest", ["activations"])["activations"]
    files = stored.where("market = 'usa' AND month = DATE '2026-10-01'").inputFiles()
    scan = stored.where("market = 'usa' AND month = DATE '2026-10-01'")._jdf.queryExecution().executedPlan().toString()
    assert files and "PartitionFilters: [isnotnull(market" in scan
    before = committed_run(spark, root, "latest")
    assert jobs.activation_history_store(spark, sf01, output_root=str(tmp_path)).count() == first
    assert committed_run(spark, root, "latest") != before


def test_dashboard_levels_and_empty_months(spark):
    master = spark.createDataFrame([("1", "France", "x"), ("1", " France", "x"), ("2", "Spain", "TLS-VCAS"), ("3", None, None)],
                                   "sim_no string, country string, group_name string")
    eu = spark.createDataFrame([("1", T(2025, 3, 1), LOADED), ("2", T(2026, 4, 1), LOADED), ("3", T(2026, 3, 5), LOADED)], HISTORY)
    partner = spark.createDataFrame([(1, "77", "Peru")], "seq long, sim_no string, country string")
    usa = spark.createDataFrame([("771", T(2026, 3, 2), LOADED), (None, T(2025, 5, 2), LOADED)], HISTORY)
    got = country_dashboard({"eu": (master, eu, True), "usa": (partner, usa, False)}).collect()
    march = D(2026, 3, 1)
    assert {tuple(r) for r in got if r.month == march} == {
        ("country", "eu", march, "France", 0, 2, -2, -100.0), ("country", "eu", march, "Unknown", 1, 0, 1, 0.0),
        ("country", "usa", march, "Peru", 1, 0, 1, 0.0), ("market", "eu", march, None, 1, 2, -1, -50.0),
        ("market", "usa", march, None, 1, 0, 1, 0.0), ("all", None, march, None, 2, 2, 0, 0.0),
    }
    # April 2026 has only segment rows, so it is the latest month but has no row, and May 2026 is too late.
    assert {r.month for r in got} == {D(2025, 3, 1), D(2025, 5, 1), march}


def test_catalogue_lists_only_committed_runs(spark, tmp_path):
    root = str(tmp_path)
    assert bundle_catalogue(spark, root).count() == 0
    a, none = spark.range(3), spark.range(0)
    write_run(spark, {"lost": a}, root, "01.01.2026")
    assert bundle_catalogue(spark, root).count() == 0
    write_bundle(spark, {"a": a, "old": a}, root, "01.01.2026")
    write_bundle(spark, {"a": a.limit(2), "empty": none}, root, "01.01.2026")
    write_bundle(spark, {"a": a}, root, "02.01.2026")
    write_run(spark, {"a": none, "unfinished": a}, root, "02.01.2026")
    assert sorted(map(tuple, bundle_catalogue(spark, root).collect())) == [("01.01.2026", "a", 2), ("01.01.2026", "empty", 0), ("02.01.2026", "a", 3)]


@pytest.mark.parametrize("level", ["market", "all"])
def test_dashboard_subtotals_add_up(spark, sf01, level):
    rows = jobs.country_dashboard(spark, sf01).collect()
    for month in {r.month for r in rows}:
        sums = [sum(r.activations for r in rows if r.month == month and r.level == at) for at in ("country", level)]
        assert sums[0] == sums[1]
