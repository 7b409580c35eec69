"""Jobs without reference SQL, checked against brute-force versions built from the tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from simtally import jobs
from simtally.operators.matrix import USA_MATRIX_COUNTRIES
from simtally.oracles import ORACLE_SQL
from simtally.sources.parquet import MARKETS
from tests.oracle_check import duck_rows

FOLDERS = ["sf0.01", "odd"]


def expected_matrix(cells: list[tuple], columns: list[str]) -> list[tuple]:
    """Rows of the matrix built by hand: one per dated day, blank zeros, totals."""
    by_day: dict = defaultdict(dict)
    for day, country, n in cells:
        by_day[day][country] = n
    body = []
    for day in sorted(by_day):
        values = [by_day[day].get(c, 0) for c in columns]
        body.append((day, *[v or None for v in values], sum(values), False))
    sums = [sum(r[1 + i] or 0 for r in body) for i in range(len(columns))]
    total = (None, *sums, sum(r[-2] for r in body), True)
    return body + [total]


@pytest.mark.parametrize("folder", FOLDERS)
def test_tha_matrix_is_the_pivot_of_its_cells(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    _, cells = duck_rows(source, ORACLE_SQL["tha_country_day_counts"])
    _, cols = duck_rows(source, ORACLE_SQL["tha_matrix_columns"])
    columns = [c for c, _ in sorted(cols, key=lambda r: r[1])]
    df = jobs.tha_country_matrix(spark, source)
    assert df.columns == ["ga_date", *columns, "grand_total", "is_total"]
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: (r[-1], r[0] is None, r[0]))
    assert got == expected_matrix(cells, columns)


def test_tha_matrix_with_names_that_differ_in_case_can_be_stored(spark, tmp_path):
    tables = {
        "tha_feed": ([("1",), ("2",), ("3",), ("4",)], "sim_no string"),
        "tha_sim_master": ([(1, "1", "MYANMAR"), (2, "2", "Myanmar"), (3, "3", "Grand_Total"), (4, "4", "myanmar_2")],
                           "seq long, sim_no string, country string"),
        "tha_activations": ([(str(i), dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)) for i in (1, 2, 2, 3, 4)],
                            "sim_no string, activation_date timestamp_ntz, loaded_at timestamp_ntz"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    jobs.tha_country_matrix(spark, str(tmp_path)).write.parquet(f"{tmp_path}/matrix")
    stored = spark.read.parquet(f"{tmp_path}/matrix")
    assert stored.columns == ["ga_date", "Grand_Total_2", "MYANMAR", "Myanmar_3", "myanmar_2", "grand_total", "is_total"]
    assert set(map(tuple, stored.collect())) == {(dt.date(2026, 3, 1), 1, 1, 2, 1, 5, False), (None, 1, 1, 2, 1, 5, True)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_usa_matrix_over_fixed_list(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    _, cells = duck_rows(source, ORACLE_SQL["usa_country_day_counts"])
    columns = list(dict.fromkeys(USA_MATRIX_COUNTRIES))
    if any(c == "Unknown" for _, c, _ in cells):
        columns.append("Unknown")
    df = jobs.usa_country_matrix(spark, source)
    assert df.columns == ["ga_date", *columns, "grand_total", "is_total"]
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: (r[-1], r[0] is None, r[0]))
    assert got == expected_matrix(cells, columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_delay_quantiles_rank_bound(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    got = {r["market"]: r for r in jobs.load_delay_quantiles(spark, source).collect()}
    assert set(got) == set(MARKETS)
    for market, spec in MARKETS.items():
        t = pq.read_table(os.path.join(source, f"{spec.history}.parquet"),
                          columns=["activation_date", "loaded_at"]).to_pandas()
        t = t[t["activation_date"].notna()]
        delays = np.sort((t["loaded_at"] - t["activation_date"]).dt.total_seconds().to_numpy())
        n = len(delays)
        row = got[market]
        assert row["rows"] == n
        for q, name in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            value = row[name]
            if n == 0:
                assert value is None
                continue
            exact = math.ceil(q * n)
            ranks = np.nonzero(np.isclose(delays, value, rtol=0, atol=1e-6))[0] + 1
            assert ranks.size, f"{market} {name}={value} is not an observed delay"
            assert np.min(np.abs(ranks - exact)) <= 0.01 * n, (market, name, value)


@pytest.mark.parametrize("folder", FOLDERS)
def test_header_resolution_reads_every_feed(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    got = {r["table_name"]: (r["id_column"], r["date_column"]) for r in
           jobs.feed_header_resolution(spark, source).collect()}
    for spec in MARKETS.values():
        headers = pq.read_schema(os.path.join(source, f"{spec.feed}.parquet")).names
        keys = ["".join(ch for ch in h.upper() if not (ch.isspace() or ch in "-_")) for h in headers]

        def pick(candidates):
            for cand in candidates:
                hits = [h for h, k in zip(headers, keys) if k == cand.replace("_", "")]
                if hits:
                    return hits[-1]
            return None

        assert got[spec.feed][0] == pick(["ICCID", "SIM_NO"])
        assert got[spec.feed][1] == (pick(["GA_DATE", "DATE"]) if spec.main else None)
