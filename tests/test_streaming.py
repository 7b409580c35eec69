"""Streaming jobs: late rows update earlier days, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from simtally.operators.enrich import clean_master
from simtally.plans.period import ReportPeriod
from simtally import jobs
from simtally.streaming import file_stream
from simtally.streaming.daily_counts import current_daily_counts, run_daily_counts
from simtally.streaming.feed_ingest import read_sink, run_feed_ingest
from simtally.streaming import merged_results
from simtally.streaming.merged_results import MergedResults
from simtally.streaming.mtd_counts import current_country_counts, run_mtd_country_counts
from simtally.streaming.sim_state import current_sim_states, run_sim_state

T = dt.datetime
HIST = "sim_no string, activation_date timestamp_ntz, loaded_at timestamp_ntz"


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_daily_counts_late_rows_and_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")
    # Two invented loads: the second holds a late row for a day already counted.
    _land(spark, landing, "load1", [("1", T(2026, 11, 1, 9), T(2026, 11, 1, 10)),
                                    ("2", T(2026, 11, 2, 9), T(2026, 11, 2, 10)),
                                    ("3", None, T(2026, 11, 2, 11))], HIST)
    stream = {"eu": file_stream(spark, landing + "/*")}
    run_daily_counts(stream, ckpt, out).awaitTermination()
    first = {(r[0], r[1]): r[2] for r in current_daily_counts(spark, out).collect()}
    assert first == {("eu", dt.date(2026, 11, 1)): 1, ("eu", dt.date(2026, 11, 2)): 1}

    _land(spark, landing, "load2", [("4", T(2026, 11, 1, 23, 59, 59), T(2026, 12, 20)),
                                    ("2", T(2026, 11, 2, 9), T(2026, 11, 2, 10))], HIST)
    # A restart with the same checkpoint only reads the new load.
    run_daily_counts({"eu": file_stream(spark, landing + "/*")}, ckpt, out).awaitTermination()
    run_daily_counts({"eu": file_stream(spark, landing + "/*")}, ckpt, out).awaitTermination()
    final = {(r[0], r[1]): r[2] for r in current_daily_counts(spark, out).collect()}
    assert final == {("eu", dt.date(2026, 11, 1)): 2, ("eu", dt.date(2026, 11, 2)): 2}


def test_sim_states_do_not_depend_on_batches(spark, scratch):
    landing = os.path.join(scratch, "landing")
    loads = [
        [("01", T(2026, 11, 5), T(2026, 11, 6)), (None, T(2026, 11, 5), T(2026, 11, 6))],
        [("1", T(2026, 11, 7), T(2026, 11, 8)), ("1", T(2026, 11, 7), T(2026, 11, 8)), ("2", None, T(2026, 11, 8))],
        [("'1'", T(2026, 11, 1), T(2026, 12, 1))],
    ]
    for i, rows in enumerate(loads):
        _land(spark, landing, f"load{i}", rows, HIST)
        run_sim_state({"eu": file_stream(spark, landing + "/*")}, f"{scratch}/ckpt", f"{scratch}/out").awaitTermination()
    got = current_sim_states(spark, f"{scratch}/out").collect()
    assert [tuple(r) for r in got] == [("eu", "1", T(2026, 11, 1), T(2026, 11, 7), T(2026, 12, 1), 4)]


def test_merged_results_survive_stops(spark, scratch, monkeypatch):
    results = MergedResults(scratch, "k string, n bigint, t bigint", ["k"], {"n": "sum", "t": "max"}, merge_after=3)
    assert results.current(spark).count() == 0

    def batch(i):
        return spark.createDataFrame([("a", 1, i), ("a", 1, 0), (f"b{i}", 1, i)], "k string, n bigint, t bigint")

    def current():
        return {r.k: (r.n, r.t) for r in results.current(spark).collect()}

    writes = []
    write = merged_results.write_text_file

    def stop_before(n):
        def stopping(*args):
            writes.append(1)
            if len(writes) == n:
                raise KeyboardInterrupt
            write(*args)
        monkeypatch.setattr(merged_results, "write_text_file", stopping)

    # The first stop comes before a batch counts, the second after merging and before the merged table counts.
    for i in range(5):
        writes.clear()
        before = current()
        stop_before(1)
        with pytest.raises(KeyboardInterrupt):
            results.add(batch(i), i)
        assert current() == before
        writes.clear()
        stop_before(2)
        try:
            results.add(batch(i), i)
        except KeyboardInterrupt:
            pass
        assert current()["a"] == (2 * (i + 1), i)
        monkeypatch.setattr(merged_results, "write_text_file", write)
        results.add(batch(i), i)
        assert current() == {"a": (2 * (i + 1), i)} | {f"b{j}": (1, j) for j in range(i + 1)}
        assert len(results._pointer(spark)["tables"]) < 3


def test_feed_ingest_exactly_once(spark, scratch):
    landing = os.path.join(scratch, "feed")
    schema = "ICCID string, GA_DATE string"
    _land(spark, landing, "a", [("'0891", "2026-11-01"), (None, "2026-11-01"), ("000", "2026-11-02")], schema)
    ckpt = os.path.join(scratch, "ckpt")
    acc, quar = os.path.join(scratch, "acc"), os.path.join(scratch, "quar")
    for q in run_feed_ingest(file_stream(spark, landing + "/*"), ckpt, acc, quar):
        q.awaitTermination()
    _land(spark, landing, "b", [("0891", "2026-11-31"), ("0891", "2026-11-03 10:00:00")], schema)
    for _ in range(2):
        for q in run_feed_ingest(file_stream(spark, landing + "/*"), ckpt, acc, quar):
            q.awaitTermination()
    accepted = sorted(tuple(r) for r in read_sink(spark, acc).collect())
    assert accepted == [("891", dt.date(2026, 11, 1), "'0891"), ("891", dt.date(2026, 11, 3), "0891")]
    reasons = sorted(r.reason for r in read_sink(spark, quar).collect())
    assert reasons == ["bad_date", "empty_id", "null_id"]


def test_mtd_counts_restart(spark, scratch):
    landing = os.path.join(scratch, "hist")
    master = clean_master(spark.createDataFrame(
        [("1", "Spain", "RETAIL"), ("2", "France", "tls vcas"), ("3", None, "RETAIL"), ("1", "Italy", "ONLINE")],
        "sim_no string, country string, group_name string"))
    period = ReportPeriod(dt.date(2026, 11, 19))
    _land(spark, landing, "a", [("01", T(2026, 11, 3), T(2026, 11, 3)), ("2", T(2026, 11, 3), T(2026, 11, 3)),
                                ("1", T(2026, 10, 31), T(2026, 11, 3))], HIST)
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")
    q, mc = run_mtd_country_counts(file_stream(spark, landing + "/*"), master, period, ckpt, out)
    q.awaitTermination()
    mc.unpersist()
    _land(spark, landing, "b", [("1", T(2026, 11, 19, 23, 59, 59), T(2026, 11, 20)),
                                ("3", T(2026, 11, 5), T(2026, 11, 6))], HIST)
    for _ in range(2):
        q, mc = run_mtd_country_counts(file_stream(spark, landing + "/*"), master, period, ckpt, out)
        q.awaitTermination()
        mc.unpersist()
    got = dict(tuple(r) for r in current_country_counts(spark, out).collect())
    assert got == {"Spain": 2, "Italy": 2}


def test_jobs_read_part_files_and_resume_in_a_named_folder(spark, sf001, scratch):
    """Tables as folders of part files; a second call takes only the files that are new."""
    for name in ("eu_feed", "eu_sim_master", "eu_activations", "usa_activations", "tha_activations"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/in/{name}.parquet")
    source = f"{scratch}/in"

    def total():
        return sum(r.activations for r in jobs.activation_stream_daily_counts(spark, source, f"{scratch}/daily").collect())

    first = total()
    assert first == sum(
        spark.read.parquet(f"{source}/{m}_activations.parquet").where("activation_date is not null").count() for m in ("eu", "usa", "tha")
    )
    accepted = jobs.feed_stream_ingest(spark, source, f"{scratch}/feed").count()
    counted = sorted(map(tuple, jobs.mtd_country_counts_stream(spark, source, f"{scratch}/mtd").collect()))
    assert jobs.feed_stream_ingest(spark, source, f"{scratch}/feed").count() == accepted > 0
    assert sorted(map(tuple, jobs.mtd_country_counts_stream(spark, source, f"{scratch}/mtd").collect())) == counted
    more = spark.read.parquet(f"{sf001}/tha_activations.parquet").where("activation_date is not null").limit(5).coalesce(1)
    more.write.mode("append").parquet(f"{source}/tha_activations.parquet")
    assert total() == first + 5
