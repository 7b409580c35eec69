"""A report built delivery by delivery equals one built from the whole feed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from simtally import jobs
from simtally.plans import incremental
from simtally.plans.incremental import REPORT_TABLES, add_delivery, current_report
from simtally.sources.parquet import market_tables


def full_report(spark, source):
    rows = []
    for name in REPORT_TABLES:
        for r in getattr(jobs, name)(spark, source).collect():
            row = r.asDict()
            rows.append((name, row.get("ga_date"), row.get("day"), row.get("country"),
                         row.get("current_count", row.get("count")), row.get("prior_count"), row["is_total"]))
    return sorted(rows, key=str)


def published(spark, root):
    return sorted(map(tuple, current_report(spark, root).collect()), key=str)


@pytest.mark.parametrize("late_first", [False, True])
def test_any_split_gives_the_full_report(spark, data_root, tmp_path, late_first):
    source = f"{data_root}/odd" if late_first else f"{data_root}/sf0.01"
    feed, master, history = market_tables(spark, source, "eu")
    is_early = F.coalesce(F.col("GA_DATE") < "2026-11-10", F.lit(False))
    parts = [feed.where(is_early), feed.where(~is_early)]
    for i, part in enumerate(reversed(parts) if late_first else parts):
        add_delivery(spark, str(tmp_path), f"part {i}", part, master, history)
    assert published(spark, str(tmp_path)) == full_report(spark, source)


def test_stops_and_repeats_count_a_delivery_once(spark, sf001, tmp_path, monkeypatch):
    feed, master, history = market_tables(spark, sf001, "eu")
    root, write = str(tmp_path), incremental.write_bundle

    def stopped(*args):
        raise KeyboardInterrupt

    half = F.pmod(F.xxhash64("ICCID", "GA_DATE"), F.lit(2))
    add_delivery(spark, root, "a", feed.where(half == 0), master, history)
    before = published(spark, root)
    monkeypatch.setattr(incremental, "write_bundle", stopped)
    with pytest.raises(KeyboardInterrupt):
        add_delivery(spark, root, "b", feed.where(half == 1), master, history)
    assert published(spark, root) == before
    monkeypatch.setattr(incremental, "write_bundle", write)
    for _ in range(2):
        add_delivery(spark, root, "b", feed.where(half == 1), master, history)
    assert published(spark, root) == full_report(spark, sf001)


def test_a_first_delivery_needs_a_date(spark, sf001, tmp_path):
    feed, master, history = market_tables(spark, sf001, "eu")
    with pytest.raises(ValueError, match="no valid activation date"):
        add_delivery(spark, str(tmp_path), "a", feed.where("GA_DATE = 'pending'"), master, history)
