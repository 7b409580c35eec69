"""Main-market month-to-date counts by master country, kept current as history rows stream in.

Each micro-batch is counted per cleaned id first, joined to the per-id master
counts (a fixed, persisted input) and turned into per-country increments,
so a SIM with a huge number of rows costs one row in the join.  The
current count is the sum of the increments.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.functions import clean_id
from simtally.operators.enrich import KEY, enrich_counts, fact_counts, master_counts
from simtally.operators.select import day_window
from simtally.plans.period import ReportPeriod
from simtally.streaming.merged_results import MergedResults


def _counts(output: str) -> MergedResults:
    return MergedResults(output, "country string, current_count bigint", ["country"], {"current_count": "sum"})


def _increments(counts_of_master: DataFrame, output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        per_key = fact_counts(batch.select(clean_id("sim_no").alias(KEY)), [KEY])
        delta = (
            enrich_counts(per_key, counts_of_master, "outside")
            .where(F.col("country").isNotNull())
            .groupBy("country").agg(F.sum("n").cast("bigint").alias("current_count"))
        )
        _counts(output).add(delta, batch_id)
    return write


def run_mtd_country_counts(history_stream: DataFrame, master_clean: DataFrame, period: ReportPeriod,
                           checkpoint: str, output: str, available_now: bool = True):
    """Start (or resume) the stream; returns the query and the persisted master counts (unpersist after)."""
    # Partitioned by id once and kept, so each micro-batch shuffles only its own rows.
    mc = master_counts(master_clean).repartition(KEY).persist(StorageLevel.MEMORY_AND_DISK)
    rows = day_window(history_stream, "activation_date", period.month_start, period.anchor)
    writer = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_increments(mc, output))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), mc


def current_country_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current month-to-date count per non-null master country."""
    return _counts(output).current(spark)
