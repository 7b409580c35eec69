"""Streaming ingest of the main feed into a cleaned activation table and a quarantine table.

Both outputs are Parquet file sinks, whose commit log makes every micro-batch
land exactly once even when the job is restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.plans.main_market import clean_main_feed
from simtally.plans.quality import quarantine_reason


def classify_feed_stream(feed_stream: DataFrame) -> DataFrame:
    """Cleaned feed rows with their reason for rejection (null when accepted)."""
    return clean_main_feed(feed_stream).withColumn("reason", quarantine_reason())


def run_feed_ingest(feed_stream: DataFrame, checkpoint: str, accepted_path: str, quarantine_path: str,
                    available_now: bool = True):
    """Start (or resume) the two sinks; returns the (accepted, quarantine) streaming queries."""
    classified = classify_feed_stream(feed_stream)
    accepted = classified.where(F.col("reason").isNull()).select("sim_no", "ga_date", "iccid")
    rejected = classified.where(F.col("reason").isNotNull()).select("iccid", "ga_date_text", "sim_no", "reason")
    queries = []
    for name, df, path in (("accepted", accepted, accepted_path), ("quarantine", rejected, quarantine_path)):
        writer = (
            df.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .option("path", path)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return tuple(queries)


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """Rows committed by a file sink (its commit log hides files of unfinished batches)."""
    return spark.read.parquet(path)
