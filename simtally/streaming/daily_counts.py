"""Per-market daily activation counts kept current as history rows arrive.

Every batch adds its own counts per market and activation day, so no state
is held between batches, and a row loaded months late still counts on its
own day.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.streaming.merged_results import MergedResults


def _counts(output: str) -> MergedResults:
    return MergedResults(output, "market string, activation_day date, activations bigint", ["market", "activation_day"], {"activations": "sum"})


def run_daily_counts(histories: Mapping[str, DataFrame], checkpoint: str, output: str,
                     available_now: bool = True):
    """Start (or resume) the stream; with ``available_now`` it processes what has landed and stops."""
    rows = reduce(DataFrame.unionByName, [
        h.where(F.col("activation_date").isNotNull())
        .select(F.lit(m).alias("market"), F.to_date("activation_date").alias("activation_day"), F.lit(1).cast("bigint").alias("activations"))
        for m, h in histories.items()
    ])
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_counts(output).add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """The count of every (market, activation day) over all batches."""
    return _counts(output).current(spark)
