"""The activation state of every SIM, kept current as history rows arrive.

Each batch is reduced to one row per SIM before it is stored, so a SIM with
a large share of all rows costs no more than any other.  Counts add up and
times combine by their least and greatest, so neither batch sizes nor the
order of arrival matter, and a row may come however late.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.functions import clean_id
from simtally.streaming.merged_results import MergedResults


def _states(output: str) -> MergedResults:
    return MergedResults(
        output,
        "market string, sim_no string, first_activation timestamp_ntz, last_activation timestamp_ntz, "
        "last_loaded_at timestamp_ntz, history_rows bigint",
        ["market", "sim_no"],
        {"first_activation": "min", "last_activation": "max", "last_loaded_at": "max", "history_rows": "sum"},
    )


def run_sim_state(histories: Mapping[str, DataFrame], checkpoint: str, output: str, available_now: bool = True):
    """Start (or resume) the stream; with ``available_now`` it processes what has landed and stops."""
    rows = reduce(DataFrame.unionByName, [
        h.select(F.lit(m).alias("market"), clean_id("sim_no").alias("sim_no"), F.col("activation_date").alias("first_activation"),
                 F.col("activation_date").alias("last_activation"), F.col("loaded_at").alias("last_loaded_at"),
                 F.lit(1).cast("bigint").alias("history_rows"))
        for m, h in histories.items()
    ]).where((F.col("sim_no") != "") & F.col("first_activation").isNotNull())
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_states(output).add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_sim_states(spark: SparkSession, output: str) -> DataFrame:
    """One row per market and SIM: first and last activation, last load and number of history rows."""
    return _states(output).current(spark)
