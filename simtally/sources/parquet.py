"""Parquet tables of the three markets.

Each market has a month-to-date feed (one spreadsheet sheet, every cell as
text), a SIM master and an activation history.  Tables are stored as
``<source_dir>/<table>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Market:
    """Names of one market's tables and whether it is the main market."""

    name: str
    feed: str
    master: str
    history: str
    main: bool = False


# The main market and the two partner markets.
MARKETS: dict[str, Market] = {
    "eu": Market("eu", "eu_feed", "eu_sim_master", "eu_activations", main=True),
    "usa": Market("usa", "usa_feed", "usa_sim_master", "usa_activations"),
    "tha": Market("tha", "tha_feed", "tha_sim_master", "tha_activations"),
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def market_tables(spark: SparkSession, source_dir: str, market: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The (feed, master, history) DataFrames of one market."""
    m = MARKETS[market]
    return (
        read_table(spark, source_dir, m.feed),
        read_table(spark, source_dir, m.master),
        read_table(spark, source_dir, m.history),
    )
