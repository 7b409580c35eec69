"""Tables laid out by SIM id, so that joins on the id move no rows.

Every table has the same number of buckets by ``sim_no``.  Two tables of a
store are joined, or grouped by SIM, bucket by bucket where they lie.  A
store is replaced as a whole by renaming its pointer; the pointer also keeps
what a session needs to know to open the tables.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from simtally.sources.bundle import POINTER, read_text_file, write_text_file

KEY = "sim_no"


def _register(spark: SparkSession, name: str, columns: str, buckets: int, path: str) -> DataFrame:
    """The table at ``path`` under a name of the session's catalogue, which knows its layout."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return spark.table(name)


def write_store(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, buckets: int) -> None:
    """Store the tables below ``root`` in place of an earlier store; each has a column ``sim_no``."""
    run = uuid.uuid4().hex
    columns = {}
    for name, df in tables.items():
        columns[name] = ", ".join(f"`{c}` {kind}" for c, kind in df.dtypes)
        table = f"sims_{run}_{name}"
        _register(spark, table, columns[name], buckets, f"{root}/{run}/{name}")
        # One task per bucket, so that each bucket is one file.
        df.repartition(buckets, KEY).write.insertInto(table)
    write_text_file(spark, f"{root}/{POINTER}", json.dumps({"run": run, "buckets": buckets, "tables": columns}))


def open_store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the current store."""
    store = json.loads(read_text_file(spark, f"{root}/{POINTER}") or "{}")
    if not store:
        raise FileNotFoundError(f"no store under {root}")
    run = store["run"]
    return {
        name: _register(spark, f"sims_{run}_{name}", columns, store["buckets"], f"{root}/{run}/{name}")
        for name, columns in store["tables"].items()
    }
