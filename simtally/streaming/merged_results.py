"""Results of a stream that stay quick to read, however many batches have passed.

Every batch adds a table of partial results.  After a few batches they are
merged, with all earlier ones, into one table.  A small pointer file names
the tables that count, and is replaced in one step: readers see all batches
up to some point, each once, also while tables are being written or merged.
A batch that runs again after a stop finds its number in the pointer and
adds nothing.  Tables that no pointer names any more are left for the
storage's own retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.sources.bundle import read_text_file, write_text_file

POINTER = "CURRENT"
# Tables that a reader opens at most.
MERGE_AFTER = 16

_COMBINE = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class MergedResults:
    """Partial results below ``folder``, one row per ``keys``; ``measures`` says how each column combines: sum, min or max."""

    folder: str
    schema: str
    keys: Sequence[str]
    measures: Mapping[str, str]
    merge_after: int = MERGE_AFTER

    def _pointer(self, spark: SparkSession) -> dict:
        text = read_text_file(spark, f"{self.folder}/{POINTER}")
        return json.loads(text) if text else {"last_batch": -1, "tables": []}

    def _combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[_COMBINE[how](c).alias(c) for c, how in self.measures.items()])

    def _written(self, rows: DataFrame) -> str:
        path = f"{self.folder}/tables/{uuid.uuid4().hex}"
        self._combined(rows).write.parquet(path)
        return path

    def _read(self, spark: SparkSession, tables: Sequence[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*tables) if tables else spark.createDataFrame([], self.schema)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch's results; batches come in the order of their ids."""
        spark = batch.sparkSession
        pointer = self._pointer(spark)
        if batch_id > pointer["last_batch"]:
            pointer = {"last_batch": batch_id, "tables": [*pointer["tables"], self._written(batch)]}
            write_text_file(spark, f"{self.folder}/{POINTER}", json.dumps(pointer))
        if len(pointer["tables"]) >= self.merge_after:
            merged = self._written(self._read(spark, pointer["tables"]))
            write_text_file(spark, f"{self.folder}/{POINTER}", json.dumps(pointer | {"tables": [merged]}))

    def current(self, spark: SparkSession) -> DataFrame:
        """The results of all batches so far."""
        columns = [*self.keys, *self.measures]
        return self._combined(self._read(spark, self._pointer(spark)["tables"])).select(*columns)
