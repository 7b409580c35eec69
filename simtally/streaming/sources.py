"""Streaming reads of Parquet landing folders and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files below ``path`` in arrival order (oldest file first).

    The schema is taken from the files already present, as streaming sources
    need a fixed schema.  A batch takes all files that have arrived, unless
    ``files_per_batch`` bounds it.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def table_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Stream a table of a folder, be it one file or a folder of part files."""
    # A streaming source takes a single file only by a pattern, here one that fits nothing else.
    return file_stream(spark, f"{source_dir.rstrip('/')}/{table}.parque[t]")
