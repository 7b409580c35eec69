"""Incremental versions of the counting jobs (Structured Streaming).

Sources are folders of Parquet files that grow as loads land.  Every job
keeps its progress in a checkpoint folder, so a restart after a stop
resumes from the last committed micro-batch: nothing is lost and nothing is
counted twice.
"""

from simtally.streaming.sources import file_stream, table_stream

__all__ = ["file_stream", "table_stream"]
