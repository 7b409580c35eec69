"""Report bundles: all result tables of one report run, committed together.

Layout under ``root``::

    <stamp>/runs/<run_id>/<table>/            typed Parquet table
    <stamp>/runs/<run_id>/export/<table>/     display text (CSV with header)
    <stamp>/runs/<run_id>/TABLES              names and row counts of the run's tables
    <stamp>/CURRENT                           id of the committed run

Every run writes into a new run folder; nothing is visible until the
``CURRENT`` pointer is replaced, in one atomic rename, at the very end.  A
reader therefore sees the complete previous bundle or the complete new one,
never a mix, and a run that stops half-way leaves the committed bundle
untouched; re-running it produces a new complete bundle.  Earlier run
folders are left in place for the storage's own retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "CURRENT"
CATALOGUE = "TABLES"


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or replace a small text file (write a temporary file, then rename over)."""
    jvm, conf = _hadoop(spark)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    fs = hpath.getFileSystem(conf)
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(hpath.toUri(), conf)
    context.rename(tmp, hpath, rename_opts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop-supported storage)."""
    jvm, conf = _hadoop(spark)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(conf).exists(hpath))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    jvm, conf = _hadoop(spark)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _case_collision(df: DataFrame) -> bool:
    names = [c.lower() for c in df.columns]
    return len(set(names)) != len(names)


class _CaseSensitive:
    """Resolve column names case-sensitively while writing a table with, e.g., 'MYANMAR' and 'Myanmar'."""

    def __init__(self, spark: SparkSession, needed: bool):
        self.spark, self.needed, self.before = spark, needed, None

    def __enter__(self):
        if self.needed:
            self.before = self.spark.conf.get("spark.sql.caseSensitive")
            self.spark.conf.set("spark.sql.caseSensitive", "true")
        return self

    def __exit__(self, *exc):
        if self.needed:
            self.spark.conf.set("spark.sql.caseSensitive", self.before)
        return False


def write_table(df: DataFrame, path: str) -> None:
    """Write one typed table as Parquet, replacing the folder."""
    with _CaseSensitive(df.sparkSession, _case_collision(df)):
        df.write.mode("overwrite").parquet(path)


def read_table_at(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table` (column names resolved case-sensitively)."""
    with _CaseSensitive(spark, True):
        return spark.read.parquet(path)


def write_export(df: DataFrame, path: str, single_file: bool, order: list[str] | None = None) -> None:
    """Write display text as CSV with a header line.

    ``single_file`` is for report tables bounded by the calendar (one line per
    day or country); detail tables are written in parallel part files.
    """
    out = df.orderBy(*order) if order else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def _run_all(tasks: list[Callable[[], None]], parallelism: int) -> None:
    """Run independent Spark writes from several threads, so small jobs overlap on the cluster."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        for f in [pool.submit(t) for t in tasks]:
            f.result()


ExportBuilder = Callable[[str, DataFrame], tuple[DataFrame, bool, "list[str] | None"]]


def write_bundle(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    stamp: str,
    export: ExportBuilder | None = None,
    parallelism: int = 8,
    partitions: Mapping[str, list[str]] | None = None,
) -> DataFrame:
    """Write every table (and its text export) into a new run folder, then commit the run.

    Returns one row per table: ``table_name`` and ``row_count`` read back
    from the committed files, and ``stamp``.
    """
    run_id, counts = write_run(spark, tables, root, stamp, export, parallelism, partitions)
    write_text_file(spark, f"{root.rstrip('/')}/{stamp}/{POINTER}", run_id)
    return spark.createDataFrame(
        [(n, counts[n], stamp) for n in tables], "table_name string, row_count bigint, stamp string"
    )


def write_run(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    stamp: str,
    export: ExportBuilder | None = None,
    parallelism: int = 8,
    partitions: Mapping[str, list[str]] | None = None,
) -> tuple[str, dict[str, int]]:
    """Write a run that no reader sees until the pointer names it; returns its id and the rows of each table.

    Tables are written concurrently; each text export is then built from the
    written table, so it is never recomputed and always matches it.
    ``partitions`` names the columns by which a table's files are laid out.
    """
    run_id = uuid.uuid4().hex
    run_dir = f"{root.rstrip('/')}/{stamp}/runs/{run_id}"
    by = partitions or {}
    with _CaseSensitive(spark, any(_case_collision(df) for df in tables.values())):
        _run_all([lambda n=n, df=df: df.write.mode("overwrite").partitionBy(*by.get(n, [])).parquet(f"{run_dir}/{n}")
                  for n, df in tables.items()], parallelism)
        if export is not None:
            jobs = []
            for n in tables:
                view, single, order = export(n, spark.read.parquet(f"{run_dir}/{n}"))
                jobs.append(lambda n=n, v=view, s=single, o=order: write_export(v, f"{run_dir}/export/{n}", s, o))
            _run_all(jobs, parallelism)
        counts = _count_rows(spark, run_dir, list(tables), parallelism)
    write_text_file(spark, f"{run_dir}/{CATALOGUE}", "\n".join(f"{n}\t{rows}" for n, rows in counts.items()))
    return run_id, counts


def _text_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Lines of the text files that match a pattern, with their ``path``; none if no file does."""
    jvm, conf = _hadoop(spark)
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    if not hpath.getFileSystem(conf).globStatus(hpath):
        return spark.createDataFrame([], "value string, path string")
    return spark.read.text(pattern).select("value", F.col("_metadata.file_path").alias("path"))


def bundle_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The tables of every committed bundle below ``root``: ``stamp, table_name, row_count``.

    Only runs that a pointer names count, so replaced and unfinished runs
    never appear.  Row counts come from each run's catalogue; no table is read.
    """
    root = root.rstrip("/")
    current = _text_files(spark, f"{root}/*/{POINTER}").select(
        F.regexp_extract("path", f"([^/]+)/{POINTER}$", 1).alias("stamp"), F.col("value").alias("run_id")
    )
    written = _text_files(spark, f"{root}/*/runs/*/{CATALOGUE}").select(
        F.regexp_extract("path", f"([^/]+)/runs/[^/]+/{CATALOGUE}$", 1).alias("stamp"),
        F.regexp_extract("path", f"([^/]+)/{CATALOGUE}$", 1).alias("run_id"),
        F.split_part("value", F.lit("\t"), F.lit(1)).alias("table_name"),
        F.split_part("value", F.lit("\t"), F.lit(2)).cast("bigint").alias("row_count"),
    )
    return written.join(current, ["stamp", "run_id"]).select("stamp", "table_name", "row_count")


def _count_rows(spark: SparkSession, run_dir: str, names: list[str], parallelism: int) -> dict[str, int]:
    """Rows of each written table, counted from the files (Parquet footers make this cheap)."""
    counts: dict[str, int] = {}

    def count(n: str) -> None:
        counts[n] = spark.read.parquet(f"{run_dir}/{n}").count()

    _run_all([lambda n=n: count(n) for n in names], parallelism)
    return counts


def committed_run(spark: SparkSession, root: str, stamp: str) -> str:
    """Folder of the committed run of ``stamp``."""
    base = f"{root.rstrip('/')}/{stamp}"
    run_id = read_text_file(spark, f"{base}/{POINTER}")
    if not run_id:
        raise FileNotFoundError(f"no committed bundle under {base}")
    return f"{base}/runs/{run_id.strip()}"


def read_bundle(spark: SparkSession, root: str, stamp: str, names: list[str]) -> dict[str, DataFrame]:
    """The committed tables of a bundle."""
    run_dir = committed_run(spark, root, stamp)
    return {n: read_table_at(spark, f"{run_dir}/{n}") for n in names}
