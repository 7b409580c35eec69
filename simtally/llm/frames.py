"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.session import new_run_folder

# Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Places of the bitmap that stands for many ids.
ID_PLACES = 1 << 26
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and return it as read back.

    The written table survives lost executors and cuts the lineage, and the
    plan behind it runs once however often the result is used.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def likely_among(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``chosen``, and a few others.

    The ids travel as a bitmap of 8 MB at most, however many there are.  A join
    that follows then moves few texts between tasks.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_PLACES))
    block, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    maps = chosen.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring(maps["bits"], (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(maps), block == maps["block"]).where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*[docs[c] for c in docs.columns])


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's text modulo ``modulus``: the fold of a document."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def hash_share(name: str, doc_id: Column) -> Column:
    """A number from 0 to 1 for each id, evenly spread and different for each ``name``, to draw samples by."""
    return F.xxhash64(F.lit(name), doc_id) / F.lit(2.0**64) + F.lit(0.5)
