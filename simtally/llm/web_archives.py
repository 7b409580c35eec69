"""Old web archives (ARC) converted to today's format (WARC), and WARC files read as tables.

An ARC file opens with a version block that names the fields of the header
lines after it: five in version 1, ten in version 2.  Each header line ends
in the length of the record that follows it.  The converter reads records by
these lengths and gives each what WARC asks for: an identifier, a timestamp,
a type and a digest.  Captures whose payload was captured before become
revisits that name the first capture and carry no payload.

Files are read with Spark's binary source and written with its text sink,
which puts a WARC record's closing line breaks after each row, so any storage
that Spark reaches will do, and a task that is lost is written again.  Plain
and gzipped files are both read, one record at a time.

- A record shorter than its declared length fails the job, as do a header line with too few fields and a
  payload that doesn't have its digest.
- An empty payload has a digest too.  Repeated records are captures of their own.
- An archive without records gives no rows beyond its ``warcinfo``.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.llm.textbytes import map_batches

# Fields of an ARC header line, by version.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
# ARC writes a lone hyphen for a field without a value.
NO_VALUE = b"-"

ARC_RECORDS = (
    "archive string, position long, url binary, ip string, date string, content_type string, head binary, payload binary"
)
WARC_RECORDS = (
    "record_type string, record_id string, date string, url binary, refers_to_id string, refers_to_url binary, "
    "payload_digest string, payload_bytes long, head binary, payload binary"
)

WARC_VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SHA256 = "sha256:"
BREAK = "\r\n"
HEAD_END = b"\r\n\r\n"

BATCH_BYTES = 8 << 20
# First captures are repeated this often, so that the copies of one payload meet theirs in many tasks.
SHARES = 32


def opened(content: bytes) -> BinaryIO:
    """A plain or gzipped file as a stream of its plain bytes."""
    plain = io.BytesIO(content)
    return gzip.GzipFile(fileobj=plain) if content[:2] == b"\x1f\x8b" else plain


def exactly(stream: BinaryIO, length: int, what: str) -> bytes:
    block = stream.read(length)
    if len(block) != length:
        raise ValueError(f"{what} ends after {len(block)} of {length} bytes")
    return block


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response, with the empty line that closes it, and the payload after it."""
    end = block.find(HEAD_END) if block.startswith(b"HTTP/") else -1
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (b"", block)


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of an ARC file, its version block first."""
    stream, fields, position = opened(content), ARC_FIELDS[b"1"], 0
    while line := stream.readline():
        if not line.strip():
            continue  # the line break between two records
        is_version = line.startswith(b"filedesc:")
        # The version block's own line has five fields in both versions.  Only a url can hold spaces.
        names = ARC_FIELDS[b"1"] if is_version else fields
        values = line.rstrip(b"\r\n").rsplit(b" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"{name}: record {position} has the header line {line[:200]!r}, not {', '.join(names)}")
        record = dict(zip(names, values))
        block = exactly(stream, int(record["length"]), f"{name}: record {position}")
        if is_version:
            fields = ARC_FIELDS[block.split(b" ", 1)[0]]
        head, payload = split_http(block)
        text = {k: None if record[k] == NO_VALUE else record[k].decode("latin-1") for k in ("ip", "date", "content_type")}
        yield {"archive": name, "position": position, "url": record["url"], "head": head, "payload": payload, **text}
        position += 1


def warc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of a WARC file."""
    stream = opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: {line[:200]!r} opens no WARC record")
        fields = {}
        while (line := stream.readline()).strip():
            field, _, value = line.partition(b":")
            fields[field.strip().lower()] = value.strip()
        block = exactly(stream, int(fields[b"content-length"]), name)
        head, payload = split_http(block)
        kind = fields[b"warc-type"].decode()
        digest = fields.get(b"warc-payload-digest", b"").decode()
        if kind != "revisit" and digest.startswith(SHA256) and digest != SHA256 + hashlib.sha256(payload).hexdigest():
            raise ValueError(f"{name}: the payload of {fields[b'warc-record-id'].decode()} doesn't have its digest")
        length = fields.get(b"payload-length") if kind == "revisit" else None
        yield {
            "record_type": kind, "record_id": fields[b"warc-record-id"].decode(),
            "date": fields[b"warc-date"].decode(), "url": fields.get(b"warc-target-uri"),
            "refers_to_id": fields[b"warc-refers-to"].decode() if b"warc-refers-to" in fields else None,
            "refers_to_url": fields.get(b"warc-refers-to-target-uri"),
            "payload_digest": digest.removeprefix(SHA256) or None,
            "payload_bytes": int(length) if length else len(payload), "head": head, "payload": payload,
        }


def _read(spark: SparkSession, folder: str, records, schema: str) -> DataFrame:
    """All records of the files below a folder, in batches of bounded size."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held, size = [], 0
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for record in records(path.as_py(), content.as_py()):
                    held.append(record)
                    size += len(record["payload"]) + 200
                    if size > BATCH_BYTES:
                        yield {k: [r[k] for r in held] for k in held[0]}
                        held, size = [], 0
        if held:
            yield {k: [r[k] for r in held] for k in held[0]}

    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(folder)
    return map_batches(files.select("path", "content"), work, schema)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all ARC files in a folder, version blocks included (``url`` starts with ``filedesc:``)."""
    return _read(spark, folder, arc_records, ARC_RECORDS)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in a folder; a revisit has the length and digest of the payload it leaves out."""
    return _read(spark, folder, warc_records, WARC_RECORDS)


def _identifier(*parts: Column) -> Column:
    """A record identifier that is the same in every run."""
    h = F.md5(F.concat_ws("|", *parts))
    groups = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("8"), F.substring(h, 14, 3)),
              F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def _timestamp(date: Column) -> Column:
    """An ARC date of 8, 12 or 14 digits in WARC's form; one that is missing counts as the start of 1970."""
    digits = F.rpad(F.coalesce(date, F.lit("19700101")), 14, "0")
    return F.regexp_replace(digits, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")


def describe(records: DataFrame, first: Column | None = None, least_bytes: int = 100) -> DataFrame:
    """Give ARC records their WARC ``record_type, record_id, date, digest`` and ``original``.

    Of captures with equal payloads of ``least_bytes`` or more, the one with
    the least value of ``first`` (by default the earliest) is the original,
    and ``original`` names it in the others.
    """
    is_info = F.startswith("url", F.lit(b"filedesc:"))
    name = F.substring_index("archive", "/", -1)
    described = records.select(
        "*", is_info.alias("is_info"), _timestamp(F.col("date")).alias("timestamp"),
        F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        _identifier(name, F.lit("0")).alias("info_id"), _identifier(name, F.col("position").cast("string")).alias("record_id"),
        (F.col("date") if first is None else first).alias("first"), F.pmod(F.hash("archive", "position"), F.lit(SHARES)).alias("share"),
    )
    repeats = (~F.col("is_info")) & (F.octet_length("head") > 0) & (F.col("payload_bytes") >= least_bytes)
    originals = (
        described.where(repeats).groupBy("digest")
        .agg(F.count(F.lit(1)).alias("captures"), F.min(F.struct("first", "record_id", "url", "timestamp")).alias("original"))
        .where("captures > 1")
        .select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    )
    revisits = repeats & (F.col("original.record_id") != F.col("record_id"))
    kind = (
        F.when(F.col("is_info"), "warcinfo").when(revisits, "revisit")
        .when(F.octet_length("head") > 0, "response").otherwise("resource")
    )
    return described.join(originals, ["digest", "share"], "left").withColumn("record_type", kind).drop("share", "first")


def warc_text(described: DataFrame) -> DataFrame:
    """Each record as WARC writes it, but for the two line breaks at its end, in the column ``value``."""

    def field(name: str, value: Column) -> Column:
        line = F.concat(F.lit(f"{name}: ".encode()), value.cast("binary"), F.lit(BREAK.encode()))
        return F.coalesce(line, F.lit(b""))

    kind = F.col("record_type")
    is_info, is_revisit = kind == "warcinfo", kind == "revisit"
    block = F.when(is_revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    block_type = (
        F.when(is_info, "text/plain").when(kind == "resource", F.coalesce("content_type", F.lit("application/octet-stream")))
        .otherwise("application/http;msgtype=response")
    )
    digest = F.concat(F.lit(SHA256), F.col("digest"))
    record = F.concat(
        F.lit(f"{WARC_VERSION}{BREAK}".encode()),
        field("WARC-Type", kind),
        field("WARC-Record-ID", F.when(is_info, F.col("info_id")).otherwise(F.col("record_id"))),
        field("WARC-Date", F.col("timestamp")),
        field("WARC-Filename", F.when(is_info, F.substring_index("archive", "/", -1))),
        field("WARC-Warcinfo-ID", F.when(~is_info, F.col("info_id"))),
        field("WARC-Target-URI", F.when(~is_info, F.col("url"))),
        field("WARC-IP-Address", F.when(~is_info, F.col("ip"))),
        field("WARC-Profile", F.when(is_revisit, F.lit(REVISIT_PROFILE))),
        field("WARC-Refers-To", F.when(is_revisit, F.col("original.record_id"))),
        field("WARC-Refers-To-Target-URI", F.when(is_revisit, F.col("original.url"))),
        field("WARC-Refers-To-Date", F.when(is_revisit, F.col("original.timestamp"))),
        field("WARC-Payload-Digest", digest),
        field("Payload-Length", F.col("payload_bytes").cast("string")),
        field("Content-Type", block_type),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(BREAK.encode()), block,
    )
    return described.select(record.cast("string").alias("value"))


def convert_archives(
    spark: SparkSession, arc_folder: str, warc_folder: str, first: Column | None = None, least_bytes: int = 100
) -> None:
    """Write the records of all ARC files in a folder to gzipped WARC files in a new one; see :func:`describe`."""
    described = describe(read_arc(spark, arc_folder), first, least_bytes)
    warc_text(described).write.option("lineSep", BREAK * 2).option("compression", "gzip").text(warc_folder)
