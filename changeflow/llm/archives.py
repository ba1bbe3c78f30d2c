"""Converts legacy ARC web archives to WARC.

An ARC file opens with a version block that names the fields of its record headers.  Each
record has one header line, whose last field is the length of what follows.  The converter
reads records by these lengths and makes the headers that WARC asks for: record ids,
timestamps, types and payload digests.  A payload that was already archived becomes a revisit
record, which refers to the first one and has no payload.

Archives are read and written by Spark, so they can lie wherever Spark can reach.  Files are
held in memory one at a time, compressed; their records are read as a stream.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.storage import written
from changeflow.operators.skew import left_join_spread

#: Records in one WARC file.
RECORDS_PER_FILE = 20_000

#: What parts the records of a WARC file.
RECORD_END = "\r\n\r\n"

_ARC = "archive string, number long, url string, ip string, date string, content_type string, http string, payload binary, digest string, record_id string"
_WARC = "record_id string, record_type string, url string, date string, stated_digest string, payload_digest string, refers_to string, http string, payload binary"
#: Records handed to Spark at once.
_ROWS = 256


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(content: bytes) -> io.BufferedReader:
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw)


def _http_parts(block: bytes) -> tuple[str | None, bytes]:
    """(HTTP status line and headers, payload); a block that is no HTTP response is all payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    ends = [(at, len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
    at, size = min(ends, default=(len(block), 0))
    return block[:at].decode("utf-8", "replace"), block[at + size :]


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by name, block) of every record of an ARC file, the version block left out.

    A field that the URL pushes to the right, because it holds a blank, still counts from the end.
    """
    file = _opened(content)
    first = file.readline().decode("utf-8", "replace").split()
    if not first:
        return
    names = file.read(int(first[-1])).decode("utf-8", "replace").splitlines()[1].split()
    while line := file.readline():
        if not line.strip():
            continue
        fields = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
        header = dict(zip(names, fields, strict=True))
        yield header, file.read(int(fields[-1]))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files (version 1 or 2, gzipped or not) under ``path``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                archive = name.as_py().rsplit("/", 1)[-1]
                yield from _batches(_ARC, (_arc_row(archive, i, *record) for i, record in enumerate(arc_records(content.as_py()))))

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, _ARC)


def _arc_row(archive: str, number: int, header: dict[str, str], block: bytes) -> tuple:
    http, payload = _http_parts(block)
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{archive}#{number}").urn  # the same when a task runs again
    fields = [header.get(n, "-") for n in ("URL", "IP-address", "Archive-date", "Content-type")]
    return archive, number, *fields, http, payload, payload_digest(payload), record_id


def _batches(schema: str, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [(n, kinds[t]) for n, t in (f.split() for f in schema.split(", "))]
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*held, strict=True), fields, strict=True)], schema=pa.schema(fields))
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*held, strict=True), fields, strict=True)], schema=pa.schema(fields))


def http_header(http: Column, name: str) -> Column:
    """The value of an HTTP header, or null."""
    value = F.regexp_extract(http, rf"(?im)^{name}:[ \t]*(.*?)[ \t\r]*$", 1)
    return F.when(value != "", value)


def write_warc(records: DataFrame, path: str, first_by: Column, least_revisit_bytes: int = 0) -> None:
    """Writes ARC records as gzipped WARC files to ``path``.

    Of records with equal payloads of at least ``least_revisit_bytes`` bytes, the first by ``first_by``
    keeps its payload and the others become revisits of it.  Records that are no HTTP responses become
    resources.  An empty archive gives no records.
    """
    long_enough = F.octet_length("payload") >= least_revisit_bytes
    ranked = records.where(long_enough).select("digest", F.struct(first_by.alias("place"), "record_id", "url", "date").alias("first"))
    repeated = ranked.groupBy("digest").agg(F.min("first").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    repeated = written(repeated, "repeated-payloads")
    again = long_enough & F.col("first").isNotNull() & (F.col("first.record_id") != F.col("record_id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.when(F.col("http").isNotNull(), F.concat("http", F.lit(RECORD_END))).otherwise("")
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload").cast("string")))
    kind = F.when(again, "revisit").when(F.col("http").isNotNull(), "response").otherwise("resource")
    content = F.when(F.col("http").isNotNull(), "application/http; msgtype=response").otherwise(F.col("content_type"))
    record = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", _warc_date(F.col("date"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            again,
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
                line("WARC-Refers-To", F.concat(F.lit("<"), "first.record_id", F.lit(">"))),
                line("WARC-Refers-To-Target-URI", F.col("first.url")),
                line("WARC-Refers-To-Date", _warc_date(F.col("first.date"))),
            ),
        ).otherwise(""),
        line("Content-Type", content),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        "block",
    )
    rows = records.join(repeated, "digest", "left").withColumn("block", block).select(record.alias("value"))
    rows.write.options(lineSep=RECORD_END, compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def _warc_date(date: Column) -> Column:
    """20240131235959 as 2024-01-31T23:59:59Z."""
    return F.regexp_replace(date, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers by lower-case name, block) of every record of a WARC file."""
    file = _opened(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, file.read(int(headers["content-length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``; a revisit has an empty payload and ``refers_to``.

    ``payload_digest`` is taken from the payload as it was read, and ``stated_digest`` is what the record's header says.
    """

    def row(headers: dict[str, str], block: bytes) -> tuple:
        http, payload = _http_parts(block)
        bare = lambda name: headers.get(name, "").strip("<>") or None
        digest = headers.get("warc-payload-digest", "").partition(":")[2]
        return bare("warc-record-id"), headers["warc-type"], headers.get("warc-target-uri"), headers.get("warc-date"), digest, payload_digest(payload), bare("warc-refers-to"), http, payload

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _batches(_WARC, (row(*record) for record in warc_records(content.as_py())))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _WARC)


def converted_pages(spark: SparkSession, arc_path: str, warc_path: str) -> DataFrame:
    """Converts the ARC files of crawled pages and describes each page by the payload that the WARC files hold.

    Pages carry their number in the HTTP header ``X-Page-Id``.  Of pages with the same payload the one with the
    smallest number keeps it; the others have the size and digest of the record they refer to.  Empty payloads
    are payloads like any other, pages without a number come back with a null one, and no files give no rows.
    """
    number = http_header(F.col("http"), "X-Page-Id").cast("long")
    write_warc(read_arc(spark, arc_path), warc_path, number)
    described = read_warc(spark, warc_path).select(
        "record_id", number.alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
    records = written(described, "archived-pages")
    revisits = records.where("refers_to IS NOT NULL").select("page_id", "record_type", F.col("refers_to").alias("record_id"))
    first = records.where("refers_to IS NULL").select("record_id", "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    again = left_join_spread(revisits, first, "record_id").select(columns)
    return again.unionByName(records.where("refers_to IS NULL").withColumn("refers_to", F.lit(None).cast("long")).select(columns))
