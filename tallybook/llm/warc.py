"""Web archives with one gzip member per record and an index.

Crawlers often hand over archives compressed as one stream, which can't be
read from the middle. The normaliser inflates such a file once, writes each
record as a gzip member of its own, and keeps the offsets in a table. Records
are then read by offset, in any order and in parallel.

Archives live in the shared folder of the run. A task that is run again writes
a new file, and the index names only the files of the tasks that counted.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.sources.storage import materialize, run_folder
from tallybook.sources.tables import read_table

RECORD_END = "\r\n\r\n"
READ_BYTES = 1 << 20
MIN_REVISIT_BYTES = 0
RECORDS_PER_FILE = 20_000


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder and the folder's path on it. Hadoop's names
    for S3 are understood."""
    return pa.fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = batch.column("html").cast(pa.large_binary()).fill_null(b"").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("page_id"), pa.array([len(p) for p in payloads], pa.int64()), pa.array([payload_digest(p) for p in payloads], pa.string())],
            names=["page_row", "id", "size", "digest"],
        )


def write_single_stream(pages: DataFrame, folder: str) -> None:
    """Write a WARC record per page, as text files of one gzip stream each.

    The first page of each payload is a response; the others are revisits that
    name it and leave the payload out.
    """
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("row", F.xxhash64("page_id", "html"))
    digests = materialize(keyed.mapInArrow(_digests, "page_row long, id long, size long, digest string").distinct(), "warc")
    first = digests.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    marks = digests.join(first.drop("n"), "digest", "left").withColumn("refers_to", F.when(F.col("first").eqNullSafe(F.col("id")), None).otherwise(F.col("first")))
    rows = keyed.join(marks.select("page_row", "size", "digest", "refers_to"), keyed["row"] == marks["page_row"])

    def urn(c: str) -> F.Column:
        return F.format_string("<urn:uuid:%s>", F.regexp_replace(F.md5(F.coalesce(F.col(c).cast("string"), F.lit(""))), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"))

    def line(name: str, value: F.Column) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    response = F.col("refers_to").isNull()
    block = F.concat(http, F.when(response, F.col("html")).otherwise(""))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(response, "response").otherwise("revisit")),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Refers-To", F.when(~response, urn("refers_to"))),
        line("X-Page-ID", F.col("page_id").cast("string")),
        line("X-Refers-To-Page-ID", F.col("refers_to").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block,
    )
    writer = rows.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", RECORD_END)
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def headers_of(head: bytes) -> dict[str, str]:
    """The named fields of a header block, names in lower case."""
    pairs = (x.partition(":") for x in head.decode(errors="replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs if name}


def records_in(stream: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, with their ends, from inflated data in parts."""
    held, end = bytearray(), RECORD_END.encode()
    for part in stream:
        held += part
        while (head := held.find(end)) >= 0:
            size = head + 4 + int(headers_of(bytes(held[:head]))["content-length"]) + 4
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
    if held.strip():
        raise ValueError(f"the archive ends inside a record, after {len(held)} bytes")


def inflate(archive: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file, one member or several, in parts of bounded
    size however large the file is."""
    unpack, data = zlib.decompressobj(31), b""
    while data or (data := archive.read(READ_BYTES)):
        if unpack.eof:
            unpack = zlib.decompressobj(31)
        yield unpack.decompress(data, READ_BYTES)
        data = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
    if not unpack.eof:
        yield unpack.flush()


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite archives under ``source`` with a member per record in ``target``.

    Returns the index: file, offset, size. Each source file is read once, in
    parts, by one task; the writer bounds the records in a file.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives, streams = open_folder(source)
        store, folder = open_folder(target)
        store.create_dir(folder, recursive=True)
        for batch in batches:
            for stream in batch.column("stream").to_pylist():
                name, places, at = f"{uuid.uuid4().hex}.warc.gz", [], 0
                with (
                    archives.open_input_stream(f"{streams}/{stream}", compression=None) as archive,
                    store.open_output_stream(f"{folder}/{name}", compression=None) as out,
                ):
                    for record in records_in(inflate(archive)):
                        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = pack.compress(record) + pack.flush()
                        out.write(member)
                        places.append((at, len(member)))
                        at += len(member)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(places), pa.string()), pa.array([p[0] for p in places], pa.int64()), pa.array([p[1] for p in places], pa.int64())],
                    names=["file", "offset", "size"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    names = files.select(F.element_at(F.split("path", "/"), -1).alias("stream"))
    return materialize(names.mapInArrow(rewrite, "file string, offset long, size long"), "warc")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records at the places of an index: page_id, payload_bytes,
    payload_digest, record_type and refers_to. The size and digest of a
    response are those of the payload that was read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            rows = []
            for name, places in groupby(batch.to_pylist(), key=lambda r: r["file"]):
                with store.open_input_file(f"{root}/{name}") as archive:
                    for place in places:
                        head, _, block = zlib.decompress(archive.read_at(place["size"], place["offset"]), 31).partition(b"\r\n\r\n")
                        warc = headers_of(head)
                        http, _, payload = block[: int(warc["content-length"])].partition(b"\r\n\r\n")
                        page, refers = warc.get("x-page-id"), warc.get("x-refers-to-page-id")
                        digest, size = warc["warc-payload-digest"].removeprefix("sha1:"), int(headers_of(http)["content-length"])
                        if warc["warc-type"] == "response":
                            size = len(payload)
                            if payload_digest(payload) != digest:
                                raise ValueError(f"{name} at {place['offset']}: the payload doesn't match its digest")
                        rows.append((page and int(page), size, digest, warc["warc-type"], refers and int(refers)))
            types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], names=list(types))

    return index.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive pages and read the archives back, one row per record.

    Null html is an empty payload, a null url leaves its header out. Among
    equal payloads the smallest page_id is the response; rows that repeat both
    page_id and html are a record each, all of the same type.
    """
    folder = run_folder(pages.sparkSession, "warc")
    write_single_stream(pages, f"{folder}/streams")
    index = normalise(pages.sparkSession, f"{folder}/streams", f"{folder}/archives")
    return read_records(index, f"{folder}/archives")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Records of the pages table, archived and read back."""
    return archive_pages(read_table(spark, root, "pages"))
