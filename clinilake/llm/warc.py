"""Writes web pages as WARC archives, indexes them, and reads chosen records by byte range.

A page whose payload was stored before becomes a revisit record: HTTP headers and a
reference, no payload.  Reading goes by the index: the chosen records are sorted by
place, near ones are fetched in one range read, and nothing else of an archive is read.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALLEST_SHARED = 100
GAP_BYTES, RANGE_BYTES = 1 << 16, 1 << 23
_EOL = "\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", smallest_shared: int = SMALLEST_SHARED) -> None:
    """Write one record per row of (page_id, url, html), one archive file per task.

    The payload is the html in UTF-8, NULL being empty.  Of equal payloads of at
    least ``smallest_shared`` bytes the row with the smallest page_id holds the
    payload and the others refer to it; rows that share that id all hold it.
    A NULL url is left out of the record.  Other columns are not stored.
    """
    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256)).withColumn("size", F.octet_length("html"))
    shared = (rows.where(F.col("size") >= smallest_shared).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where((F.col("n") > 1) & F.col("first").isNotNull()).select("digest", "first"))
    rows = rows.join(shared, "digest", "left")
    repeat = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_EOL}Content-Type: text/html; charset=utf-8{_EOL}Content-Length: "),
                    F.col("size").cast("string"), F.lit(_EOL * 2))
    block = F.when(repeat, http).otherwise(F.concat(http, "html"))
    header = F.concat_ws(
        _EOL, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(repeat, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(repeat, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        F.when(repeat, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    # The writer ends each value with a line feed, the last byte of a record.
    rows.select(F.concat(header, F.lit(_EOL * 2), block, F.lit("\r\n\r"))).write.option("lineSep", "\n").text(path)


def _open(uri: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return system.open_input_file(path)


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in header.decode().split(_EOL)[1:] if ": " in line)
    return {name.lower(): value for name, value in pairs}


def _page(value: str | None) -> int | None:
    digits = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """(file, offset, length, page_id, url, digest) of every record, found by walking the headers.

    A task walks whole files and holds one header at a time.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    names = ["file", "offset", "length", "page_id", "url", "digest"]

    def walk(uri: str) -> Iterator[tuple]:
        with _open(uri) as raw, io.BufferedReader(raw, 1 << 20) as f:
            offset = 0
            while line := f.readline():
                header = bytearray(line)
                while (line := f.readline()) not in (b"\r\n", b""):
                    header += line
                own = _fields(bytes(header))
                size = int(own["content-length"]) + 4
                left = size
                while left:
                    left -= len(f.read(min(left, 1 << 20)))
                length = len(header) + 2 + size
                yield (uri, offset, length, _page(own["warc-record-id"]), own.get("warc-target-uri"),
                       own["warc-payload-digest"].removeprefix("sha256:"))
                offset += length

    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0):
                if found := list(walk(uri.as_py())):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types, strict=True)], names=names)

    return files.mapInArrow(run, "file string, offset long, length long, page_id long, url string, digest string")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` rows name: page_id, url, type, refers_to, size, digest, payload.

    ``size`` and ``digest`` are those of the full payload; a revisit's own payload is NULL.
    """
    chosen = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def parse(record: bytes) -> tuple:
        header, block = record[:-4].split(b"\r\n\r\n", 1)
        own = _fields(header)
        http, payload = block.split(b"\r\n\r\n", 1)
        revisit = own["warc-type"] == "revisit"
        return (_page(own["warc-record-id"]), own.get("warc-target-uri"), own["warc-type"], _page(own.get("warc-refers-to")),
                int(_fields(http)["content-length"]), own["warc-payload-digest"].removeprefix("sha256:"), None if revisit else payload)

    def fetch(opened: dict, wanted: list[tuple[str, int, int]]) -> pa.RecordBatch:
        uri, start = wanted[0][:2]
        if uri not in opened:
            for old in opened.values():
                old.close()
            opened.clear()
            opened[uri] = _open(uri)
        data = opened[uri].read_at(wanted[-1][1] + wanted[-1][2] - start, start)
        rows = [parse(data[at - start:at - start + n]) for _, at, n in wanted]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, wanted = {}, []
        for batch in batches:
            for uri, at, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                near = wanted and uri == wanted[-1][0] and at - sum(wanted[-1][1:]) <= GAP_BYTES and at + n - wanted[0][1] <= RANGE_BYTES
                if wanted and not near:
                    yield fetch(opened, wanted)
                    wanted = []
                wanted.append((uri, at, n))
        if wanted:
            yield fetch(opened, wanted)

    return chosen.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                                  "payload_digest string, payload binary")
