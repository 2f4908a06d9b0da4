"""Web pages in WARC files, with segmented records put together again on reading.

Pages are written as HTTP responses with chunked bodies, each record its own gzip member. A
record longer than a segment goes on in continuation records, which name the first one as
their origin. A page whose content an earlier page has becomes a revisit record without body.

The reader takes segments in any order and from any file: it groups them by their origin,
sorts them by segment number, checks the total length that the last one states, and only then
decodes the chunks of the body.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import task_slots
from feedloom.sources.storage import NewFile, open_store, qualified

_CHUNK = 4096
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PIECES = "origin string, number int, total long, record_type string, page_id long, refers_to long, uri string, digest string, block binary"


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 1, mtime=0)


def _response(payload: bytes) -> bytes:
    chunks = [payload[i : i + _CHUNK] for i in range(0, len(payload), _CHUNK)]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + body + b"0\r\n\r\n"


def _page_records(page: dict, name: str, date: str, segment: int) -> Iterator[bytes]:
    payload, first = page["payload"] or b"", page["refers_to"]
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"] or "")
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{name}>", "WARC-Date": date, "WARC-Target-URI": uri or None,
               "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(), "Page-ID": page["page_id"],
               "Content-Type": "application/http;msgtype=response"}
    if first is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record(headers | {"WARC-Type": "revisit", "WARC-Profile": _REVISIT, "Refers-To-Page-ID": first}, block)
        return
    block = _response(payload)
    if len(block) <= segment:
        yield _record(headers, block)
        return
    yield _record(headers | {"WARC-Segment-Number": 1}, block[:segment])
    for number, start in enumerate(range(segment, len(block), segment), 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.UUID(name), str(number))}>", "WARC-Date": date,
                       "WARC-Segment-Origin-ID": headers["WARC-Record-ID"], "WARC-Segment-Number": number, "WARC-Target-URI": uri or None,
                       "WARC-Segment-Total-Length": len(block) if start + segment >= len(block) else None}, block[start : start + segment])


def _write(folder: str, date: str, segment: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address, row = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with NewFile(address) as out:
            for batch in batches:
                for page in batch.to_pylist():
                    name = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{address}#{row}"))
                    for record in _page_records(page, name, date, segment):
                        out.write(record)
                    row += 1
        yield pa.RecordBatch.from_arrays([pa.array([address]), pa.array([row], pa.int64())], ["path", "pages"])

    return run


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, segment_bytes: int = 1 << 14) -> int:
    """Write one record per page, its ``html`` in UTF-8 as payload; returns the files' number.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Of pages with
    equal payloads of at least ``least_bytes`` bytes, the one with the smallest page_id is a
    response and the others revisit it; all others are responses. Rows that share this page_id
    are all responses. A null html is an empty payload. Rows without page_id revisit a page
    that has one, if any. ``folder`` must be new and in a store that all executors share.
    """
    folder = qualified(pages.sparkSession, folder)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # one short row per content that repeats
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    revisits = (F.length("payload") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    marked = rows.join(first, "digest", "left").select("page_id", "url", "payload", F.when(revisits, F.col("first")).alias("refers_to"))
    return marked.mapInArrow(_write(folder, date, segment_bytes), "path string, pages long").count()


def _parsed(stream, address: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, in lower case, and the block of each record of a WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{address}: a record starts with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"{address} ends within a record")
        yield headers, block


def _pieces(segmented: bool):
    """The records of each file that are whole, or those that are segments."""

    def row(headers: dict[str, str], block: bytes) -> dict:
        number = lambda name: int(headers[name]) if name in headers else None
        return {"origin": headers.get("warc-segment-origin-id", headers.get("warc-record-id")), "number": number("warc-segment-number"), "total": number("warc-segment-total-length"),
                "record_type": headers.get("warc-type"), "page_id": number("page-id"), "refers_to": number("refers-to-page-id"), "uri": headers.get("warc-target-uri"),
                "digest": headers.get("warc-payload-digest"), "block": block}

    schema = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()),
                        ("uri", pa.string()), ("digest", pa.string()), ("block", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column("path").to_pylist():
                store, path = open_store(address)
                held, size = [], 0
                with store.open_input_stream(path, compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 18) as stream:
                    for headers, block in _parsed(stream, address):
                        if headers.get("warc-type") in ("response", "revisit", "continuation") and ("warc-segment-number" in headers) == segmented:
                            held.append(row(headers, block))
                            size += len(block)
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return run


def _payload(block: bytes) -> tuple[bytes, int]:
    """The body of an HTTP response without its chunk framing, and the length it states."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(re.findall(rb"(?m)^([^:\r\n]+):[ \t]*([^\r\n]*)", head.lower()))
    if fields.get(b"transfer-encoding") != b"chunked":
        return body, int(fields.get(b"content-length", len(body)))
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + size + 4
    whole = b"".join(parts)
    return whole, len(whole)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for record in batch.to_pylist():
            segments = sorted(record["segments"], key=lambda s: s["number"])
            block = b"".join(s["block"] for s in segments)
            if [s["number"] for s in segments] != list(range(1, len(segments) + 1)) or record["total"] not in (None, len(block)) or (len(segments) > 1 and record["total"] is None):
                raise ValueError(f"record {record['origin']} is incomplete: {len(block)} of {record['total']} bytes in {len(segments)} segments")
            payload, size = _payload(block)
            if record["record_type"] == "revisit":
                payload, digest = None, (record["digest"] or "").removeprefix("sha1:")
            else:
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            rows.append((record["page_id"], record["uri"], payload, size, digest, record["record_type"], record["refers_to"]))
        kinds = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                         ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The response and revisit records of a folder's ``.warc.gz`` files.

    Returns per record: page_id, url, payload (null for a revisit), payload_bytes and
    payload_digest (of the full payload, which a revisit states), record_type and refers_to
    (the page that a revisit repeats). A record of which a segment is missing, or whose length
    differs from the stated total, is an error.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(qualified(spark, folder)).select("path")
             .repartition(4 * task_slots(spark)))
    segment = F.struct("number", "block")
    whole = files.mapInArrow(_pieces(False), _PIECES).withColumn("segments", F.array(F.struct(F.lit(1).alias("number"), "block")))
    named = [F.max(c).alias(c) for c in ("page_id", "refers_to", "uri", "digest", "total")]
    kind = F.max(F.when(F.col("record_type") != "continuation", F.col("record_type"))).alias("record_type")
    joined = files.mapInArrow(_pieces(True), _PIECES).groupBy("origin").agg(*named, kind, F.collect_list(segment).alias("segments"))  # one page each
    names = ["origin", "total", "record_type", "page_id", "refers_to", "uri", "digest", "segments"]
    return whole.select(*names).unionByName(joined.select(*names)).mapInArrow(
        _decoded, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")
