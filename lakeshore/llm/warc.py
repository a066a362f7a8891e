"""Web archives (WARC 1.1): writing pages, and reading archives that are damaged.

Archives are written by Spark's own text sink, so they can go to any file
system and a repeated task leaves one copy. Every record is a gzip member of
its own. The sink puts one separator character behind each value: members end
with the high byte of their length, which is zero below 16 MiB, so that zero is
left off and the separator takes its place. Longer records are followed by an
empty member, whose last byte is zero too.

The reader checks every record: the member's checksum, the version line, the
length and the digests. Where a check fails, it looks for the next place at
which a valid member or version line begins, goes on from there, and reports
the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import new_workspace
from lakeshore.sources.tables import read_input

_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_START = re.compile(re.escape(_MEMBER) + b"|" + re.escape(_VERSION))
_END = b"\r\n\r\n"
_ID = "urn:page:"
_CHUNK = 1 << 16

#: Records in one file; a reader holds a whole file.
RECORDS_PER_FILE = 5_000


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """One page as a WARC record: a response, or a revisit of another page's response."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{_ID}{refers_to}>")
    return "\r\n".join(lines).encode() + _END + block + _END


def _gzip(data: bytes) -> bytes:
    squeeze = zlib.compressobj(3, zlib.DEFLATED, 31)
    return squeeze.compress(data) + squeeze.flush()


def member(data: bytes) -> bytes:
    """A gzip member that ends with a zero byte, followed by an empty one if need be."""
    out = _gzip(data)
    return out if out[-1] == 0 else out + _gzip(b"")


def _members(date: str):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, 100).columns))
                yield pa.record_batch({"value": pa.array([
                    member(record(page_id, url, (html or "").encode(), date, refers_to))[:-1]
                    for page_id, url, html, refers_to in rows], pa.binary())})

    return members


def write_archives(pages: DataFrame, path: str, smallest_payload: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as archives in a new folder.

    Of pages with equal payloads of at least ``smallest_payload`` bytes, the
    one with the smallest page_id is stored and the others refer to it. A null
    html is an empty payload. Pages without a page_id are always stored, and so
    are rows that repeat the smallest one. Other columns are not looked at.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"))
    digests = pages.select("page_id", "digest", F.octet_length(html).alias("size")).filter((F.col("size") >= smallest_payload) & F.col("page_id").isNotNull())
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    revisits = digests.join(first.filter("refers_to < last"), "digest").filter("page_id > refers_to")
    revisits = revisits.select("page_id", "digest", "refers_to").distinct()
    rows = pages.join(revisits, ["page_id", "digest"], "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.select("page_id", "url", "html", "refers_to").mapInArrow(_members(date), "value binary").select(
        F.col("value").cast("string")
    ).write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


@dataclass
class Found:
    """A record, or a gap if it has a reason."""

    position: int
    length: int
    reason: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    http: bytes = b""
    payload: bytes = b""


def _inflate(data: memoryview, position: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member at a position, or None if it is damaged."""
    stream, parts, at = zlib.decompressobj(31), [], position
    try:
        while not stream.eof:
            if at >= len(data):
                return None
            parts.append(stream.decompress(data[at : at + _CHUNK]))
            at += _CHUNK
    except zlib.error:
        return None
    return b"".join(parts), min(at, len(data)) - len(stream.unused_data)


def _parse(data: bytes, position: int) -> Found | str:
    """The uncompressed record at a position, or why there is none."""
    if data[position : position + len(_VERSION)] != _VERSION:
        return "no version line"
    end = data.find(_END, position)
    if end < 0:
        return "header without end"
    lines = data[position:end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        return "no length"
    start = end + len(_END)
    stop = start + int(headers["content-length"])
    if data[stop : stop + len(_END)] != _END:
        return "wrong length"
    block = data[start:stop]
    stated = headers.get("warc-block-digest", "")
    if stated.startswith("sha1:") and stated[5:] != payload_digest(block):
        return "wrong block digest"
    http, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(_END)
    stated = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and stated.startswith("sha1:") and stated[5:] != payload_digest(payload):
        return "wrong payload digest"
    return Found(position, stop + len(_END) - position, None, headers, http, payload)


def salvage(data: bytes) -> Iterator[Found]:
    """All valid records of an archive, compressed or not, and the gaps between them, in order.

    Positions are those in the file. A record inside a gzip member has the
    member's position and length; damage inside a member that inflates counts
    as a gap of the whole member, but its valid records still come out.
    """
    view, position, gap, reason = memoryview(data), 0, None, ""
    while position < len(data):
        found: list[Found] = []
        if data[position : position + 3] == _MEMBER:
            inflated = _inflate(view, position)
            why = "damaged member"
            if inflated:
                content, end = inflated
                found = [Found(position, end - position, f.reason, f.headers, f.http, f.payload)
                         for f in (salvage(content) if content else ())]
                why = None
        else:
            parsed = _parse(data, position)
            why = parsed if isinstance(parsed, str) else None
            if why is None:
                found, end = [parsed], position + parsed.length
        if why is None:
            if gap is not None:
                yield Found(gap, position - gap, reason)
                gap = None
            yield from found
            position = end
            continue
        if gap is None:
            gap, reason = position, why
        following = _START.search(data, position + 1)
        position = following.start() if following else len(data)
    if gap is not None:
        yield Found(gap, len(data) - gap, reason)


def _number(text: str) -> int | None:
    """The page_id in a record id."""
    text = text.strip("<>").removeprefix(_ID)
    return int(text) if re.fullmatch(r"-?\d+", text) else None


_SCHEMA = ("path string, position long, length long, gap string, record_type string, url string, page_id long, "
           "refers_to long, payload_bytes long, payload_digest string, payload binary")


def _read(payloads: bool):
    def rows_of(path: str, data: bytes) -> Iterator[tuple]:
        for f in salvage(data):
            if f.reason:
                yield path, f.position, f.length, f.reason, None, None, None, None, None, None, None
                continue
            kind, size = f.headers.get("warc-type"), len(f.payload)
            if kind == "revisit":  # it keeps the length that its response has
                stated = re.search(rb"(?i)^content-length: *(\d+)", f.http, re.M)
                size = int(stated[1]) if stated else None
            digest = f.headers.get("warc-payload-digest", "").removeprefix("sha1:") or payload_digest(f.payload)
            yield (path, f.position, f.length, None, kind, f.headers.get("warc-target-uri"),
                   _number(f.headers.get("warc-record-id", "")), _number(f.headers.get("warc-refers-to", "")),
                   size, digest, f.payload if payloads else None)

    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(),
             pa.int64(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in _SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                held = []
                for row in rows_of(path.as_py(), content.as_buffer().to_pybytes()):
                    held.append(row)
                    if len(held) == 200:
                        yield batch_of(held)
                        held = []
                if held:
                    yield batch_of(held)

    return read


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives in a folder, one row each.

    Rows with a ``gap`` say why the bytes from ``position`` on, ``length`` in
    all, hold no valid record. Each file is read as a whole.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read(payloads), _SCHEMA)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all ``pages`` and return the index of what can be read back."""
    path = new_workspace(spark, "archives")
    write_archives(read_input(spark, sf_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).filter("gap IS NULL").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
