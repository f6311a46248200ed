"""WARC archives: a writer that stores equal payloads once, and a reader that salvages damaged files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
RECORDS_PER_FILE = 20_000
#: Compressed bytes that are read at once.
CHUNK = 1 << 14
#: Bits for payloads that occur again, and how many of them a bitmap of Spark holds.
_BITS, _MAP_BITS = 1 << 27, 1 << 15
_ID = "urn:page:"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_NEXT = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")


def base32_sha1(text: Column) -> Column:
    """SHA-1 of the UTF-8 bytes in upper-case base32: five hex digits are four base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(text), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages with ``digest``, ``size`` and, for those that repeat an earlier payload, ``refers_to``.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the smallest ``page_id`` is
    stored and the others refer to it.  The smallest ids meet as minima, so a payload that many
    pages share is no burden to one task.  Repeated rows of the stored page are all stored, and so
    are pages without an id.

    Only pages whose payload may occur again are shuffled.  Bitmaps of hashed digests tell which; they
    take 16 MB at most, and a page that they name wrongly finds no other and is stored.
    """
    html = F.coalesce("html", F.lit(""))
    bit = F.pmod(F.xxhash64("digest"), F.lit(_BITS))
    place = {"map": F.floor(bit / _MAP_BITS), "at": bit % _MAP_BITS}
    full = pages.select("page_id", "url", html.alias("html"), base32_sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    found = pages.select(base32_sha1(html).alias("digest"), "page_id").groupBy("digest")
    first = found.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages")
    maps = first.withColumns(place).groupBy("map").agg(F.bitmap_construct_agg("at").alias("bits"))
    marked = full.withColumns(place).join(F.broadcast(maps), "map", "left")
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("at") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    again = F.coalesce(F.getbit(byte, (F.col("at") % 8).cast("int")) == 1, F.lit(False))
    repeats = (F.col("size") >= min_bytes) & (F.col("page_id") > F.col("first"))
    columns = ["page_id", "url", "html", "digest", "size"]
    once = marked.where(~again).select(*columns, F.lit(None).cast(pages.schema["page_id"].dataType).alias("refers_to"))
    return once.union(marked.where(again).join(first, "digest", "left").select(*columns, F.when(repeats, F.col("first")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """One record per page, as WARC files in ``folder``, which must not exist.

    A response holds an HTTP header and the payload; a revisit holds the header alone and names
    the response.  Line breaks in URLs are percent-encoded; NULL URLs have no header line.
    """
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END)
    )
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    name = lambda column: F.concat(F.lit(f"<{_ID}"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Refers-To: "), F.when(revisit, name(F.col("refers_to")))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    ]
    records = with_revisits(pages, min_bytes).withColumn("block", block)
    records.select(F.concat(F.concat_ws("\r\n", *lines), F.lit(END), "block").alias("value")).write.option("lineSep", END).option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(folder)


@dataclass
class Record:
    """A record of an archive, or a gap of bytes that belong to none."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    problem: str | None = None


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(data: bytes, start: int) -> tuple[Record, int] | str:
    """The record at ``start`` and where it ends, or what is wrong with it."""
    if not _VERSION.match(data, start):
        return "no version line"
    end = data.find(b"\r\n\r\n", start)
    if end < 0:
        return "header without end"
    if _VERSION.search(data, start + 1, end):
        return "header runs into another record"
    pairs = (line.partition(":") for line in data[start:end].decode("utf-8", "replace").split("\r\n")[1:])
    headers = {key.strip().lower(): value.strip() for key, _, value in pairs}
    if not headers.get("content-length", "").isdecimal():
        return "no content length"
    block, stop = end + 4, end + 4 + int(headers["content-length"])
    if data[stop : stop + 4] != b"\r\n\r\n":
        return "length does not lead to the end of a record"
    payload = data[block:stop]
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        if found := re.search(rb"(?i)\r\ncontent-length: *(\d+)", http):
            headers["http-content-length"] = found[1].decode()
    declared = headers.get("warc-payload-digest", "")
    if declared.startswith("sha1:") and headers.get("warc-type") != "revisit" and declared[5:] != _digest(payload):
        return "payload differs from its digest"
    return Record(start, stop + 4 - start, headers, payload), stop + 4


def _unzip(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """What can be read of the gzip member at ``start``, where reading ended, and what is wrong with it."""
    member, plain, at = zlib.decompressobj(31), [], start
    while not member.eof:
        if at == len(data):
            return b"".join(plain), at, "member without end"
        before, end = member.copy(), min(at + CHUNK, len(data))
        try:
            plain.append(member.decompress(data[at:end]))
        except zlib.error as error:
            with suppress(zlib.error):
                # Up to the byte that is damaged.
                while at < end:
                    plain.append(before.decompress(data[at : at + 1]))
                    at += 1
            return b"".join(plain), at, f"damaged member: {error}"
        at = end
    return b"".join(plain), at - len(member.unused_data), None


def _member(data: bytes, start: int) -> tuple[Iterable[Record], int, str | None]:
    """The records and gaps in the gzip member at ``start``, where it ends, and what is wrong with it."""
    plain, end, damage = _unzip(data, start)
    inner = salvage(plain)
    placed = lambda r: Record(start, end - start, r.headers, r.payload, r.problem)
    if damage:
        # Only a digest tells that bytes before the damage are right; the record that the damage is in or next to is lost.
        checked = lambda r: r.problem is None and r.headers.get("warc-payload-digest", "").startswith("sha1:") and r.headers.get("warc-type") != "revisit"
        return [placed(r) for r in inner if checked(r) and r.offset + r.length < len(plain)], end, damage
    first = next(inner, None)
    if first is None or first.problem and first.length == len(plain):
        return [], end, first.problem if first else "no version line"
    return map(placed, chain([first], inner)), end, None


def salvage(data: bytes) -> Iterator[Record]:
    """The records of an archive, plain or in gzip members of one or more each, and the gaps between them.

    A record counts if its version line, length, end and payload digest are right.  After one that
    fails, reading goes on at the next version line or member that starts a sound record; the
    bytes between are a gap with the ``problem`` of its first failure.  Records and gaps of one
    member all have the offset and length of the member.  Of a damaged member, the records before
    the damage that their digests prove are returned, and the member is a gap besides.
    """
    start, gap, problem, returned = 0, None, "", 0
    while start < len(data):
        if data[start : start + 3] == b"\x1f\x8b\x08":
            records, end, failure = _member(data, start)
        else:
            found = _record(data, start)
            records, end, failure = ([], start, found) if isinstance(found, str) else ([found[0]], found[1], None)
        if records and gap is not None:
            yield Record(gap, start - gap, problem=problem)
            gap = None
        yield from records
        if failure is None:
            start = end
            continue
        if gap is None:
            gap, problem = start, failure
        # A member may store its records as they are; those returned are not read again.
        returned = end if records else returned
        following = _NEXT.search(data, start + 1)
        while following and following.start() < returned and following[0].startswith(b"WARC"):
            following = _NEXT.search(data, following.end())
        start = following.start() if following else len(data)
    if gap is not None:
        yield Record(gap, len(data) - gap, problem=problem)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records and gaps of all archives in ``folder``; a task reads a file at a time.

    Columns ``path``, ``offset``, ``length``, ``headers`` (lower-case names), ``payload_bytes``,
    ``payload_digest``, ``payload`` and ``problem``, which is NULL for records and says for gaps
    why their bytes are in quarantine.  A revisit has the size and digest of the full payload.
    """
    schema = pa.schema(
        [
            ("path", pa.string()),
            ("offset", pa.int64()),
            ("length", pa.int64()),
            ("headers", pa.map_(pa.string(), pa.string())),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("payload", pa.binary()),
            ("problem", pa.string()),
        ]
    )

    def row(path: str, r: Record) -> dict:
        revisit = r.headers.get("warc-type") == "revisit"
        size = int(r.headers.get("http-content-length", 0)) if revisit else len(r.payload)
        digest = r.headers.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else _digest(r.payload)
        found = r.problem is None
        return {
            "path": path,
            "offset": r.offset,
            "length": r.length,
            "headers": list(r.headers.items()),
            "payload_bytes": size if found else None,
            "payload_digest": digest if found else None,
            "payload": r.payload,
            "problem": r.problem,
        }

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for r in salvage(content.as_py() or b""):
                    rows.append(row(path.as_py(), r))
                    held += len(r.payload)
                    if held > 1 << 23 or len(rows) == 4096:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(
        records,
        "path string, offset long, length long, headers map<string,string>, payload_bytes long, payload_digest string, payload binary, problem string",
    )


def page_number(record_id: Column) -> Column:
    """The page of a record id that ``write_archives`` gave."""
    return F.nullif(F.regexp_extract(record_id, rf"^<{_ID}(-?\d*)>$", 1), F.lit("")).cast("long")
