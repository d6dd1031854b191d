"""WARC archives of pages, with a two-level capture index.

Archives hold one compressed record per page; a page whose payload another one has already is stored
as a revisit of it. The index sorts captures by URL with the host reversed, so pages of a site lie
together, and packs them into compressed blocks. The first and last key of every block are the sparse
directory: a lookup reads the few blocks that can hold a URL, searches them by bisection and then reads
the ranges of the archives that hold the records.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import work_root, written

LEAST_SHARED = 100
BLOCK_LINES = 2048
# Compressed bytes of archives that one task reads, about.
READ_BYTES = 64 << 20

ENTRY = "key string, page_id long, archive string, offset long, length long"
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def sort_key(url: str | None) -> str:
    """The URL with its host reversed: ``org,example,www)/path?query``. Scheme and port don't count."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname or ""
    except ValueError:  # not a URL, such as one with a broken IPv6 host
        return f")/{url}"
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:capture:{_text(page_id)}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha256:{digest}",
        f"Payload-Length: {len(payload)}",
    ]
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        body += payload
    else:
        head += [f"WARC-Refers-To: <urn:capture:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return gzip.compress("\r\n".join(head).encode() + body + b"\r\n\r\n", compresslevel=4, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD`` from a compressed record; a revisit has no payload of its own."""
    head, _, body = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    def number(name: str) -> int | None:
        digits = fields.get(name, "").removeprefix("<urn:capture:").removesuffix(">")
        return int(digits) if digits else None

    found = {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"]}
    if fields["WARC-Type"] == "revisit":
        digest, size, payload = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["Payload-Length"]), None
    else:
        payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        digest, size = sha256(payload).hexdigest(), len(payload)
    return found | {"payload": payload, "payload_bytes": size, "payload_digest": digest, "refers_to": number("WARC-Refers-To")}


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page and return the written index of them.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null counts as empty); ``date`` is the capture
    date of all. Of pages with equal payloads of at least 100 bytes, the one with the least
    ``page_id`` is a response and the others revisit it. A null ``page_id`` stays null; such a page may
    revisit another but none revisits it. Every task attempt writes an archive of its
    own below the shared work folder; only archives of finished tasks get into the index, whose rows
    are blocks with ``first_key``, ``last_key``, ``n`` and the compressed ``block``.
    """
    folder = f"{work_root(pages.sparkSession)}/fleetlens/archives/{uuid.uuid4().hex}"
    html = F.coalesce("html", F.lit(""))
    captures = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = captures.filter(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
    shared = shared.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    captures = captures.join(written(shared, "shared-payloads"), "digest", "left")
    captures = captures.select("page_id", "url", "html", "digest", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("first"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, text, digest, first in zip(*(_each(c) for c in batch.columns), strict=True):
                    record = _record(page_id, url, text.encode(), digest, first, date)
                    out.write(record)
                    rows.append((sort_key(url), page_id, f"{folder}/{name}", at, len(record)))
                    at += len(record)
                yield _entries(rows)

    return build_index(written(captures.mapInArrow(archive, ENTRY), "captures"))


def _each(column: pa.Array) -> Iterator:
    return (value.as_py() for value in column)


def _entries(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "page_id", "archive", "offset", "length"])


def build_index(entries: DataFrame) -> DataFrame:
    """Sort captures by key and pack them into compressed blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_LINES):
                part = batch.slice(start, BLOCK_LINES)
                lines = ["\t".join(map(_text, row)) for row in zip(*(_each(c) for c in part.columns), strict=True)]
                keys = part.column(0)
                columns = [[keys[0].as_py()], [keys[-1].as_py()], [len(lines)], [zlib.compress("\n".join(lines).encode())]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["first_key", "last_key", "n", "block"])

    # Keys keep no tab or line break: these separate the fields and lines of a block.
    clean = entries.withColumn("key", F.regexp_replace("key", "[\\t\\n\\r]", " "))
    ordered = clean.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return written(ordered.mapInArrow(pack, "first_key string, last_key string, n long, block binary"), "capture-index")


def _lines(block: bytes) -> list[str]:
    return zlib.decompress(block).decode().split("\n")


def _fields(line: str) -> tuple:
    key, page_id, archive, offset, length = line.split("\t")
    return key, int(page_id) if page_id else None, archive, int(offset), int(length)


def captures(index: DataFrame, urls: list[str] | None = None) -> DataFrame:
    """Index entries of some URLs, or of all captures when ``urls`` is None."""
    wanted = None if urls is None else sorted({sort_key(url) for url in urls})
    if wanted is not None:
        may_hold = F.lit(False)
        for key in wanted:
            may_hold = may_hold | ((F.col("first_key") <= key) & (F.col("last_key") >= key))
        index = index.filter(may_hold)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _each(batch.column(0)):
                lines = _lines(block)
                if wanted is not None:
                    found = []
                    for key in wanted:
                        i = bisect_left(lines, key, key=lambda line: line.split("\t", 1)[0])
                        while i < len(lines) and lines[i].split("\t", 1)[0] == key:
                            found.append(lines[i])
                            i += 1
                    lines = found
                yield _entries([_fields(line) for line in lines])

    return index.select("block").mapInArrow(unpack, ENTRY)


def read_records(entries: DataFrame) -> DataFrame:
    """The records behind index entries, read by ranges of their archives: the fields of ``RECORD``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
             ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        )
        name = source = None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for archive, offset, length in zip(*(_each(c) for c in batch.slice(start, 256).columns), strict=True):
                    if archive != name:
                        store, path = FileSystem.from_uri(archive)
                        name, source = archive, store.open_input_file(path)
                    rows.append(parse_record(source.read_at(length, offset)))
                yield pa.RecordBatch.from_pylist(rows, schema)

    # Entries are small beside the records they lead to, so the number of tasks follows from the latter.
    size = entries.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(entries.sparkSession.sparkContext.defaultParallelism, 1 + size // READ_BYTES)
    near = F.floor(F.col("offset") / (READ_BYTES // 16))
    ordered = entries.select("archive", "offset", "length").repartition(n_tasks, "archive", near).sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, RECORD)
