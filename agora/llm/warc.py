"""Web pages in WARC archives: each payload is written once, and damaged archives are read past the damage.

A page whose payload another page already has becomes a ``revisit`` record
that names it. Records are gzip members of their own, or plain ones.

The reader checks every record. Where a check fails, it looks for the next
gzip member or version line that begins a valid record, goes on from there,
and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.lineage import materialize
from agora.functions.shipping import ship_task_code

LEAST_BYTES = 100  # smaller payloads are always written
FILE_BYTES = 1 << 30  # a file that has reached this size takes no more records
LARGEST_GROUPS = 1000
BATCH_BYTES = 16 << 20
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
LINE_BYTES = 1 << 16
MOST_BYTES = (1 << 31) - 1  # of one record, as much as a value can hold
PAGE_URI = "urn:x-page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records bigint, bytes bigint"
RECORDS = (
    "file string, start bigint, end bigint, problem string, record_type string, record_id string, target_uri string, "
    "date string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
        fs.LocalFileSystem(), folder)


def with_originals(
    pages: DataFrame, least: int = LEAST_BYTES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``id``, ``url``, ``payload``, ``digest``, ``size`` and ``refers_to``: the smallest id with the same payload.

    ``refers_to`` is null for pages that keep their payload: those with that
    smallest id and those with fewer than ``least`` bytes. The others lose
    it here. Pages without an id refer to one that has an id.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("payload"),
        F.sha2(html, 256).alias("digest"), F.octet_length(html).cast("long").alias("size"),
    )
    shared = materialize(
        rows.filter(F.col("size") >= least).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1"),
        "shared-payloads",
    )
    # A group beyond the thousand largest has at most a thousandth of the pages. The largest are joined by
    # broadcast, and a key of their own spreads their pages over the second join.
    large = shared.orderBy(F.desc("n"), "digest").limit(LARGEST_GROUPS).select("digest", F.col("first").alias("known"))
    some = rows.join(F.broadcast(large), "digest", "left")

    def placed(first: str) -> list:
        other = F.col(first).isNotNull() & ~F.col("id").eqNullSafe(F.col(first))
        return [F.when(~other, F.col("payload")).alias("payload"), F.when(other, F.col(first)).alias("refers_to")]

    key = F.when(F.col("known").isNull(), F.col("digest")).otherwise(F.concat_ws(":", "digest", F.col("id").cast("string")))
    some = some.select("id", "url", "digest", "size", *placed("known"), key.alias("key"))
    rest = some.join(shared.select(F.col("digest").alias("key"), "first"), "key", "left")
    known = F.col("refers_to").isNotNull()
    payload, refers_to = (F.when(known, F.col(name)).otherwise(column).alias(name)
                          for name, column in zip(("payload", "refers_to"), placed("first")))
    return rest.select("id", "url", "digest", "size", payload, refers_to)


def record(page: dict, date: str) -> bytes:
    """One WARC record of a row of ``with_originals``."""
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else page["payload"].encode("utf-8")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    block = http.encode() + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_page_uri(page['id'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<{_page_uri(page['refers_to'])}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value not in (None, ""))
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _page_uri(page_id: object) -> str:
    return PAGE_URI + ("" if page_id is None else quote(str(page_id), safe=""))


def write(
    pages: DataFrame, folder: str, compress: bool = True, date: str | None = None, file_bytes: int = FILE_BYTES,
    least: int = LEAST_BYTES, **columns: str,
) -> DataFrame:
    """Write a record for every page to archives in ``folder``, which all executors must share.

    Returns the stored manifest with one row per file. Files that it doesn't
    name were left by lost tasks. Null pages have an empty payload. Repeated
    rows get records of their own. An empty table gives no file. ``columns``
    are those of ``with_originals``; ``date`` is the time of the crawl, else now.
    """
    ship_task_code("agora.llm.warc")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        out, name, records = None, "", 0

        def finished() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            return pa.RecordBatch.from_pylist([{"file": name, "records": records, "bytes": size}])

        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                for page in batch.slice(first, 100).to_pylist():
                    if out is None:
                        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc{'.gz' if compress else ''}"
                        out, records = system.open_output_stream(f"{root}/{name}", compression=None), 0
                    data = record(page, date)
                    out.write(zlib.compress(data, wbits=31) if compress else data)
                    records += 1
                    if out.tell() >= file_bytes:
                        yield finished()
                        out = None
        if out is not None:
            yield finished()

    return materialize(with_originals(pages, least, **columns).mapInArrow(run, MANIFEST), "archive-manifest")


class Damaged(Exception):
    """A check that a record failed."""


class Source:
    """Any part of a file, read a stretch at a time."""

    STRETCH = 1 << 20

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.begin, self.held = file, file.size(), 0, b""

    def get(self, at: int, count: int) -> bytes:
        """``count`` bytes from ``at``, or fewer at the end of the file."""
        if at < self.begin or at + count > self.begin + len(self.held):
            self.begin, self.held = at, self.file.read_at(max(0, min(max(count, self.STRETCH), self.size - at)), at)
        return self.held[at - self.begin : at - self.begin + count]

    def find(self, mark: bytes, at: int, end: int | None = None) -> int:
        """Where ``mark`` comes next, or ``end`` (by default that of the file)."""
        end = self.size if end is None else min(end, self.size)
        while at + len(mark) <= end:
            self.get(at, len(mark))
            found = self.held.find(mark, at - self.begin, end - self.begin)
            if found >= 0:
                return self.begin + found
            at = self.begin + len(self.held) - len(mark) + 1
        return end


def _fields(source: Source, at: int) -> tuple[dict[str, str], int]:
    """Header fields by lower-case name, and where the block begins."""
    if not re.fullmatch(rb"WARC/1\.\d\r\n", source.get(at, 10)):
        raise Damaged("no record begins here")
    fields, at, name = {}, at + 10, ""
    while True:
        end = source.find(b"\r\n", at, at + LINE_BYTES)
        line = source.get(at, end + 2 - at)
        if not line.endswith(b"\r\n"):
            raise Damaged("header without end")
        at = end + 2
        if line == b"\r\n":
            return fields, at
        text = line.decode("utf-8", "replace").strip()
        if line[:1] in b" \t" and name:
            fields[name] += " " + text
            continue
        name, colon, value = text.partition(":")
        if not colon:
            raise Damaged("header line without a name")
        name = name.strip().lower()
        fields[name] = value.strip()


def _matches(stated: str | None, data: bytes) -> bool:
    """Whether ``data`` has the stated digest, such as ``sha1:`` in base 32; unknown kinds count as right."""
    kind, _, value = (stated or "").partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(kind, data).digest()
    return value.lower() == digest.hex() or value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")


def _plain_record(source: Source, at: int) -> tuple[dict, int]:
    fields, begin = _fields(source, at)
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise Damaged("no length")
    end = begin + int(length)
    # Before the block is read: a wrong length seldom leads to the end of a record.
    if end - begin > MOST_BYTES or source.get(end, 4) != b"\r\n\r\n":
        raise Damaged("wrong length")
    block = source.get(begin, end - begin)
    if not _matches(fields.get("warc-block-digest"), block):
        raise Damaged("wrong digest")
    kind, payload, size = fields.get("warc-type"), block, None
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = re.search(rb"(?im)^content-length:[ \t]*([0-9]{1,18})[ \t]*\r?$", http)
    digest = fields.get("warc-payload-digest", "")
    if kind != "revisit":
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    found = {
        "record_type": kind,
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": int(size[1]) if isinstance(size, re.Match) else size,
        "payload_digest": digest.removeprefix("sha256:"),
        "payload": None if kind == "revisit" else payload,
    }
    return found, end + 4


def _member_record(source: Source, at: int) -> tuple[dict, int]:
    """The record in the gzip member at ``at``; its check sum covers all of it."""
    unpacker, parts, size, next_ = zlib.decompressobj(wbits=31), [], 0, at
    packed = b""
    while not unpacker.eof:
        if not packed:
            packed = source.get(next_, min(1 << 16, source.size - next_))
            next_ += len(packed)
            if not packed:
                raise Damaged("member without end")
        try:
            parts.append(unpacker.decompress(packed, 1 << 20))
        except zlib.error as error:
            raise Damaged("damaged member") from error
        packed = unpacker.unconsumed_tail
        if not size and parts[0][: len(VERSION)] != VERSION[: len(parts[0])]:
            raise Damaged("no record in the member")
        size += len(parts[-1])
        if size > MOST_BYTES:
            raise Damaged("wrong length")
    data = b"".join(parts)
    found, end = _plain_record(Source(pa.BufferReader(data)), 0)
    if end != len(data):
        raise Damaged("wrong length")
    return found, next_ - len(unpacker.unused_data)


def salvage(file: pa.NativeFile) -> Iterator[dict]:
    """Every valid record of an archive with its ``start`` and ``end``, and a ``problem`` for each gap between them.

    A gap reaches from the first failed check to the next valid record. Where
    a damaged page itself quotes a whole record, that one is taken for real.
    """
    source = Source(file)
    at, gap, problem = 0, 0, None
    marks = {MEMBER: -1, VERSION: -1}
    while at < source.size:
        try:
            read = _member_record if source.get(at, 3) == MEMBER else _plain_record
            found, end = read(source, at)
        except Damaged as damage:
            if problem is None:
                gap, problem = at, str(damage)
            for mark, place in marks.items():
                if place <= at:
                    marks[mark] = source.find(mark, at + 1)
            at = min(marks.values())
            continue
        if problem is not None:
            yield {"start": gap, "end": at, "problem": problem}
            problem = None
        yield {"start": at, "end": end, **found}
        at = end
    if problem is not None:
        yield {"start": gap, "end": source.size, "problem": problem}


def read(files: DataFrame, folder: str) -> DataFrame:
    """All records and gaps of the archives that the column ``file`` names, as rows of RECORDS.

    Gaps have a ``problem`` and no record. The payload is that of the HTTP
    response; a revisit has none, but the size and digest of the page it
    stands for. Each file is read by a task of its own, a record at a time.
    An empty file gives no rows.
    """
    ship_task_code("agora.llm.warc")
    schema = pa.schema([
        (name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[kind])
        for name, kind in (field.split() for field in RECORDS.split(", "))
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, size = [], 0
            with system.open_input_file(f"{root}/{name}") as file:
                for row in salvage(file):
                    rows.append({"file": name, **row})
                    size += len(row.get("payload") or b"") + 200
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    names = files.select("file")
    return names.repartitionByRange(max(1, names.count()), "file").mapInArrow(run, RECORDS)


def page_id(uri: str) -> F.Column:
    """The id in a record's URI, as a string; null where there is none."""
    return F.url_decode(F.nullif(F.replace(F.col(uri), F.lit(PAGE_URI), F.lit("")), F.lit("")))
