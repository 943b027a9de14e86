"""Archives read back whole, and past damage that the tests put in on purpose."""

import base64
import hashlib
import zlib

import pyarrow as pa
import pytest

from agora.llm import warc

PAGES = [
    (5, "http://a.example/x y\r\nWARC-Type: fake", "<p>" + "one " * 50), (3, None, "<p>" + "one " * 50),
    (9, "http://b.example/ü", "<p>" + "one " * 50), (1, "u", None), (2, "u", ""), (4, "u", "short"), (6, "u", "short"),
    (7, "u", "ü" * 50), (8, "u", "ü" * 50), (10, "u", "WARC/1.1\r\n\r\n" * 9), (3, None, "<p>" + "one " * 50),
    (None, "u", "<p>" + "one " * 50), (None, "u", "x" * 300), (11, "u", "a\r\n\r\nb" * 40000),
]
SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize("compress", [True, False])
def test_pages_come_back(spark, scratch, compress):
    pages = spark.createDataFrame(PAGES, SCHEMA).selectExpr("*", "'x' AS digest", "1 AS size")
    files = warc.write(pages, scratch, compress=compress, file_bytes=1000)
    found = warc.read(files, scratch).select(
        warc.page_id("record_id").cast("long").alias("id"), warc.page_id("refers_to").cast("long").alias("to"), "*"
    ).collect()
    payloads = [(i, (html or "").encode()) for i, _, html in PAGES]
    expected = []
    for i, data in payloads:
        first = min((k for k, other in payloads if other == data and k is not None), default=None)
        revisit = len(data) >= 100 and first is not None and i != first
        expected.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                         first if revisit else None, None if revisit else data))
    key = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted([(r.id, r.payload_bytes, r.payload_digest, r.record_type, r.to,
                    r.payload and bytes(r.payload) or (b"" if r.record_type == "response" else None)) for r in found], key=key) == sorted(expected, key=key)
    assert not [r for r in found if r.problem]
    assert files.agg({"records": "sum"}).first()[0] == len(PAGES) and files.count() > 1


def test_no_pages(spark, scratch):
    files = warc.write(spark.createDataFrame([], SCHEMA), scratch)
    assert files.count() == 0 and warc.read(files, scratch).count() == 0


def archive(compress):
    """Four records and where they begin and end."""
    parts = []
    for k in range(4):
        html = f"<p>page {k} " + "text " * 300
        page = {"id": k, "url": "u", "payload": html, "size": len(html), "refers_to": None,
                "digest": hashlib.sha256(html.encode()).hexdigest()}
        data = warc.record(page, "2025-01-01T00:00:00Z")
        parts.append(zlib.compress(data, wbits=31) if compress else data)
    ends = [sum(map(len, parts[: k + 1])) for k in range(4)]
    return b"".join(parts), [0, *ends]


def salvaged(data):
    return [(r["start"], r["end"], r.get("problem") is not None) for r in warc.salvage(pa.BufferReader(data))]


@pytest.mark.parametrize("compress", [True, False])
def test_later_records_are_recovered(compress):
    data, at = archive(compress)
    whole = [(a, b, False) for a, b in zip(at, at[1:])]
    assert salvaged(data) == whole
    assert salvaged(b"") == []
    # A plain record has no check sum over its header fields, so those stay whole there.
    for place in (at[1], (at[1] + at[2]) // 2, at[2] - 3, *([at[1] + 12, at[1] + 40] if compress else [])):
        bad = data[:place] + bytes([data[place] ^ 0x55]) + data[place + 1 :]
        assert salvaged(bad) == [whole[0], (at[1], at[2], True), *whole[2:]], place
    cut = at[1] + 100
    assert salvaged(data[:cut] + data[at[2] :]) == [whole[0], (at[1], cut, True)] + [
        (a - at[2] + cut, b - at[2] + cut, False) for a, b in zip(at[2:], at[3:])]
    assert salvaged(data[: at[3] + 50]) == [*whole[:3], (at[3], at[3] + 50, True)]
    assert salvaged(b"\0" * 77 + data)[:2] == [(0, 77, True), (77, 77 + at[1], False)]
    assert salvaged(data + b"\x1f\x8b\x08 WARC/1.")[4:] == [(at[4], at[4] + 11, True)]


def test_gaps_reach_the_table(spark, scratch):
    data, at = archive(True)
    with open(f"{scratch}/a.warc.gz", "wb") as file:
        file.write(data[: at[1]] + b"junk" + data[at[1] :])
    with open(f"{scratch}/empty.warc.gz", "wb"):
        pass
    files = spark.createDataFrame([("a.warc.gz",), ("empty.warc.gz",)], "file string")
    found = warc.read(files, scratch).orderBy("start").collect()
    assert [r.problem is not None for r in found] == [False, True, False, False, False]
    assert (found[1].start, found[1].end, found[1].file) == (at[1], at[1] + 4, "a.warc.gz")


def test_archives_of_other_writers():
    """Lower-case names, folded lines, base 32 digests, and blocks that aren't HTTP."""
    block = b"some text"
    head = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nwarc-filename: a\r\n b\r\n"
    good = head + b"Content-Length: 9\r\n\r\n" + block + b"\r\n\r\n"
    (found,) = warc.salvage(pa.BufferReader(good))
    assert (found["record_type"], found["record_id"], found["payload"]) == ("resource", "urn:x", block)
    for text, problem in ((block, None), (b"other", "wrong digest")):
        digest = base64.b32encode(hashlib.sha1(text).digest())
        stated = good.replace(b"Content-Length", b"WARC-Block-Digest: sha1:" + digest + b"\r\nContent-Length")
        (found,) = warc.salvage(pa.BufferReader(stated))
        assert found.get("problem") == problem


def test_many_false_starts_take_linear_time():
    data, _ = archive(False)
    lines = b"WARC/1.1\r\n" * 200_000
    found = list(warc.salvage(pa.BufferReader(lines + data)))
    assert [r["start"] for r in found][:2] == [0, len(lines)] and len(found) == 5
