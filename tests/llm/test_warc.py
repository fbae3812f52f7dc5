"""WARC archives: exact round trips, revisits and transactions of any record order."""

import base64
import gzip
import hashlib
import io
import os
import uuid

from funnelscope.llm import warc
from funnelscope.llm.warc_source import SCHEMA, WarcSource, unpacked
from funnelscope.sources.store import shared_root

PAGES = "page_id long, url string, html string, payload int"


def folder(spark) -> str:
    return f"{shared_root(spark)}/warc-tests/{uuid.uuid4().hex}"


def test_every_page_comes_back(spark):
    """Pages made up for the test, some with archive markup or odd line ends inside."""
    odd = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\r\n\r\n"
    htmls = [odd, "x", None, "", "é😀\x00\n\n", "x", "z" * 3_000_000, odd, "x", "\r\n"]
    rows = [(20 - i, f"https://example.com/a b\n{i}", html, 1) for i, html in enumerate(htmls)]
    rows += [(100, None, "no address", 1), (None, "not an address", "x", 1), rows[0]]
    path = folder(spark)
    warc.write_pages(spark.createDataFrame(rows, PAGES).repartition(3), path)
    found = {r.page_id: r for r in warc.archived_pages(spark, path).collect()}
    first = {}
    for page_id, _, html, _ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        first.setdefault(html or "", page_id)
    assert len(found) == len(rows) - 1  # the repeated row is one capture
    for page_id, url, html, _ in rows:
        data, row = (html or "").encode(), found[page_id]
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        same = first[html or ""]
        assert (row.record_type, row.refers_to) == (("response", None) if same == page_id else ("revisit", same))
    kept = {r.payload.decode() for r in warc.read_captures(spark, path).select("response.*").collect() if r.payload}
    assert kept == {h for h in htmls + ["no address"] if h}


def test_files_are_standard_archives(spark):
    path = folder(spark)
    warc.write_pages(spark.createDataFrame([(1, "https://example.com/x?y#z", "<p>é</p>", 1)], PAGES), path)
    inside = path.removeprefix("file:")
    (name,) = [n for n in os.listdir(inside) if n.endswith(".warc.gz")]
    assert not [n for n in os.listdir(inside) if n.startswith("_part")]
    with open(f"{inside}/{name}", "rb") as file:
        data = file.read()
    assert data.count(b"\x1f\x8b\x08") >= 3  # one gzip member per record
    response, request, about = unpacked(io.BytesIO(gzip.decompress(data)))
    assert response["payload"].decode() == "<p>é</p>" and response["uri"] == "https://example.com/x?y#z"
    assert request["head"] == "GET /x?y HTTP/1.1\r\nHost: example.com"
    assert request["concurrent_to"] == about["concurrent_to"] == [response["id"]]


def test_transactions_in_any_order_and_direction(spark):
    """Here the response names the request, as some crawlers write it, and one request stays alone."""
    spark.dataSource.register(WarcSource)
    path = folder(spark)
    none = (None,) * 3
    rows = [("response", "r1", "d", "u", ["q1"], *none[:2], "application/http", "HTTP/1.1 200 OK", bytearray(b"page")),
            ("metadata", "m1", "d", "u", ["q1"], *none[:2], "application/warc-fields", None, bytearray(b"a: b")),
            ("request", "q1", "d", "u", [], *none[:2], "application/http", "GET / HTTP/1.1", None),
            ("request", "q2", "d", "u", [], *none[:2], "application/http", "GET /2 HTTP/1.1", None),
            ("warcinfo", "i", "d", None, [], *none[:2], None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.format("warc").mode("append").save(path)
    found = {r.capture_id: r for r in warc.read_captures(spark, path).collect()}
    assert set(found) == {"q1", "q2"}
    assert bytes(found["q1"].response.payload) == b"page" and found["q1"].response.payload_bytes == 4
    assert [r.head for r in found["q1"].requests] == ["GET / HTTP/1.1"]
    assert [bytes(r.payload) for r in found["q1"].metadata] == [b"a: b"]
    assert found["q2"].response is None and len(found["q2"].requests) == 1


def test_no_pages_give_no_captures(spark):
    path = folder(spark)
    warc.write_pages(spark.createDataFrame([], PAGES), path)
    assert warc.archived_pages(spark, path).count() == 0
