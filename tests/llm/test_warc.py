"""Archives: pages come back as they went in, in chunks, with revisits for copies."""

import base64
import hashlib

import pytest

from loomgraph.llm.warc import archive_pages, read_archives

PAGES = [(5, "http://a", "<p>é</p>"), (2, "http://b", "<p>é</p>"), (9, None, "<p>é</p>"), (3, "http://c d\r\ne", None), (4, "", ""),
         (7, "http://big", "0123456789\r\n\r\nWARC/1.1\r\n" * 9000), (8, "http://x", "last")]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    chunks = read_archives(archive_pages(pages.repartition(3), str(tmp_path / "warc")), chunk_bytes=1000)
    payloads: dict[int, bytes] = {}
    last = {}
    for row in chunks.orderBy("record_id", "chunk").collect():
        page = int(row["record_id"].rpartition(":")[2])
        payloads[page] = payloads.get(page, b"") + (row["data"] or b"")
        if row["record_type"] == "response":  # the digest covers the payload so far
            assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payloads[page]).digest()).decode()
        if row["last"]:
            last[page] = row
    first = {"<p>é</p>": 2, "": 3}
    for page, _, html in PAGES:
        data, source = (html or "").encode(), first.get(html or "", page)
        assert last[page]["payload_bytes"] == len(data)
        assert last[page]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert last[page]["record_type"] == ("response" if page == source else "revisit")
        assert last[page]["refers_to"] == (None if page == source else f"urn:page:{source}")
        assert payloads[page] == (data if page == source else b"")


@pytest.mark.parametrize("rows", [[]])
def test_no_pages(spark, tmp_path, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert read_archives(archive_pages(pages, str(tmp_path / "none"))).count() == 0
