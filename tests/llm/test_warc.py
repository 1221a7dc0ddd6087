import gzip
import hashlib
import io
import random

import pytest

from tillhouse.llm.warc import _record, read_archive, records_in_range, write_archive

COLUMNS = "page_id long, url string, html string"


def test_every_page_comes_back(spark, tmp_path):
    rng = random.Random(2)
    pages = [(i, f"http://a.test/{i}", "".join(rng.choice("<p>abc \né") for _ in range(rng.randrange(0, 900)))) for i in range(60)]
    pages += [(100 + i, None, pages[i % 3][2]) for i in range(30)]
    pages += [(200, "x\r\ny%0A", None), (201, "", ""), (207, " <a>\x85b ", "c"), (None, "u", "z" * 500), (202, "u", "z" * 500), (203, "u", "z" * 500),
              (204, "u", "z" * 3_000_000), (205, "v", "q" * 99), (206, "v", "q" * 99), (203, "u", "z" * 500)]
    files = write_archive(spark.createDataFrame(pages, COLUMNS).repartition(3), f"file://{tmp_path}")
    found = read_archive(files, range_bytes=700).collect()
    first = {}
    for i, _, html in pages:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    expected = []
    for i, url, html in pages:
        payload = (html or "").encode()
        to = first.get(html) if i is not None and first.get(html) != i else None
        expected.append((i, url, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if to is not None else "response",
                         to, None if to is not None else payload))
    got = [(r["page_id"], r["url"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"],
            None if r["payload"] is None else bytes(r["payload"])) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("step", [1, 13, 400, 10_000])
def test_ranges_own_the_records_that_start_in_them(step):
    payloads = [b"\x1f\x8b\x08" * 20, b"", bytes(range(256)) * 3, b"\x1f\x8b\x08\x00\x00"]
    data = b"".join(_record(i, "u", p, hashlib.sha256(p).hexdigest(), None, "2024-01-01T00:00:00Z") for i, p in enumerate(payloads))
    found = [x for a in range(0, len(data), step) for x in records_in_range(io.BytesIO(data), a, a + step)]
    assert len(found) == len(payloads) and found == sorted(found)


def test_records_of_other_writers(spark, tmp_path):
    """The records are made up for the test."""
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hello</p>"
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\na: b\n",
        b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: <http://a.test/%25>\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
        b"WARC-Payload-Digest: sha1:ABC\r\nContent-Length: " + str(len(http)).encode() + b"\r\n\r\n" + http,
        b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Target-URI: http://b.test/\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: 0\r\n\r\n",
    ]
    data = b"".join(gzip.compress(r + b"\r\n\r\n") for r in records)
    (tmp_path / "other.warc.gz").write_bytes(data)
    files = spark.createDataFrame([(f"file://{tmp_path}/other.warc.gz", len(data))], "path string, bytes long")
    found = read_archive(files, range_bytes=100)
    assert found.rdd.getNumPartitions() == -(-len(data) // 100)
    rows = [(r["record_type"], r["page_id"], r["url"], r["payload_bytes"], r["payload_digest"], r["payload"] and bytes(r["payload"]))
            for r in found.orderBy("start").collect()]
    assert rows == [
        ("warcinfo", None, None, 5, hashlib.sha256(b"a: b\n").hexdigest(), b"a: b\n"),
        ("response", None, "http://a.test/%25", 12, hashlib.sha256(b"<p>hello</p>").hexdigest(), b"<p>hello</p>"),
        ("revisit", None, "http://b.test/", None, "sha1:ABC", None),
    ]


def test_no_pages(spark, tmp_path):
    files = write_archive(spark.createDataFrame([], COLUMNS), f"file://{tmp_path}")
    assert read_archive(files).collect() == []
