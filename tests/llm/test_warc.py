"""Web archives: exact round trips of pages made up for the test, and archives that other tools could have written."""

import base64
import gzip
import hashlib
import random

import pytest

from shoplens.llm import warc
from shoplens.session import new_workspace

PAGES = "page_id long, url string, html string, digest string"


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def _archive(spark, rows, least_bytes=0):
    folder = new_workspace(spark, "archive-test")
    warc.write_pages(spark.createDataFrame(rows, PAGES), f"{folder}/streams", least_bytes)
    return warc.normalise(spark, f"{folder}/streams", f"{folder}/records")


def _pages():
    """Null, empty and long pages, copies, and pages that hold line ends and records of their own."""
    tricky = ["\r\n", "\r\n\r\n", "a\r\n\r\n", "\r\n\r\nb\r", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "\n" * 50, "\x00é\U0001f600"]
    long = "".join(random.Random(1).choices("ab \r\n", k=300_000))
    texts = [None, "", "same", *tricky, long, "same", "same", ""]
    return [(i, f"http://a b/{i}\r\nX: 1" if i % 3 else None, text, "own") for i, text in enumerate(texts)]


def test_pages_come_back_as_they_were(spark):
    pages = _pages()
    found = {r["record_id"]: r for r in warc.read_records(_archive(spark, pages)).collect()}
    first = {}
    for page_id, _, html, _ in pages:
        first.setdefault(html or "", page_id)
    assert len(found) == len(pages)
    for page_id, url, html, _ in pages:
        row, least = found[f"<urn:page:{page_id}>"], first[html or ""]
        assert (row["payload_bytes"], row["payload_digest"]) == (len((html or "").encode()), _digest(html))
        assert row["target_uri"] == (url and url.replace(" ", "%20").replace("\r\n", "%20%20"))
        if page_id == least:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, (html or "").encode())
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", f"<urn:page:{least}>", None)


def test_short_copies_stay_whole_where_asked(spark):
    rows = [(1, None, "ab", ""), (2, None, "ab", ""), (3, None, "abc", ""), (4, None, "abc", ""), (None, None, "abc", ""), (3, None, "abc", "")]
    kinds = sorted((r["record_id"], r["record_type"]) for r in _archive(spark, rows, least_bytes=3).collect())
    expected = [("1", "response"), ("2", "response"), ("3", "response"), ("3", "response"), ("4", "revisit"), ("none", "revisit")]
    assert kinds == [(f"<urn:page:{i}>", kind) for i, kind in expected]


def test_no_pages_make_an_empty_archive(spark):
    assert warc.read_records(_archive(spark, [])).count() == 0


def test_every_record_can_be_read_by_its_place_alone(spark):
    for row in _archive(spark, _pages()).collect():
        with open(row["path"].removeprefix("file://"), "rb") as file:
            file.seek(row["start"])
            record = gzip.decompress(file.read(row["size"]))
        assert warc.header(record[: record.find(warc.END)])["warc-record-id"] == row["record_id"]


@pytest.mark.parametrize("damage", ["cut", "changed"])
def test_damaged_archives_fail(spark, tmp_path, damage):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n" % _digest("body").encode()
    content = record[:-12] if damage == "cut" else record.replace(b"\nbody", b"\nb0dy")
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(gzip.compress(record) + gzip.compress(content))
    with pytest.raises(Exception, match="ends within a record" if damage == "cut" else "another payload"):
        warc.read_records(warc.normalise(spark, str(tmp_path / "in"), str(tmp_path / "out"))).collect()
