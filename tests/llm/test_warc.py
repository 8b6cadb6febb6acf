"""Archives written from pages and read back, and what the reader passes over."""

from __future__ import annotations

import gzip
import hashlib
import io
import os

import pytest
from pyspark.sql import functions as F

from sheaf.llm import warc
from sheaf.session import fresh_path, local_path

LONG = "<p>Köln " + "x" * 1200 + "</p>"


def _pages(spark):
    tricky = "ends like a record\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "y" * 3000
    rows = [(1, "http://a.example/1", LONG), (2, "http://a.example/2", LONG), (5, None, LONG), (3, "http://b.example/", "short"),
            (4, "http://b.example/4", "short"), (6, "line\r\nbreak", None), (7, "", ""), (8, "u", tricky),
            (None, "no id", LONG), (9, "twice", "same"), (9, "twice", "same"), (10, "long", "z" * 3_000_000)]
    return spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")


@pytest.fixture(scope="module")
def archive(spark):
    path = fresh_path(spark, "archive")
    warc.write_pages(_pages(spark), path)
    warc.register(spark)
    return path


def test_tables_come_back(spark, tmp_path):
    pages = _pages(spark)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = {tuple(r) for r in warc.page_archive(spark, str(tmp_path)).collect()}
    expected = set()
    for page, _, html, _ in pages.collect():
        data = (html or "").encode()
        revisit = html == LONG and page != 5
        expected.add((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                      5 if revisit else None))
    assert found == expected


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.page_archive(spark, str(tmp_path)).count() == 0


def test_records_chosen_by_header(spark, archive):
    read = lambda **options: spark.read.format("warc").options(**options).load(archive)
    pages = read(record_type="revisit", target_uri="http://a.*")
    assert {r.target_uri for r in pages.collect()} == {"http://a.example/1", "http://a.example/2"}
    whole = read()
    assert whole.where("record_type = 'revisit'").count() == read(refers_to="<urn:page:5>").count() == 3
    assert whole.where("octet_length(payload) = 5").count() == 2 and whole.count() == 12


class Counted(io.BytesIO):
    """Counts the bytes read from it."""

    bytes_read = 0

    def read(self, *size):
        data = super().read(*size)
        self.bytes_read += len(data)
        return data


def test_unwanted_payloads_are_not_read(archive):
    folder = local_path(archive)
    parts = [os.path.join(folder, name) for name in sorted(os.listdir(folder)) if name.startswith("part-")]
    data = b"".join(open(part, "rb").read() for part in parts)
    file = Counted(data)
    assert len(list(warc.read_records(file, lambda r: True, False))) == 12 and file.bytes_read == 0
    file = Counted(data)
    found = list(warc.read_records(file, lambda r: r["target_uri"] == "http://b.example/", True))
    assert [r["payload"] for r in found] == [b"short"] and file.bytes_read == 5


def test_other_archives(spark, tmp_path):
    """An archive as crawlers write them, compressed by record; made up for the test."""
    head = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:uuid:%d>\r\nContent-Type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    info = b"software: test\r\n"
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n\x00\xff binary"
    with open(tmp_path / "crawl.warc.gz", "wb") as out:
        for i, (kind, content, block) in enumerate([(b"warcinfo", b"application/warc-fields", info),
                                                    (b"response", b"application/http; msgtype=response", page)]):
            out.write(gzip.compress(head % (kind, i, content, len(block), block)))
    warc.register(spark)
    rows = spark.read.format("warc").load(str(tmp_path)).orderBy("record_id").collect()
    assert [(r.record_type, r.payload_bytes, bytes(r.payload)) for r in rows] == [
        ("warcinfo", len(info), info), ("response", 9, b"\x00\xff binary")]
