"""Web archives: exact round trips of made-up pages."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, In, IsNotNull, LessThan

from markbook.llm.jobs import page_archives
from markbook.llm.warc import WarcReader, read_archives, write_pages

HTML = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>"
PAGES = [(5, "http://a.example/", HTML), (2, "http://b.example/x y\r\nWARC-Type: no", HTML), (9, None, HTML),
         (3, "http://c.example/", None), (4, "http://d.example/", ""), (7, "http://e.example/", "long " * 300_000),
         (8, "http://f.example/", "once\n"), (None, "http://g.example/", "once\n")]


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)


def test_archives_hold_every_page(spark, pages, tmp_path):
    pages.withColumn("digest", F.lit("mine")).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: tuple(r)[1:] for r in page_archives(spark, str(tmp_path)).collect()}
    first = {2: None, 5: 2, 9: 2, 3: None, 4: 3, 7: None, 8: None, None: None}
    assert got == {i: (len((html or "").encode()), digest(html), "revisit" if first[i] else "response", first[i])
                   for i, _, html in PAGES}


def test_filters_and_skipped_payloads(spark, pages, tmp_path):
    folder = f"{tmp_path}/archives"
    write_pages(pages, folder, min_payload=10, compression="none")
    records = read_archives(spark, folder)
    assert records.where("record_type = 'revisit'").count() == 2
    texts = [bytes(r["payload"]).decode() for r in records.where("record_type = 'response'").collect()]
    assert sorted(texts) == sorted([HTML, "", "", "long " * 300_000, "once\n", "once\n"])
    bare = read_archives(spark, folder, payload=False).where("payload_bytes > 1000000")
    assert [(r["payload_bytes"], r["payload"]) for r in bare.collect()] == [(1_500_000, None)]
    urls = {r["target_uri"] for r in records.collect()}
    assert "http://b.example/x%20y%0D%0AWARC-Type:%20no" in urls and len(urls) == 8


def test_only_header_filters_are_taken_over():
    reader = WarcReader({"path": "x"})
    filters = [EqualTo(("record_type",), "response"), In(("record_type",), ("response", "revisit")),
               IsNotNull(("record_type",)), LessThan(("payload_bytes",), 5), EqualTo(("payload_bytes",), 5)]
    assert list(reader.pushFilters(filters)) == filters[3:]
    assert reader.wanted == {"record_type": {"response"}}


def test_no_pages(spark, pages, tmp_path):
    write_pages(pages.where("false"), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
