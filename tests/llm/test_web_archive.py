"""Archives read back give the original payloads and exact records."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlint.llm.web_archive import header_field, read_archive, write_archive


def test_round_trip(spark, scratch):
    rows = [(3, "http://a/3", "<p>é</p>", 1), (1, "http://a/1", "<p>é</p>", 1), (2, None, None, 1), (5, "http://a/5", "", 1),
            (7, "http://a\r\nX: y", "x" * 300_000, 1), (1, "http://a/1", "<p>é</p>", 1), (None, None, "<p>é</p>", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, address int")
    write_archive(pages, f"{scratch}/a")
    got = read_archive(spark, f"{scratch}/a").collect()
    assert len(got) == len(rows)
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 3
    kinds = []
    for row in got:
        head, body = bytes(row.record).split(b"\r\n\r\n", 1)
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        payload = bytes(row.payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"
        response = fields["WARC-Type"] == "response"
        assert body == (payload if response else b"") + b"\r\n\r\n"
        assert int(fields["Content-Length"]) == len(payload) * response
        kinds.append((fields.get("WARC-Record-ID"), fields["WARC-Type"], fields.get("WARC-Refers-To")))
    one, two = "<urn:page:1>", "<urn:page:2>"
    assert sorted(kinds, key=str) == sorted([
        ("<urn:page:3>", "revisit", one), (one, "response", None), (one, "response", None), (two, "response", None),
        ("<urn:page:5>", "revisit", two), ("<urn:page:7>", "response", None), (None, "revisit", one)], key=str)


def test_small_payloads_and_empty_tables(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc")], "page_id long, url string, html string")
    write_archive(pages, f"{scratch}/b", min_revisit_bytes=4)
    kinds = read_archive(spark, f"{scratch}/b").select(header_field(F.col("header"), "WARC-Type")).collect()
    assert [x[0] for x in kinds] == ["response", "response"]
    write_archive(pages.limit(0), f"{scratch}/c")
    assert read_archive(spark, f"{scratch}/c").count() == 0


def test_damaged_payload_stops_the_read(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "abc")], "page_id long, url string, html string")
    write_archive(pages, f"{scratch}/d")
    stored = spark.read.parquet(f"{scratch}/d/payloads")
    stored.withColumn("payload", F.lit(b"abd")).write.parquet(f"{scratch}/e/payloads")
    spark.read.parquet(f"{scratch}/d/headers").write.parquet(f"{scratch}/e/headers")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{scratch}/e").collect()
