"""Content-addressed WARC archive.

Payload bytes are stored once under their SHA-256; the exact header bytes of
every record are stored apart and point to them.  Reading joins the two and
checks each payload against its address, which restores the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.common import read_table, shared_folder

BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"


def base32_sha1(data: Column) -> Column:
    """Bare upper-case base32 SHA-1 of binary data, as WARC digests are written."""
    digits = F.sha1(data)  # 40 hex digits: four groups of 40 bits, eight base32 digits each
    groups = [F.lpad(F.conv(F.substring(digits, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_DIGITS)


def _header(fields: list[tuple[str, Column]]) -> Column:
    """Header block; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)) for name, value in fields]
    return F.encode(F.concat(F.lit(f"WARC/1.1{CRLF}"), *(F.coalesce(x, F.lit("")) for x in lines), F.lit(CRLF)), "UTF-8")


def header_field(header: Column, name: str) -> Column:
    """A field's value in a header block, null if it has none."""
    found = F.regexp_extract(F.decode(header, "UTF-8"), rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = 0) -> None:
    """Archive ``pages`` (page_id, url, html) below ``folder``.

    Of the pages with equal payloads, those with the smallest page_id get a
    response record and the others a revisit record that refers to it;
    payloads under ``min_revisit_bytes`` always get a response.  Null html is
    an empty payload.  A repeated row is archived as often as it occurs.
    """
    payload = F.coalesce(F.encode(F.col("html"), "UTF-8"), F.lit(b""))
    records = pages.select("page_id", "url", payload.alias("payload")).select(
        "page_id", "url", "payload", F.sha2("payload", 256).alias("address"))
    # Equal payloads collapse before the shuffle, however many pages share one.
    stored = records.groupBy("address").agg(F.first("payload").alias("payload"), F.min("page_id").alias("first_id"))
    stored.write.option("compression", "zstd").parquet(f"{folder}/payloads")

    firsts = pages.sparkSession.read.parquet(f"{folder}/payloads").select("address", "first_id")
    described = records.select(
        "page_id", "url", "address", F.length("payload").alias("size"), base32_sha1(F.col("payload")).alias("sha1"))
    found = described.join(firsts, "address")
    revisit = (F.col("size") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    header = _header([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", urn(F.col("page_id"))),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Date", F.lit(captured_at)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(revisit, urn(F.col("first_id")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("text/html")),
        ("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size"))),
    ])
    (found.select(header.alias("header"), "address")
     .write.option("compression", "zstd").parquet(f"{folder}/headers"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Records of an archive: header, full payload, and the record's exact bytes.

    A payload that no longer matches its address stops the job.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select("address", "payload")
    sound = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary"))
    records = spark.read.parquet(f"{folder}/headers").join(payloads.select("address", sound.alias("payload")), "address")
    body = F.when(header_field(F.col("header"), "WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.select("header", "payload",
                          F.concat("header", body, F.encode(F.lit(CRLF * 2), "UTF-8")).alias("record"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, rebuild every record from the archive and report what it says.

    A record whose length is not what its header says stops the job.
    """
    folder = shared_folder(spark, "web-archive")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    field = lambda name: header_field(F.col("header"), name)
    page = lambda name: F.regexp_extract(field(name), r"<urn:page:(-?\d+)>", 1).cast("long")
    header, size = F.substring("record", F.lit(1), F.length("header")), header_field(F.col("header"), "Content-Length")
    whole = F.length("record") == F.length("header") + size.cast("long") + len(CRLF * 2)
    rebuilt = F.when(whole, header).otherwise(F.raise_error("a record has lost bytes").cast("binary"))
    return read_archive(spark, folder).select(rebuilt.alias("header"), "payload").select(
        page("WARC-Record-ID").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
