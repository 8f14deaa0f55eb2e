"""Content-addressed web archive: exact record headers in one table, payload bytes once in another.

Every capture becomes a WARC record. Records are stored as two Parquet tables: ``headers`` keeps the
exact header bytes of every record, ``payloads`` keeps each distinct payload once under its SHA-256.
Joining them gives back the original records byte for byte.

Null payloads are empty payloads. A null page id or url leaves its header field empty. Repeated rows
make a record each: one of them is the response, the others revisit it. An empty table makes an
empty archive. Other columns of the input are not read, whatever their names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalyze.session import stage

CRLF = "\r\n"
_BASE32_DIGITS = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as payload digests are written in WARC headers."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*groups), *_BASE32_DIGITS)


def _record_id(page_id: Column, number: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), number, F.lit(">"))


def _utc(seconds: Column) -> Column:
    """Seconds since 1970 as a UTC time like ``2025-01-31T08:05:09Z``, whatever the session's time zone."""
    day = F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(seconds / 86400).cast("int"))
    second = F.pmod(seconds, F.lit(86400))
    return F.concat(day.cast("string"), F.format_string(
        "T%02d:%02d:%02dZ", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60))


def _http_head(size: Column) -> Column:
    return F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    size, F.lit(CRLF + CRLF))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_revisit_bytes: int = 0, date_col: str | None = None) -> None:
    """Write a WARC record per row of ``pages`` to the tables ``headers`` and ``payloads`` below ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest
    id is the response and the others are revisits that refer to it. Smaller payloads are stored once
    too, but all their records are responses. Payloads are equal if their SHA-256 is; sizes and SHA-1
    digests are compared as well, and a difference stops the job. Records carry the time in ``date_col``; without one, or
    where it is null, the time of this call.
    """
    now = F.lit(dt.datetime.now(dt.timezone.utc))
    captured = F.coalesce(F.col(date_col), now) if date_col else now
    captures = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                            F.unix_seconds(captured.cast("timestamp")).alias("captured"),
                            F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    digests = stage(captures.select(
        F.monotonically_increasing_id().alias("number"), "page_id", "url", "captured", F.sha2("payload", 256).alias("sha256"),
        sha1_base32(F.col("payload")).alias("sha1"), F.octet_length("payload").cast("long").alias("size")), "captures")

    distinct = captures.groupBy(F.sha2("payload", 256).alias("sha256")).agg(F.first("payload").alias("payload"))
    distinct.write.parquet(f"{path}/payloads", compression="zstd")

    order = F.struct(F.col("page_id").isNotNull(), "page_id", "number")
    originals = digests.groupBy("sha256").agg(
        F.max(order).alias("original"), F.min("sha1").alias("least_sha1"), F.max("sha1").alias("most_sha1"),
        F.min("size").alias("least_size"), F.max("size").alias("most_size"))
    differs = (F.col("least_sha1") != F.col("most_sha1")) | (F.col("least_size") != F.col("most_size"))
    originals = originals.select(
        "sha256", F.when(differs, F.raise_error(F.lit("different payloads share a SHA-256")))
        .otherwise(F.col("original.number")).alias("original_number"), F.col("original.page_id").alias("original_page"))

    records = digests.join(originals, "sha256")
    revisits = (F.col("size") >= min_revisit_bytes) & (F.col("number") != F.col("original_number"))
    http = _http_head(F.col("size").cast("string"))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    fields = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.when(revisits, "revisit").otherwise("response"),
        F.lit(f"{CRLF}WARC-Record-ID: "), _record_id(F.col("page_id"), F.col("number")),
        F.lit(f"{CRLF}WARC-Date: "), _utc(F.col("captured")), F.lit(f"{CRLF}WARC-Target-URI: "), uri,
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisits, F.concat(
            F.lit(f"{CRLF}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.lit(f"{CRLF}WARC-Refers-To: "), _record_id(F.col("original_page"), F.col("original_number")),
        )).otherwise(""),
        F.lit(f"{CRLF}Content-Type: application/http;msgtype=response{CRLF}Content-Length: "),
        F.octet_length(http) + F.when(revisits, 0).otherwise(F.col("size")), F.lit(CRLF + CRLF), http)
    records.select(fields.cast("binary").alias("header"), "sha256").write.parquet(f"{path}/headers", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Original records: (header, payload, record), with ``record`` as it stands in a WARC file.

    A revisit record holds no payload bytes; ``payload`` still has those it refers to. Payloads that
    no longer match their digest stop the job.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    checked = payloads.select("sha256", F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(
        F.raise_error(F.lit("a stored payload does not match its digest")).cast("binary")).alias("payload"))
    records = spark.read.parquet(f"{path}/headers").join(checked, "sha256")
    is_revisit = F.col("header").cast("string").startswith(f"WARC/1.1{CRLF}WARC-Type: revisit{CRLF}")
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    return records.select("header", "payload", F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"))


def describe_records(records: DataFrame) -> DataFrame:
    """Fields of records from their header bytes: page, payload size and digest, type, and what they refer to."""
    header = F.col("header").cast("string")

    def field(pattern: str) -> Column:
        found = F.regexp_extract(header, rf"(?md)^{pattern}\r$", 1)
        return F.when(found != "", found)

    return records.select(
        field(r"WARC-Record-ID: <urn:page:(-?\d*):\d+>").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        field(r"WARC-Payload-Digest: sha1:(\w+)").alias("payload_digest"),
        field(r"WARC-Type: (\w+)").alias("record_type"),
        field(r"WARC-Refers-To: <urn:page:(-?\d*):\d+>").cast("long").alias("refers_to"),
        field(r"WARC-Target-URI: (.*)").alias("url"))
