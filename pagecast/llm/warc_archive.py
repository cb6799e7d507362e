"""Web pages as WARC records in an archive that holds each payload once.

:func:`write_archive` stores two tables.  ``payloads`` has the bytes of each
distinct payload under their SHA-256.  ``records`` has, for every page, the
exact bytes of its record up to the payload: the WARC header and the HTTP
header.  Of pages with equal payloads that with the smallest id gets a
``response`` record, and the others get ``revisit`` records that refer to it and
end after the HTTP header, as WARC asks.  Payloads under ``min_bytes`` are never
revisited.

:func:`read_archive` joins both tables to records and payloads again.  Payloads
are hashed anew on reading; bytes that don't match their digest are an error.

Null payloads count as empty ones.  A null url leaves out the target line.  A
null id comes after all others.  Rows with the same id and payload are repeated
records: if one is the response, all are.  No columns but the named ones are
read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEX_DIGITS, _BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC writes digests: 40 bits are 10 hex or 8 base-32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _HEX_DIGITS, _BASE32_DIGITS)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _lines(*lines: Column) -> Column:
    """Header lines and the empty line that ends a header; null lines are left out."""
    return F.concat(F.concat_ws(END, *lines), F.lit(END + END))


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def record_head(page_id: Column, url: Column, n_bytes: Column, digest: Column,
                refers_to: Column, date: str) -> Column:
    """The bytes of a record before its payload; a revisit has a ``refers_to``.

    Line breaks in a url are percent-encoded, so that they can't end its line.
    """
    revisit = refers_to.isNotNull()
    http = _lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                  _line("Content-Length", n_bytes.cast("string")))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(n_bytes)
    address = F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(_lines(
        F.lit("WARC/1.1"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(page_id)),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", address),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.when(revisit, _line("WARC-Profile", F.lit(REVISIT_PROFILE))),
        F.when(revisit, _line("WARC-Refers-To", _record_id(refers_to))),
        F.lit("Content-Type: application/http;msgtype=response"),
        _line("Content-Length", block.cast("string"))), http).cast("binary")


def write_archive(pages: DataFrame, path: str, date: str, min_bytes: int = 0,
                  id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Store pages in a new archive folder; ``date`` is the WARC-Date of the records.

    Copies of a payload are dropped before the shuffle, so a payload that a
    third of all pages share crosses it once for each task.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         payload.alias("payload"))
    key = F.sha2("payload", 256).alias("sha256")
    (pages.groupBy(key).agg(F.min("page_id").alias("first_id"), F.first("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))
    # The stored table, not the aggregation, so that Spark can split a frequent payload's records.
    first = pages.sparkSession.read.parquet(f"{path}/payloads").select("sha256", "first_id")
    records = pages.select("page_id", "url", key, sha1_base32(F.col("payload")).alias("digest"),
                           F.octet_length("payload").alias("n_bytes")).join(first, "sha256")
    copy = ((F.col("n_bytes") >= min_bytes) & F.col("first_id").isNotNull()
            & ~F.col("page_id").eqNullSafe(F.col("first_id")))
    (records.select("sha256", record_head(
        F.col("page_id"), F.col("url"), F.col("n_bytes"), F.col("digest"),
        F.when(copy, F.col("first_id")), date).alias("head"))
     .write.option("compression", "zstd").parquet(f"{path}/records"))


def header_value(head: Column, name: str) -> Column:
    """The first value of a header line, or null without such a line."""
    found = F.regexp_extract(head, rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: page_id (text), url, record_type, refers_to (text), ``head``,
    ``payload`` (of revisits too), and the payload's size and SHA-1."""
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "sha256", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        F.sha2("payload", 256).alias("found"))
    records = spark.read.parquet(f"{path}/records").withColumn("text", F.col("head").cast("string"))
    named = records.select(
        "sha256", "head", header_value(F.col("text"), "WARC-Type").alias("record_type"),
        header_value(F.col("text"), "WARC-Target-URI").alias("url"),
        header_value(F.col("text"), "WARC-Payload-Digest").alias("named"),
        *[F.regexp_extract(header_value(F.col("text"), line), "^<urn:page:(.*)>$", 1).alias(name)
          for line, name in (("WARC-Record-ID", "page_id"), ("WARC-Refers-To", "refers_to"))])
    whole = ((F.col("found") == F.col("sha256"))
             & (F.concat(F.lit("sha1:"), "payload_digest") == F.col("named")))
    return named.join(payloads, "sha256", "left").select(
        F.when(F.col("page_id") != "", F.col("page_id")).alias("page_id"), "url", "record_type",
        "refers_to", "head", "payload", "payload_bytes",
        F.when(whole, F.col("payload_digest")).otherwise(F.raise_error(F.concat(
            F.lit("payload missing or damaged: "), "sha256"))).alias("payload_digest"))


def record_bytes(record_type: Column, head: Column, payload: Column) -> Column:
    """A whole record as it stands in a WARC file."""
    return F.concat(head, F.when(record_type == "revisit", F.lit(b"")).otherwise(payload),
                    F.lit((END + END).encode()))
