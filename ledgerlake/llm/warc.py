"""A content-addressed archive of web pages in WARC records.

Payloads are stored once, under their SHA-256 digest; the header of every
record is stored exactly as written, with the digest of its payload.  Joining
both gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A payload of fewer bytes is never replaced by a reference to an equal one.
REVISIT_BYTES = 100
#: The date of records whose page was fetched nobody knows when.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def _header(kind: Column, id_: Column, first: Column, url: Column, digest: Column, size: Column, date: Column) -> Column:
    record = lambda i: F.concat(F.lit("<urn:page:"), F.coalesce(i.cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    one_line = F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = kind == "revisit"
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", record(id_)),
        line("WARC-Date", F.coalesce(date, F.lit(UNKNOWN_DATE))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", record(first)),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(size.cast("string"))),
        F.coalesce(line("WARC-Target-URI", one_line), F.lit("")), F.lit("\r\n"))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", date: Column | str = UNKNOWN_DATE) -> None:
    """Write ``folder/payloads`` (digest, payload) and ``folder/records`` (digest, header).

    Of the rows with equal payloads of REVISIT_BYTES or more, the one with the
    smallest id becomes a response and the others revisits that refer to it.
    Rows that share both id and payload are all responses.  A null payload
    counts as an empty one.  ``date`` says when each page was fetched, as text
    such as ``2024-05-31T12:00:00Z``.
    """
    payload = F.encode(F.coalesce(F.col(payload_col).cast("string"), F.lit("")), "UTF-8")
    # Rows without an id come last among equals.
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("key"),
                        F.col(url_col).cast("string").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                        F.lit(date).alias("date"))
    digests = rows.select("id", "key", "url", "digest", "date", F.octet_length("payload").alias("size"))
    first = digests.groupBy("digest").agg(F.min("key").alias("first"))
    kind = F.when((F.col("size") < REVISIT_BYTES) | (F.col("key") == F.col("first")), "response").otherwise("revisit")
    (digests.join(first, "digest")
     .select("digest", _header(kind, F.col("id"), F.col("first"), F.col("url"), F.col("digest"), F.col("size"), F.col("date")).alias("header"))
     .write.parquet(f"{folder}/records"))
    # Payloads meet the rows that stand for them by key, not each other, so one
    # that many pages share is no more work than others, and each moves once.
    (rows.select("key", "digest", "payload").join(first.select(F.col("first").alias("key"), "digest"), ["key", "digest"], "left_semi")
     .dropDuplicates(["key", "digest"]).select("digest", "payload").write.parquet(f"{folder}/payloads"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(id, record_type, refers_to, url, header, payload, payload_digest, payload_bytes) of every record.

    Everything but the payload is read from the exact headers.
    ``payload_digest`` is worked out anew from the stored bytes, and reading
    fails if it is not the digest they are stored under.
    """
    field = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    records = spark.read.parquet(f"{folder}/records")
    digest = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(digest == F.col("digest"), digest).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("payload_digest"))
    return records.join(payloads, "digest").select(
        field("WARC-Record-ID", r"<urn:page:(-?\d*)>").try_cast("long").alias("id"),
        field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(-?\d*)>").try_cast("long").alias("refers_to"),
        F.nullif(field("WARC-Target-URI", r"([^\r\n]*)"), F.lit("")).alias("url"),
        "header", "payload", "payload_digest", "payload_bytes")


def warc_record(header: Column, record_type: Column, payload: Column) -> Column:
    """The bytes of a record as they stand in a WARC file."""
    body = F.when(record_type == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(F.encode(header, "UTF-8"), body, F.lit(b"\r\n\r\n"))
