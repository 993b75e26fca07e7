"""A content-addressed archive of web captures.

Each capture becomes a WARC record. Payload bytes are stored once, under their
SHA-256 digest; the exact header of every record is stored apart and names that
digest. Joining the two gives the original records back. Reading recomputes each
stored payload's digest and fails if it differs.

Among records with equal payloads of at least ``REVISIT_BYTES`` bytes, the one
with the smallest page_id is the response, and the others are revisits of it. A
null payload is an empty one. A record with a null page_id is a response, as
nothing could refer to it. A null url leaves out the target header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearsight.llm.common import stored

REVISIT_BYTES = 100


@dataclass(frozen=True)
class Archive:
    """The two tables of an archive folder."""

    folder: str

    @property
    def headers(self) -> str:
        return f"{self.folder}/headers"

    @property
    def payloads(self) -> str:
        return f"{self.folder}/payloads"


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _header(date: str) -> Column:
    """The header block of a record, up to and including the empty line."""
    target = F.replace(F.replace(F.col("url").cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("refers_to").isNotNull()
    return F.encode(
        F.concat(
            F.lit("WARC/1.1\r\n"),
            _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            _line("WARC-Record-ID", _record_id(F.col("page_id"))),
            _line("WARC-Date", F.lit(date)),
            _line("WARC-Target-URI", target),
            _line("WARC-Refers-To", _record_id(F.col("refers_to"))),
            _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            _line("Content-Length", F.col("n_bytes").cast("string")),
            F.lit("\r\n"),
        ),
        "UTF-8",
    )


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> Archive:
    """Archives pages (page_id, url, html) in a new folder."""
    archive = Archive(folder.rstrip("/"))
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    captures = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    captures.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(archive.payloads)
    marked = stored(captures.select("page_id", "url", "digest", F.octet_length("payload").alias("n_bytes")), "captures")
    shared = (
        marked.filter(F.col("n_bytes") >= REVISIT_BYTES)
        .groupBy(F.col("digest").alias("shared"))
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
    )
    refers = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    (
        marked.join(shared, F.col("digest") == F.col("shared"), "left")
        .withColumn("refers_to", refers)
        .select(_header(date).alias("header"), "digest")
        .write.parquet(archive.headers)
    )
    return archive


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """The records: what their headers say, the verified payload, its length and digest, and the whole record.

    Columns that aren't selected cost nothing: without ``payload`` and
    ``record``, no payload leaves the task that verifies it.
    """
    found = F.sha2("payload", 256)
    payloads = spark.read.parquet(archive.payloads).select(
        F.when(found == F.col("digest"), found)
        .otherwise(F.raise_error(F.concat(F.lit("payload differs from its digest "), F.col("digest"))))
        .alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )
    head = F.decode("header", "UTF-8")

    def field(name: str, value: str) -> Column:
        """The value of a header line; the same words inside another line don't count."""
        return F.regexp_extract("head", f"(?:^|\r\n){name}: {value}\r\n", 1)

    def number(name: str) -> Column:
        return F.nullif(field(name, "<urn:page:(-?[0-9]+)>"), F.lit("")).try_cast("long")

    headers = spark.read.parquet(archive.headers).withColumn("head", head)
    return headers.join(payloads, F.col("digest") == F.col("payload_digest")).select(
        number("WARC-Record-ID").alias("page_id"),
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        "payload",
        F.concat("header", "payload", F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"),
    )
