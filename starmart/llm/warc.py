"""A content-addressed archive of web records.

Payload bytes are stored once under their SHA-256 digest.  Record headers are
kept apart, exactly as a WARC file has them.  Joining both by digest gives
back every record; a payload that does not match its digest fails the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """A header line; line breaks inside a value would end it early."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(F.coalesce(value, F.lit("")), "[\r\n]+", " "), F.lit("\r\n"))


def _header(date: str) -> Column:
    revisit = F.col("record_type") == "revisit"
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.col("copy"), F.lit(">"))
    refers = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("refers_to").cast("string"), F.lit("")), F.lit(":0>"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.col("record_type")),
        _field("WARC-Record-ID", name),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(_field("WARC-Refers-To", refers), _field("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        _field("Content-Type", F.lit("text/html; charset=utf-8")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit("\r\n"),
    )


def write_archive(pages: DataFrame, path: str, date: str, revisit_bytes: int = 100) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to ``path``.

    Among records with equal payloads of at least ``revisit_bytes``, the one
    with the smallest page_id (then url) is a response and the others revisit
    it; shorter payloads are always responses.  A null html is an empty
    payload; rows without a page_id come after all others.
    """
    pages = pages.select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    index = pages.groupBy("page_id", "url", "digest", F.octet_length("payload").alias("payload_bytes")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    order = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    originals = (
        index.where(F.col("payload_bytes") >= revisit_bytes).groupBy("digest").agg(F.min(order).alias("original"))
    )
    records = index.join(originals, "digest", "left").select(
        "page_id", "url", "digest", "payload_bytes", "original",
        order.eqNullSafe(F.col("original")).alias("first"),
        F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)).alias("copy"),
    )
    revisit = F.col("original").isNotNull() & ~(F.col("first") & (F.col("copy") == 0))
    typed = records.withColumn("record_type", F.when(revisit, "revisit").otherwise("response")).withColumn(
        "refers_to", F.when(revisit, F.col("original.page_id"))
    )
    typed.select("page_id", "record_type", "refers_to", "digest", _header(date).alias("header")).write.parquet(f"{path}/headers")
    pages.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive with its payload restored: page_id,
    record_type, refers_to, header, payload, payload_bytes, payload_digest."""
    actual = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(actual == F.col("digest"), actual)
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
        .alias("payload_digest"),
    )
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").drop("digest")


def record_bytes(records: DataFrame) -> DataFrame:
    """The records of :func:`read_archive` as they stand in a WARC file:
    page_id and ``record``.  Revisits have no payload of their own."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.select("page_id", F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"))
