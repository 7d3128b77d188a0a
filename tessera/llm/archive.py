"""A content-addressed web archive in WARC form.

Every distinct payload is stored once, under its SHA-256 digest. The records keep their exact WARC
header blocks in a table of their own. A join of the two gives back each original record, and
the payload is hashed again on the way out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_folder
from tessera.sources.tables import read_table

_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as 32 upper-case base32 digits, the usual form of WARC payload digests."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``records`` (``record_id`` long, ``uri`` string, ``payload`` binary) as two tables under ``folder``.

    Of the records with equal payloads, the one with the smallest ``record_id`` is the response; the others
    revisit it. A null payload is an empty one, and empty payloads are shared like any others. Records that
    repeat the response's id are responses too. ``date`` is the capture date of all records.
    """
    spark = records.sparkSession
    payload = F.coalesce("payload", F.lit(b""))
    hashed = records.select("record_id", "uri", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    hashed.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")
    narrow = hashed.select(
        "record_id", "uri", "digest", base32_sha1(F.col("payload")).alias("sha1"), F.octet_length("payload").alias("length")
    )
    narrow.write.parquet(f"{folder}/digests")
    narrow = spark.read.parquet(f"{folder}/digests")
    first = narrow.groupBy("digest").agg(F.min("record_id").alias("first_id"))
    revisit = ~F.col("record_id").eqNullSafe(F.col("first_id"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_uri(F.col("record_id"))),
        _header("WARC-Date", F.lit(date)),
        # A line break would end the header field.
        _header("WARC-Target-URI", F.regexp_replace(F.coalesce("uri", F.lit("")), r"[\r\n]+", "%0A")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(
            _header("WARC-Refers-To", _record_uri(F.col("first_id"))),
            _header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        _header("Content-Length", F.when(revisit, 0).otherwise(F.col("length")).cast("string")),
        F.lit("\r\n"),
    )
    narrow.join(first, "digest").select("digest", header.alias("header")).write.parquet(f"{folder}/headers")


def header_field(name: str, value: str) -> Column:
    """What the group in the pattern ``value`` finds in the header field ``name``; null without it. Fields begin at the start of a line, so
    that an address which holds the text of a field isn't taken for one."""
    found = F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: its exact ``header`` block, its full ``payload`` and ``intact``, whether the payload
    still has the digest that it is stored under and the one in the header."""
    headers, payloads = spark.read.parquet(f"{folder}/headers"), spark.read.parquet(f"{folder}/payloads")
    joined = headers.join(payloads, "digest", "left")
    named = header_field("WARC-Payload-Digest", r"sha1:(\w+)")
    intact = (F.sha2("payload", 256) == F.col("digest")) & (base32_sha1(F.col("payload")) == named)
    return joined.select("header", "payload", F.coalesce(intact, F.lit(False)).alias("intact"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, read the archive back, and describe each record from what was read."""
    pages = read_table(spark, base, "pages", ["page_id", "url", "html"])
    folder = job_folder(spark, "archive")
    write_archive(pages.select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload")
    ), folder)

    return read_archive(spark, folder).select(
        header_field("WARC-Record-ID", r"<urn:record:(-?\d+)>").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type", r"(\w+)").alias("record_type"),
        header_field("WARC-Refers-To", r"<urn:record:(-?\d+)>").cast("long").alias("refers_to"),
        "intact",
    )
