"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` stores deduplicated payloads keyed by
SHA-256 ``digest``. ``headers`` stores each record's exact ``header`` bytes and payload digest, and is
written last. Reading joins the two tables and verifies every payload against its digest.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm.texts import utf8
from cellmeter.llm.warc import build_header_block, record_id, sha1_base32
from cellmeter.operators.joins import expand_ranges
from cellmeter.operators.keyed import aggregate
from cellmeter.operators.skew import skewed_join
from cellmeter.session import overriding
from cellmeter.sources.workspace import checkpoint

PAGE_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAYLOAD_SCHEMA = "digest binary, content binary"
_HEADER_SCHEMA = "digest binary, header binary, omits_payload boolean"


def archive_records(records: DataFrame, path: str) -> None:
    """Create an archive from ``header, payload`` rows, such as those returned by ``read_warc_files``.

    Duplicate records are preserved, and nulls are stored as empty bytes.
    """
    _write_payloads(records.select(utf8("payload").alias("content")), path)
    headers = records.select(
        _digest(utf8("payload")).alias("digest"),
        utf8("header").alias("header"),
        F.lit(False).alias("omits_payload"),
    )
    headers.write.parquet(f"{path}/headers", compression="zstd")


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = 0,
) -> None:
    """Create an archive with one record per ``page_id, url, html`` row.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, exactly one becomes a ``response``: the first by ``page_id`` (nulls last), then
    by URL. The rest, including duplicates of that row, become ``revisit`` records that refer to it.
    Header fields for a null id or URL are omitted, and whitespace in URLs is percent-encoded. Other
    columns are ignored.
    """
    pages = pages.select("page_id", "url", utf8("html").alias("content"))
    _write_payloads(pages, path)

    page_metadata = pages.select(
        "page_id",
        "url",
        _digest(F.col("content")).alias("digest"),
        sha1_base32("content").alias("sha1"),
        F.length("content").alias("size"),
    )
    captures = checkpoint(
        aggregate(
            page_metadata, page_metadata.columns, first_copy="1L", copies="count(*)"
        )
    )
    page_key_sql = "struct(page_id IS NULL AS unnamed, page_id, url, {} AS copy)".format
    revisit_candidates = captures.filter(F.col("size") >= min_revisit_bytes)
    originals = aggregate(
        revisit_candidates, ["digest"], original=f"min({page_key_sql('first_copy')})"
    )
    records = (
        expand_ranges(
            skewed_join(captures, originals, ["digest"], "left"),
            "first_copy",
            "copies",
            "copy",
        )
        .withColumn("page", F.expr(page_key_sql("copy")))
        .withColumn("original", F.expr("IF(original != page, original, NULL)"))
    )
    headers = records.select(
        "digest",
        _build_page_header(captured_at).alias("header"),
        F.isnotnull("original").alias("omits_payload"),
    )
    headers.write.parquet(f"{path}/headers", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``header`` and ``payload`` exactly as archived, plus its resolved ``content``.

    ``payload`` and ``content`` differ for revisit records written by ``archive_pages``, whose own payload
    is empty. A payload that is missing or does not match its digest fails the job.
    """
    headers = spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/headers")
    valid_payloads = _read_payloads(spark, path).filter(
        _digest(F.col("content")) == F.col("digest")
    )
    payload_error = F.raise_error(
        F.concat(F.lit("payload is missing or damaged: "), F.hex("digest"))
    )
    return (
        skewed_join(headers, valid_payloads, ["digest"], "left")
        .withColumn("content", F.coalesce("content", payload_error))
        .selectExpr("header", "IF(omits_payload, X'', content) AS payload", "content")
    )


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{path}/payloads")


def _write_payloads(df: DataFrame, path: str) -> None:
    """Write payloads, deduplicating by content rather than digest so that hash collisions are detected."""
    spark = df.sparkSession
    payloads = (
        df.select("content")
        .distinct()
        .select(_digest(F.col("content")).alias("digest"), "content")
    )
    # Clean up the shuffle files: they are as large as the crawl and not needed after the write.
    with overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        payloads.write.parquet(f"{path}/payloads", compression="zstd")
    if (
        collision := _read_payloads(spark, path)
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(f"different payloads have the digest {collision.digest.hex()}")


def _build_page_header(captured_at: datetime) -> Column:
    def escape_uri(column: str) -> Column:
        url = F.col(column)
        for char in " \t\r\n":
            url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
        return url

    is_revisit = F.isnotnull("original")
    warc_date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id(F.struct(F.col("page"), "digest")),
        "WARC-Date": warc_date,
        "WARC-Target-URI": escape_uri("page.url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, record_id(F.struct(F.col("original").alias("page"), "digest"))
        ),
        "WARC-Refers-To-Target-URI": escape_uri("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        PAGE_FIELD: F.col("page.page_id"),
        REFERS_TO_PAGE_FIELD: F.col("original.page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(build_header_block("WARC/1.1", fields), http_header).cast("binary")
