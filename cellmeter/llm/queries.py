"""Queries that run each operator on a full corpus table and summarize its output for comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm.decontamination import find_contamination, build_item_windows
from cellmeter.llm.embedding_dedup import find_near_duplicate_vectors
from cellmeter.llm.html_extraction import extract_main_text
from cellmeter.llm.packing import pack_documents
from cellmeter.llm.quality import grade_documents
from cellmeter.llm.secret_samples import generate_training_samples
from cellmeter.llm.secret_scan import PATTERNS, find_secrets, train_secret_model
from cellmeter.llm.sharding import HashRing, assign_shards
from cellmeter.llm.simhash import find_near_duplicate_groups
from cellmeter.llm.stages import train_corpus_quality_model, load_word_vocabulary
from cellmeter.llm.substring_dedup import remove_duplicate_substrings
from cellmeter.llm.tables import load
from cellmeter.llm.texts import utf8
from cellmeter.llm.warc import get_header_field, sha1_base32
from cellmeter.llm.web_archive import (
    PAGE_FIELD,
    REFERS_TO_PAGE_FIELD,
    archive_pages,
    read_archive,
)
from cellmeter.sources.workspace import checkpoint, new_temp_path


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, counts by kind, and a digest of the regex spans.

    Regex spans cover the full match, so an assignment's span starts at the key name.
    """
    docs = load(spark, data_dir, "documents")
    scan_results = find_secrets(
        docs, train_secret_model(generate_training_samples(docs)), with_names=True
    )
    build_spans_expr = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    regex_spans_expr = build_spans_expr("filter(secrets, s -> s.kind != 'random')")
    build_count_expr = (
        "bigint(size(filter(secrets, s -> s.kind = '{0}'))) AS n_{0}".format
    )
    return scan_results.selectExpr(
        "doc_id",
        *map(build_count_expr, PATTERNS),
        f"sha2({regex_spans_expr}, 256) AS base_sha256",
        f"{build_spans_expr('secrets')} AS spans",
        build_count_expr("random"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its component (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Build a shard manifest. Row counts differ by at most one, and identical texts are adjacent."""
    manifest = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(utf8("text")).cast("bigint") + 8).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        F.xxhash64(utf8("text")).alias("text_hash"),
    )
    assignments = assign_shards(
        checkpoint(manifest), HashRing(shards), key=["text_hash"], tie_break=["doc_id"]
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    texts = extract_main_text(load(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records, read them back, and return each record's metadata."""
    path = new_temp_path(spark, "archive")
    archive_pages(load(spark, data_dir, "pages"), path)
    return read_archive(spark, path).select(
        get_header_field("header", PAGE_FIELD).cast("bigint").alias("page_id"),
        F.length("content").cast("bigint").alias("payload_bytes"),
        sha1_base32("content").alias("payload_digest"),
        get_header_field("header", "WARC-Type").alias("record_type"),
        get_header_field("header", REFERS_TO_PAGE_FIELD)
        .cast("bigint")
        .alias("refers_to"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its group, and whether it is kept."""
    return find_near_duplicate_vectors(load(spark, data_dir, "embeddings"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 4096-token sequences and its token id checksum."""
    packed_chunks = pack_documents(
        load(spark, data_dir, "documents"), load_word_vocabulary(tokenizer_dir)
    )
    return packed_chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 toxic, 1 junk, 2 clean), P(clean) and ``keep`` flag."""
    return grade_documents(
        load(spark, data_dir, "documents"), train_corpus_quality_model(spark, data_dir)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams, and summarize the matching items."""
    windows = build_item_windows(load(spark, data_dir, "benchmark"))
    return find_contamination(load(spark, data_dir, "documents"), windows).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, s) -> total + s.end_word - s.first_word) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remaining text."""
    return remove_duplicate_substrings(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
