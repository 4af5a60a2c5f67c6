"""Test that records round-trip through the archive byte for byte. All pages and corrupt data are synthetic."""

import gzip
import re

import pyarrow as pa
import pytest

from cellmeter.llm import queries
from cellmeter.llm.warc import get_header_field, read_warc_files, write_warc_files
from cellmeter.llm.web_archive import archive_pages, archive_records, read_archive
from tests.llm.corpus import make_df, sorted_rows, generate_text, sql_rows

PAGES = [
    (5, "http://a.example/", "<p>é</p>"),
    (3, "http://b.example/x y\r\nWARC-Type: forged", "<p>é</p>"),
    (3, "http://b.example/x y\r\nWARC-Type: forged", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (7, None, None),
    (8, "http://c.example/", ""),
    (
        9,
        "http://d.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + generate_text(1, 200_000),
    ),
    *((100 + i, f"http://e.example/{i}", "hot") for i in range(30)),
]


def pages(spark):
    return make_df(
        spark, PAGES, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    )


def make_raw_warc_record(header_fields, block):
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        header_fields,
        len(block),
        block,
    )


def test_pages_are_deduplicated_and_round_trip_through_warc(
    spark, tmp_path, split_small_keys
):
    archive_pages(pages(spark), f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 4
    records_df = read_archive(spark, f"{tmp_path}/archive")
    header_names = "Page-ID", "WARC-Type", "WARC-Record-ID", "WARC-Refers-To"
    rows = records_df.select(
        *(get_header_field("header", name) for name in header_names),
        "content",
        "payload",
    ).collect()
    expected = [
        (page_id and str(page_id), (html or "").encode()) for page_id, _, html in PAGES
    ]
    assert sorted_rows((row[0], row.content) for row in rows) == sorted_rows(expected)
    responses = {row[2]: row for row in rows if row[1] == "response"}
    assert sorted(row[0] for row in responses.values()) == ["100", "3", "7", "9"]
    assert len(
        {row[2] for row in rows if re.fullmatch("<urn:uuid:[-0-9a-f]{36}>", row[2])}
    ) == len(PAGES)
    assert all(
        responses[row[3]].payload == row.content and not row.payload
        for row in rows
        if row[1] == "revisit"
    )

    write_warc_files(records_df, f"{tmp_path}/files", records_per_file=10)
    parsed_rows = read_warc_files(spark, f"{tmp_path}/files").collect()
    assert sorted_rows(parsed_rows) == sorted_rows(
        records_df.select("header", "payload").collect()
    )


def test_small_payloads_are_not_stored_as_revisits(spark, tmp_path):
    archive_pages(pages(spark), str(tmp_path), min_revisit_bytes=4)
    revisits_df = read_archive(spark, str(tmp_path)).filter(
        get_header_field("header", "WARC-Type") == "revisit"
    )
    assert [row.content for row in revisits_df.collect()] == ["<p>é</p>".encode()] * 3


def test_external_warc_records_round_trip_exactly(spark, tmp_path):
    header_fields = (
        b"Content-Type: application/http;\r\n\tmsgtype=response\r\nX-Odd:\xff \r\n"
    )
    originals = [
        make_raw_warc_record(b"WARC-Type: warcinfo\r\n", b"software: none\r\n\r\n"),
        make_raw_warc_record(header_fields, b"HTTP/1.0 200 OK\n\n" + bytes(range(256))),
        *[
            make_raw_warc_record(
                header_fields, b"HTTP/1.1 404 Gone\r\n\r\n" + bytes(range(256))
            )
        ]
        * 2,
        make_raw_warc_record(header_fields, b""),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))
    archive_records(
        read_warc_files(spark, f"{tmp_path}/crawl.warc.gz"), f"{tmp_path}/archive"
    )
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 3
    write_warc_files(
        read_archive(spark, f"{tmp_path}/archive"),
        f"{tmp_path}/out",
        records_per_file=1,
    )
    restored = [
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").glob("part-*")
    ]
    assert sorted(filter(None, restored)) == sorted(originals)


def test_raises_on_corrupt_payload_or_truncated_record(spark, tmp_path):
    records_df = spark.createDataFrame(
        [(b"header", b"payload")], "header binary, payload binary"
    )
    archive_records(records_df, f"{tmp_path}/good")
    spark.read.parquet(f"{tmp_path}/good/headers").write.parquet(
        f"{tmp_path}/bad/headers"
    )
    corrupt_df = spark.read.parquet(f"{tmp_path}/good/payloads").selectExpr(
        "digest", "X'00' AS content"
    )
    corrupt_df.write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(Exception, match="missing or damaged"):
        read_archive(spark, f"{tmp_path}/bad").collect()
    (tmp_path / "cut.warc").write_bytes(make_raw_warc_record(b"", b"payload")[:-6])
    with pytest.raises(Exception, match="does not end where it says"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()


def test_query_matches_reference_sql(spark, odd_corpus):
    actual = queries.archived_pages(spark, odd_corpus).collect()
    assert sorted_rows(actual) == sorted_rows(sql_rows("archived_pages", odd_corpus))
