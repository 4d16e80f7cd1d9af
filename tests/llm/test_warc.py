"""Test WARC round trips and capture assembly from the record layouts that other crawlers write."""

import gzip
import hashlib
import io

import pytest

from mastwatch.llm import plans
from mastwatch.llm.warc import assemble_captures, read_records, write_archives
from mastwatch.llm.warc_records import encode_record, parse_records
from tests.llm.corpus import read_stored_rows, write_table
from tests.support import assert_rows_equal, make_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, some of which mimic WARC headers and record delimiters.
EDGE_CASE_PAGES = [
    *((i, f"http://example.org/{i}", "é" * 500) for i in range(1, 40)),
    (40, None, "x" * 999),
    (41, "", "x" * 999),
    (42, "http://example.org/a b\r\nWARC-Type: x", None),
    (43, "ü", ""),
    (44, "http://example.org", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
    (45, "long", "<p>long</p>" * 900_000),
    (None, "no id", "é" * 500),
    *[(46, "twice", "y" * 1000)] * 2,
    (-1, "earlier", "y" * 1000),
]


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_page_id = max(
            i
            for i, _, other_html in pages
            if (other_html or "") == (html or "") and i is not None
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_page_id
        type_and_reference = (
            ("revisit", canonical_page_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


def test_pages_round_trip_with_full_payloads(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        write_table(tmp_path, "pages", EDGE_CASE_PAGES, PAGES_SCHEMA),
    ):
        pages = read_stored_rows(data_dir, "pages", "page_id", "url", "html")
        assert_rows_equal(
            plans.archived_pages(spark, data_dir).drop("capture"),
            expected_records(pages),
        )


def test_payloads_are_deduplicated_and_stored_as_standard_gzip(spark, tmp_path):
    archive_dir = tmp_path / "web archive"
    pages_df = (
        make_dataframe(spark, EDGE_CASE_PAGES[:39], PAGES_SCHEMA)
        .selectExpr("*", "1 AS content")
        .repartition(3)
    )
    assert write_archives(pages_df, str(archive_dir)) == 39
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.iterdir()
    )
    assert (
        content.count("é".encode() * 500) == 1
        and content.count(b"WARC/1.1\r\n") == 3 * 39
    )
    captures = assemble_captures(read_records(spark, str(archive_dir))).collect()
    assert {bytes((row.original or row).response.payload) for row in captures} == {
        "é".encode() * 500
    }
    assert all(
        row.request.concurrent_to == row.metadata.concurrent_to == [row.capture_id]
        for row in captures
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(archive_dir))


def test_records_are_joined_in_both_directions_across_files(spark, tmp_path):
    def make_record(record_type, record_id, concurrent_to=None, refers_to=None):
        link_headers = {
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Refers-To": refers_to,
        }
        return encode_record(
            {"warc-type": record_type, "WARC-Record-ID": record_id, **link_headers},
            record_id.encode(),
        )

    first_file_records = (
        make_record("warcinfo", "i")
        + make_record("request", "q1")
        + make_record("metadata", "m1", "r1")
    )
    (tmp_path / "a.warc.gz").write_bytes(first_file_records)
    second_file_records = (
        make_record("response", "r1", "q1")
        + make_record("revisit", "r2", None, "r1")
        + make_record("revisit", "r3", None, "lost")
    )
    (tmp_path / "b.warc").write_bytes(
        gzip.decompress(second_file_records + make_record("request", "q2", "r2") * 2)
    )
    columns = (
        "capture_id",
        "request.record_id",
        "metadata.text",
        "original.metadata.text",
    )
    actual_df = (
        assemble_captures(read_records(spark, str(tmp_path)))
        .select(*columns)
        .toDF(*"abcd")
    )
    assert_rows_equal(
        actual_df,
        [("r1", "q1", "m1", None), ("r2", "q2", None, "m1"), ("r3", None, None, None)],
    )


def test_empty_input_produces_no_captures(spark, tmp_path):
    assert (
        plans.archived_pages(
            spark, write_table(tmp_path, "pages", [], PAGES_SCHEMA)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "content",
    [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", b"WARC/1.1\r\n\r\n", b"<html>"],
)
def test_corrupt_archive_raises_error_with_file_name(content):
    # These archives are corrupted on purpose.
    with pytest.raises(ValueError, match="broken.warc"):
        list(parse_records(io.BytesIO(content), "broken.warc"))
