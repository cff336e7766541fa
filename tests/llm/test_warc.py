"""Tests for writing, reading and deduplicating WARC archives."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest

from furrow.llm import warc
from furrow.llm.queries import warc_revisits
from furrow.llm.warc_records import read_captures
from tests.comparing import sort_rows, collect_sorted
from tests.llm import plain

PAGE_SCHEMA = "page_id bigint, url string, html string, digest string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

# Synthetic payload that would break a parser that scans for record delimiters.
WARC_LIKE_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 5


def write(spark, output_dir, pages, **options):
    captures_df = warc.pages_to_captures(
        plain.table(spark, PAGE_SCHEMA, [(*page, "x") for page in pages])
    )
    return warc.write_archives(captures_df, str(output_dir), **options)


def expected_report(pages) -> list[tuple]:
    rows, first_id_by_payload = [], {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return sort_rows(rows)


def test_edge_case_pages_round_trip(spark, tmp_path):
    htmls = [
        WARC_LIKE_TEXT,
        WARC_LIKE_TEXT,
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        "long " * 1_000_000,
    ]
    pages = [(20 - n, f"https://example.org/{n}", html) for n, html in enumerate(htmls)]
    pages += [
        (30, None, WARC_LIKE_TEXT),
        (30, None, WARC_LIKE_TEXT),
        (None, "a b\r\nWARC-Type: x", WARC_LIKE_TEXT),
    ]
    records_df = warc.read_archives(write(spark, tmp_path / "with space", pages))
    assert collect_sorted(
        warc.resolve_revisits(records_df), *REPORT_COLUMNS
    ) == expected_report(pages)

    restored = warc.restore_payloads(records_df).toArrow()
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    assert collect_sorted(restored, "page_id", "payload") == sort_rows(payloads)
    urls = dict(collect_sorted(restored, "page_id", "url"))
    assert (urls[30], urls[None]) == ("about:blank", "a%20b%0D%0AWARC-Type:%20x")
    record_ids = dict(collect_sorted(restored, "page_id", "record_id")) | {None: None}
    references = collect_sorted(restored, "refers_to", "refers_to_record")
    assert all(record_ids[page_id] == record_id for page_id, record_id in references)


def test_duplicate_payload_is_stored_once_across_size_limited_archives(spark, tmp_path):
    pages = [(n, "https://example.org/", "<p>common</p>" * 20) for n in range(200)]
    write(spark, tmp_path, pages, archive_bytes=10_000)
    files = warc.read_manifest(spark, str(tmp_path)).collect()
    assert (
        sum(file.records for file in files) == 200
        and max(f.bytes for f in files) < 11_000
    )
    contents = [
        gzip.decompress(Path(file.path.removeprefix("file:")).read_bytes())
        for file in files
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )
    assert b"".join(contents).count(b"<p>common</p>") == 20


def test_two_crawls_merge_into_deduplicated_archives(spark, tmp_path):
    crawls = [
        [(3, "u", WARC_LIKE_TEXT), (4, "u", WARC_LIKE_TEXT)],
        [(1, "u", WARC_LIKE_TEXT), (2, "u", "other")],
    ]
    manifest_df = write(spark, tmp_path / "a", crawls[0]).union(
        write(spark, tmp_path / "b", crawls[1])
    )
    captures_df = warc.restore_payloads(warc.read_archives(manifest_df))
    merged_df = warc.read_archives(
        warc.write_archives(captures_df, str(tmp_path / "merged"))
    )
    assert collect_sorted(
        warc.resolve_revisits(merged_df), *REPORT_COLUMNS
    ) == expected_report(sum(crawls, []))

    orphans_df = warc.resolve_revisits(merged_df.filter("page_id = 4"))
    assert collect_sorted(orphans_df, *REPORT_COLUMNS) == [
        (4, None, None, "revisit", None)
    ]


@pytest.mark.parametrize(
    "damaged", [b"<html>", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"]
)
def test_corrupt_archive_raises_value_error(damaged):
    with pytest.raises(ValueError):
        list(read_captures(io.BytesIO(damaged)))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        warc.resolve_revisits(warc.read_archives(write(spark, tmp_path, []))).collect()
        == []
    )


def test_revisit_report_matches_reference_on_sample_pages(spark, corpus_dir):
    pages = plain.sample(corpus_dir, "pages", "page_id", "url", "html")
    assert collect_sorted(
        warc_revisits(spark, corpus_dir), *REPORT_COLUMNS
    ) == expected_report(pages)
