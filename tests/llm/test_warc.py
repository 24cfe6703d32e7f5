"""Tests for WARC round trips, determinism, file rollover and commits, using synthetic pages and simulated corruption."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from macrotide.llm import shards
from macrotide.llm.queries import archived_pages
from macrotide.llm.warc import read_warc, write_warc
from macrotide.operators.rows import create_small_df
from tests.llm.support import generate_text, stored, with_conflicting_columns
from tests.support import only_scalable_plans, collect_sorted_rows

SAMPLE_PAGES = [
    (page_id, f"http://example.org/{page_id}", generate_text(page_id % 70, 150))
    for page_id in range(100)
]


def pages(spark, rows):
    return create_small_df(spark, rows, "page_id bigint, url string, html string")


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_archives(directory):
    return {path.name: path.read_bytes() for path in Path(directory).glob("*.warc.gz")}


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(shards, "MIN_RANGE_BYTES", 20_000)


def test_edge_case_pages_round_trip_with_duplicate_payloads_as_revisits(
    spark, tmp_path, tiny_limits, small_ranges
):
    injection_payload = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_payload = generate_text("long", 200_000)
    rows = [
        (9, "http://a/", "same"),
        (3, "http://b/ü x\r\nEvil: 1", "same"),
        (None, "http://c/", "same"),
    ]
    rows += [
        (5, None, None),
        (6, "", ""),
        (-1, "http://d/", injection_payload),
        (7, "http://e/", long_payload),
        (7, "http://e/", long_payload),
    ]
    write_warc(
        with_conflicting_columns(pages(spark, rows), "payload", "digest", "range"),
        str(tmp_path),
    )
    records = read_warc(spark, str(tmp_path))
    assert collect_sorted_rows(
        records,
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ) == [
        (None, "revisit", 3, 4, digest("same"), None),
        (
            -1,
            "response",
            None,
            len(injection_payload.encode()),
            digest(injection_payload),
            injection_payload.encode(),
        ),
        (3, "response", None, 4, digest("same"), b"same"),
        (5, "response", None, 0, digest(""), b""),
        (6, "revisit", 5, 0, digest(""), None),
        (
            7,
            "response",
            None,
            len(long_payload),
            digest(long_payload),
            long_payload.encode(),
        ),
        (7, "revisit", 7, len(long_payload), digest(long_payload), None),
        (9, "revisit", 3, 4, digest("same"), None),
    ]
    urls = collect_sorted_rows(records.filter("page_id IN (3, 5)"), "url")
    assert urls == [("about:blank",), ("http://b/%C3%BC%20x%0D%0AEvil:%201",)]
    assert len(set(collect_sorted_rows(records, "record_id"))) == len(rows)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_warc(
        pages(spark, [(n, None, "abc"[: 2 + n // 2]) for n in range(4)]),
        str(tmp_path),
        min_revisit_bytes=3,
    )
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "page_id", "refers_to"
    ) == [(0, None), (1, None), (2, None), (3, 2)]


def test_files_are_sorted_size_limited_and_independent_of_partitioning(
    spark, tmp_path, small_ranges
):
    manifest = (
        write_warc(pages(spark, SAMPLE_PAGES), str(tmp_path / "a"), max_file_bytes=5000)
        .orderBy("file")
        .collect()
    )
    write_warc(
        pages(spark, SAMPLE_PAGES[::-1]).repartition(7),
        str(tmp_path / "b"),
        max_file_bytes=5000,
    )
    files = read_archives(tmp_path / "a")
    assert files == read_archives(tmp_path / "b")
    assert (
        3 < len({name[:12] for name in files}) < len(files)
        and max(map(len, files.values())) <= 5000
    )
    assert [
        page_id
        for row in manifest
        for page_id in range(row.first_page_id, row.last_page_id + 1)
    ] == list(range(100))
    for row in manifest:
        assert (row.bytes, row.sha256) == (
            len(files[row.file]),
            hashlib.sha256(files[row.file]).hexdigest(),
        )
        assert (
            gzip.decompress(files[row.file]).count(b"WARC/1.1\r\nWARC-Type: ")
            == 1 + row.records
        )


def test_uncommitted_write_is_not_readable_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(
            shards, "commit_manifest", lambda files, directory: files.collect()
        )
        write_warc(pages(spark, SAMPLE_PAGES[:10]), str(tmp_path))
        write_warc(pages(spark, SAMPLE_PAGES), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(pages(spark, SAMPLE_PAGES), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 100 and not list(
        tmp_path.glob(".*.open")
    )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, SAMPLE_PAGES), str(tmp_path))


def test_read_detects_corrupted_payload(spark, tmp_path):
    write_warc(pages(spark, [(1, None, "right")]), str(tmp_path))
    ((name, content),) = read_archives(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"right", b"wrong"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_archives(spark, tmp_path):
    assert (
        write_warc(pages(spark, []), str(tmp_path)).isEmpty()
        and read_warc(spark, str(tmp_path)).isEmpty()
    )


def test_query_returns_all_pages(spark, data_dir):
    source_pages = stored(data_dir, "pages")
    with only_scalable_plans(spark):
        actual = collect_sorted_rows(
            archived_pages(spark, data_dir), "page_id", "payload_digest"
        )
    assert actual == sorted(zip(source_pages.page_id, map(digest, source_pages.html)))
