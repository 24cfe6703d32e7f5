"""Deterministic sharded writer and validating reader for WARC 1.1 archives.

Pages are range-sorted by id, and each range is written as files of one gzip member per record. Record ids, digests
and headers are regenerated from the rows alone, so the same rows give the same bytes under any partitioning.
"""

import base64
import gzip
import hashlib
import io
import itertools
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, min_by, sha1, struct, xxhash64

from macrotide.llm import shards
from macrotide.llm.batches import to_column_chunks, map_batches, iter_rows
from macrotide.llm.corpus import null_to_empty
from macrotide.operators.joins import join_lookup
from macrotide.storage.folders import Folder
from macrotide.storage.scratch import scratch_tables

VERSION_LINE = b"WARC/1.1\r\n"
STATUS_LINE = b"HTTP/1.1 200 OK\r\n"
# WARC profile URI for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)

MANIFEST_COLUMNS = "file string, sha256 string, bytes bigint, records bigint, first_page_id bigint, last_page_id bigint"
RECORD_COLUMNS = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, file string, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 0,
    captured_at: datetime = UNKNOWN_TIME,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row and return the file manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is a ``response`` and
    the rest, including duplicates of that row, are ``revisit`` records. Files roll over before they exceed
    ``max_file_bytes`` compressed; an oversized record gets its own file. Null html becomes an empty payload, a null
    URL becomes ``about:blank``, and whitespace, control and non-ASCII characters in URLs are percent-encoded. Pages
    with a null id are written first but rank last in deduplication. Other columns are ignored, and empty input
    produces no files.

    Payloads are shuffled only once. Duplicates are detected by digest, and each reference to an original is shuffled
    as a narrow row that sorts directly before its page.
    """
    uri = shards.prepare_output_folder(pages.sparkSession, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = null_to_empty("html").cast("binary")
    url = col("url").cast("string")
    key = struct(
        col("page_id").cast("long").alias("id"), xxhash64(url, payload).alias("tie")
    )
    keyed_pages = pages.select(
        key.alias("key"), url.alias("url"), payload.alias("payload")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
        for range_id, rows in itertools.groupby(
            iter_rows(batches), lambda row: row["range"]
        ):
            yield from to_column_chunks(
                _write_files(
                    _iter_records(rows, date), uri, range_id, date, max_file_bytes
                )
            )

    with scratch_tables(pages.sparkSession) as stage:
        index = stage(
            keyed_pages.select(
                "key",
                "url",
                sha1("payload").alias("digest"),
                length("payload").alias("size"),
            )
        )
        original = min_by(struct("key", "url"), struct(col("key.id").isNull(), "key"))
        originals = stage(
            index.filter(col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(original.alias("original"), count("*").alias("pages"))
            .filter(col("pages") > 1)
        )
        references = join_lookup(index, originals, ["digest"]).select("key", "original")
        unioned = keyed_pages.unionByName(references, allowMissingColumns=True)
        ranges = shards.range_partition_and_sort(
            unioned, shards.compute_range_bounds(index), col("original").isNull()
        )
        return shards.commit_manifest(
            map_batches(ranges, MANIFEST_COLUMNS, write_partition), folder
        )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder committed by ``write_warc``, returning one row of ``RECORD_COLUMNS`` per page.

    Size and digest always describe the full payload. For a revisit record, ``payload`` is null and ``refers_to`` is
    the id of the page that stores it. A digest, file size or record count mismatch fails the job. If ``payloads`` is
    false, payloads are verified but not returned.
    """
    uri = Folder(spark, folder).uri()

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for entry in iter_rows(batches):
            with shards.open_shard(uri, entry["file"]) as stream:
                record_count = 0
                for fields, block in _parse_records(
                    gzip.GzipFile(fileobj=stream, mode="rb")
                ):
                    if fields["WARC-Type"] != "warcinfo":
                        record_count += 1
                        *metadata, payload = _parse_page(fields, block)
                        yield *metadata, entry["file"], payload if payloads else None
                if (record_count, stream.size()) != (entry["records"], entry["bytes"]):
                    raise ValueError(f"{entry['file']} differs from its manifest entry")

    files = shards.repartition_by_bytes(shards.read_manifest(spark, folder))
    return map_batches(
        files,
        RECORD_COLUMNS,
        lambda batches: to_column_chunks(
            read_records(batches), lambda row: len(row[-1] or b"")
        ),
    )


def _iter_records(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    for key, group in itertools.groupby(rows, lambda row: row["key"]):
        original, occurrence = None, 0
        for row in group:
            if row["original"]:
                original = row["original"]
            else:
                is_response = not original or (
                    original["key"] == key and not occurrence
                )
                yield key["id"], _build_page_record(
                    row, occurrence, None if is_response else original, date
                )
                occurrence += 1


def _build_page_record(
    row: dict, occurrence: int, original: dict | None, date: str
) -> bytes:
    payload = row["payload"]
    http_header = STATUS_LINE + _format_header(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(*row["key"].values(), occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(row["url"]),
        "WARC-Page-ID": row["key"]["id"],
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if not original:
        return _build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(*original["key"].values(), 0),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["key"]["id"],
        "WARC-Truncated": "length",
    }
    return _build_gzip_member(fields | revisit_fields, http_header)


def _write_files(
    records: Iterator[tuple], uri: str, range_id: int, date: str, max_bytes: int
) -> Iterator[tuple]:
    next_record = next(records, None)
    for file_index in itertools.count():
        if not next_record:
            return
        stem = f"pages-{range_id:06d}-{file_index:05d}"
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(stem, _digest(next_record[1])),
            "WARC-Date": date,
            "Content-Type": "application/warc-fields",
        }
        file = shards.ShardFile(uri)
        file.write(
            _build_gzip_member(
                warcinfo,
                _format_header(
                    {"software": "macrotide", "format": "WARC File Format 1.1"}
                ),
            )
        )
        first_id, record_count = next_record[0], 0
        while next_record and (
            not record_count or file.size + len(next_record[1]) <= max_bytes
        ):
            last_id, member = next_record
            file.write(member)
            record_count += 1
            next_record = next(records, None)
        yield *file.commit(stem, ".warc.gz"), file.size, record_count, first_id, last_id


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    header = _format_header(
        {**fields, "WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    )
    return zlib.compress(b"".join([VERSION_LINE, header, block, b"\r\n\r\n"]), wbits=31)


def _format_header(fields: Mapping[str, object]) -> bytes:
    return (
        "".join(
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        ).encode()
        + b"\r\n"
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else NO_URL


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if line != VERSION_LINE:
            raise ValueError(f"a record begins with {line[:20]!r}")
        fields = _read_header(stream)
        block = stream.read(int(fields["Content-Length"]))
        if (
            _digest(block) != fields["WARC-Block-Digest"]
            or stream.read(4) != b"\r\n\r\n"
        ):
            raise ValueError(
                f"the block of record {fields['WARC-Record-ID']} is damaged"
            )
        yield fields, block


def _read_header(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return dict(line.decode().split(": ", 1) for line in lines)


def _parse_page(fields: Mapping[str, str], block: bytes) -> tuple:
    response = io.BytesIO(block)
    response.readline()
    size = int(_read_header(response)["Content-Length"])
    digest = fields["WARC-Payload-Digest"]
    payload = response.read() if fields["WARC-Type"] == "response" else None
    if payload is not None and (len(payload), _digest(payload)) != (size, digest):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    url, record_type, record_id = (
        fields[name] for name in ("WARC-Target-URI", "WARC-Type", "WARC-Record-ID")
    )
    return (
        page_id,
        url,
        record_type,
        record_id,
        refers_to,
        size,
        digest.removeprefix("sha1:"),
        payload,
    )
