"""A compressed store of token ids, in document order, that can be decoded in parallel from any block.

A store is a folder with three kinds of files. All numbers are little-endian.

* ``frequencies-*.bin``: the rANS frequency of every token id as uint32, counted over the whole corpus.
* ``tokens-*.rans``: independent blocks of whole documents. A block contains a ``BLOCK_HEADER``, the document ids
  (int64), the lane states (uint64), the document lengths (uint32), the encoded words (uint32), a null mask for the
  document ids (one byte each), and a CRC-32 of all preceding bytes.
* The manifest: one row per block, with its offsets in the file and in the token stream.
"""

import functools
import itertools
import struct
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, octet_length, xxhash64

from macrotide.llm import shards
from macrotide.llm.batches import (
    to_column_chunks,
    map_batches,
    iter_rows,
    slice_by_size,
    text_chunks,
)
from macrotide.llm.corpus import null_to_empty
from macrotide.llm.rans import FrequencyTable
from macrotide.llm.tokenizing import TextEncoder, worker_encoder
from macrotide.storage.folders import Folder
from macrotide.storage.scratch import scratch_tables

CHUNK_BYTES = 10 * 2**20

MAGIC = b"MTR1"
# Magic bytes; the document, token, lane and word counts; and the CRC-32 of the tokens as uint32.
BLOCK_HEADER = struct.Struct("<4s5I")

MANIFEST_COLUMNS = "file string, frequencies string, offset bigint, bytes bigint, start bigint, n_tokens bigint, n_documents bigint"
DOCUMENT_COLUMNS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
PLAIN_COLUMNS = (
    "range int, before bigint, n_tokens bigint, doc_ids array<bigint>, lengths binary, ids binary, "
    "symbols array<int>, counts array<int>"
)

# A row of raw token ids can be megabytes in size, so Parquet must check page and row group sizes after every row.
PLAIN_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    block_tokens: int = 2**21,
) -> DataFrame:
    """Tokenize each row ``(doc_id, text)``, append ``eos_id``, and write the tokens in ascending ``doc_id`` order.

    Returns the manifest. Null or empty text produces only ``eos_id``. Rows are not deduplicated; ties on ``doc_id``
    are broken by a hash of the text, and null ids sort first. Documents are never split, so one longer than
    ``block_tokens`` produces an oversized block. Other columns are ignored, and empty input produces an empty store.
    ``by_word`` produces the same ids faster for tokenizers that discard whitespace (see ``TextEncoder``).

    Texts are shuffled once, into sorted ranges, and tokenized once, into a scratch table of raw blocks. The blocks
    are rANS-encoded after their token counts have been aggregated into the frequency table.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    id_limit = max(TextEncoder(tokenizer_json.value, by_word).id_limit(), eos_id + 1)
    id_dtype = np.min_scalar_type(id_limit)
    uri = shards.prepare_output_folder(spark, folder)
    text = null_to_empty("text")
    sort_key = F.struct(
        col("doc_id").cast("long").alias("id"), xxhash64(text).alias("tie")
    )
    keyed_df = docs.select(sort_key.alias("key"), text.alias("text"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = worker_encoder(uri, tokenizer_json.value, by_word)
        token_offset = 0
        for chunk in (
            batch[span]
            for batch in batches
            for span in text_chunks(batch["text"], CHUNK_BYTES)
        ):
            ids, lengths = encoder.encode(chunk["text"])
            ids = np.insert(ids.astype(id_dtype), np.cumsum(lengths), eos_id)
            lengths = (lengths + 1).astype("<u4")
            offsets = np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)
            for span in slice_by_size(np.diff(offsets), block_tokens):
                block = ids[offsets[span.start] : offsets[span.stop]]
                doc_ids = chunk["key"].field("id")[span].to_pylist()
                counts = np.bincount(block)
                payload = len(block), doc_ids, lengths[span].tobytes(), block.tobytes()
                row = (
                    chunk["range"][0].as_py(),
                    token_offset,
                    *payload,
                    np.flatnonzero(counts),
                    counts[counts > 0],
                )
                yield [[value] for value in row]
                token_offset += len(block)

    with scratch_tables(spark) as checkpoint:
        bounds = shards.compute_range_bounds(
            checkpoint(keyed_df.select("key", octet_length("text").alias("size")))
        )
        blocks_df = checkpoint(
            map_batches(
                shards.range_partition_and_sort(keyed_df, bounds),
                PLAIN_COLUMNS,
                tokenize,
            ),
            **PLAIN_OPTIONS,
        )
        return shards.commit_manifest(
            _write_encoded_files(blocks_df, uri, id_limit, len(bounds) + 1), folder
        )


def read_tokens(
    spark: SparkSession,
    folder: str,
    with_ids: bool = True,
    start: int = 0,
    stop: int | None = None,
) -> DataFrame:
    """Read the stored documents as ``DOCUMENT_COLUMNS``, plus their token ``ids`` if ``with_ids`` is set.

    The ``start`` column is the document's offset in the token stream, and ``ids_crc32`` is the checksum of its ids
    as little-endian uint32. Only documents that overlap the token range ``[start, stop)`` are returned, and only
    their blocks are read, which lets a training run resume. A checksum mismatch in a block fails the job.
    """
    uri = Folder(spark, folder).uri()
    overlaps = col("start") + col("n_tokens") > start
    if stop is not None:
        overlaps &= col("start") < stop

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in iter_rows(batches):
            with shards.open_shard(uri, entry["file"]) as stream:
                block = stream.read_at(entry["bytes"], entry["offset"])
            doc_ids, lengths, ids = _unpack_block(
                block, _read_frequency_table(uri, entry["frequencies"])
            )
            offsets = np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)
            checksums = [
                zlib.crc32(ids[doc_start:doc_stop])
                for doc_start, doc_stop in itertools.pairwise(offsets)
            ]
            columns = [
                doc_ids,
                entry["start"] + offsets[:-1],
                np.diff(offsets),
                checksums,
            ]
            yield (
                [*columns, pa.ListArray.from_arrays(offsets, ids.view("<i4"))]
                if with_ids
                else columns
            )

    manifest_df = shards.repartition_by_bytes(
        shards.read_manifest(spark, folder).filter(overlaps)
    )
    return map_batches(
        manifest_df, DOCUMENT_COLUMNS + ", ids array<int>" * with_ids, decode
    ).filter(overlaps)


def _write_encoded_files(
    blocks_df: DataFrame, uri: str, id_limit: int, num_ranges: int
) -> DataFrame:
    """Write the frequency table and return manifest rows that encode and write the raw blocks when evaluated."""
    table = FrequencyTable.from_counts(
        _sum_by_index(
            blocks_df.select(inline(arrays_zip("symbols", "counts"))), id_limit
        )
    )
    range_starts = np.cumulative_sum(
        _sum_by_index(blocks_df.select("range", "n_tokens"), num_ranges),
        include_initial=True,
    )
    table_file = shards.ShardFile(uri)
    table_file.write(table.frequencies.astype("<u4").tobytes())
    table_filename, _ = table_file.commit("frequencies", ".bin")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for range_id, rows in itertools.groupby(
            iter_rows(batches), lambda row: row["range"]
        ):
            shard, entries = shards.ShardFile(uri), []
            for row in rows:
                ids = np.frombuffer(row["ids"], np.min_scalar_type(id_limit))
                block = _pack_block(row["doc_ids"], row["lengths"], ids, table)
                start = int(range_starts[range_id]) + row["before"]
                entries.append(
                    (shard.size, len(block), start, len(ids), len(row["doc_ids"]))
                )
                shard.write(block)
            filename, _ = shard.commit(f"tokens-{entries[0][2]:016d}", ".rans")
            yield from ((filename, table_filename, *entry) for entry in entries)

    return map_batches(
        blocks_df.drop("symbols", "counts"),
        MANIFEST_COLUMNS,
        lambda batches: to_column_chunks(write_partition(batches)),
    )


def _sum_by_index(df: DataFrame, size: int) -> np.ndarray:
    """Sum the second column into a dense array of length ``size``, indexed by the first column."""
    sums = (
        df.toDF("place", "amount")
        .groupBy("place")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sums["place"].to_numpy()] = sums["amount"].to_numpy()
    return totals


def _pack_block(
    doc_ids: list[int | None], lengths: bytes, ids: np.ndarray, table: FrequencyTable
) -> bytes:
    states, words = table.encode(ids)
    body = b"".join(
        [
            BLOCK_HEADER.pack(
                MAGIC,
                len(doc_ids),
                len(ids),
                len(states),
                len(words),
                zlib.crc32(ids.astype("<u4")),
            ),
            np.array([doc_id or 0 for doc_id in doc_ids], "<i8").tobytes(),
            states.astype("<u8").tobytes(),
            lengths,
            words.astype("<u4").tobytes(),
            bytes(doc_id is None for doc_id in doc_ids),
        ]
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def _unpack_block(
    block: bytes, table: FrequencyTable
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    if (
        not block.startswith(MAGIC)
        or zlib.crc32(block[:-4]).to_bytes(4, "little") != block[-4:]
    ):
        raise ValueError("a token block is damaged")
    _, num_docs, num_tokens, num_lanes, num_words, checksum = BLOCK_HEADER.unpack_from(
        block
    )
    layout = [
        ("doc_ids", "<i8", (num_docs,)),
        ("states", "<u8", (num_lanes,)),
        ("lengths", "<u4", (num_docs,)),
        ("words", "<u4", (num_words,)),
        ("nulls", "?", (num_docs,)),
    ]
    fields = np.frombuffer(block, layout, 1, BLOCK_HEADER.size)[0]
    ids = table.decode(fields["states"], fields["words"], num_tokens).astype(
        "<u4", copy=False
    )
    if zlib.crc32(ids) != checksum:
        raise ValueError("a token block decodes to other ids than were written")
    return pa.array(fields["doc_ids"], mask=fields["nulls"]), fields["lengths"], ids


@functools.lru_cache(maxsize=1)
def _read_frequency_table(uri: str, name: str) -> FrequencyTable:
    with shards.open_shard(uri, name) as stream:
        return FrequencyTable(np.frombuffer(stream.read(), "<u4").astype(np.uint64))
