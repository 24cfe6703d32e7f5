"""Arrow and NumPy helpers for the work that happens inside tasks."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macrotide.llm.corpus import null_to_empty

CHUNK_BYTES = 4 * 2**20

# Every text counts so many bytes more than it has, which keeps a chunk within 2**14 texts.
ROW_BYTES = 256

PAGE_BITS = 16


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut consecutive items into runs that exceed ``limit`` by at most their last item."""
    bins = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(bins, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(sizes)]))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole, non-null texts of about ``limit`` bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, limit)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a new run of equal values begins."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return np.flatnonzero(new)


def sum_by_key(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and the total amount of each."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(amounts[order], starts)


@dataclass(frozen=True)
class Words:
    """The runs between ASCII blanks in some texts. Costly work is done once per ``distinct`` word.

    ``codes`` holds every word, in order, as a position in ``distinct``; ``owners`` the position of its text; and
    ``counts`` the number of words of each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts."""
        pieces = pc.ascii_split_whitespace(texts)
        filled = pc.binary_length(pieces.flatten()).to_numpy() > 0
        owners = pc.list_parent_indices(pieces).to_numpy()[filled]
        encoded = pieces.flatten().filter(filled).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            owners,
            np.bincount(owners, minlength=len(texts)),
        )

    def hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each distinct word."""
        spellings = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )

    def total(self, amounts: np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of a whole amount given per distinct word."""
        running = np.cumulative_sum(
            amounts.take(self.codes), dtype=np.int64, include_initial=True
        )
        return np.diff(running[np.cumulative_sum(self.counts, include_initial=True)])


def with_text_columns(
    docs: DataFrame,
    columns: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the ``columns`` (in DDL) that ``compute`` returns for each chunk of texts, null texts being empty.

    Only the text travels to Python. Input columns of the same names are replaced, and all others stay.
    """
    record = StructType.fromDDL(columns)
    schema = to_arrow_schema(record)

    @arrow_udf(record)
    def from_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            texts[run] for texts in batches for run in text_chunks(texts, chunk_bytes)
        )
        return _iter_and_release_memory(
            pa.record_batch(list(compute(chunk)), schema).to_struct_array()
            for chunk in chunks
        )

    return docs.drop(*record.names).select(
        "*", inline(array(from_text(null_to_empty("text"))))
    )


def map_batches(
    rows: DataFrame,
    columns: str,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """``mapInArrow`` for a ``task`` that yields plain sequences of columns, which are cast to ``columns`` (in DDL)."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return rows.mapInArrow(
        lambda batches: _iter_and_release_memory(
            pa.record_batch(list(part), schema) for part in task(batches)
        ),
        columns,
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows as dictionaries, converted about a chunk at a time."""
    for batch in batches:
        step = max(1, batch.num_rows * CHUNK_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield from batch.slice(start, step).to_pylist()


def batch_by_size(
    items: Iterable, size_of: Callable[..., int], limit: int = CHUNK_BYTES
) -> Iterator[list]:
    """Gather a stream into lists that exceed ``limit`` by at most their last item."""
    held, size = [], 0
    for item in items:
        held.append(item)
        size += size_of(item) + ROW_BYTES
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def to_column_chunks(
    rows: Iterable[tuple], size_of: Callable[[tuple], int] = lambda row: 0
) -> Iterator[Iterator[tuple]]:
    """Turn a stream of rows into the chunks of columns that ``map_batches`` takes."""
    return (zip(*pack) for pack in batch_by_size(rows, size_of))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """One batch for each run of rows with equal, non-null, numeric ``keys``. Callers bound the size of a run."""

    def pieces() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            values = np.column_stack([batch[key].to_numpy() for key in keys])
            starts = [
                0,
                *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(),
            ]
            for start, stop in itertools.pairwise([*starts, batch.num_rows]):
                yield values[start].tolist(), batch.slice(start, stop - start)

    for _, run in itertools.groupby(pieces(), lambda piece: piece[0]):
        parts = [part for _, part in run]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def aggregate_vector(
    rows: DataFrame,
    size: int,
    entries: Callable[[pa.RecordBatch], Iterable[tuple]],
    dtype: type = np.int64,
) -> np.ndarray:
    """Add up, over all rows, the ``(cells, whole amounts)`` that ``entries`` yields, in a vector of fixed ``size``.

    Each task sums its own rows, and the pages of those sums are merged in parallel, so the caller receives every
    page once however many tasks there are.
    """
    page_size = 2**PAGE_BITS

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            for cells, amounts in entries(batch):
                np.add.at(sums, cells, amounts)
        for first in range(0, size, page_size):
            cells = np.flatnonzero(sums[first : first + page_size])
            if len(cells):
                yield first, cells.astype(np.uint16).tobytes(), sums[
                    first + cells
                ].tobytes()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for first, parts in itertools.groupby(
            iter_rows(batches), lambda row: row["first"]
        ):
            page = np.zeros(min(page_size, size - first), np.int64)
            for part in parts:
                page[np.frombuffer(part["cells"], np.uint16)] += np.frombuffer(
                    part["amounts"], np.int64
                )
            yield [first], [page.astype(dtype).tobytes()]

    partial = map_batches(
        rows,
        "first bigint, cells binary, amounts binary",
        lambda task: to_column_chunks(in_task(task), lambda r: len(r[2])),
    )
    pages = map_batches(
        partial.repartition("first").sortWithinPartitions("first"),
        "first bigint, sums binary",
        merge,
    )
    vector = np.zeros(size, dtype)
    for page in iter_rows(pages.toArrow().to_batches()):
        vector[page["first"] : page["first"] + page_size] = np.frombuffer(
            page["sums"], dtype
        )
    return vector


def _iter_and_release_memory(results: Iterable) -> Iterator:
    """Pass a task's results on, then hand Arrow's spare memory back, which an idle worker would otherwise keep."""
    yield from results
    pa.default_memory_pool().release_unused()
