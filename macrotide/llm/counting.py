"""Corpus-wide counts of 64-bit keys extracted from texts."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import map_batches, batch_by_size, sum_by_key, text_chunks
from macrotide.llm.corpus import null_to_empty

MAX_BUFFERED_KEYS = 2**21
ROWS_PER_BATCH = 2**17


def count_keys(
    docs: DataFrame,
    count_fn: Callable[[pa.Array], Iterable[tuple[np.ndarray, np.ndarray]]],
) -> DataFrame:
    """Return the total ``count`` per ``key``, summing the ``(keys, counts)`` that ``count_fn`` yields per text chunk.

    Tasks pre-aggregate about two million keys at a time, so each task shuffles a hot key only a few times.
    """

    def pre_aggregate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        chunks = (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in text_chunks(batch["text"])
        )
        for buffer in batch_by_size(
            (part for chunk in chunks for part in count_fn(chunk)),
            lambda p: len(p[0]),
            MAX_BUFFERED_KEYS,
        ):
            keys, counts = sum_by_key(*map(np.concatenate, zip(*buffer)))
            for start in range(0, len(keys), ROWS_PER_BATCH):
                yield keys[start : start + ROWS_PER_BATCH].view(np.int64), counts[
                    start : start + ROWS_PER_BATCH
                ]

    subtotals = map_batches(
        docs.select(null_to_empty("text").alias("text")),
        "key bigint, count bigint",
        pre_aggregate,
    )
    return subtotals.groupBy("key").agg(F.sum("count").alias("count"))
