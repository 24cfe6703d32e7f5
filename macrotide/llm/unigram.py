"""A smoothed word unigram model with an unbounded vocabulary, used as the baseline for other scores.

Texts are ASCII-lowercased and split on ASCII whitespace, and each gets one end-of-text token. Words are identified
by their 64-bit hash.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    rint,
    struct,
    zeroifnull,
)

from macrotide.functions.numbers import total
from macrotide.llm.batches import Words, with_text_columns
from macrotide.llm.counting import count_keys
from macrotide.operators.joins import join_salted
from macrotide.storage.scratch import materialize, scratch_tables

SMOOTHING = 0.5
BANDS_PER_DOUBLING = 4

# Logarithms are summed in fixed point, in units of 1 / LOG_UNITS, so the result does not depend on summation order.
LOG_UNITS = 2**32


@dataclass(frozen=True)
class UnigramModel:
    """The ``count`` per word ``key``, plus the numbers of texts (end-of-text tokens), tokens and distinct tokens."""

    words: DataFrame
    texts: int
    tokens: int
    distinct: int


def fit_unigram_model(docs: DataFrame) -> UnigramModel:
    """Fit the model by counting the tokens in every row. Null text is treated as empty."""
    vocab_df = materialize(count_keys(docs, _count_words))
    num_texts = docs.count()
    vocab_size, num_words = vocab_df.agg(count("*"), total("count")).first()
    return UnigramModel(
        vocab_df, num_texts, num_words + num_texts, vocab_size + (num_texts > 0)
    )


def unigram_scores(
    docs: DataFrame,
    model: UnigramModel,
    passthrough_cols: Sequence[str],
    head_words: int = 2**20,
) -> DataFrame:
    """Score each row, returning its ``passthrough_cols``, ``n_tokens``, ``n_known`` and ``base_score``.

    The score is the sum of ``log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))`` over the tokens. A token is
    known if its count is positive. Null text or text with no words has only the end-of-text token.

    Up to ``head_words`` of the most frequent words are broadcast, which keeps hot keys from skewing the join. All
    other words are joined with the stored vocabulary, so the result does not depend on ``head_words``.
    """
    spark = docs.sparkSession
    head = _select_frequent_words(model.words, head_words).toArrow().sort_by("key")
    broadcast_head = spark.sparkContext.broadcast(
        (head["key"].to_numpy(), head["count"].to_numpy())
    )
    schema = "n_words bigint, n_head bigint, head_log bigint, tail array<bigint>"
    head_scores_df = with_text_columns(
        docs.select("text", struct(*passthrough_cols).alias("carried")),
        schema,
        lambda texts: _lookup_head_words(texts, *broadcast_head.value),
    )
    with scratch_tables(spark) as checkpoint:
        indexed_df = checkpoint(
            head_scores_df.drop("text").withColumn("row", monotonically_increasing_id())
        )
        log_count = rint(log10(zeroifnull("count") + SMOOTHING) * LOG_UNITS).cast(
            "long"
        )
        tail_scores_df = (
            join_salted(
                indexed_df.select("row", explode("tail").alias("key")),
                model.words,
                ["key"],
                "left",
            )
            .groupBy("row")
            .agg(count("count").alias("n_tail"), F.sum(log_count).alias("tail_log"))
        )
        n_tokens = col("n_words") + 1
        log_counts = (
            col("head_log") + zeroifnull("tail_log")
        ) / LOG_UNITS + math.log10(model.texts + SMOOTHING)
        scores_df = indexed_df.join(tail_scores_df, "row", "left").select(
            "carried.*",
            n_tokens.alias("n_tokens"),
            (col("n_head") + zeroifnull("n_tail") + int(model.texts > 0)).alias(
                "n_known"
            ),
            (
                log_counts
                - n_tokens * math.log10(model.tokens + SMOOTHING * (model.distinct + 1))
            ).alias("base_score"),
        )
        return materialize(scores_df)


def _select_frequent_words(vocab_df: DataFrame, max_words: int) -> DataFrame:
    """Return the words in the highest frequency bands that together fit within ``max_words``.

    This avoids a sort with a limit, which would collect ``max_words`` rows from every task.
    """
    band = floor(BANDS_PER_DOUBLING * log2("count"))
    running_total = 0
    for band_id, band_size in sorted(
        vocab_df.groupBy(band).count().collect(), reverse=True
    ):
        if (running_total := running_total + band_size) > max_words:
            return vocab_df.filter(band > band_id)
    return vocab_df


def _count_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = Words.of(pc.ascii_lower(texts))
    yield words.hashes(), np.bincount(words.codes)


def _lookup_head_words(texts: pa.Array, keys: np.ndarray, counts: np.ndarray) -> tuple:
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes().view(np.int64)
    indices = np.searchsorted(keys, hashes)
    in_head = indices < len(keys)
    in_head[in_head] = keys[indices[in_head]] == hashes[in_head]
    log_counts = np.zeros(len(hashes), np.int64)
    log_sums = np.zeros(len(texts), np.int64)
    log_counts[in_head] = np.rint(
        np.log10(counts[indices[in_head]] + SMOOTHING) * LOG_UNITS
    )
    np.add.at(log_sums, words.owners, log_counts[words.codes])
    n_head = words.total(in_head)
    offsets = np.cumulative_sum(words.counts - n_head, include_initial=True)
    return (
        words.counts,
        n_head,
        log_sums,
        pa.ListArray.from_arrays(offsets, hashes[words.codes[~in_head[words.codes]]]),
    )
