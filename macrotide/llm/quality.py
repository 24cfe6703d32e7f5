"""Quality filtering based on text statistics and the likelihood ratio between trusted text and the raw corpus.

The ratio follows data selection with importance weights (Xie et al., 2023): two multinomials over hashed unigrams
and bigrams. Everything runs as built-in Spark expressions, and no text is shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    bitwise_not,
    col,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from macrotide.llm.corpus import WORD, constant_array, extract_matches, null_to_empty
from macrotide.operators.rows import with_computed

# A run of letters and digits, or a run of other visible characters, so symbols attached to words are separate tokens.
TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# Log ratios are stored as fixed-point integers (millionths) so that their sums are exact.
MILLION = 10**6


@dataclass(frozen=True)
class QualityModel:
    """The natural log of the trusted-to-raw probability ratio for each hash bucket, in millionths."""

    log_ratios: list[int]


def fit_quality_model(
    docs: DataFrame, trusted: Column, n_buckets: int = 2**14, smoothing: float = 8.0
) -> QualityModel:
    """Fit log ratios from hashed n-gram counts, using all rows as the raw corpus and ``trusted`` rows as the target.

    The raw counts are scaled to the target's total, and ``smoothing`` is added to both, so low-count buckets have a
    ratio near one. A null ``trusted`` is treated as false. Without trusted text, every ratio is one.
    """
    tokenized = with_computed(
        docs.select("text", trusted.alias("trusted")),
        tokens=extract_matches(null_to_empty("text"), TOKEN),
    )
    counts = (
        tokenized.select("trusted", "tokens", posexplode("tokens").alias("at", "token"))
        .select("trusted", explode(array(*_ngram_buckets(n_buckets))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), count_if("trusted").alias("target"))
        .collect()
    )
    scale = sum(row.target for row in counts) / max(sum(row.raw for row in counts), 1)
    log_ratios = [0] * n_buckets
    for bucket, raw, target in counts:
        log_ratios[bucket] = round(
            MILLION * math.log((target + smoothing) / (raw * scale + smoothing))
        )
    return QualityModel(log_ratios)


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    min_log_ratio: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's ``doc_id`` and quality metrics for its full text, treating null text as empty.

    * ``n_words``, ``word_chars``: the number of words (split on ASCII whitespace) and their length in code points.
    * ``n_symbols``: the number of characters from ``SYMBOLS``.
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: the number of words covered by any three-word window that occurs more than once.
    * ``base_failed``: the text has fewer than ``min_words`` words, or over ``max_repeat_percent`` are repeated.
    * ``log_ratio``: the mean log-likelihood ratio per n-gram, or zero if there are no n-grams.
    * ``kept``: the base rules pass and the ratio is at least ``min_log_ratio``. Typical text scores slightly above
      zero; the default rejects text whose n-grams are on average over 20% less likely in trusted text.

    Metrics depend only on the text, so duplicate rows get identical results. Other columns are ignored.
    """
    stats = _with_text_stats(docs.select("doc_id", null_to_empty("text").alias("text")))
    stat_cols = stats.drop("text", "digest").columns
    n_words = col("n_words")
    log_ratios = constant_array(model.log_ratios, "int")
    unigram, bigram = (
        log_ratios[bucket] for bucket in _ngram_buckets(len(model.log_ratios))
    )
    # A codegen aggregate is several times faster than a lambda, and partial aggregation shuffles one row per text.
    scored = (
        with_computed(stats, tokens=extract_matches(col("text"), TOKEN))
        .select("*", posexplode_outer("tokens").alias("at", "token"))
        .groupBy(*stat_cols, "digest")
        .agg(
            zeroifnull(
                try_divide(F.sum(unigram + bigram), 2.0 * MILLION * F.count("at"))
            ).alias("log_ratio"),
            count_if(zeroifnull("at") == 0).alias("copies"),
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
    )
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    passed = ~base_failed & (col("log_ratio") >= min_log_ratio)
    return scored.select(
        *stat_cols, base_failed.alias("base_failed"), passed.alias("kept"), "log_ratio"
    )


def _ngram_buckets(n_buckets: int) -> list[Column]:
    """Return the unigram and bigram hash buckets for ``token``, which is at index ``at`` in ``tokens``.

    The last token's bigram pairs it with the end of the text.
    """
    unigram = xxhash64("token")
    bigram = xxhash64(unigram, get("tokens", col("at") + 1))
    return [pmod(ngram, lit(n_buckets)).cast("int") for ngram in (unigram, bigram)]


def _with_text_stats(docs: DataFrame) -> DataFrame:
    text, words = col("text"), col("words")
    symbol_counts = {
        char: octet_length(text) - octet_length(replace(text, lit(char)))
        for char in SYMBOLS
    }
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    df = with_computed(docs, words=extract_matches(text, WORD), lines=lines)
    index_mask = zeroifnull((F.pow(2, length(F.bin(size(words)))) - 1).cast("long"))
    df = with_computed(
        df, low_bits=index_mask, hashes=transform(words, lambda word: xxhash64(word))
    )
    df = with_computed(df, windows=_sorted_windows(col("hashes"), col("low_bits")))
    df = with_computed(
        df, repeats=_find_repeated_starts(words, col("windows"), col("low_bits"))
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": sum(
            when(text.contains(char), count).otherwise(0)
            for char, count in symbol_counts.items()
        ),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeats")),
        "digest": xxhash64(text),
    }
    stats = with_computed(
        df, **{name: metric.cast("long") for name, metric in metrics.items()}
    )
    return stats.select(*docs.columns, *metrics)


def _sorted_windows(hashes: Column, index_mask: Column) -> Column:
    """Return sorted word-window hashes with the start index packed into the low bits, so equal windows are adjacent."""

    def encode_window(third_hash: Column, start: Column) -> Column:
        window_hash = (
            shiftleft(hashes[start], 2)
            .bitwiseXOR(shiftleft(hashes[start + 1], 1))
            .bitwiseXOR(third_hash)
        )
        return window_hash.bitwiseAND(bitwise_not(index_mask)).bitwiseOR(start)

    return sort_array(
        transform(F.slice(hashes, REPEAT_WINDOW, size(hashes)), encode_window)
    )


def _find_repeated_starts(words: Column, windows: Column, index_mask: Column) -> Column:
    """Return the sorted start indices of repeated windows, comparing adjacent ones by hash and then word by word."""

    def index_if_hash_matches(next_window: Column, index: Column) -> Column:
        return when(
            next_window.bitwiseOR(index_mask) == windows[index].bitwiseOR(index_mask),
            index,
        ).otherwise(-1)

    def starts_if_equal(index: Column) -> Column:
        starts = [
            windows[i].bitwiseAND(index_mask).cast("int") for i in (index, index + 1)
        ]
        left, right = (F.slice(words, start + 1, REPEAT_WINDOW) for start in starts)
        return when(left == right, array(*starts))

    candidates = array_remove(
        transform(F.slice(windows, 2, size(windows)), index_if_hash_matches), -1
    )
    return sort_array(flatten(array_compact(transform(candidates, starts_if_equal))))


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
