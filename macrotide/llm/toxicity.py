"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. Every window (word n-gram) of a document
is compressed with both, and its *margin* is the number of bytes that the toxic dictionary saves. A logistic
regression converts the count and fraction of windows that reach each margin threshold into a probability.

Toxic documents consist mostly of ordinary words, so dictionaries trained on whole documents differ by little more
than noise. Windows are therefore short, and the toxic dictionary is trained only on discriminative ones. Each window
length has its own dictionaries, so toxic phrases made of harmless words are detected as well as toxic words.
"""

import functools
import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macrotide.llm.batches import Words, find_run_starts, text_chunks, with_text_columns
from macrotide.llm.corpus import sample_labelled_examples
from macrotide.llm.shingles import shingle_sets

MARGIN_THRESHOLDS = (2, 3, 4, 5)
PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# zstandard stores tiny inputs uncompressed and does not search their last bytes for matches. Padding avoids both.
PADDING = bytes(24)
COMPRESSION_LEVEL = 6
MIN_MATCH = 4
MATCH_BITS = 20
DICTIONARY_END = b" " * 9
DICTIONARY_BYTES = 2**17
TRAINING_WINDOWS = 30_000

# A window is discriminative if one of its stems (byte prefixes) passes a likelihood-ratio test: the labels of the
# documents containing it must be more likely under a toxic rate of MIN_STEM_PRECISION than under the base rate, by
# a factor greater than the number of examples.
STEM_BYTES = range(4, 17)
MIN_STEM_PRECISION = 0.95
STEM_SHARES = 16

# A short window's unmatched bytes are stored as raw literals. The frame also includes its two surrounding spaces,
# 12 header bytes and at least 3 bytes that encode the matches.
SHORT_WINDOW_BYTES = 48
MIN_FRAME_BYTES = 17

WINDOWS_AT_ONCE = 2**16
FOLDS = 4
RIDGE = 0.1

MarginScorer = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class Dictionaries:
    """The raw content of the toxic and ordinary compression dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """One pair of dictionaries per window length, starting at one word, and the logistic regression ``weights``."""

    dictionaries: tuple[Dictionaries, ...]
    weights: np.ndarray


def fit_toxicity_model(
    examples: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 16 * 2**20,
    window_words: int = 2,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` rows ``(text, toxic)`` totalling at most ``max_bytes``; 1 means toxic.

    Rows with a null label or no text are ignored, and near-duplicates are removed. The logistic regression is fitted
    on out-of-fold features and reweighted to the original class distribution. With no examples, every score is 0.5.
    Windows of every length up to ``window_words`` are scored.
    """
    examples = examples.select("text", (col("toxic").cast("int") == 1).alias("toxic"))
    sample = sample_labelled_examples(examples, "toxic", max_rows, max_bytes)
    sample = sample.filter(_non_duplicate_mask(sample["text"].combine_chunks()))
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    dictionaries, feature_blocks = zip(*_cross_fit(texts, labels, window_words))
    features = np.column_stack([np.ones(len(texts)), *feature_blocks])

    class_counts = dict(examples.groupBy("toxic").count().collect())
    class_weights = np.array(
        [
            class_counts.get(label, 0) / max((labels == label).sum(), 1)
            for label in (False, True)
        ]
    )
    weights = _fit_logistic_regression(
        features, labels, class_weights[labels.astype(int)]
    )
    return ToxicityModel(dictionaries, weights)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, min_score: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``predicted``, 1 if ``score >= min_score``.

    Null text or text with no words scores the same as any text with no suspicious windows. Existing columns with
    these names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _tokenize(texts)
        scorers = enumerate(_get_shared_scorers(broadcast_model.value.dictionaries), 1)
        feature_blocks = [
            _compute_features(_build_word_ngrams(words, n), scorer)
            for n, scorer in scorers
        ]
        features = np.column_stack([np.ones(len(texts)), *feature_blocks])
        scores = _sigmoid((features * broadcast_model.value.weights).sum(axis=1))
        return scores, (scores >= min_score).astype(np.int32)

    return with_text_columns(docs, "score double, predicted int", score_batch)


def _cross_fit(
    texts: pa.Array, labels: np.ndarray, window_words: int
) -> Iterator[tuple[Dictionaries, np.ndarray]]:
    """For each window length, yield the dictionaries trained on all texts and each text's out-of-fold features."""
    folds = np.arange(len(labels)) % FOLDS
    unigram_trainer = _Trainer(_extract_windows(texts, 1), labels, folds)
    for n in range(1, window_words + 1):
        trainer = (
            unigram_trainer
            if n == 1
            else _Trainer(_extract_windows(texts, n), labels, folds, unigram_trainer)
        )
        features = np.zeros((len(labels), 2 * len(MARGIN_THRESHOLDS)))
        for fold in range(FOLDS):
            holdout_windows = _extract_windows(texts.filter(folds == fold), n)
            features[folds == fold] = _compute_features(
                holdout_windows, _build_margin_scorer(trainer.dictionaries(fold))
            )
        yield trainer.dictionaries(FOLDS), features
        pa.default_memory_pool().release_unused()


def _extract_windows(texts: pa.Array, window_words: int) -> Words:
    """Tokenize the texts and return the window that starts at each word."""
    return _build_word_ngrams(_tokenize(texts), window_words)


def _tokenize(texts: pa.Array) -> Words:
    """Lowercase the texts and split them into words on ASCII whitespace and punctuation."""
    _, offsets, data = pc.utf8_lower(texts.cast(pa.string())).buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(PUNCTUATION_TO_SPACES))
    return Words.of(pa.StringArray.from_buffers(len(texts), offsets, cleaned))


def _build_word_ngrams(words: Words, window_words: int) -> Words:
    if window_words == 1:
        return words
    doc_ends = np.cumsum(words.counts)
    chunks = [pa.array([], pa.string())]
    for start in range(0, len(words.codes), WINDOWS_AT_ONCE):
        limits = doc_ends[words.owners[start : start + WINDOWS_AT_ONCE]]
        positions = start + np.arange(len(limits)) + np.arange(window_words)[:, None]
        codes = (
            pa.array(words.codes.take(indices, mode="clip"), mask=indices >= limits)
            for indices in positions
        )
        chunks.append(
            pc.binary_join_element_wise(
                *map(words.distinct.take, codes), " ", null_handling="skip"
            )
        )
    ngrams = pa.concat_arrays(chunks)
    chunks.clear()
    ngrams = ngrams.dictionary_encode()
    return Words(
        ngrams.dictionary, ngrams.indices.to_numpy(), words.owners, words.counts
    )


def _compute_features(windows: Words, scorer: MarginScorer) -> np.ndarray:
    margins = scorer(windows.distinct)[windows.codes]
    hits = np.column_stack(
        [
            np.bincount(
                windows.owners[margins >= threshold], minlength=len(windows.counts)
            )
            for threshold in MARGIN_THRESHOLDS
        ]
    )
    hit_percent = 100 * hits / np.maximum(windows.counts, 1)[:, None]
    return np.column_stack([np.log1p(hits), np.tanh(hit_percent)])


def _build_margin_scorer(dictionaries: Dictionaries) -> MarginScorer:
    """Build a function that returns each window's margin, or zero if it is known to be below all ``MARGIN_THRESHOLDS``.

    A short window with no match in the toxic dictionary or in itself saves nothing, so it is not compressed. The
    toxic dictionary is also skipped when the bytes it cannot match already rule out the smallest threshold.
    """
    toxic_compressor = _compressor(dictionaries.toxic)
    ordinary_compressor = _compressor(dictionaries.ordinary)
    is_toxic_match = np.zeros(2**MATCH_BITS, bool)
    is_toxic_match[_match_hashes(dictionaries.toxic + DICTIONARY_END)] = True

    def compute_margins(windows: pa.Array) -> np.ndarray:
        margins = np.zeros(len(windows), np.int32)
        for start in range(0, len(windows), WINDOWS_AT_ONCE):
            batch = windows[start : start + WINDOWS_AT_ONCE].cast(pa.binary())
            lengths = pc.binary_length(batch).to_numpy()
            matchable_bytes = _count_matchable_bytes(batch, is_toxic_match)
            is_long = lengths > SHORT_WINDOW_BYTES
            candidates = np.flatnonzero((matchable_bytes > 0) | is_long)
            padded = pc.binary_join_element_wise(
                b" ", batch.take(candidates), b" " + PADDING, b""
            )
            padded = padded.to_numpy(zero_copy_only=False)
            ordinary_sizes = _compressed_sizes(ordinary_compressor, padded)
            min_toxic_sizes = np.where(
                is_long, 0, MIN_FRAME_BYTES + lengths - matchable_bytes
            )[candidates]
            eligible = ordinary_sizes - min_toxic_sizes >= min(MARGIN_THRESHOLDS)
            margins[start + candidates[eligible]] = ordinary_sizes[
                eligible
            ] - _compressed_sizes(toxic_compressor, padded[eligible])
        return margins

    return compute_margins


@functools.lru_cache(maxsize=1)
def _get_shared_scorers(dictionaries: tuple[Dictionaries, ...]) -> list[MarginScorer]:
    return [_build_margin_scorer(pair) for pair in dictionaries]


def _compressed_sizes(
    compressor: zstandard.ZstdCompressor, contents: np.ndarray
) -> np.ndarray:
    return np.fromiter(
        map(len, map(compressor.compress, contents)), np.int32, len(contents)
    )


def _count_matchable_bytes(windows: pa.Array, is_match: np.ndarray) -> np.ndarray:
    """Return an upper bound on the number of bytes in each padded window that can be part of a match.

    A byte counts if it lies in a ``MIN_MATCH``-byte sequence whose hash is set in ``is_match``. If any sequence hash
    repeats within a window, all of that window's bytes count.
    """
    padded = pc.binary_join_element_wise(
        b" ", windows, b" " + PADDING[: MIN_MATCH - 1], b""
    )
    lengths = pc.binary_length(padded).to_numpy()
    ends = np.cumsum(lengths)
    in_bounds = np.ones(ends[-1], bool)
    in_bounds[ends[:, None] - np.arange(1, MIN_MATCH)] = False
    hashes = _match_hashes(padded.buffers()[2].to_pybytes()[: ends[-1]])
    in_bounds = in_bounds[: 1 - MIN_MATCH]
    is_match_start = is_match.take(hashes) & in_bounds
    covered = np.zeros(ends[-1], bool)
    for offset in range(MIN_MATCH):
        covered[offset : offset + len(is_match_start)] |= is_match_start
    matchable_bytes = np.add.reduceat(covered, ends - lengths, dtype=np.int32)
    keys = np.sort(
        np.repeat(np.arange(len(windows)) << MATCH_BITS, lengths - (MIN_MATCH - 1))
        | hashes[in_bounds]
    )
    windows_with_repeats = keys[1:][keys[1:] == keys[:-1]] >> MATCH_BITS
    matchable_bytes[windows_with_repeats] = lengths[windows_with_repeats]
    return matchable_bytes


def _match_hashes(content: bytes) -> np.ndarray:
    """Hash the four-byte sequence starting at each position."""
    ngrams = np.ndarray(len(content) - MIN_MATCH + 1, np.uint32, content, strides=1)
    return ngrams * np.uint32(0x9E3779B1) >> (32 - MATCH_BITS)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a raw-content dictionary, so size differences come from matches, not entropy tables."""
    dictionary = zstandard.ZstdCompressionDict(
        content + DICTIONARY_END, zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=64,
        dict_size=len(dictionary),
        min_match=MIN_MATCH,
        search_log=8,
        write_content_size=False,
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class _Trainer:
    """Computes each window's document frequency per fold and label, and selects the discriminative windows.

    The ``holdout`` fold is excluded from training; pass ``FOLDS`` to train on all folds. Stems far outnumber windows,
    so they are counted one bucket at a time and only the resulting flags are kept.
    """

    def __init__(
        self,
        windows: Words,
        labels: np.ndarray,
        folds: np.ndarray,
        unigram_trainer: "_Trainer | None" = None,
    ):
        pa.default_memory_pool().release_unused()
        self._single = unigram_trainer
        self._framed = pc.binary_join_element_wise(" ", windows.distinct, " ", "").cast(
            pa.binary()
        )
        self._min_evidence = math.log1p(len(labels))
        self._kinds = (2 * folds + labels).astype(np.uint8)
        self._holders = self._counted(windows.codes, windows.owners, len(self._framed))
        self._has_telling_stem = np.zeros((FOLDS + 1, len(self._framed)), bool)

        # Windows that share any stem also share the shortest one, so they land in the same bucket.
        buckets = (_encode_stems(self._framed, STEM_BYTES[0])[0] % STEM_SHARES).astype(
            np.uint8
        )
        for bucket in range(STEM_SHARES):
            in_bucket = buckets == bucket
            mask = in_bucket[windows.codes]
            self._judge_stems(
                np.flatnonzero(in_bucket),
                np.cumsum(in_bucket)[windows.codes[mask]] - 1,
                windows.owners[mask],
            )

    def dictionaries(self, holdout: int) -> Dictionaries:
        """Train both dictionaries on the documents outside the ``holdout`` fold."""
        ordinary_counts, toxic_counts = _sum_out_of_fold(self._holders, holdout)
        is_discriminative = self._telling(holdout)
        return Dictionaries(
            self._trained(toxic_counts * is_discriminative),
            self._trained(ordinary_counts * ~is_discriminative),
        )

    def _counted(
        self, codes: np.ndarray, doc_indices: np.ndarray, size: int
    ) -> np.ndarray:
        """Return the document frequency of each code, per fold and label."""
        counts = np.zeros((2 * FOLDS, size), np.min_scalar_type(len(self._kinds)))
        strata = self._kinds[doc_indices]
        for stratum in range(2 * FOLDS):
            indices = np.flatnonzero(strata == stratum)
            pairs = np.sort(
                codes[indices].astype(np.int64) << 32 | doc_indices[indices]
            )
            counts[stratum] = np.bincount(
                pairs[find_run_starts(pairs)] >> 32, minlength=size
            )
        return counts.reshape(FOLDS, 2, size)

    def _judge_stems(
        self, window_indices: np.ndarray, codes: np.ndarray, doc_indices: np.ndarray
    ) -> None:
        padded = self._framed.take(window_indices)
        is_discriminative = np.zeros((FOLDS + 1, len(window_indices)), bool)
        for length in STEM_BYTES:
            stem_codes, num_stems = _encode_stems(padded, length)
            doc_freqs = self._counted(stem_codes[codes], doc_indices, num_stems)
            for holdout, rate in enumerate(self._rates):
                log_ratios = np.array(
                    [
                        math.log((1 - MIN_STEM_PRECISION) / (1 - rate)),
                        math.log(MIN_STEM_PRECISION / rate),
                    ]
                )
                is_discriminative[holdout] |= (
                    log_ratios @ _sum_out_of_fold(doc_freqs, holdout)
                    > self._min_evidence
                )[stem_codes]
        self._has_telling_stem[:, window_indices] = is_discriminative

    @functools.cached_property
    def _rates(self) -> list[float]:
        """The base rate with each fold held out: the smoothed fraction of windows that come from toxic documents."""
        totals = (
            _sum_out_of_fold(self._holders.sum(axis=2), holdout).tolist()
            for holdout in range(FOLDS + 1)
        )
        return [
            min((toxic + 1) / (toxic + ordinary + 2), MIN_STEM_PRECISION)
            for ordinary, toxic in totals
        ]

    def _telling(self, holdout: int) -> np.ndarray:
        """Return a mask of the discriminative windows.

        Phrases containing a word that is discriminative on its own are excluded; otherwise that word's neighbours
        would look toxic.
        """
        (ordinary_counts, toxic_counts), rate = (
            _sum_out_of_fold(self._holders, holdout),
            self._rates[holdout],
        )
        is_discriminative = self._has_telling_stem[holdout] & (
            toxic_counts * (1 - rate) > 2 * ordinary_counts * max(rate, 0.5)
        )
        if self._single:
            toxic_words = {
                word.strip()
                for word in self._single._framed.filter(
                    self._single._telling(holdout)
                ).to_pylist()
            }
            phrases = self._framed.filter(is_discriminative).to_pylist()
            is_discriminative[np.flatnonzero(is_discriminative)] = [
                toxic_words.isdisjoint(phrase.split()) for phrase in phrases
            ]
        return is_discriminative

    def _trained(self, doc_freqs: np.ndarray) -> bytes:
        """Train a dictionary on the most frequent windows, filling any spare capacity with those zstandard omitted."""
        top_indices = np.argsort(-doc_freqs, kind="stable")[
            : min(np.count_nonzero(doc_freqs), TRAINING_WINDOWS)
        ]
        samples = self._framed.take(top_indices).to_pylist()
        try:
            trained = zstandard.train_dictionary(
                DICTIONARY_BYTES, samples, k=64, d=6, split_point=1.0
            ).as_bytes()
        except zstandard.ZstdError:
            # Training fails when there are too few samples.
            trained = b""
        covered = set(trained.split(b"  "))
        omitted = b"".join(
            sample[:-1] for sample in reversed(samples) if sample.strip() not in covered
        )
        return (omitted + b" " + trained)[-DICTIONARY_BYTES:]


def _encode_stems(padded_windows: pa.Array, length: int) -> tuple[np.ndarray, int]:
    """Dictionary-encode each window's first ``length`` bytes. Return the codes and the number of distinct stems."""
    stems = pc.binary_slice(padded_windows, 1, 1 + length).dictionary_encode()
    return stems.indices.to_numpy(), len(stems.dictionary)


def _sum_out_of_fold(counts: np.ndarray, holdout: int) -> np.ndarray:
    """Sum per-fold counts over all folds except ``holdout``."""
    return counts[np.arange(FOLDS) != holdout].sum(axis=0, dtype=np.int32)


def _non_duplicate_mask(texts: pa.Array, sketch_size: int = 8) -> np.ndarray:
    """Return a mask of texts that share at most half of their bottom-k three-word shingles with earlier sketches."""
    seen, is_unique = set(), []
    for shingles in (
        hashes for span in text_chunks(texts) for hashes in shingle_sets(texts[span], 3)
    ):
        sketch = set(shingles[:sketch_size].tolist())
        is_unique.append(2 * len(sketch & seen) <= len(sketch))
        seen |= sketch
    return np.array(is_unique, bool)


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    steps: int = 30,
) -> np.ndarray:
    """Fit a sample-weighted, L2-regularized logistic regression with Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    sample_weights = sample_weights * len(sample_weights) / max(sample_weights.sum(), 1)
    for _ in range(steps):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + RIDGE * weights
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + RIDGE * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
