"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all training rows. The weights are fitted on a bounded sample with
follow-the-regularised-leader (FTRL) and elastic-net penalties (McMahan et al., 2013), and probabilities are calibrated
by temperature scaling on a held-out part of the sample (Guo et al., 2017). Prediction needs no shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from macrotide.llm.batches import (
    find_run_starts,
    sum_by_key,
    aggregate_vector,
    text_chunks,
    with_text_columns,
)
from macrotide.llm.corpus import sample_labelled_examples

UNDETERMINED = "und"
LETTER = r"\p{L}"

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
MULTIPLIER = 0x9E3779B1

CHUNK_BYTES = 2**18
CHARS_AT_ONCE = 2**20

# Every nth example of each language is held out from training to fit the temperature.
CALIBRATION_STEP = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier: the ``idf`` of each hashed n-gram and one row of ``weights`` for each of ``languages``."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


@dataclass(frozen=True)
class FtrlParams:
    """FTRL settings: the learning rate ``alpha / (beta + sqrt(squared gradients))``, L1/L2 penalties and epochs."""

    alpha: float = 2.0
    beta: float = 0.01
    l1: float = 0.002
    l2: float = 0.002
    epochs: int = 2

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix, with one online update per ``(features, values, class)`` per epoch.

        ``z`` and ``n`` are the adjusted-gradient and squared-gradient accumulators of McMahan et al. (2013).
        """
        z, n = np.zeros((2, 2**FEATURE_BITS, n_classes), np.float32)
        for features, values, label in examples * self.epochs:
            active_z = z.take(features, axis=0)
            active_n = n.take(features, axis=0)
            weights = self._weights(active_z, active_n)
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            n[features] = updated_n = active_n + gradient**2
            z[features] = (
                active_z
                + gradient
                - (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha * weights
            )
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def fit_language_model(
    examples: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 * 2**20,
    optimiser: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Fit a language classifier on ``(text, lang)`` rows, ignoring those with a null language or no letters.

    The weights are trained on up to ``max_rows`` untruncated texts totalling at most ``max_bytes``, balanced across
    languages. The model takes one megabyte per language. With no examples, its language list is empty.
    """
    examples = examples.select("text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(LETTER)
    )

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[tuple]:
        yield 2**FEATURE_BITS, batch.num_rows
        for chunk in text_chunks(batch["text"], CHUNK_BYTES):
            yield _count_ngrams(batch["text"][chunk])[1], 1

    doc_counts = aggregate_vector(
        examples.select("text"), 2**FEATURE_BITS + 1, count_doc_frequencies
    )
    idf = (np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1])) + 1).astype(np.float32)

    sample = sample_labelled_examples(examples, "lang", max_rows, max_bytes)
    texts = sample["text"].combine_chunks()
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    training = []
    calibration = []
    label_counts = np.zeros(len(languages), int)
    for chunk in text_chunks(texts, CHUNK_BYTES):
        starts, indices, values = _compute_tfidf_vectors(texts[chunk], idf)
        for example in zip(
            np.split(indices.astype(np.int32), starts[1:]),
            np.split(values, starts[1:]),
            labels[chunk],
        ):
            label_counts[example[2]] += 1
            (
                training if label_counts[example[2]] % CALIBRATION_STEP else calibration
            ).append(example)
    np.random.default_rng(0).shuffle(training)
    weights = optimiser.fit(training, len(languages))
    return LanguageModel(
        languages.tolist(),
        idf,
        weights.T.copy(),
        _fit_temperature(weights, calibration),
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its calibrated probability.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the first language in code point order. Existing columns with the same names are replaced.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_text_columns(
        docs, schema, lambda texts: _predict(texts, model_bc.value), CHUNK_BYTES
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, whose predicted language scores at least ``min_score`` and is in ``languages``, if given.

    A model with no languages cannot classify text, so unless ``languages`` is given, all rows with a letter are kept.
    """
    if not model.languages and languages is None:
        return docs.filter(col("text").rlike(LETTER))
    predictions = with_language(docs.select("text", struct("*").alias("row")), model)
    is_allowed = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.filter(is_allowed & (col("score") >= min_score)).select("row.*")


def _predict(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    if not model.languages:
        return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
    starts, features, values = _compute_tfidf_vectors(texts, model.idf)
    logits = np.column_stack(
        [
            np.add.reduceat(values * weights[features], starts)
            for weights in model.weights
        ]
    )
    probabilities = _softmax(logits.astype(np.float64) / model.temperature)
    has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(zero_copy_only=False)
    predictions = np.array(model.languages, object)[probabilities.argmax(axis=1)]
    return np.where(has_letter, predictions, UNDETERMINED), np.where(
        has_letter, probabilities.max(axis=1), 0.0
    )


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors with sublinear TF, as per-text start offsets, feature indices and values."""
    starts, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    norms = np.sqrt(np.add.reduceat(values**2, starts))
    return (
        starts,
        features,
        values / np.repeat(norms, np.diff(starts, append=len(values))),
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the hashed n-grams of each text. Space padding guarantees at least one n-gram per text."""
    chars, text_ids = _normalize_code_points(texts)
    subtotals = []
    for start in range(0, len(chars), CHARS_AT_ONCE):
        start_text_ids = text_ids[start : start + CHARS_AT_ONCE]
        hashes = np.zeros(len(start_text_ids), np.uint32)
        keys = []
        for offset in range(MAX_NGRAM_LENGTH):
            ends = slice(start + offset, start + offset + CHARS_AT_ONCE)
            size = len(chars[ends])
            hashes = ((hashes ^ hashes >> 15)[:size] + chars[ends]) * MULTIPLIER
            keys.append(
                (start_text_ids[:size] | hashes >> 32 - FEATURE_BITS)[
                    start_text_ids[:size] == text_ids[ends]
                ]
            )
        subtotals.append(np.unique(np.concatenate(keys), return_counts=True))
    keys, counts = (
        subtotals[0]
        if len(subtotals) == 1
        else sum_by_key(*map(np.concatenate, zip(*subtotals)))
    )
    return (
        find_run_starts(keys >> FEATURE_BITS),
        (keys & 2**FEATURE_BITS - 1).astype(np.intp),
        counts,
    )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-cased code points and their text indices, the latter shifted into the high bits.

    Each run of ASCII non-letters is collapsed to a single space.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    text_ids = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS, list(map(len, padded))
    )
    is_separator = (chars < ord("a")) | ((chars > ord("z")) & (chars < 128))
    keep_mask = np.append(
        True, ~(is_separator[1:] & is_separator[:-1]) | (text_ids[1:] != text_ids[:-1])
    )
    return (
        np.where(is_separator, np.uint32(ord(" ")), chars)[keep_mask],
        text_ids[keep_mask],
    )


def _fit_temperature(
    weights: np.ndarray, examples: list[tuple[np.ndarray, np.ndarray, int]]
) -> float:
    """Find the temperature with the lowest log loss. Label smoothing stops a perfect fit from driving it to 0."""
    if not examples:
        return 1.0
    logits = np.array(
        [values @ weights[features] for features, values, _ in examples], np.float64
    )
    smoothing = 1 / (len(examples) + 2)
    n_classes = weights.shape[1]
    targets = (
        np.eye(n_classes)[[label for _, _, label in examples]] * (1 - smoothing)
        + smoothing / n_classes
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(np.geomspace(0.02, 50, 201), key=log_loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
