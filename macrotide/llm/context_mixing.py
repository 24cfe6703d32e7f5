"""Language-model scoring with online logistic context mixing (Mahoney, 2005).

A text is encoded as the bytes of its words, with A-Z lower-cased, one space between words and a terminating
newline. Each bit is predicted from exact counts conditioned on the previous zero to five bytes and the preceding
bits of its own byte. The predictions are mixed in the logistic domain using weights selected by two gates, and the
mixture is refined by an adaptive probability map (APM). The mixer and the APM are trained by online gradient descent.

The eight predictions for a byte depend only on its n-gram: the byte and the five before it. Spark therefore counts
n-grams over the whole corpus, and all bit-level work is done once per distinct n-gram, weighted by its count.

The counts are a Spark table that grows with the corpus. Each *entry* records how often a byte followed a context.
Entries of the most frequent contexts, the *head*, are broadcast; entries of rare contexts are fetched with a join.
"""

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    inline,
    lit,
    log2,
    pmod,
    sha2,
    shiftright,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from macrotide.llm.batches import (
    find_run_starts,
    map_batches,
    iter_sorted_groups,
    with_text_columns,
)
from macrotide.llm.corpus import null_to_empty
from macrotide.llm.counting import count_keys
from macrotide.operators.joins import join_lookup, join_salted
from macrotide.storage.scratch import materialize, scratch_tables

ORDERS = 6
END = "\n"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PRIOR_COUNT = 0.2

# The first gate encodes how many orders have seen their context, and the highest one's count in powers of four.
CONFIDENCE_LEVELS = 8
GATE_SETS = (ORDERS + 1) * CONFIDENCE_LEVELS

# The APM has one row per partial byte, with an interpolation knot at every integer logit up to this magnitude.
MAX_LOGIT = 12
KNOTS = 2 * MAX_LOGIT + 2

GRAMS_PER_LEARNER = 2**18
GRAMS_PER_STEP = 512
LEARNING_RATE = 0.05

GRAMS_PER_BATCH = 2048
GRAMS_PER_LOOKUP = 2**15
BYTES_AT_ONCE = 5 * 2**20

BANDS_PER_DOUBLING = 4

# Each worker caches the code lengths of up to 2**MEMO_BITS n-grams, at twelve bytes each.
MEMO_BITS = 21

# Code lengths are summed as integer multiples of 1 / BIT_UNITS, so the result does not depend on summation order.
BIT_UNITS = 2**20


@dataclass(frozen=True)
class Evidence:
    """Per-bit mixer inputs for a batch of n-grams: the logit of each order, the gate indices and the observed bit."""

    inputs: np.ndarray
    gates: tuple[np.ndarray, np.ndarray]
    partial_bytes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, bit_counts: np.ndarray, counted: bool = False
    ) -> "Evidence":
        """Build mixer inputs from bit counts. If ``counted``, exclude each n-gram's own occurrence (leave-one-out)."""
        prefixes = (
            (ngrams.view(np.int64) & 255 | 256) >> np.arange(7, -1, -1)[:, None]
        ).ravel()
        partial_bytes, bits = prefixes >> 1, prefixes & 1
        zeros, ones = bit_counts.reshape(2, ORDERS, -1)
        if counted:
            zeros = zeros - (bits == 0)
            ones = ones - (bits == 1)
        totals = zeros + ones
        n_orders = (totals > 0).sum(axis=0)
        confidence = np.minimum(
            np.frexp(totals[n_orders - 1, np.arange(len(bits))])[1] // 2,
            CONFIDENCE_LEVELS - 1,
        )
        gates = n_orders * CONFIDENCE_LEVELS + confidence, GATE_SETS + np.repeat(
            np.arange(8), len(ngrams)
        )
        return cls(
            np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT)),
            gates,
            partial_bytes,
            bits,
        )


class Mixer:
    """Gated mixing weights and the adaptive probability map, stored as views of one ``parameters`` vector."""

    WEIGHTS = (GATE_SETS + 8) * ORDERS
    SIZE = WEIGHTS + 256 * KNOTS

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        self._weights = parameters[: self.WEIGHTS].reshape(ORDERS, -1)
        self._map = parameters[self.WEIGHTS :]

    def logits(self, evidence: Evidence) -> tuple[np.ndarray, np.ndarray]:
        """Return the mixed and APM-refined logits of each bit being one. An untrained mixer averages the orders."""
        weights = (
            sum(self._weights.take(gate, axis=1) for gate in evidence.gates)
            + 1 / ORDERS
        )
        mixed = (weights * evidence.inputs).sum(axis=0).clip(-MAX_LOGIT, MAX_LOGIT)
        knot, frac = self._knots(evidence, mixed)
        return mixed, mixed + self._map[knot] * (1 - frac) + self._map[knot + 1] * frac

    def gradient(self, evidence: Evidence, counts: np.ndarray) -> np.ndarray:
        """Return the code-length gradient, using the mixed logits for the weights and the refined ones for the APM."""
        mixed, refined = self.logits(evidence)
        mixed_error, error = (
            (1 / (1 + np.exp(-logit)) - evidence.bits) * counts
            for logit in (mixed, refined)
        )
        n_sets, (knot, frac) = self._weights.shape[1], self._knots(evidence, mixed)
        grads = [
            sum(np.bincount(gate, mixed_error * x, n_sets) for gate in evidence.gates)
            for x in evidence.inputs
        ]
        apm_size = len(self._map)
        apm_grad = np.bincount(knot, error * (1 - frac), apm_size) + np.bincount(
            knot + 1, error * frac, apm_size
        )
        return np.concatenate([*grads, apm_grad])

    @staticmethod
    def _knots(evidence: Evidence, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lower_knot = np.floor(mixed)
        return (
            evidence.partial_bytes * KNOTS + lower_knot.astype(np.intp) + MAX_LOGIT,
            mixed - lower_knot,
        )


@dataclass(frozen=True)
class ContextModel:
    """A fitted model: head ``counters``, ``Mixer`` ``parameters`` and an optional table of ``rare`` contexts."""

    counters: np.ndarray
    parameters: np.ndarray
    rare: DataFrame | None = None

    def code_lengths(
        self, ngrams: np.ndarray, entries: pa.Array | None = None
    ) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its list of rare-context ``entries``."""
        if self.rare is not None and entries is None:
            raise ValueError(
                "this model has rare contexts, which with_code_length looks up"
            )
        mixer = Mixer(self.parameters)
        lengths = np.empty(len(ngrams))
        for batch_slice, evidence in _iter_evidence(
            ngrams, self.counters, entries, GRAMS_PER_BATCH
        ):
            _, logits = mixer.logits(evidence)
            nats = np.log1p(np.exp(np.where(evidence.bits, -logits, logits)))
            lengths[batch_slice] = sum(nats.reshape(8, -1)) / math.log(2)
        return lengths


class CodeLengthMemo:
    """Direct-mapped cache of code lengths, as integers scaled by ``BIT_UNITS``. A collision evicts the old value."""

    def __init__(self, model: ContextModel, slot_bits: int = MEMO_BITS):
        self.model, self._cell_bits = model, slot_bits

    def units(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the scaled code lengths of distinct ``ngrams``. Only cache misses go through the mixer."""
        cached_ngrams, cached_units = self._cells
        slots = (ngrams * MULTIPLIER >> 64 - self._cell_bits).view(np.int64)
        units = cached_units.take(slots)
        misses = np.flatnonzero(cached_ngrams.take(slots) != ngrams)
        units[misses] = np.rint(self.model.code_lengths(ngrams[misses]) * BIT_UNITS)
        cached_ngrams[slots[misses]] = ngrams[misses]
        inserted = misses[cached_ngrams[slots[misses]] == ngrams[misses]]
        cached_units[slots[inserted]] = units[inserted]
        return units

    @functools.cached_property
    def _cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Cache arrays, allocated lazily on the worker. Empty slots have all 64 bits set, which no n-gram does."""
        return np.full(2**self._cell_bits, 2**64 - 1, np.uint64), np.zeros(
            2**self._cell_bits, np.uint32
        )


def fit_context_model(docs: DataFrame, head_entries: int = 2**22) -> ContextModel:
    """Fit a context-mixing model on the full text of every row, treating null text as empty.

    Every context has its own exact counts. Up to ``head_entries`` entries, of 16 bytes each, are broadcast. N-grams
    are hash-partitioned across learners; each makes one online AdaGrad pass, and their parameters are averaged.
    Scores depend on neither the head size nor the partitioning. With no training rows, every byte costs eight bits.
    """
    with scratch_tables(docs.sparkSession) as persist:
        ngrams = persist(count_keys(docs, _count_ngrams))
        n_ngrams = ngrams.count()
        counters, rare = _split_head_and_rare(
            persist(_count_entries(ngrams)), head_entries, persist
        )
        head_bc = docs.sparkSession.sparkContext.broadcast(counters)

        def train_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for shard in iter_sorted_groups(batches, ["learner"]):
                yield np.arange(Mixer.SIZE), np.rint(
                    _train_mixer(shard, head_bc.value) * BIT_UNITS
                ).astype(np.int64)

        if rare is not None:
            ngrams = _with_rare_entries(ngrams, head_bc, rare, persist)
        assigned = ngrams.withColumn(
            "learner", pmod(F.hash("key"), lit(n_ngrams // GRAMS_PER_LEARNER + 1))
        )
        shards = assigned.repartition("learner").sortWithinPartitions(
            "learner", xxhash64("key")
        )
        means = (
            map_batches(shards, "place bigint, value bigint", train_shards)
            .groupBy("place")
            .avg("value")
            .toArrow()
        )
        head_bc.destroy()
    parameters = np.zeros(Mixer.SIZE, np.float32)
    parameters[means[0].to_numpy()] = means[1].to_numpy() / BIT_UNITS
    return ContextModel(counters, parameters, rare)


def with_code_length(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Add ``score`` (the log10 probability of the full text), ``n_bytes`` (bytes encoded) and ``bits_per_byte``.

    The model is not updated during scoring, so a score depends only on the text. A null or wordless text is encoded
    as just the terminator. Existing columns with the same names are replaced.
    """
    if model.rare is not None:
        return _with_code_length_via_join(docs, model)
    memo_bc = docs.sparkSession.sparkContext.broadcast(CodeLengthMemo(model))

    def score_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bits, n_bytes, _ = _lookup_code_lengths(texts, memo_bc.value, whole=True)
        return -bits * math.log10(2), n_bytes, bits / n_bytes

    return with_text_columns(
        docs, "score double, n_bytes bigint, bits_per_byte double", score_texts
    )


def _with_code_length_via_join(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Score head n-grams map-side, and each distinct tail n-gram once after joining it to its rare contexts."""
    spark = docs.sparkSession
    parameters = model.parameters
    head_bc = spark.sparkContext.broadcast(model.counters)
    memo_bc = spark.sparkContext.broadcast(
        CodeLengthMemo(ContextModel(model.counters, parameters))
    )

    def score_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            lengths = ContextModel(head_bc.value, parameters).code_lengths(
                batch["key"].to_numpy(), batch["entries"]
            )
            yield batch["key"], np.rint(lengths * BIT_UNITS).astype(np.int64)

    text_key = sha2(null_to_empty("text"), 256).alias("text_key")
    head_scores = with_text_columns(
        docs.select(text_key, "text"),
        "head_bits double, n_bytes bigint, tail array<bigint>",
        lambda texts: _lookup_code_lengths(texts, memo_bc.value, whole=False),
    )
    with scratch_tables(spark) as persist:
        texts = persist(head_scores.drop("text").dropDuplicates(["text_key"]))
        tail_ngrams = texts.select("text_key", explode("tail").alias("key"))
        ngrams = _with_rare_entries(
            persist(tail_ngrams.select("key").distinct()), head_bc, model.rare, persist
        )
        costs = persist(map_batches(ngrams, "key bigint, units bigint", score_ngrams))
        tail_totals = (
            join_lookup(tail_ngrams, costs, ["key"])
            .groupBy("text_key")
            .agg(F.sum("units").alias("units"))
        )
        bits = col("head_bits") + zeroifnull("units") / BIT_UNITS
        scores = texts.join(tail_totals, "text_key", "left").select(
            "text_key",
            (-bits * math.log10(2)).alias("score"),
            "n_bytes",
            (bits / col("n_bytes")).alias("bits_per_byte"),
        )
        scores = materialize(scores)
    head_bc.destroy()
    memo_bc.destroy()
    score_cols = scores.columns[1:]
    keyed_docs = docs.drop(*score_cols).select(text_key, struct("*").alias("row"))
    return join_lookup(keyed_docs, scores, ["text_key"]).select("row.*", *score_cols)


def _lookup_code_lengths(
    texts: pa.Array, memo: CodeLengthMemo, whole: bool
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's head code length, byte count and tail n-grams (none if the head is the ``whole`` model)."""
    bits = np.zeros(len(texts))
    n_bytes = np.zeros(len(texts), np.int64)
    tail_chunks = []
    for keys in _iter_sorted_ngrams(texts):
        text_ids = keys.astype(np.uint16)
        starts = find_run_starts(keys >> 16)
        ngrams = keys[starts] >> 16
        counts = np.diff(starts, append=len(keys))
        lengths = np.zeros(len(starts))
        in_head = (
            np.ones(len(ngrams), bool)
            if whole
            else _is_in_head(ngrams, ORDERS - 1, memo.model.counters)
        )
        lengths[in_head] = memo.units(ngrams[in_head]) / BIT_UNITS
        bits += np.bincount(text_ids, np.repeat(lengths, counts), len(texts))
        n_bytes += np.bincount(text_ids, minlength=len(texts))
        tail_chunks.append(
            np.empty(0, np.uint64) if whole else keys[np.repeat(~in_head, counts)]
        )
    tail = np.concatenate(tail_chunks)
    text_ids = tail.astype(np.uint16)
    offsets = np.cumulative_sum(
        np.bincount(text_ids, minlength=len(texts)), include_initial=True
    )
    return (
        bits,
        n_bytes,
        pa.ListArray.from_arrays(
            offsets, (tail[text_ids.argsort(kind="stable")] >> 16).view(np.int64)
        ),
    )


def _iter_sorted_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the n-gram of every encoded byte in sorted, bounded chunks, with the text index in the low 16 bits."""
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    )
    padded = pc.binary_join_element_wise(END * 7, pc.binary_join(words, " "), END, "")
    offsets = np.cumulative_sum(
        pc.binary_length(padded).to_numpy(), include_initial=True
    )
    byte_windows = np.ndarray(offsets[-1] - 7, ">u8", padded.buffers()[2], strides=1)
    boundary_idx = (offsets[1:-1, None] - np.arange(1, 8)).ravel()
    for start in range(0, len(byte_windows), BYTES_AT_ONCE):
        keys = byte_windows[start : start + BYTES_AT_ONCE].astype(np.uint64)
        keys <<= 16
        keys |= np.repeat(
            np.arange(len(texts), dtype=np.uint16),
            np.diff(offsets.clip(start, start + len(keys))),
        )
        keys = np.delete(
            keys,
            boundary_idx[(boundary_idx >= start) & (boundary_idx < start + len(keys))]
            - start,
        )
        keys.sort()
        yield keys


def _count_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for keys in _iter_sorted_ngrams(texts):
        keys >>= 16
        starts = find_run_starts(keys)
        yield keys[starts], np.diff(starts, append=len(keys))


def _encode_entry_keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Pack each n-gram's key, from high to low: a marker bit for the order, ``order`` context bytes, the last byte."""
    marker = 256 ** (order + 1)
    return ngrams.view(np.int64) & marker - 1 | marker


def _count_entries(ngrams: DataFrame) -> DataFrame:
    """Return the ``count`` of each entry ``key`` (see ``_encode_entry_keys``) for all orders."""

    def encode_key(order: int) -> Column:
        marker = 256 ** (order + 1)
        return col("key").bitwiseAND(marker - 1).bitwiseOR(marker)

    lower_orders = ngrams.select(
        explode(array(*map(encode_key, range(ORDERS - 1)))).alias("key"), "count"
    )
    highest_order = ngrams.select(encode_key(ORDERS - 1).alias("key"), "count")
    return highest_order.union(lower_orders.groupBy("key").agg(F.sum("count")))


def _split_head_and_rare(
    entries: DataFrame, head_limit: int, persist: Callable
) -> tuple[np.ndarray, DataFrame | None]:
    """Return counters for the top frequency bands that fit in the head, and the ``entries`` of each other ``context``.

    A context is never more frequent than its suffixes, so the head contains every suffix of its contexts.
    """
    head, rare = entries, None
    if entries.count() > head_limit:
        band = floor(BANDS_PER_DOUBLING * log2(F.sum("count"))).alias("band")
        grouped = entries.groupBy(shiftright("key", 8).alias("context"))
        contexts = persist(
            grouped.agg(band, collect_list(struct("key", "count")).alias("entries"))
        )
        bands, sizes = np.array(
            sorted(contexts.groupBy("band").agg(F.sum(size("entries"))).collect())[::-1]
        ).T
        is_frequent = col("band") > int(bands[np.cumsum(sizes) > head_limit][0])
        head = contexts.filter(is_frequent).select(inline("entries"))
        rare = materialize(contexts.filter(~is_frequent).drop("band"))
    return _build_counters(*head.toArrow().columns), rare


def _build_counters(keys: pa.Array, counts: pa.Array) -> np.ndarray:
    """Return two rows: the sorted distinct keys plus an upper sentinel, and exclusive prefix sums of their counts."""
    keys, first_idx = np.unique(keys.to_numpy(), return_index=True)
    return np.stack(
        [
            np.append(keys, 2**62),
            np.cumulative_sum(counts.to_numpy()[first_idx], include_initial=True),
        ]
    )


def _is_in_head(ngrams: np.ndarray, order: int, counters: np.ndarray) -> np.ndarray:
    contexts = _encode_entry_keys(ngrams, order) >> 8
    keys = counters[0]
    return keys[keys.searchsorted(contexts << 8)] >> 8 == contexts


def _with_rare_entries(
    ngrams: DataFrame, head_bc: Broadcast, rare: DataFrame, persist: Callable
) -> DataFrame:
    """Join distinct n-grams to the ``entries`` of their contexts outside the head, at most 256 per order."""

    def find_rare_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for order in reversed(range(ORDERS)):
                keys = keys[~_is_in_head(keys, order, head_bc.value)]
                yield keys, _encode_entry_keys(keys, order) >> 8

    lookup_keys = persist(
        map_batches(
            ngrams.select("key"), "key bigint, context bigint", find_rare_contexts
        )
    )
    matches = join_salted(lookup_keys, rare, ["context"]).groupBy("key")
    return ngrams.join(
        matches.agg(flatten(collect_list("entries")).alias("entries")), "key", "left"
    )


def _count_bits(ngrams: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Count observed zeros and ones by order, bit and n-gram. Each bit bisects the key range of its context."""
    keys, prefix_sums = counters
    counts = np.empty((2, ORDERS, 8, len(ngrams)), np.float32)
    for order in range(ORDERS):
        lookup_keys, inverse = np.unique(
            _encode_entry_keys(ngrams, order), return_inverse=True
        )
        low, high = (
            prefix_sums.take(keys.searchsorted((lookup_keys & ~255) + offset))
            for offset in (0, 256)
        )
        for bit, shift in enumerate(range(7, -1, -1)):
            middle = prefix_sums.take(
                keys.searchsorted((lookup_keys >> shift | 1) << shift)
            )
            counts[:, order, bit] = np.array(
                [middle - low, high - middle], np.float32
            ).take(inverse, axis=1)
            is_one = lookup_keys >> shift & 1 == 1
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
    return counts


def _iter_evidence(
    ngrams: np.ndarray,
    counters: np.ndarray,
    entries: pa.Array | None,
    batch_size: int,
    counted: bool = False,
) -> Iterator[tuple[slice, Evidence]]:
    """Yield the slice and evidence of each n-gram batch. A context is in ``counters`` or ``entries``, never both."""
    for base in range(0, len(ngrams), GRAMS_PER_LOOKUP):
        chunk = ngrams[base : base + GRAMS_PER_LOOKUP]
        counts = _count_bits(chunk, counters)
        if entries is not None:
            counts += _count_bits(
                chunk,
                _build_counters(*entries.slice(base, len(chunk)).flatten().flatten()),
            )
        for start in range(0, len(chunk), batch_size):
            stop = min(start + batch_size, len(chunk))
            yield slice(base + start, base + stop), Evidence.of(
                chunk[start:stop], counts[..., start:stop], counted
            )


def _train_mixer(shard: pa.RecordBatch, counters: np.ndarray) -> np.ndarray:
    ngrams = shard["key"].to_numpy()
    counts = shard["count"].to_numpy()
    entries = shard["entries"] if "entries" in shard.schema.names else None
    mixer = Mixer(np.zeros(Mixer.SIZE, np.float32))
    sq_grad_sums = np.ones(Mixer.SIZE)
    for batch_slice, evidence in _iter_evidence(
        ngrams, counters, entries, GRAMS_PER_STEP, counted=True
    ):
        gradient = mixer.gradient(evidence, np.tile(counts[batch_slice], 8))
        sq_grad_sums += gradient**2
        mixer.parameters -= LEARNING_RATE * gradient / np.sqrt(sq_grad_sums)
    return mixer.parameters
