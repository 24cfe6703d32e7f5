"""Benchmark contamination detection, using the exact similarity of document windows that share shingles with items.

Words are case-folded runs of letters and digits, so matching ignores changes in punctuation, spacing and case. A
*window* of a document has as many words as an item, or is the entire document if that is shorter. It leaks the item
if the cosine similarity of their five-word shingle sets is at least ``min_similarity``. Shingles are weighted by
inverse document frequency (IDF) across the items, so a preamble shared by many items contributes little.

A window with too few of an item's shingles cannot reach the threshold, so the pair is pruned. Pruning does not change
the results, and lets clean text pass in one scan without a shuffle. All steps are built-in Spark operators.

Each leak also reports the Hamming distance between the 64-bit SimHashes (Charikar, 2002) of the two word sets. The
cosine similarity does not bound this distance, since SimHash weights all words equally, however low their IDF.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    log1p,
    max_by,
    md5,
    min_by,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from macrotide.llm.corpus import (
    constant_array,
    extract_matches,
    null_to_empty,
    exclude_keys,
)
from macrotide.operators.joins import join_lookup
from macrotide.operators.rows import with_computed
from macrotide.storage.scratch import materialize, scratch_tables

TOKEN = r"[\p{L}\p{M}\p{N}]+"
SHINGLE_WORDS = 5

SIMHASH_BITS = 64

# The benchmark shingle Bloom filter has at most 2**BLOOM_FILTER_BITS rows of 64 bits, so it can always be broadcast.
BLOOM_FILTER_BITS = 20

# Similarities are rounded to this many decimals so that floating-point summation order cannot break a tie.
DECIMALS = 9


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.75,
    radius: int = SIMHASH_BITS,
) -> DataFrame:
    """Find the best-matching window for each text in ``docs`` and each ``benchmark`` item ``(item_id, text)`` it leaks.

    Returns ``text_key`` (see ``text_key``), ``item_id``, the window's ``first_word`` (zero-based) and ``n_words``, its
    Hamming ``distance`` and its ``similarity``. Ties go to the earliest window. Duplicate texts are verified once.
    A text of fewer than five words is a single shingle, so such an item matches only a document of exactly those
    words. Null and wordless texts match nothing, on either side.

    By default only the similarity threshold applies. A smaller ``radius`` also excludes windows beyond that distance.
    """
    with scratch_tables(docs.sparkSession) as persist:
        tokenized = _tokenize(benchmark, "item_id").withColumn(
            "item", md5(concat_ws(" ", "words"))
        )
        items = persist(
            tokenized.select(
                "item", "words", F.size("words").alias("size")
            ).dropDuplicates(["item"])
        )
        n_items = items.count()
        postings = items.select(
            "item", "size", explode(_shingle_set(col("words"))).alias("shingle")
        )
        sq_weights = persist(
            postings.groupBy("shingle").agg(
                (log1p(n_items / F.count("*")) ** 2).alias("mass")
            )
        )
        postings = persist(join_lookup(postings, sq_weights, ["shingle"]))
        norms = persist(
            postings.groupBy("item", "size").agg(
                F.sum("mass").alias("norm"), F.max("mass").alias("top")
            )
        )

        spans = persist(
            _find_candidate_spans(docs, postings, norms, min_similarity, persist)
        )
        candidates = persist(
            _filter_by_hamming_distance(
                _extract_windows(docs, spans), items, radius, persist
            )
        )
        scored = _with_similarity(
            candidates,
            postings,
            sq_weights,
            norms,
            unseen_mass=math.log1p(n_items) ** 2,
        )
        window = struct("first_word", "n_words", "distance", "similarity")
        best_windows = (
            scored.filter(col("similarity") >= min_similarity)
            .groupBy("text_key", "item")
            .agg(max_by(window, struct("similarity", -col("first_word"))).alias("best"))
        )
        leaks = join_lookup(
            best_windows,
            persist(tokenized.select("item", "item_id").distinct()),
            ["item"],
        )
        return materialize(leaks.select("text_key", "item_id", "best.*"))


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the most similar leak for each row of ``docs``."""
    leak = struct("item_id", "first_word", "n_words", "distance", "similarity")
    best_leak = min_by(
        leak, struct(-col("similarity"), "item_id", "first_word", "n_words")
    )
    leaks_by_text = materialize(
        leaks.groupBy("text_key").agg(
            F.count("*").alias("n_items"), best_leak.alias("leak")
        )
    )
    joined = join_lookup(
        docs.select("doc_id", text_key().alias("text_key")),
        leaks_by_text,
        ["text_key"],
        "left",
    )
    n_items = zeroifnull("n_items")
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "leak.*",
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose text appears in ``leaks``, leaving the rest unchanged."""
    return exclude_keys(docs, text_key(), leaks.select("text_key"))


def text_key() -> Column:
    """Return the MD5 digest of the ``text`` column, used as the join key between documents and leaks."""
    return md5(null_to_empty("text"))


def _tokenize(df: DataFrame, *extra_cols: str) -> DataFrame:
    words = extract_matches(upper(null_to_empty("text")), TOKEN)
    tokenized = with_computed(
        df.select("text", *extra_cols), text_key=text_key(), words=words
    )
    return tokenized.filter(F.size("words") > 0).drop("text")


def _shingle_starts(words: Column) -> Column:
    return sequence(lit(0), greatest(F.size(words) - SHINGLE_WORDS, lit(0)))


def _shingle(words: Column, start: Column) -> Column:
    return xxhash64(*(get(words, start + offset) for offset in range(SHINGLE_WORDS)))


def _shingle_set(words: Column) -> Column:
    return array_distinct(
        transform(_shingle_starts(words), lambda start: _shingle(words, start))
    )


def _find_candidate_spans(
    docs: DataFrame,
    postings: DataFrame,
    norms: DataFrame,
    min_similarity: float,
    persist: Callable,
) -> DataFrame:
    """Return each text's ``spans``: ranges ``(item, size, low, high)`` of window starts with enough shingle hits.

    A cosine of ``s`` requires the shared squared weights to sum to at least ``s**2`` times the item's squared norm.
    No shingle contributes more than the item's largest squared weight, which gives a lower bound on the hits per
    window (``need``). An item's lowest-weight shingles, up to half the required sum, are assumed to match and are
    pruned from the index, so that a common preamble does not join a text to every item that shares it.
    """
    by_item = Window.partitionBy("item")
    sq_weight = col("mass")
    min_overlap = (min_similarity - 10**-DECIMALS) ** 2 * col("norm")
    pruned = (sq_weight < col("top")) & (
        F.sum(sq_weight).over(by_item.orderBy("mass", "shingle")) <= min_overlap / 2
    )
    remaining_overlap = min_overlap - F.sum(
        when(col("granted"), sq_weight).otherwise(0)
    ).over(by_item)
    shingle_index = persist(
        join_lookup(postings, norms, ["item", "size"])
        .withColumn("granted", pruned)
        .withColumn("need", ceil(remaining_overlap / col("top")).cast("int"))
        .filter(~col("granted"))
        .select("shingle", "item", "size", "need")
    )
    words = col("words")
    size = col("size")
    position = col("at")
    shingles = (
        _tokenize(docs)
        .withColumn("at", explode(_shingle_starts(words)))
        .select(
            "text_key",
            F.size(words).alias("length"),
            "at",
            _shingle(words, position).alias("shingle"),
        )
    )
    hits = (
        join_lookup(
            persist(_apply_bloom_filter(shingles, shingle_index)),
            shingle_index,
            ["shingle"],
        )
        .groupBy("text_key", "length", "item", "size", "need")
        .agg(sort_array(collect_set(position)).alias("hits"))
        .select("*", posexplode("hits").alias("rank", "at"))
    )
    last_required_hit = get("hits", col("rank") + col("need") - 1)
    after_previous_hit = get("hits", col("rank") - 1) + 1
    low = greatest(
        last_required_hit - greatest(size - SHINGLE_WORDS, lit(0)),
        after_previous_hit,
        lit(0),
    )
    high = least(position, greatest(col("length") - size, lit(0)))
    spans = hits.filter(last_required_hit.isNotNull() & (low <= high)).select(
        "text_key",
        struct("item", size, low.alias("low"), high.alias("high")).alias("span"),
    )
    return spans.groupBy("text_key").agg(collect_list("span").alias("spans"))


def _apply_bloom_filter(df: DataFrame, shingle_index: DataFrame) -> DataFrame:
    """Keep rows whose ``shingle`` passes a blocked Bloom filter of ``shingle_index``, with three bits per shingle."""
    block_id = shiftrightunsigned("shingle", 64 - BLOOM_FILTER_BITS)
    mask1, mask2, mask3 = (
        _bit_mask(shiftright("shingle", shift).bitwiseAND(63).cast("int"))
        for shift in (0, 6, 12)
    )
    mask = mask1.bitwiseOR(mask2).bitwiseOR(mask3)
    blocks = shingle_index.groupBy(block_id.alias("cell")).agg(
        bit_or(mask).alias("bits")
    )
    joined = df.withColumn("cell", block_id).join(broadcast(blocks), "cell")
    return joined.filter(col("bits").bitwiseAND(mask) == mask).select(df.columns)


def _extract_windows(docs: DataFrame, spans: DataFrame) -> DataFrame:
    texts = join_lookup(
        docs.select(text_key().alias("text_key"), "text"), spans, ["text_key"]
    )
    size = col("size")
    first_word = col("first_word")
    return (
        _tokenize(texts.dropDuplicates(["text_key"]), "spans")
        .select("text_key", "words", inline("spans"))
        .withColumn("first_word", explode(sequence("low", "high")))
        .select(
            "text_key",
            "item",
            first_word,
            F.slice("words", first_word + 1, size).alias("words"),
        )
    )


def _filter_by_hamming_distance(
    windows: DataFrame, items: DataFrame, radius: int, persist: Callable
) -> DataFrame:
    """Keep windows whose SimHash is within ``radius`` bits of their item's, and add the Hamming ``distance``."""
    fingerprints = persist(
        _with_simhash(items).select("item", col("simhash").alias("item_simhash"))
    )
    distance = bit_count(col("simhash").bitwiseXOR(col("item_simhash")))
    pairs = join_lookup(_with_simhash(windows), fingerprints, ["item"])
    return pairs.filter(distance <= radius).select(
        "text_key", "item", "first_word", "words", distance.alias("distance")
    )


def _with_simhash(df: DataFrame) -> DataFrame:
    """Add the ``simhash`` of ``words``."""

    def set_majority_bit(fingerprint: Column, position: Column) -> Column:
        ones = aggregate(
            "features", lit(0), lambda count, feature: count + getbit(feature, position)
        )
        return when(
            2 * ones > F.size("features"), fingerprint.bitwiseOR(_bit_mask(position))
        ).otherwise(fingerprint)

    hashed = with_computed(
        df, features=array_distinct(transform("words", lambda word: xxhash64(word)))
    )
    indices = sequence(lit(0), lit(SIMHASH_BITS - 1))
    return with_computed(
        hashed, simhash=aggregate(indices, lit(0).cast("long"), set_majority_bit)
    ).drop("features")


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def _with_similarity(
    candidates: DataFrame,
    postings: DataFrame,
    sq_weights: DataFrame,
    norms: DataFrame,
    unseen_mass: float,
) -> DataFrame:
    """Compute the exact weighted cosine of each window-item pair. A shingle's ``mass`` is its squared IDF weight."""
    pair_cols = ["text_key", "item", "first_word", "distance"]
    shingles = candidates.select(
        *pair_cols,
        F.size("words").alias("n_words"),
        explode(_shingle_set(col("words"))).alias("shingle")
    )
    weighted_shingles = join_lookup(shingles, sq_weights, ["shingle"], "left")
    item_shingles = postings.select("item", "shingle", col("mass").alias("shared"))
    sums = (
        join_lookup(weighted_shingles, item_shingles, ["item", "shingle"], "left")
        .groupBy(*pair_cols, "n_words")
        .agg(
            F.sum("shared").alias("shared"),
            F.sum(coalesce("mass", lit(unseen_mass))).alias("mass"),
        )
    )
    cosine = col("shared") / sqrt(col("mass") * col("norm"))
    return join_lookup(sums, norms.select("item", "norm"), ["item"]).withColumn(
        "similarity", F.round(cosine, DECIMALS)
    )
