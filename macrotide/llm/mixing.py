"""Mix sources according to target weights, in fixed-length blocks of words.

Each source's documents are concatenated and split into numbered blocks. Every slot of an output shard samples its
source from the same multinomial distribution. A source's draws are numbered across shards, and draw ``j`` is mapped
to a block by a pseudorandom permutation keyed on source and epoch, so each epoch samples without replacement.
Planning shuffles only ids and sizes, and uses only built-in Spark operators.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from macrotide.functions.numbers import total, integer_divide
from macrotide.llm.corpus import WHITESPACE, WORD, extract_matches, null_to_empty
from macrotide.operators.joins import join_lookup
from macrotide.operators.ordering import cumulative_frame, with_position
from macrotide.operators.rows import with_computed
from macrotide.storage.scratch import materialize, scratch_tables

SWAP_STEPS = 48


@dataclass(frozen=True)
class MixPlan:
    """An assignment of source blocks to output shard slots.

    * ``documents``: each input row's ``row`` key, ``origin`` (its source wrapped in a struct for null-safe joins),
      ``size`` and ``offset`` within its source, plus that source's ``source_size`` and ``target``.
    * ``slots``: the ``origin``, ``epoch``, ``block`` and ``length`` assigned to each ``shard`` and ``slot``.
    """

    documents: DataFrame
    slots: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return the document spans in each slot, as a zero-based ``first_word`` and a length ``n_words``."""
        offset = col("offset")
        doc_end = col("offset") + col("size")
        blocks = sequence(
            integer_divide(offset, self.block_words),
            integer_divide(doc_end - 1, self.block_words),
        )
        doc_blocks = self.documents.filter(col("size") > 0).withColumn(
            "block", explode(blocks)
        )
        block_start = col("block") * self.block_words
        span_start = greatest(offset, block_start)
        span_end = least(doc_end, block_start + col("length"))
        assigned = doc_blocks.join(self.slots, ["origin", "block"]).filter(
            span_end > span_start
        )
        return assigned.withColumns(
            {"first_word": span_start - offset, "n_words": span_end - span_start}
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        join_keys = ["origin", "offset", "size"]
        sampled_counts = (
            self.spans().groupBy(join_keys).agg(F.sum("n_words").alias("taken"))
        )
        return self.documents.join(sampled_counts, join_keys, "left").select(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "origin.source",
        )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources of ``docs``, in code point order with nulls last."""
    ranked = with_position(docs.select("source").distinct(), [asc_nulls_last("source")])
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source",
        weights[((col("position") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``(doc_id, source, text)`` rows, given one ``(source, weight)`` row per source in ``weights``.

    A budget of ``volume`` times the total word count is split across sources by weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed. Targets are met to the nearest word:
    draws over quota are dropped, any sampling shortfall goes to trailing shards, and the last block is truncated.

    Null is treated as a regular source, and a source without a weight contributes nothing. Null text has no words.
    Duplicate rows are separate documents. The plan is deterministic for the same rows and ``seed``, regardless of
    partitioning.
    """
    origin = struct(col("source").cast("string").alias("source")).alias("origin")
    word_count = regexp_count(null_to_empty("text"), lit(WORD)).cast("long")
    with scratch_tables(docs.sparkSession) as persist:
        doc_sizes = persist(
            docs.select(_row_key().alias("row"), origin, word_count.alias("size"))
        )
        source_sizes = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        weighted = persist(
            source_sizes.join(
                weights.select(origin, "weight"), "origin", "left"
            ).fillna({"weight": 0})
        )
        sources = _with_quotas(_with_targets(weighted, volume, max_epochs), block_words)

        bucket = pmod(
            xxhash64(lit(seed), "row"), lit(math.isqrt(doc_sizes.count()) + 1)
        )
        packed = _with_offsets(
            join_lookup(doc_sizes, sources, ["origin"]), "origin", bucket, "row", "size"
        )
        documents = materialize(
            packed.select("row", "origin", "size", "offset", "source_size", "target")
        )

        draws = join_lookup(
            persist(_generate_draws(sources, shard_blocks, seed, persist)),
            sources,
            ["origin"],
        )
        epoch = integer_divide("draw", col("blocks"))
        index = col("draw") % col("blocks")
        epoch_remaining = col("source_size") - index * block_words
        quota_remaining = (
            col("words") - epoch * col("source_size") - index * block_words
        )
        permuted = _permute_index(
            index,
            integer_divide("source_size", block_words),
            xxhash64(lit(seed), "origin", epoch),
        )
        slot_window = Window.partitionBy("shard").orderBy(
            xxhash64(lit(seed), "origin", "draw"), "origin", "draw"
        )
        slots = draws.select(
            "shard",
            (row_number().over(slot_window) - 1).alias("slot"),
            "origin",
            epoch.alias("epoch"),
            # A source's final partial block is not permuted, so it stays last in each epoch.
            when(epoch_remaining < block_words, index)
            .otherwise(permuted)
            .alias("block"),
            least(lit(block_words), epoch_remaining, quota_remaining).alias("length"),
        )
        return MixPlan(documents, materialize(slots), block_words)


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as training blocks with ``shard``, ``slot``, ``source``, ``words`` and their ``doc_ids``."""
    span = struct("shard", "slot", "origin", "offset", "first_word", "n_words")
    doc_spans = plan.spans().groupBy("row").agg(collect_list(span).alias("spans"))
    tokenized = with_computed(
        _deduplicate_rows(docs).join(doc_spans, "row"),
        words=extract_matches(col("whole.text"), WORD),
    )
    segment = struct(
        "offset",
        "doc_id",
        _slice_words(col("first_word"), col("n_words")).alias("words"),
    )
    return (
        tokenized.select("row.doc_id", "words", inline("spans"))
        .select("shard", "slot", "origin.source", segment.alias("piece"))
        .groupBy("shard", "slot", "source")
        .agg(sort_array(collect_list("piece")).alias("pieces"))
        .withColumns(
            {"words": flatten("pieces.words"), "doc_ids": col("pieces.doc_id")}
        )
        .drop("pieces")
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as rows of ``docs``, with one copy of a document per epoch that samples any of its words.

    If only some of its blocks were sampled, the text is reduced to those words and their trailing whitespace.
    """
    span = struct("first_word", "n_words")
    epoch_spans = (
        plan.spans()
        .groupBy("row", "offset", "epoch", "size")
        .agg(
            sort_array(collect_list(span)).alias("spans"),
            F.sum("n_words").alias("taken"),
        )
    )
    text = col("whole.text")
    is_partial = col("taken") < col("size")
    words = when(is_partial, extract_matches(text, f"{WORD}[{WHITESPACE}]*"))
    sampled_docs = with_computed(
        _deduplicate_rows(docs).join(epoch_spans, "row"), words=words
    )
    sampled_words = flatten(
        transform("spans", lambda s: _slice_words(s["first_word"], s["n_words"]))
    )
    sampled_text = when(is_partial, array_join(sampled_words, "")).otherwise(text)
    return sampled_docs.select(
        col("whole").withField("text", sampled_text).alias("whole")
    ).select("whole.*")


def _row_key() -> Column:
    return struct("doc_id", xxhash64(struct("*").cast("string")).alias("digest"))


def _deduplicate_rows(docs: DataFrame) -> DataFrame:
    return docs.select(
        struct("*").alias("whole"), _row_key().alias("row")
    ).dropDuplicates(["row"])


def _slice_words(start: Column, length: Column) -> Column:
    return F.slice("words", start.cast("int") + 1, length.cast("int"))


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    weight = col("weight")
    cap = col("source_size") * max_epochs
    rate = 0.0
    while True:
        is_capped = cap <= weight * rate
        total_words, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            total(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (volume * total_words - capped_words) / uncapped_weight)
            <= rate
        ):
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * rate)
            )
        rate = next_rate


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's rounded target ``words``, its ``blocks`` per epoch, and the ``quota`` of draws needed."""
    size = greatest("source_size", lit(1))
    words = F.round("target").cast("long")
    epoch_blocks, remainder_blocks = (
        integer_divide(n + block_words - 1, block_words) for n in (size, words % size)
    )
    quota = integer_divide(words, size) * epoch_blocks + remainder_blocks
    return sources.withColumns({"words": words, "blocks": epoch_blocks, "quota": quota})


def _generate_draws(
    sources: DataFrame, shard_blocks: int, seed: int, persist: Callable
) -> DataFrame:
    """Return one row per ``origin`` and ``draw``, numbered from 0 up to the quota, with its assigned ``shard``.

    Each source owns an integer range as wide as its quota, and each slot samples uniformly across all ranges. The
    ranges are binned into about one page per source, so that the range lookup runs as an equi-join.
    """
    quota = col("quota")
    offset = col("offset")
    count = col("count")
    quotas = persist(
        sources.filter(quota > 0).select("origin", quota, lit(0).alias("urn"))
    )
    n_sources, n_slots = quotas.agg(F.count("*"), total(quota)).first()
    n_shards = math.ceil(n_slots / shard_blocks)
    page_size = n_slots // max(n_sources, 1) + 1

    bucket = pmod(xxhash64("origin"), lit(math.isqrt(n_sources) + 1))
    pages = sequence(
        integer_divide(offset, page_size), integer_divide(offset + quota - 1, page_size)
    )
    ranges = persist(
        _with_offsets(quotas, "urn", bucket, "origin", "quota").withColumn(
            "page", explode(pages)
        )
    )
    sample = pmod(xxhash64(lit(seed), "id"), lit(max(n_slots, 1)))
    slots = sources.sparkSession.range(n_slots).withColumn(
        "page", integer_divide(sample, page_size)
    )
    shard_counts = persist(
        join_lookup(slots, ranges, ["page"])
        .filter(sample.between(offset, offset + quota - 1))
        .groupBy(integer_divide("id", shard_blocks).alias("shard"), "origin", "quota")
        .count()
    )

    shard_offsets = _with_offsets(
        shard_counts,
        "origin",
        integer_divide("shard", math.isqrt(n_shards) + 1),
        "shard",
        "count",
    )
    sampled_draws = shard_offsets.filter(offset < quota).select(
        "shard",
        "origin",
        explode(sequence(offset, least(offset + count, quota) - 1)).alias("draw"),
    )
    source_totals = shard_counts.groupBy("origin").agg(F.sum(count).alias("count"))
    missing_draws = persist(
        quotas.join(source_totals, "origin", "left")
        .filter(zeroifnull(count) < quota)
        .select("origin", explode(sequence(zeroifnull(count), quota - 1)).alias("draw"))
    )
    trailing_shard = pmod(
        xxhash64("origin", "draw"), lit(missing_draws.count() // shard_blocks + 1)
    )
    return sampled_draws.unionByName(
        missing_draws.withColumn("shard", n_shards + trailing_shard)
    )


def _with_offsets(
    df: DataFrame, key: str, bucket: Column, order_col: str, value_col: str
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``value_col`` per ``key``, ordered by ``bucket`` and ``order_col``.

    With about sqrt(n) buckets for n rows, each window partition holds at most about sqrt(n) rows, even for skewed keys.
    """
    bucketed = df.withColumn("lane", bucket)
    window = cumulative_frame(Window.partitionBy(key).orderBy("lane"))
    bucket_starts = (
        bucketed.groupBy(key, "lane")
        .agg(F.sum(value_col).alias("subtotal"))
        .select(
            key,
            "lane",
            (F.sum("subtotal").over(window) - col("subtotal")).alias("lane_start"),
        )
    )
    local_offset = F.sum(value_col).over(
        cumulative_frame(Window.partitionBy(key, "lane").orderBy(order_col))
    ) - col(value_col)
    return bucketed.join(bucket_starts, [key, "lane"]).select(
        *df.columns, (col("lane_start") + local_offset).alias("offset")
    )


def _permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed permutation of ``0 .. size - 1``, using swap-or-not (Hoang et al., 2012)."""

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - position, size)
        return when(
            xxhash64(key, step, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(sequence(lit(1), lit(SWAP_STEPS)), index, swap_or_not)
