"""Group near-duplicate documents using an inverted index on MinHash signature coordinates.

1. Documents with identical shingle sets are represented by the one with the lowest id.
2. Each representative is indexed under every (coordinate, value) *entry* of its signature. A pair is a candidate if
   it collides in at least ``min_matches`` posting lists.
3. *Prefix filtering.* A candidate pair must collide within the shortest ``coordinates - min_matches + 1`` lists of
   both documents. Only those lists are merged; collisions in the longer lists are counted by lookup.
4. *Pruning.* Each list's members are first compared with its most central member, which connects a large cluster of
   near-duplicates in linear time. Documents are then packed into size-bounded blocks, and each pair of blocks that
   shares a list (a *tile*) is compared once. Lists, tiles and pairs within a single component are skipped, without
   losing any edge that could merge two components.
5. A candidate pair becomes an edge only if the Jaccard similarity of the full shingle sets meets the threshold.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from macrotide.llm.batches import (
    to_column_chunks,
    map_batches,
    iter_sorted_groups,
    with_text_columns,
)
from macrotide.llm.corpus import deduplicate_by_id, exclude_keys
from macrotide.llm.shingles import COORDINATE_BITS, shingle_sets, signature
from macrotide.operators import components
from macrotide.operators.joins import join_lookup, join_salted
from macrotide.storage.scratch import materialize, scratch_tables

# Target block size in shingles, and the fixed overhead added to each document's shingle count.
BLOCK_SHINGLES = 2**21
DOCUMENT_SHINGLES = 2**10

TILE_KEYS = ["low", "high"]


@dataclass(frozen=True)
class SimilarityRule:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``.

    The false negative rate is at most ``miss_rate`` at the threshold, and much lower for more similar pairs.
    """

    percent: int = 75
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.coordinates < 2**COORDINATE_BITS
            and self.min_matches
        ):
            raise ValueError(
                f"{self} needs a percentage, and enough but fewer than {2**COORDINATE_BITS} coordinates"
            )

    @functools.cached_property
    def min_matches(self) -> int:
        """The highest collision threshold that satisfies ``miss_rate``, given a binomial collision count."""
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in itertools.accumulate(pmf))

    def holds(
        self, intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return (100 + self.percent) * intersection_size >= self.percent * size_sum


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the lowest connected id) and a ``kept`` flag for each ``doc_id``.

    Text is split on ASCII whitespace, with A-Z lower-cased. Text shorter than a shingle forms a single shingle. Null
    or blank text has no shingles and matches nothing. Rows are deduplicated by id, keeping the greatest text. Rows
    with a null id are excluded, and other columns are ignored.
    """
    return _compute_groups(deduplicate_by_id(docs.select("doc_id", "text")), rule)


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one unchanged row per group from ``find_near_duplicate_groups``, plus all rows with a null id."""
    docs = deduplicate_by_id(docs)
    return exclude_keys(
        docs,
        col("doc_id"),
        materialize(_compute_groups(docs, rule).filter(~col("kept")).select("doc_id")),
    )


def _compute_groups(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    docs = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )

    def compute_sketches(texts: pa.Array) -> tuple[list, list, pa.Array]:
        sets = shingle_sets(texts, rule.shingle_words)
        return (
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            _compute_signatures(sets, rule),
        )

    def compute_features(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        sets = shingle_sets(texts, rule.shingle_words)
        return _compute_signatures(sets, rule), _to_list_array(sets)

    with scratch_tables(docs.sparkSession) as keep:
        sketch_schema = "n_shingles bigint, digest binary, signature array<bigint>"
        sketches = keep(
            with_text_columns(docs, sketch_schema, compute_sketches).drop("text")
        )
        non_empty = sketches.filter(col("n_shingles") > 0)
        digest_groups = non_empty.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("members")
        )
        exact_matches = join_lookup(
            non_empty.select("doc_id", "digest"),
            keep(digest_groups.filter(col("members") > 1)),
            ["digest"],
        )
        duplicates = keep(
            exact_matches.filter(col("doc_id") != col("first")).select(
                "doc_id", "first"
            )
        )

        postings = keep(
            _build_prefix_postings(
                join_lookup(non_empty, duplicates, ["doc_id"], "left_anti"), rule, keep
            )
        )
        candidates = keep(_with_blocking_keys(postings, keep))
        candidate_docs = join_lookup(docs, candidates, ["doc_id"], "left_semi")
        features = keep(
            with_text_columns(
                candidate_docs,
                "signature array<bigint>, shingles array<bigint>",
                compute_features,
            ).drop("text")
        )
        initial_roots = _find_components(
            keep(_find_edges(keep(_build_centre_tiles(postings, keep)), features, rule))
        )
        edges = _find_edges(
            keep(
                _open_tiles(postings, _with_component(candidates, initial_roots), keep)
            ),
            features,
            rule,
        )

        roots = _find_components(keep(edges.union(initial_roots).union(duplicates)))
        grouped = _with_component(sketches.select("doc_id", "n_shingles"), roots)
        return materialize(
            grouped.withColumn("kept", col("doc_id") == col("component_id"))
        )


def _build_prefix_postings(
    sketches: DataFrame, rule: SimilarityRule, keep: Callable
) -> DataFrame:
    """Return the postings of each ``entry`` shared by multiple prefixes, with its list's ``count`` and ``centre``."""
    weight = (col("n_shingles") + DOCUMENT_SHINGLES).alias("weight")
    count = col("count")
    postings = sketches.select("doc_id", weight, explode("signature").alias("entry"))
    entry_counts = keep(postings.groupBy("entry").count().filter(count > 1))
    # Entries unique to a document would sort first. They are filtered out, so the prefix shrinks accordingly.
    prefix = F.slice(col("entries.entry"), 1, size("entries") - rule.min_matches + 1)
    prefix_postings = keep(
        join_salted(postings, entry_counts, ["entry"], counts=entry_counts)
        .groupBy("doc_id", "weight")
        .agg(
            sort_array(collect_list(struct(count, "entry"))).alias("entries"),
            F.sum(count).alias("centrality"),
        )
        .filter(size("entries") >= rule.min_matches)
        .select("doc_id", "weight", "centrality", explode(prefix).alias("entry"))
    )
    centre = max_by("doc_id", struct("centrality", "doc_id")).alias("centre")
    list_stats = keep(
        prefix_postings.groupBy("entry")
        .agg(centre, F.count("*").alias("count"))
        .filter(count > 1)
    )
    return join_lookup(prefix_postings.drop("centrality"), list_stats, ["entry"])


def _with_blocking_keys(postings: DataFrame, keep: Callable) -> DataFrame:
    """Return each document's blocking key, ``home``: the longest posting list of any document it shares a list with.

    Members of a cluster are spread over different lists; a common key packs them into a few full blocks.
    """
    doc_keys = postings.groupBy("doc_id").agg(
        F.max(struct("count", "entry")).alias("home")
    )
    entry_keys = keep(
        postings.join(doc_keys, "doc_id")
        .groupBy("entry")
        .agg(F.max("home").alias("home"))
    )
    return (
        join_lookup(postings, entry_keys, ["entry"])
        .groupBy("doc_id", "weight")
        .agg(F.max("home").entry.alias("home"))
    )


def _build_centre_tiles(postings: DataFrame, keep: Callable) -> DataFrame:
    """Build tiles pairing a centre (``left``) with a block of documents that share a list with it (``right``)."""
    pairs = keep(
        postings.filter(col("doc_id") != col("centre"))
        .select("centre", "doc_id", "weight")
        .distinct()
    )
    centres = keep(
        pairs.groupBy("centre").agg(
            ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks")
        )
    )
    candidate_rows = join_lookup(pairs, centres, ["centre"]).select(
        "centre", _hash_to_block("blocks"), "doc_id"
    )
    centre_rows = centres.select(
        "centre", explode(sequence(lit(0), col("blocks") - 1)), "centre"
    )
    is_centre = col("doc_id") == col("low")
    members = candidate_rows.union(centre_rows).toDF(*TILE_KEYS, "doc_id")
    return members.withColumns(
        {"component_id": col("doc_id"), "left": is_centre, "right": ~is_centre}
    )


def _open_tiles(
    postings: DataFrame, candidates: DataFrame, keep: Callable
) -> DataFrame:
    """Build a tile for each pair of blocks that shares a posting list and could merge two components.

    Blocks of a list's largest component are never paired with each other. A cluster therefore costs its size times
    the number of documents outside it, and a list with a single component needs no comparisons.
    """
    assignments = keep(_assign_blocks(candidates, keep))
    group = col("group")
    entry_blocks = keep(
        join_lookup(postings, assignments, ["doc_id"])
        .select("entry", "block", group)
        .distinct()
    )
    top_group = max_by(group, struct(group.isNotNull(), "count", group)).alias("most")
    largest_groups = keep(
        entry_blocks.groupBy("entry", group).count().groupBy("entry").agg(top_group)
    )
    other_blocks = join_lookup(entry_blocks, largest_groups, ["entry"]).filter(
        group.isNull() | (group != col("most"))
    )
    tiles = (
        join_lookup(
            entry_blocks,
            keep(other_blocks.select("entry", col("block").alias("other"))),
            ["entry"],
        )
        .filter(group.isNull() | (col("block") != col("other")))
        .select(
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
        )
        .distinct()
        .withColumn("block", explode(array_distinct(array(*TILE_KEYS))))
    )
    side_flags = (
        (col("block") == col(key)).alias(side)
        for key, side in zip(TILE_KEYS, ("left", "right"))
    )
    return join_lookup(assignments, keep(tiles), ["block"]).select(
        *TILE_KEYS, "doc_id", "component_id", *side_flags
    )


def _assign_blocks(candidates: DataFrame, keep: Callable) -> DataFrame:
    """Assign each document to one ``block`` within its blocking key, ``home``.

    The largest component of each key gets dedicated blocks with its id as ``group``; other blocks have a null group.
    """
    weight = col("weight")
    block_counts = keep(
        candidates.groupBy("home", "component_id")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("home")
        .agg(
            max_by("component_id", struct(weight, "component_id")).alias("largest"),
            ceil(F.max(weight) / BLOCK_SHINGLES).alias("inside"),
            ceil((F.sum(weight) - F.max(weight)) / BLOCK_SHINGLES).alias("outside"),
        )
    )
    group = when(col("component_id") == col("largest"), col("largest"))
    block_index = when(group.isNull(), -1 - _hash_to_block("outside")).otherwise(
        _hash_to_block("inside")
    )
    block = xxhash64("home", block_index).alias("block")
    return join_lookup(candidates, block_counts, ["home"]).select(
        "doc_id", "component_id", block, group.alias("group")
    )


def _hash_to_block(blocks: str) -> Column:
    return pmod(xxhash64("doc_id"), blocks)


def _find_edges(
    members: DataFrame, features: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Compare documents within each tile. Pairs exist only inside a task, which emits at most one edge per member."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
        tiles = (
            tile for tile in iter_sorted_groups(batches, TILE_KEYS) if tile.num_rows > 1
        )
        return to_column_chunks(
            edge for tile in tiles for edge in _find_tile_edges(tile, rule)
        )

    tiles = (
        join_lookup(features, members, ["doc_id"])
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "doc_id")
    )
    return map_batches(tiles, "node bigint, root bigint", compare_tiles)


def _find_tile_edges(
    tile: pa.RecordBatch, rule: SimilarityRule
) -> Iterator[tuple[int, int]]:
    """Count signature collisions between a tile's two sides, and yield the edges verified on the full shingle sets."""
    left, right = sorted(
        (np.flatnonzero(tile[side].to_numpy(False)) for side in ("left", "right")),
        key=len,
    )
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    groups = tile["component_id"].to_numpy().copy()
    signatures = (
        tile["signature"]
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
        .reshape(len(sizes), -1)
    )
    shingles = tile["shingles"].flatten().dictionary_encode()
    sets = np.split(shingles.indices.to_numpy().astype(np.intp), np.cumsum(sizes)[:-1])
    probe_mask = np.zeros(len(shingles.dictionary), np.int32)
    for probe in left:
        candidates = right[right > probe] if left[0] == right[0] else right
        size_filter = rule.holds(
            np.minimum(sizes[candidates], sizes[probe]),
            sizes[candidates] + sizes[probe],
        )
        candidates = candidates[size_filter & (groups[candidates] != groups[probe])]
        collisions = (
            (signatures[candidates] == signatures[probe])
            .view(np.uint8)
            .sum(axis=1, dtype=np.uint8)
        )
        candidates = candidates[collisions >= rule.min_matches]
        if not len(candidates):
            continue
        probe_mask[sets[probe]] = 1
        hits = probe_mask[
            np.concatenate([sets[candidate] for candidate in candidates.tolist()])
        ]
        probe_mask[sets[probe]] = 0
        overlaps = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int32
        ).astype(np.int64)
        for group in set(
            groups[
                candidates[rule.holds(overlaps, sizes[candidates] + sizes[probe])]
            ].tolist()
        ):
            yield group, groups[probe]
            groups[groups == group] = groups[probe]


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components of materialized edges, repartitioned into full tasks so most merge in one pass."""
    return components.connected_components(
        edges.repartition(edges.count() // components.EDGES_PER_TASK + 1)
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_lookup(df, roots.toDF("doc_id", "component_id"), ["doc_id"], "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _compute_signatures(sets: list[np.ndarray], rule: SimilarityRule) -> pa.ListArray:
    return _to_list_array([signature(shingles, rule.coordinates) for shingles in sets])


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumulative_sum(list(map(len, arrays)), include_initial=True)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))
