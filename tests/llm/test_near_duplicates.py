"""Tests for near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import itertools
import random

import pytest

from macrotide.llm import near_duplicates as operator
from macrotide.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from macrotide.llm.queries import near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    replace_words,
    generate_text,
    stored,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, only_scalable_plans, collect_sorted_rows


def brute_force_duplicate_groups(texts):
    word_lists = [split_on_whitespace(text, fold=True) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    groups = list(range(len(texts)))
    for left, right in itertools.combinations(groups, 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 75 * len(shingle_sets[left] | shingle_sets[right]):
            min_group, max_group = sorted((groups[left], groups[right]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def make_adversarial_corpus():
    """Build texts with clusters of edited copies (originals omitted), a long overlap chain, a shared passage and near-threshold pairs."""
    rng = random.Random(0)
    chain_words = generate_text("stream", 600).split()
    texts = [
        replace_words(
            generate_text("crowd", 150), *rng.sample(range(150), rng.randint(1, 6))
        )
        for _ in range(150)
    ]
    texts += [
        replace_words(
            generate_text("loose", 90), *rng.sample(range(90), rng.randint(1, 3))
        )
        for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 11)]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(seed, seed)}"
        for seed in range(5, 45)
    ]
    for seed, prefix_length in itertools.product(range(10), (79, 78)):
        words = generate_text(f"limit {seed} {prefix_length}", 104).split()
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    rng.shuffle(texts)
    return (
        texts
        + EDGE_CASE_TEXTS * 2
        + ["ONE", "one two three", "one two", "é", "É"]
        + [generate_text("copy", 30)] * 40
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_groups_match_brute_force(spark, request, monkeypatch, crowded):
    if crowded:
        request.getfixturevalue("tiny_limits")
        monkeypatch.setattr(operator, "BLOCK_SHINGLES", 20_000)
    texts = make_adversarial_corpus()
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, texts).repartition(3))
    ) == brute_force_duplicate_groups(texts)


def test_large_near_duplicate_cluster_needs_no_tile_comparisons(spark, monkeypatch):
    original_open_tiles = operator._open_tiles
    tile_counts = []

    def spy_open_tiles(*args):
        tiles = original_open_tiles(*args)
        tile_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(operator, "_open_tiles", spy_open_tiles)
    texts = [f"{generate_text('crowd', 200)} copy{i}" for i in range(3000)]
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, texts)).filter("kept"), "doc_id"
    ) == [(0,)]
    assert tile_counts == [0]


def test_deduplication_keeps_one_complete_row_per_group(spark):
    long_text = generate_text("long", 100_000)
    rows = [(5, long_text), (5, long_text), (2**62, replace_words(long_text, 7, 5000))]
    rows += [(-3, "a"), (-3, "b"), (4, "B"), (None, long_text), (9, None)]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "component_id", "digest", "signature"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, long_text),
        (-3, "b"),
        (5, long_text),
        (9, None),
    ]


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_min_matches_increases_with_similarity_threshold():
    assert (
        SimilarityRule(50).min_matches
        < SimilarityRule().min_matches
        < 96
        < SimilarityRule(100).min_matches
        == 128
    )
    with pytest.raises(ValueError, match="coordinates"):
        SimilarityRule(coordinates=4)


def test_query_matches_reference_sql(spark, data_dir):
    with only_scalable_plans(spark):
        result = near_duplicates(spark, data_dir).toArrow()
    assert_same_rows(
        result,
        run_corpus_sql("shingle_components", documents=stored(data_dir, "documents")),
    )
