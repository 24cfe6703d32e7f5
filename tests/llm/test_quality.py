"""Tests for heuristic quality metrics and the log-likelihood ratio. Low-quality samples are synthetic."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from macrotide.llm.quality import fit_quality_model, evaluate_quality
from macrotide.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, only_scalable_plans, collect_sorted_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
]


@pytest.fixture(scope="module")
def neutral(spark):
    return fit_quality_model(documents(spark, []), lit(True))


def test_metrics_match_hand_computed_values(spark, neutral):
    words = [f"w{i:02}" for i in range(50)]
    cases = {
        None: (0, 0, 0, 0, 0, True, False),
        "a a a a": (4, 4, 0, 0, 4, True, False),
        "a b c x A b c": (7, 7, 0, 0, 0, True, False),
        "<😀> b\u00a0c d\n \n \n<😀> b\u00a0c d\n<😀> b\u00a0c d ": (
            9,
            21,
            6,
            1,
            9,
            True,
            False,
        ),
        " ".join(words[:49]): (49, 147, 0, 0, 0, True, False),
        " ".join(words): (50, 150, 0, 0, 0, False, True),
        " ".join(words[:45] + words[:15]): (60, 180, 0, 0, 30, False, True),
        " ".join(words[:44] + words[:15]): (59, 177, 0, 0, 30, True, False),
    }
    scored_df = evaluate_quality(documents(spark, list(cases)), neutral)
    assert [
        row[1:] for row in collect_sorted_rows(scored_df, "doc_id", *METRIC_COLUMNS)
    ] == list(cases.values())


def test_edge_case_and_long_texts_match_reference_sql_with_conflicting_columns(
    spark, neutral
):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, generate_text("long", 150_000), "again\n" * 50_000]
    )
    scored_df = evaluate_quality(
        with_conflicting_columns(docs, "kept", "tokens", "lines"), neutral
    )
    expected = run_corpus_sql("surface_counts", documents=docs.toArrow())
    assert_same_rows(scored_df.select(expected.column_names).toArrow(), expected)
    assert evaluate_quality(docs.limit(0), neutral).isEmpty()
    duplicate_ids_df = evaluate_quality(
        documents(
            spark, [(None, "a b"), (None, "a b"), (None, "c"), (1, None), (1, "")]
        ),
        neutral,
    )
    assert collect_sorted_rows(duplicate_ids_df, "doc_id", "n_words") == [
        (None, 1),
        (None, 2),
        (None, 2),
        (1, 0),
        (1, 0),
    ]


def test_log_ratio_matches_unhashed_reference(spark):
    texts = ["the cat, the dog", "the cat sat", "$$$ win $$$", "the dog$$$"]
    token_lists = [re.findall(r"\w+|[^\s\w]+", text) for text in texts]
    ngram_lists = [[*tokens, *zip(tokens, [*tokens[1:], ""])] for tokens in token_lists]
    raw_counts = Counter(sum(ngram_lists, []))
    target_counts = Counter(sum(ngram_lists[:2], []))
    target_fraction = target_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log(
                (target_counts[ngram] + 1) / (raw_counts[ngram] * target_fraction + 1)
            )
            for ngram in ngrams
        )
        / len(ngrams)
        for ngrams in ngram_lists
    ]
    docs = documents(spark, texts)
    scored_df = evaluate_quality(
        docs, fit_quality_model(docs, when(col("doc_id") < 2, True), smoothing=1)
    )
    assert [
        ratio for _, ratio in collect_sorted_rows(scored_df, "doc_id", "log_ratio")
    ] == pytest.approx(expected, abs=1e-6)


def test_rejects_only_low_quality_unlabelled_documents(spark):
    texts = [generate_text(seed, 200) for seed in range(60)] + [
        generate_text(seed, 200).replace(" ", "## ") for seed in range(60, 70)
    ]
    docs = documents(spark, texts)
    scored_df = evaluate_quality(docs, fit_quality_model(docs, col("doc_id") < 20))
    assert collect_sorted_rows(
        scored_df.where("NOT kept"), "doc_id", "base_failed"
    ) == [(doc_id, False) for doc_id in range(60, 70)]


def test_query_matches_reference_sql_and_labels(spark, data_dir):
    with only_scalable_plans(spark, without_python=True):
        result = quality_verdicts(spark, data_dir).toArrow()
    expected = run_corpus_sql("surface_counts", documents=stored(data_dir, "documents"))
    assert_same_rows(result.select(expected.column_names), expected)
    labelled = result.to_pandas().merge(stored(data_dir, "labels"))
    low_quality_pass_rate, high_quality_pass_rate = (
        labelled[~labelled.base_failed].groupby("quality").kept.mean()
    )
    assert low_quality_pass_rate < 0.05 and high_quality_pass_rate > 0.99
