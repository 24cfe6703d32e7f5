"""Tests for the context-mixing language model and the unigram baseline."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from macrotide.llm import context_mixing
from macrotide.llm.context_mixing import (
    CodeLengthMemo,
    ContextModel,
    fit_context_model,
    with_code_length,
)
from macrotide.llm.queries import language_model_scores
from macrotide.llm.unigram import fit_unigram_model, unigram_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    generate_text,
    hash_fold,
    stored,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, only_scalable_plans, collect_sorted_rows

TRAINING_TEXTS = [generate_text(seed, 300) for seed in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(documents(spark, TRAINING_TEXTS + EDGE_CASE_TEXTS))


def reference_code_length(model, text):
    encoded = (
        b"\n" * 5 + " ".join(split_on_whitespace(text, fold=True)).encode() + b"\n"
    )
    ngrams = [int.from_bytes(encoded[i : i + 6]) for i in range(len(encoded) - 5)]
    return model.code_lengths(np.array(ngrams, np.uint64)).sum(), len(ngrams)


@pytest.mark.parametrize("context", [b"\n\n\n\n\n", b"ka lo", b"\xff\xfenew"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = np.array(
        [int.from_bytes(context + bytes([byte])) for byte in range(256)], np.uint64
    )
    assert np.exp2(-model.code_lengths(ngrams)).sum() == pytest.approx(1, abs=1e-4)


def test_score_sums_log_probabilities_of_all_bytes(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 60_000),
        TRAINING_TEXTS[0],
        TRAINING_TEXTS[0],
    ]
    scored_df = with_code_length(
        with_conflicting_columns(documents(spark, texts), "score"), model
    )
    for doc_id, score, n_bytes, bits_per_byte in collect_sorted_rows(
        scored_df, "doc_id", "score", "n_bytes", "bits_per_byte"
    ):
        bits, length = reference_code_length(model, texts[doc_id])
        assert (score, n_bytes, bits_per_byte) == pytest.approx(
            (-bits * math.log10(2), length, bits / length), rel=1e-5
        )


@pytest.mark.parametrize("cell_bits", [1, 8, 16])
def test_cached_code_lengths_match_uncached_despite_collisions(model, cell_bits):
    cache = CodeLengthMemo(model, cell_bits)
    for text in [
        "",
        "\0" * 9,
        *TRAINING_TEXTS[:4],
        TRAINING_TEXTS[0],
        generate_text("unseen", 300, "ze"),
    ]:
        ((ngrams, _),) = context_mixing._count_ngrams(pa.array([text]))
        assert np.array_equal(
            cache.units(ngrams),
            np.rint(model.code_lengths(ngrams) * context_mixing.BIT_UNITS),
        )


def test_ngrams_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array(["", generate_text(1, 40), "x", generate_text(2, 9)])
    (unchunked,) = context_mixing._iter_sorted_ngrams(texts)
    monkeypatch.setattr(context_mixing, "BYTES_AT_ONCE", 11)
    assert np.array_equal(
        np.sort(np.concatenate(list(context_mixing._iter_sorted_ngrams(texts)))),
        unchunked,
    )


def test_mixer_training_reduces_held_out_code_length(spark, data_dir):
    texts = list(stored(data_dir, "documents").text)
    trained = fit_context_model(documents(spark, texts[:800]))
    held_out_text = " ".join(texts[800:])
    untrained = ContextModel(trained.counters, np.zeros_like(trained.parameters))
    assert (
        reference_code_length(trained, held_out_text)[0]
        < 0.97 * reference_code_length(untrained, held_out_text)[0]
    )


def test_unseen_language_needs_more_bits_per_byte(model):
    seen_lang_bpb, unseen_lang_bpb = (
        np.divide(*reference_code_length(model, generate_text("unseen", 2000, lang)))
        for lang in ("ka", "ze")
    )
    assert seen_lang_bpb < 2.1 and unseen_lang_bpb > 5


def test_model_is_independent_of_partitioning(spark, model):
    refitted = fit_context_model(
        documents(spark, EDGE_CASE_TEXTS + TRAINING_TEXTS[::-1]).repartition(7)
    )
    assert np.array_equal(refitted.counters, model.counters) and np.array_equal(
        refitted.parameters, model.parameters
    )


def test_unseen_contexts_give_identical_predictions(model):
    unseen_prefixes = [
        bytes([first, second, 0xFD, 0xFE])
        for first in range(128, 256)
        for second in range(128, 160)
    ]
    ngrams = np.array(
        [int.from_bytes(prefix + b"ka") for prefix in unseen_prefixes], np.uint64
    )
    assert np.ptp(model.code_lengths(ngrams)) == 0


def test_bit_counts_match_reference(model):
    def extract_ngrams(text):
        encoded = (
            b"\n" * 5 + " ".join(split_on_whitespace(text, fold=True)).encode() + b"\n"
        )
        return [encoded[i : i + 6] for i in range(len(encoded) - 5)]

    expected = Counter()
    for ngram, count in Counter(
        ngram
        for text in TRAINING_TEXTS + EDGE_CASE_TEXTS
        for ngram in extract_ngrams(text)
    ).items():
        for order, bit in np.ndindex(6, 8):
            expected[ngram[5 - order : 5], bit, ngram[5] >> 7 - bit] += count
    ngrams = extract_ngrams(
        f"{TRAINING_TEXTS[0]} {generate_text('unseen', 100)} {generate_text('unseen', 20, 'ze')} {EDGE_CASE_TEXTS[5]}"
    )
    actual = context_mixing._count_bits(
        np.array([*map(int.from_bytes, ngrams)], np.uint64), model.counters
    )
    for (value, order, bit, i), count in np.ndenumerate(actual):
        assert (
            count
            == expected[
                ngrams[i][5 - order : 5], bit, ngrams[i][5] >> 8 - bit << 1 | value
            ]
        )


@pytest.mark.parametrize("head_entries", [0, 2000])
def test_scores_are_independent_of_broadcast_context_count(
    spark, tiny_limits, model, head_entries
):
    split_model = fit_context_model(
        documents(spark, TRAINING_TEXTS + EDGE_CASE_TEXTS), head_entries=head_entries
    )
    assert (
        head_entries / 2
        < split_model.counters.shape[1]
        <= head_entries + 1
        < model.counters.shape[1]
    )
    assert np.array_equal(split_model.parameters, model.parameters)
    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING_TEXTS[0],
        TRAINING_TEXTS[0],
        generate_text("unseen", 500),
        generate_text("unseen", 50, "ze"),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "text_key", "tail"
    )
    actual = with_code_length(docs, split_model)
    expected = with_code_length(docs, model)
    columns = "doc_id", "text", "score", "n_bytes", "bits_per_byte"
    assert actual.columns == expected.columns and collect_sorted_rows(
        actual, *columns
    ) == collect_sorted_rows(expected, *columns)


def test_empty_training_set_gives_eight_bits_per_byte_and_no_known_tokens(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["a b", None])
    assert (
        collect_sorted_rows(
            with_code_length(docs, fit_context_model(empty_df)), "bits_per_byte"
        )
        == [pytest.approx((8,))] * 2
    )
    unigram_model = fit_unigram_model(empty_df)
    assert collect_sorted_rows(
        unigram_scores(docs, unigram_model, ["doc_id"]), "n_tokens", "n_known"
    ) == [(1, 0), (3, 0)]
    assert unigram_scores(empty_df, unigram_model, ["doc_id"]).isEmpty()


@pytest.mark.parametrize("head_words", [0, 20, 10**6])
def test_unigram_scores_match_reference_for_any_head_size(
    spark, tiny_limits, head_words
):
    training_texts = TRAINING_TEXTS[:5] + EDGE_CASE_TEXTS
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_on_whitespace(text, fold=True), None]
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text("unseen", 500)]),
        (None, "ka"),
        (7, "lo lo"),
        (7, "lo lo"),
    ]
    scored_rows = unigram_scores(
        with_conflicting_columns(documents(spark, rows)),
        fit_unigram_model(documents(spark, training_texts)),
        ["text"],
        head_words,
    ).collect()
    assert len(scored_rows) == len(rows)
    for text, *actual in scored_rows:
        token_counts = [
            counts[token] for token in [*split_on_whitespace(text, fold=True), None]
        ]
        score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        assert actual == pytest.approx(
            [len(token_counts), np.count_nonzero(token_counts), score]
        )


def test_query_excludes_held_out_documents_from_training(spark, data_dir):
    docs = stored(data_dir, "documents")
    held_out = docs[[hash_fold(doc_id, 5) == 1 for doc_id in docs.doc_id]][["doc_id"]]
    expected = run_corpus_sql("unigram_baseline", documents=docs, held_out=held_out)
    with only_scalable_plans(spark):
        result = language_model_scores(spark, data_dir).toArrow()
    assert_same_rows(result.select(expected.column_names), expected)
    scores = result.to_pandas()
    assert set(scores.doc_id[scores.held_out]) == set(held_out.doc_id)
    training_bpb, held_out_bpb = scores.groupby("held_out").bits_per_byte.median()
    assert training_bpb < held_out_bpb < 2.5
