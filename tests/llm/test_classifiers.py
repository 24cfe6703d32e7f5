"""Tests for the language and toxicity classifiers: held-out accuracy, bounded sampling and edge cases."""

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from macrotide.llm import language, toxicity
from macrotide.llm.corpus import sample_labelled_examples
from macrotide.llm.language import (
    FtrlParams,
    fit_language_model,
    filter_by_language,
    with_language,
)
from macrotide.llm.queries import document_languages, toxicity_scores
from macrotide.llm.toxicity import fit_toxicity_model, with_toxicity
from macrotide.operators.rows import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    hash_fold,
    stored,
    with_conflicting_columns,
)
from tests.support import only_scalable_plans, collect_sorted_rows

# Synthetic stand-ins for toxic words.
INSULTS = ["grobnak", "zwerfling", "quuxface", "blorgus"]


def insulting(seed, insults=INSULTS):
    return f"{generate_text(seed, 50)} {insults[seed % len(insults)]}, {generate_text(-seed, 50)} {insults[seed // 4 % len(insults)]}"


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "text string, toxic int")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (seed, generate_text(seed, 5 + seed, lang), lang)
        for seed in range(60)
        for lang in SYLLABLES
    ]
    return documents(
        spark, rows + [(None, None, "xx"), (1, "123", "yy"), (2, "unlabelled", None)]
    )


@pytest.fixture(scope="module")
def languages(examples):
    return fit_language_model(examples)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(generate_text(seed, 20), int(seed < 60)) for seed in range(600)] + [
        (None, 1),
        ("", 1),
        ("no label", None),
    ]
    sample = sample_labelled_examples(make_labelled_df(spark, rows), "toxic", 60, 10**6)
    assert sample.num_rows == 60 and 20 <= sum(sample["label"].to_pylist()) <= 40
    assert sample.equals(
        sample_labelled_examples(
            make_labelled_df(spark, rows[::-1] * 2).repartition(5), "toxic", 60, 10**6
        )
    )
    assert (
        1800
        < len(
            "".join(
                sample_labelled_examples(
                    make_labelled_df(spark, rows), "toxic", 60, 2000
                )["text"].to_pylist()
            )
        )
        <= 2000
    )


def test_language_detection_handles_edge_cases(spark, languages):
    mostly_ze = f"{generate_text(1, 3000)} {generate_text(1, 200_000, 'ze')}"
    texts = [
        None,
        "",
        " \n",
        "123 ... 😀",
        generate_text("new", 30).upper(),
        mostly_ze,
        mostly_ze,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "score", "lang_pred")
    actual = collect_sorted_rows(
        with_language(docs, languages), "doc_id", "lang_pred", "score"
    )
    assert languages.languages == ["ka", "ze"]
    assert [row[1] for row in actual] == ["und"] * 4 + ["ka", "ze", "ze"]
    assert [row[2] for row in actual[:4]] == [0] * 4 and all(
        0.8 < row[2] <= 1 for row in actual[4:]
    )
    filtered_df = filter_by_language(docs, languages, languages=["ze"])
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id", "score"
    ) == [(5, "clash"), (6, "clash")]


def test_char_ngrams_respect_text_boundaries_regardless_of_chunk_size(monkeypatch):
    texts = pa.array(["Ab, ab", "", "ab ab", generate_text(1, 30, "ze")])
    starts, features, counts = unchunked = language._count_ngrams(texts)
    assert np.add.reduceat(counts, starts)[:3].tolist() == [
        7 + 6 + 5 + 4,
        1,
        7 + 6 + 5 + 4,
    ]
    assert np.array_equal(features[: starts[1]], features[starts[2] : starts[3]])
    monkeypatch.setattr(language, "CHARS_AT_ONCE", 5)
    assert all(map(np.array_equal, language._count_ngrams(texts), unchunked))


def test_stronger_l1_penalty_gives_sparser_weights(examples, languages):
    sparse_model = fit_language_model(examples, optimiser=FtrlParams(l1=0.1))
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(languages.weights) / 2
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "ka lo", "ka")], ("ka", 1))]
)
def test_language_model_handles_zero_or_one_training_language(spark, rows, expected):
    model = fit_language_model(documents(spark, rows))
    assert collect_sorted_rows(
        with_language(documents(spark, ["text"]), model), "lang_pred", "score"
    ) == [expected]
    assert collect_sorted_rows(
        filter_by_language(documents(spark, ["text", "123", None]), model), "text"
    ) == [("text",)]
    assert filter_by_language(documents(spark, []), model).isEmpty()


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, data_dir):
    with only_scalable_plans(spark):
        result = (
            document_languages(spark, data_dir)
            .toPandas()
            .merge(stored(data_dir, "documents"))
        )
    assert list(result.held_out) == [
        hash_fold(doc_id, 5) == 0 for doc_id in result.doc_id
    ]
    held_out = result[result.held_out]
    accuracy = (held_out.lang == held_out.lang_pred).mean()
    assert accuracy > 0.98 and abs(held_out.score.mean() - accuracy) < 0.03


def test_flags_insults_at_any_position_but_not_edge_case_texts(spark):
    rows = [(insulting(seed), 1) for seed in range(1, 60)] + [
        (generate_text(seed, 100), 0) for seed in range(100, 400)
    ]
    model = fit_toxicity_model(
        make_labelled_df(
            spark, rows + [(None, 1), ("", 0), ("no label", None), rows[0]]
        )
    )
    toxic_suffix_text = (
        f"{generate_text('long', 100_000)} {' '.join(INSULTS * 3).upper()}!"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("clean", 5000),
        insulting(999),
        toxic_suffix_text,
    ]
    scored_df = with_toxicity(
        with_conflicting_columns(documents(spark, texts), "score"), model
    )
    actual = collect_sorted_rows(scored_df, "doc_id", "predicted", "score")
    assert [row[1] for row in actual] == [0] * (len(texts) - 2) + [1, 1] and all(
        0 <= row[2] <= 1 for row in actual
    )
    assert with_toxicity(documents(spark, []), model).isEmpty()


def test_two_word_windows_detect_toxic_phrase_of_benign_words(spark):
    rows = [(insulting(seed, ["wet carrot"]), 1) for seed in range(1, 60)]
    rows += [(insulting(seed, ["wet", "carrot"]), 0) for seed in range(100, 400)]
    docs = documents(
        spark, [insulting(997, ["wet", "carrot"]), insulting(998, ["wet carrot"])]
    )
    model = fit_toxicity_model(make_labelled_df(spark, rows), window_words=2)
    assert collect_sorted_rows(with_toxicity(docs, model), "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
    ]


def test_default_toxicity_model_detects_phrases_and_single_words(spark):
    rows = [(insulting(seed, ["wet carrot"]), 1) for seed in range(1, 50)]
    rows += [(insulting(seed), 1) for seed in range(50, 100)]
    rows += [(insulting(seed, ["wet", "carrot"]), 0) for seed in range(100, 400)]
    docs = documents(
        spark,
        [
            insulting(997, ["carrot wet"]),
            insulting(998, ["wet carrot"]),
            insulting(999),
        ],
    )
    scored_df = with_toxicity(docs, fit_toxicity_model(make_labelled_df(spark, rows)))
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
        (2, 1),
    ]


def test_trainer_peak_memory_is_bounded_for_word_pairs():
    letters = np.random.default_rng(1).integers(
        ord("a"), ord("z") + 1, (100, 500, 4), np.uint8
    )
    windows = toxicity._extract_windows(
        pa.array([b" ".join(map(bytes, words)).decode() for words in letters]), 2
    )
    tracemalloc.start()
    try:
        toxicity._Trainer(windows, np.arange(100) < 20, np.arange(100) % toxicity.FOLDS)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 * len(windows.distinct)


def test_pruned_windows_are_below_all_margin_thresholds(monkeypatch):
    monkeypatch.setattr(toxicity, "WINDOWS_AT_ONCE", 100)
    dictionaries = toxicity.Dictionaries(
        " ".join(INSULTS).encode(), generate_text(1, 20_000).encode()
    )
    toxic_compressor = toxicity._compressor(dictionaries.toxic)
    ordinary_compressor = toxicity._compressor(dictionaries.ordinary)
    repeated_words = " ".join(
        f"{word} {word}" for word in generate_text(2, 500).split()
    )
    windows = toxicity._extract_windows(
        pa.array(["a", repeated_words, *map(insulting, range(2, 40))]), 2
    ).distinct
    padded = [
        f" {window} ".encode() + toxicity.PADDING for window in windows.to_pylist()
    ]
    margins = np.array(
        [
            len(ordinary_compressor.compress(window))
            - len(toxic_compressor.compress(window))
            for window in padded
        ]
    )
    margin_floor = min(toxicity.MARGIN_THRESHOLDS) - 1
    assert margins.max() > margin_floor
    assert np.array_equal(
        toxicity._build_margin_scorer(dictionaries)(windows).clip(margin_floor),
        margins.clip(margin_floor),
    )


def test_skips_toxic_compressor_when_margin_threshold_is_unreachable(monkeypatch):
    dictionaries = toxicity.Dictionaries(
        " ".join([*INSULTS, generate_text(3, 4)]).encode(),
        generate_text(1, 20_000).encode(),
    )
    toxic_compressor = toxicity._compressor(dictionaries.toxic)
    ordinary_compressor = toxicity._compressor(dictionaries.ordinary)
    windows = toxicity._extract_windows(
        pa.array([generate_text(1, 20_000), insulting(2), "".join(INSULTS * 3)]), 2
    ).distinct
    padded = [
        f" {window} ".encode() + toxicity.PADDING for window in windows.to_pylist()
    ]
    margins = np.array(
        [
            len(ordinary_compressor.compress(window))
            - len(toxic_compressor.compress(window))
            for window in padded
        ]
    )
    spies = {
        dictionaries.toxic: mock.Mock(wraps=toxic_compressor),
        dictionaries.ordinary: mock.Mock(wraps=ordinary_compressor),
    }
    monkeypatch.setattr(toxicity, "_compressor", spies.get)
    margin_floor = min(toxicity.MARGIN_THRESHOLDS) - 1
    assert np.array_equal(
        toxicity._build_margin_scorer(dictionaries)(windows).clip(margin_floor),
        margins.clip(margin_floor),
    )
    assert (
        0
        < spies[dictionaries.toxic].compress.call_count
        < spies[dictionaries.ordinary].compress.call_count / 2
    )


@pytest.mark.parametrize("rows", [[], [("only ordinary text", 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, rows):
    scored_df = with_toxicity(
        documents(spark, [insulting(1), None]),
        fit_toxicity_model(make_labelled_df(spark, rows)),
    )
    assert collect_sorted_rows(scored_df, "predicted") == [(0,), (0,)]


def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    with only_scalable_plans(spark):
        result = toxicity_scores(spark, data_dir).toPandas()
    assert list(result.held_out) == [
        hash_fold(doc_id, 3) == 1 for doc_id in result.doc_id
    ]
    held_out = result[result.held_out].merge(stored(data_dir, "labels"))
    false_positive_rate, recall = held_out.groupby("toxic").predicted.mean()
    assert (
        len(result) == len(stored(data_dir, "documents"))
        and false_positive_rate < 0.01
        and recall > 0.85
    )
