"""Per-stage and end-to-end tests for the corpus pipeline, using synthetic documents."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from macrotide.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [
    (seed, generate_text(seed, 300, lang), lang, f"src{seed % 4}")
    for seed, lang in enumerate([*SYLLABLES] * 20)
]
DIRTY_DOCS = [
    (100, "123 456", "ka", "src0"),
    (101, None, None, None),
    (102, CLEAN_DOCS[0][1], "ka", "src1"),
    (103, replace_words(CLEAN_DOCS[1][1], 100), "ze", "src1"),
    (104, f"{generate_text('host', 200)} {BENCHMARK_ITEM}", "ka", "src2"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        documents(spark, CLEAN_DOCS + DIRTY_DOCS).toArrow(),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = documents(spark, CLEAN_DOCS + DIRTY_DOCS)
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    ids = [
        {doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")}
        for result in results
    ]
    assert [before - after for before, after in zip(ids, ids[1:4])] == [
        {100, 101},
        {102, 103},
        {104},
    ]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    mixed_rows = results[4].collect()
    token_spans = collect_sorted_rows(results[5], "start", "n_tokens", "doc_id")
    assert sum(
        len(split_on_whitespace(row.text)) for row in mixed_rows
    ) == pytest.approx(1.5 * 300 * len(CLEAN_DOCS), abs=2)
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert [doc_id for _, _, doc_id in token_spans] == sorted(
        row.doc_id for row in mixed_rows
    )
    assert [start for start, _, _ in token_spans] == [
        0,
        *(start + length for start, length, _ in token_spans[:-1]),
    ]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(results[5])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, None),
        *CLEAN_DOCS[:6],
        CLEAN_DOCS[0],
        (300, generate_text("long", 30_000), "ka"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "kept", "text_key", "offset", "start"
    )
    result = stage(spark, docs, folder)
    assert (300,) in collect_sorted_rows(result, "doc_id")
    assert name == "token_output" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), folder).isEmpty()
