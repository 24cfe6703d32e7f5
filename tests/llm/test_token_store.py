"""Tests for the rANS codec and the token store, using whole-text tokenization as the reference."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from macrotide.llm import shards, tokenizing
from macrotide.llm.queries import stored_tokens
from macrotide.llm.rans import FrequencyTable
from macrotide.llm.token_store import read_tokens, write_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import only_scalable_plans, collect_sorted_rows

FRAGMENTS = [
    *" \t\n\x0b\x85\x01\u030cΣJa.,!'",
    "'s",
    "Word",
    ". ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoders(word_file):
    return [
        tokenizing.TextEncoder(Path(word_file).read_text("utf-8"), by_word)
        for by_word in (True, False)
    ]


def reference_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids + [1] for encoding in encodings]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 70_000), min_size=1, max_size=9),
    st.integers(1, 400),
    st.integers(0, 10**15),
)
def test_rans_round_trips_with_skewed_frequencies(pattern, repeats, skew):
    symbols = np.array(pattern * repeats)
    counts = np.bincount(symbols)
    counts[0] += skew
    table = FrequencyTable.from_counts(counts)
    assert np.array_equal(table.decode(*table.encode(symbols), len(symbols)), symbols)


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(0).zipf(1.2, 300_000) % 40_000
    counts = np.bincount(symbols)
    entropy = -np.log2(counts[symbols] / len(symbols)).sum()
    states, words = FrequencyTable.from_counts(counts).encode(symbols)
    assert entropy < 8 * (states.nbytes + words.nbytes) < 1.03 * entropy


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.text(max_size=4) | st.sampled_from(FRAGMENTS))))
def test_per_word_encoding_matches_whole_text_encoding(encoders, fragment_lists):
    by_word, whole_text = (
        encoder.encode(pa.array(map("".join, fragment_lists), pa.string()))
        for encoder in encoders
    )
    assert all(map(np.array_equal, by_word, whole_text))


def test_per_word_encoding_matches_tokenizer_for_low_code_points(encoders):
    chars = list(map(chr, range(0x1200)))
    texts = pa.array(
        [
            f"{char} X{char}y. {char}{char} {prev_char}{char},"
            for prev_char, char in zip(chars, chars[1:])
        ]
    )
    assert all(map(np.array_equal, *(encoder.encode(texts) for encoder in encoders)))


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 300)
    for seed in range(4):
        assert all(
            map(
                np.array_equal,
                *(
                    encoder.encode(pa.array([generate_text(seed, 99)]))
                    for encoder in encoders
                ),
            )
        )


def test_per_word_encoding_rejects_whitespace_sensitive_tokenizer(
    spark, tmp_path, byte_file
):
    with pytest.raises(ValueError, match="blanks matter"):
        write_tokens(documents(spark, ["a"]), str(tmp_path), byte_file, 1, by_word=True)


@pytest.mark.parametrize("by_word", [True, False])
def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, monkeypatch, word_file, byte_file, by_word
):
    monkeypatch.setattr(shards, "MIN_RANGE_BYTES", 40_000)
    rows = [
        (None, "no id"),
        (-5, generate_text("long", 30_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (8, "twice"),
        (8, "twice"),
    ]
    rows += [(2**40 + seed, generate_text(seed, 200)) for seed in range(40)]
    tokenizer_path = word_file if by_word else byte_file
    docs = with_conflicting_columns(
        documents(spark, rows[::-1]), "range", "ids"
    ).repartition(3)
    manifest = write_tokens(
        docs, str(tmp_path), tokenizer_path, 1, by_word, block_tokens=1000
    )
    ids_per_doc = reference_token_ids(tokenizer_path, [text for _, text in rows])
    starts = np.cumulative_sum(list(map(len, ids_per_doc)), include_initial=True)
    expected = [
        (start, row[0], token_ids)
        for start, row, token_ids in zip(starts, rows, ids_per_doc)
    ]
    assert (
        collect_sorted_rows(read_tokens(spark, str(tmp_path)), "start", "doc_id", "ids")
        == expected
    )
    assert manifest.count() > manifest.select("file").distinct().count() > 2
    range_df = read_tokens(
        spark, str(tmp_path), start=int(starts[20]) + 1, stop=int(starts[23])
    )
    assert collect_sorted_rows(range_df, "start", "doc_id", "ids") == expected[20:23]


def test_read_detects_single_bit_corruption(spark, tmp_path, word_file):
    write_tokens(documents(spark, [generate_text(1, 500)]), str(tmp_path), word_file, 1)
    (shard_path,) = tmp_path.glob("*.rans")
    # Simulate corruption by flipping one bit.
    content = bytearray(shard_path.read_bytes())
    content[len(content) // 2] ^= 1
    shard_path.write_bytes(content)
    with pytest.raises(PythonException, match="damaged"):
        read_tokens(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_store(spark, tmp_path, word_file):
    write_tokens(documents(spark, []), str(tmp_path), word_file, 1)
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_tokenizer(spark, data_dir):
    docs = stored(data_dir, "documents").sort_values("doc_id")
    ids_per_doc = reference_token_ids(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), docs.text
    )
    lengths = np.array(list(map(len, ids_per_doc)))
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids_per_doc]
    with only_scalable_plans(spark):
        actual = collect_sorted_rows(stored_tokens(spark, data_dir))
    assert actual == list(
        zip(docs.doc_id, np.cumsum(lengths) - lengths, lengths, checksums)
    )
