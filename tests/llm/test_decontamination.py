"""Tests for benchmark leak detection against a brute-force window search, using synthetic items and documents."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from macrotide.llm.decontamination import drop_leaks, find_leaks, flag_leaks, text_key
from macrotide.llm.queries import benchmark_contamination
from macrotide.operators.rows import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import only_scalable_plans, collect_sorted_rows

PREAMBLE = generate_text("preamble", 12)
ITEMS = [generate_text(f"item {size}", size) for size in (6, 15, 30, 31, 60)] + [
    f"{PREAMBLE} {generate_text(n, 14)}" for n in range(4)
]


def benchmark(spark, rows):
    return create_small_df(spark, list(rows), "item_id bigint, text string")


def inside(passage, seed=0):
    return f"{generate_text(f'before {seed}', 40)} {passage} {generate_text(f'after {seed}', 40)}"


def brute_force_leaks(spark, texts, radius=64, items=ITEMS):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.upper())

    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    vocabulary = create_small_df(
        spark,
        [(word,) for text in texts + items for word in set(tokenize(text))],
        "word string",
    )
    hashes = dict(vocabulary.select("word", xxhash64("word")).collect())

    def simhash(words):
        bit_counts = [
            sum(hashes[word] >> bit & 1 for word in set(words)) for bit in range(64)
        ]
        return sum(
            (2 * count > len(set(words))) << bit for bit, count in enumerate(bit_counts)
        )

    item_frequencies = Counter(
        shingle for item in items for shingle in get_shingles(tokenize(item))
    )

    def sum_squared_idf(shingles):
        return sum(
            math.log1p(len(items) / (item_frequencies[shingle] or 1)) ** 2
            for shingle in shingles
        )

    for doc_id, words in enumerate(map(tokenize, texts)):
        for item_id, item in enumerate(map(tokenize, items)):
            matches = []
            for start in range(max(len(words) - len(item), 0) + 1):
                window = words[start : start + len(item)]
                window_shingles = get_shingles(window)
                item_shingles = get_shingles(item)
                similarity = round(
                    sum_squared_idf(window_shingles & item_shingles)
                    / math.sqrt(
                        sum_squared_idf(window_shingles)
                        * sum_squared_idf(item_shingles)
                    ),
                    9,
                )
                if (
                    similarity >= 0.75
                    and (distance := (simhash(window) ^ simhash(item)).bit_count())
                    <= radius
                ):
                    matches.append((similarity, -start, distance))
            if matches:
                similarity, start, distance = max(matches)
                yield doc_id, item_id, -start, distance, similarity


@pytest.mark.parametrize("radius", [2, 6, 11])
def test_indexed_search_with_pruning_matches_brute_force(spark, tiny_limits, radius):
    texts = [inside(item) for item in ITEMS] + [
        inside(PREAMBLE),
        ITEMS[2],
        " ".join(ITEMS[4].split()[:50]),
    ]
    texts += [
        inside(replace_words(ITEMS[item_id], *range(offset, 60, 23)), offset)
        for item_id in (1, 2, 4)
        for offset in range(0, 24, 3)
    ]
    texts += [inside(" ".join(ITEMS[4].split()[start:])) for start in range(4, 24, 4)]
    texts += [f"{ITEMS[1]} {ITEMS[3]} {ITEMS[1]}"]
    docs = documents(spark, texts)
    leaks = docs.withColumn("text_key", text_key()).join(
        find_leaks(docs, benchmark(spark, enumerate(ITEMS)), radius=radius), "text_key"
    )
    expected = list(brute_force_leaks(spark, texts, radius))
    assert (
        collect_sorted_rows(
            leaks, "doc_id", "item_id", "first_word", "distance", "similarity"
        )
        == expected
    )
    assert len(ITEMS) < len({row[0] for row in expected}) < len(texts)


def collect_leaks(spark, texts, items):
    docs = documents(spark, texts)
    leaks = find_leaks(docs, benchmark(spark, enumerate(items)))
    matched_df = docs.withColumn("text_key", text_key()).join(leaks, "text_key")
    return collect_sorted_rows(
        matched_df, "doc_id", "item_id", "first_word", "distance", "similarity"
    )


def test_detects_partial_quotes_regardless_of_simhash_distance(spark):
    plain_items = [generate_text(f"plain {n}", 50) for n in range(12)]
    questions = [generate_text(f"question {n}", 32) for n in range(12)]
    instructions = generate_text("instructions", 30)
    items = plain_items + [f"{instructions} {question}" for question in questions]
    quotes = (
        [" ".join(item.split()[:length]) for item in plain_items for length in (37, 40)]
        + questions
        + [instructions]
    )
    texts = [inside(quote, seed) for seed, quote in enumerate(quotes)]
    expected = list(brute_force_leaks(spark, texts, items=items))
    assert collect_leaks(spark, texts, items) == expected
    assert (
        len(plain_items) <= len(expected) < len(texts)
        and max(row[3] for row in expected) > 11
    )


def test_detects_long_items_at_any_offset(spark):
    items = [generate_text("long", 65), generate_text("longer", 150)]
    texts = [
        f"{generate_text(offset, offset)} {item} {generate_text('end', 9)}"
        for item in items
        for offset in (6, 7, 11)
    ]
    actual = collect_leaks(spark, texts, items)
    assert actual == list(brute_force_leaks(spark, texts, items=items))
    assert [row[2:] for row in actual] == [(6, 0, 1), (7, 0, 1), (11, 0, 1)] * 2


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    long_item = generate_text("long item", 700)
    items = [
        (1, ITEMS[2]),
        (1, ITEMS[2]),
        (2, ITEMS[2]),
        (3, None),
        (4, ""),
        (5, "Two words"),
        (None, long_item),
    ]
    reformatted_text = inside("!!\n".join(ITEMS[2].upper().split()))
    contaminated_rows = [
        (20, reformatted_text),
        (20, reformatted_text),
        (None, "two, WORDS"),
        (21, f"{generate_text(0, 50_003)} {long_item} end"),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "these two words hide in a longer text"),
    ]
    docs = with_conflicting_columns(
        documents(spark, contaminated_rows + clean_rows),
        "text_key",
        "item_id",
        "contaminated",
    )
    leaks = find_leaks(docs, with_conflicting_columns(benchmark(spark, items), "item"))
    flagged_df = flag_leaks(docs, leaks)
    assert collect_sorted_rows(
        flagged_df.filter("contaminated"), "doc_id", "n_items", "item_id"
    ) == [
        (None, 1, 5),
        (20, 2, 1),
        (20, 2, 1),
        (21, 1, None),
    ]
    clean_df = drop_leaks(docs, leaks)
    assert flagged_df.count() == docs.count() and clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == clean_rows


def test_empty_inputs_produce_no_leaks(spark):
    docs = documents(spark, ITEMS)
    items = benchmark(spark, enumerate(ITEMS))
    assert (
        find_leaks(docs, items.limit(0)).isEmpty()
        and find_leaks(docs.limit(0), items).isEmpty()
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    items = stored(data_dir, "benchmark").text.str.upper()
    docs = stored(data_dir, "documents")
    expected = [
        (doc_id, any(item in text.upper() for item in items))
        for doc_id, text in zip(docs.doc_id, docs.text)
    ]
    with only_scalable_plans(spark, without_python=True):
        assert collect_sorted_rows(
            benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        ) == sorted(expected)
