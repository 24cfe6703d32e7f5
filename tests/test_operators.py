"""Tests that operators for large and skewed inputs match simple, single-task reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, median, spark_partition_id

from macrotide.operators.components import connected_components
from macrotide.operators.distributions import exact_medians, with_rank
from macrotide.operators.joins import join_lookup, join_salted
from macrotide.operators.neighbours import find_nearest_earlier
from macrotide.operators.ordering import (
    cumulative_frame,
    whole,
    with_bounded_window_columns,
    with_position,
    with_running_total,
)
from macrotide.operators.rows import create_small_df
from macrotide.operators.sequences import hodrick_prescott
from macrotide.session import session_settings
from tests.support import collect_sorted_rows

# Disable partition coalescing and automatic broadcast joins so small test inputs still span multiple partitions.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def spread_out(spark, tiny_limits):
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    rng = random.Random(7)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{index % 9}"]), index, rng.randrange(-3, 9))
        for index in range(120)
    ]
    return create_small_df(
        spark, rng.sample(rows, len(rows)), "key string, id int, amount bigint"
    )


def test_with_position_assigns_consecutive_row_numbers(skewed):
    assert collect_sorted_rows(
        with_position(skewed, [desc("id")]), "id", "position"
    ) == [(n, 120 - n) for n in range(120)]


@pytest.mark.parametrize("reach", [1, 3, 7])
def test_lag_and_lead_cross_block_boundaries(skewed, reach):
    def build_columns(window):
        return {
            "back": lag("id", reach).over(window),
            "ahead": lead("id", reach).over(window),
        }

    actual_df = with_bounded_window_columns(
        with_position(skewed, ["key", "id"]), ["key"], reach, build_columns
    )
    expected_df = skewed.withColumns(
        build_columns(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_running_totals_carry_across_blocks(skewed):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.withColumns(
        {
            "running_total": F.sum("amount").over(cumulative_frame(window)),
            "group_total": F.sum("amount").over(whole(window)),
        }
    )
    actual_df = with_running_total(
        with_position(skewed, ["key", "id"]), ["key"], col("amount")
    )
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_exact_medians(skewed):
    assert collect_sorted_rows(
        exact_medians(skewed, ["key"], "amount")
    ) == collect_sorted_rows(skewed.groupBy("key").agg(median("amount")))


def test_tied_rows_share_a_rank(skewed):
    expected_df = skewed.withColumn(
        "rank", F.rank().over(Window.orderBy(desc("amount")))
    )
    assert collect_sorted_rows(
        with_rank(skewed, "amount", "rank")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup_df = create_small_df(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)],
        "key string, extra int",
    )
    assert collect_sorted_rows(
        join_salted(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_large_lookup_join_skips_broadcast_and_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(400, numPartitions=16).select(
        (col("id") * 0).alias("key")
    )
    joined_df = join_lookup(
        duplicates_df,
        create_small_df(spark, [(0, "x")], "key int, extra string"),
        ["key"],
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 200


def test_salted_join_distributes_hot_key_from_single_partition(spark):
    hot_key_df = spark.range(400, numPartitions=1).withColumn("key", col("id") * 0)
    joined_df = join_salted(
        hot_key_df, create_small_df(spark, [(0, "x")], "key int, extra string"), ["key"]
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 200
    )


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(3)
    nodes = [f"n{index:03}" for index in rng.sample(range(400), 400)]
    chain = nodes[:250]
    star = nodes[250:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        tuple(pair),
        tuple(pair[::-1]),
    ]
    actual_df = connected_components(
        create_small_df(spark, rng.sample(edges, len(edges)), "a string, b string")
    )
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(actual_df) == sorted(expected)


@pytest.mark.parametrize("size", [0, 1, 4, 400])
def test_find_nearest_earlier_matches_brute_force(spark, size):
    rng = np.random.default_rng(size)
    vectors = rng.normal(size=(size, 3)).round(1)
    vectors[::3] = 0.5
    times = np.where(np.arange(size) < 3, np.arange(size), rng.integers(2, 9, size))
    points = [
        (f"k{index:03}", int(times[index]), vectors[index].tolist())
        for index in range(size)
    ]
    expected = []
    for key, time, vector in points:
        distances = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
        candidates = sorted(
            (distances[i], *other[:2])
            for i, other in enumerate(points)
            if other[1] < time
        )
        expected += [
            (key, time, rank, *match, distance)
            for rank, (distance, *match) in enumerate(candidates[:5], 1)
        ]
    actual_df = find_nearest_earlier(
        create_small_df(spark, points, "key string, time int, vector array<double>"), 5
    )
    assert collect_sorted_rows(actual_df) == expected


def test_hodrick_prescott_matches_dense_solver(spark):
    rng = np.random.default_rng(5)
    sequences = [
        rng.normal(size=length).cumsum().tolist() for length in (1, 2, 3, 4, 200, 2, 37)
    ]
    df = create_small_df(
        spark, [(values,) for values in sequences], "y array<double>"
    ).coalesce(1)
    for values, trend in df.select("y", hodrick_prescott("y", 14_400.0)).collect():
        second_diff = np.diff(np.eye(len(values)), 2, axis=0)
        expected = np.linalg.solve(
            np.eye(len(values)) + 14_400 * second_diff.T @ second_diff, values
        )
        np.testing.assert_allclose(trend, expected, atol=1e-9)
