"""Exact k-nearest-neighbour search among earlier points, for low-dimensional vectors.

The space is split one axis at a time, at quantiles computed by Spark, into a k-d style tree whose leaf cells hold
about ``POINTS_PER_CELL`` points. Searching a query point's own cell gives an upper bound on its search radius. Joins
then traverse the tree to the cells within that radius that contain earlier points, and those points are compared with
the query. Each tree level is a table, the depth scales with the data, and nothing is collected to the driver.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from macrotide.functions.numbers import integer_divide
from macrotide.operators.joins import join_lookup
from macrotide.storage.scratch import materialize, scratch_tables

POINTS_PER_CELL = 1_024
BRANCHES = 4
VISITS_PER_TASK = 50_000

# Batches of this size fit in the CPU cache.
DISTANCES_PER_BATCH = 32_000

# Pads the search radius so floating-point error cannot exclude a point exactly on the boundary.
TOLERANCE_FACTOR = 1 + 1e-9


def find_nearest_earlier(points: DataFrame, k: int) -> DataFrame:
    """For each ``(key, time, vector)`` row, find the ``k`` nearest rows with an earlier ``time``.

    ``(key, time)`` must be unique, and ``points`` is read several times. The result has ``key``, ``time``,
    ``match_rank``, ``match_key``, ``match_time`` and ``distance``; ties go to the smallest key, then time.
    """
    num_points, num_dims = points.agg(
        count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    depth = math.ceil(math.log(max(num_points / POINTS_PER_CELL, 1), BRANCHES))
    query_window = Window.partitionBy("key", "time")
    with scratch_tables(points.sparkSession) as stage:
        indexed = points.withColumn("cell", lit(0).cast("long"))
        for level in range(depth):
            indexed = stage(_split_cells(indexed, level % num_dims, stage))
        # Among points with the same vector and time, only the first k by key can be returned as neighbours.
        candidates = stage(_top_n_per_group(indexed, ["vector", "time"], ["key"], k))

        local_matches = _search_cells(
            indexed.withColumn("radius", lit(math.inf)), candidates, ["cell"], k
        )
        radius = when(count("*") == k, F.max("distance") * TOLERANCE_FACTOR)
        radii = local_matches.groupBy("key", "time").agg(radius.alias("radius"))
        queries = (
            points.join(radii, ["key", "time"], "left")
            .fillna(math.inf, ["radius"])
            .withColumn("cell", lit(0))
        )
        for height in reversed(range(depth)):
            queries = _descend(
                stage(queries),
                stage(_build_tree_level(candidates, height, num_dims, k)),
                num_dims,
                k,
            )

        queries = stage(queries.withColumn("cell", col("cell").cast("long")))
        # Salt heavily queried cells, replicating their candidates into each salt bucket.
        buckets = stage(
            queries.groupBy("cell").agg(
                ceil(count("*") / VISITS_PER_TASK).alias("lanes")
            )
        )
        salted = join_lookup(queries, buckets, ["cell"]).withColumn(
            "lane", pmod(xxhash64("key", "time"), "lanes")
        )
        all_salts = explode(sequence(lit(0), col("lanes") - 1))
        replicated = (
            join_lookup(candidates, buckets, ["cell"])
            .withColumn("lane", all_salts)
            .drop("lanes")
        )
        rank = (
            F.row_number()
            .over(query_window.orderBy("distance", "match_key", "match_time"))
            .alias("match_rank")
        )
        matches = _search_cells(salted, replicated, ["cell", "lane"], k)
        ranked = matches.select(
            "key", "time", rank, "match_key", "match_time", "distance"
        )
        return materialize(ranked.filter(col("match_rank") <= k))


def _split_cells(points: DataFrame, axis: int, stage: Callable) -> DataFrame:
    """Split each cell into ``BRANCHES`` quantile bins along an axis, using a small hash-based jitter to break ties."""
    value = col("vector")[axis]
    jittered = value + (F.abs(value) + 1) * F.hash("key", "time", lit(axis)) / 2.0**61
    quantiles = [branch / BRANCHES for branch in range(1, BRANCHES)]
    splits = stage(
        points.groupBy("cell").agg(
            percentile_approx(jittered, quantiles, 200).alias("cuts")
        )
    )
    branch = sum((jittered > col("cuts")[i]).cast("int") for i in range(len(quantiles)))
    return (
        join_lookup(points, splits, ["cell"])
        .withColumn("cell", col("cell") * BRANCHES + branch)
        .drop("cuts")
    )


def _build_tree_level(
    candidates: DataFrame, height: int, num_dims: int, k: int
) -> DataFrame:
    """Return the parent ``cell``, bounding box and ``k`` earliest points of each ``node`` at the given height."""
    points = candidates.withColumn("node", integer_divide("cell", BRANCHES**height))
    axes = [col("vector")[axis] for axis in range(num_dims)]
    boxes = points.groupBy("node").agg(
        array(*map(F.min, axes)).alias("low"), array(*map(F.max, axes)).alias("high")
    )
    earliest = _top_n_per_group(points, ["node"], ["time", "key"], k)
    earliest_by_node = earliest.groupBy("node").agg(
        sort_array(collect_list(struct("time", "vector"))).alias("elders")
    )
    return boxes.join(earliest_by_node, "node").withColumn(
        "cell", integer_divide("node", BRANCHES)
    )


def _descend(queries: DataFrame, nodes: DataFrame, num_dims: int, k: int) -> DataFrame:
    """Route queries to the child nodes within their radius, tightening it where a child has ``k`` earlier points."""
    vector = col("vector")
    earliest = col("elders")
    axes = range(num_dims)

    def norm(offsets: list[Column]) -> Column:
        return sqrt(sum(offset * offset for offset in offsets))

    box_dist = norm(
        [
            greatest(col("low")[i] - vector[i], vector[i] - col("high")[i], lit(0.0))
            for i in axes
        ]
    )
    max_dist = array_max(
        transform(
            earliest, lambda point: norm([point["vector"][i] - vector[i] for i in axes])
        )
    )
    upper_bound = when(
        get(earliest, k - 1)["time"] < col("time"), max_dist * TOLERANCE_FACTOR
    )
    return (
        join_lookup(
            queries.withColumn("cell", col("cell").cast("long")), nodes, ["cell"]
        )
        .filter((earliest[0]["time"] < col("time")) & (box_dist <= col("radius")))
        .select(
            "key",
            "time",
            "vector",
            "node",
            box_dist.alias("gap"),
            least("radius", upper_bound).alias("radius"),
        )
        .withColumn("radius", F.min("radius").over(Window.partitionBy("key", "time")))
        .filter(col("gap") <= col("radius"))
        .select("key", "time", "vector", "radius", col("node").alias("cell"))
    )


def _top_n_per_group(
    df: DataFrame, group_cols: list[str], order: list[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark applies the limit in every task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("number", row_number).filter(col("number") <= n).drop("number")


def _search_cells(
    queries: DataFrame, candidates: DataFrame, group_cols: list[str], k: int
) -> DataFrame:
    key_type, time_type = (
        queries.schema[name].dataType.simpleString() for name in ("key", "time")
    )
    aliased_candidates = candidates.select(
        *(col(name).alias(name) for name in candidates.columns)
    )
    return (
        queries.groupBy(*group_cols)
        .cogroup(aliased_candidates.groupBy(*group_cols))
        .applyInArrow(
            lambda cell_queries, cell_candidates: _search_cell(
                cell_queries, cell_candidates, k
            ),
            f"key {key_type}, time {time_type}, match_key {key_type}, match_time {time_type}, distance double",
        )
    )


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` nearest earlier candidates within each query's radius."""
    candidates = candidates.sort_by([("key", "ascending"), ("time", "ascending")])
    vectors, others = (
        _to_matrix(table["vector"].combine_chunks()) for table in (queries, candidates)
    )
    times = queries["time"].to_numpy()
    other_times = candidates["time"].to_numpy()
    nearest_idx = np.zeros((len(times), k), dtype=np.int64)
    nearest_dist = np.full((len(times), k), np.inf)
    batch_size = max(1, DISTANCES_PER_BATCH // max(len(others), 1))
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(times) if len(others) else 0, batch_size)
    ):
        distances = _pairwise_distances(
            vectors[batch], times[batch], others, other_times
        )
        for rank in range(k):
            min_idx = np.arange(len(distances)), distances.argmin(axis=1)
            nearest_idx[batch, rank], nearest_dist[batch, rank] = (
                min_idx[1],
                distances[min_idx],
            )
            distances[min_idx] = np.inf
    in_radius = np.isfinite(nearest_dist) & (
        nearest_dist <= queries["radius"].to_numpy()[:, None]
    )
    query_ids = queries.select(["key", "time"]).take(np.nonzero(in_radius)[0])
    match_ids = candidates.select(["key", "time"]).take(nearest_idx[in_radius])
    return pa.table(
        [*query_ids.columns, *match_ids.columns, nearest_dist[in_radius]],
        ["key", "time", "match_key", "match_time", "distance"],
    )


def _pairwise_distances(
    vectors: np.ndarray, times: np.ndarray, others: np.ndarray, other_times: np.ndarray
) -> np.ndarray:
    """Compute pairwise Euclidean distances, using infinity where the other point is not earlier."""
    squared_dists = np.where(other_times < times[:, None], 0.0, np.inf)
    for coords, other_coords in zip(vectors.T, np.ascontiguousarray(others.T)):
        offsets = coords[:, None] - other_coords
        squared_dists += np.square(offsets, out=offsets)
    return np.sqrt(squared_dists, out=squared_dists)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return (
        vectors.flatten().to_numpy().reshape(len(vectors), -1)
        if len(vectors)
        else np.empty((0, 1))
    )
