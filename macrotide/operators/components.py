"""Connected components of a graph of any size and diameter."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode

from macrotide.operators.joins import join_lookup
from macrotide.storage.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots get no row of their own. Each task contracts its edges into stars. Until the stars are disjoint, each
    iteration applies pointer jumping to halve path lengths, then repartitions by node to merge the stars that
    share one. A task emits at most one edge per node, so even a very high-degree node contributes few rows to
    the shuffle.
    """
    stars = _merge_within_partitions(edges.toDF("node", "root"), EDGES_PER_TASK)
    while True:
        num_edges, num_shared_nodes = _count_edges_and_shared_nodes(stars)
        if not num_shared_nodes:
            return stars
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "higher")
        shortcuts = join_lookup(stars, parents, ["root"], "left").select(
            "node", coalesce("higher", "root").alias("root")
        )
        stars = _merge_within_partitions(
            shortcuts.repartition(math.ceil(num_edges / EDGES_PER_TASK), "node"),
            math.inf,
        )


def _count_edges_and_shared_nodes(stars: DataFrame) -> tuple[int, int]:
    """Return the number of edges and the number of nodes that belong to more than one star."""
    endpoints = stars.select(posexplode(array("node", "root")).alias("is_root", "end"))
    nodes = endpoints.groupBy("end").agg(
        F.sum(1 - col("is_root")).alias("edges"), F.max("is_root").alias("own_star")
    )
    return tuple(
        nodes.agg(F.sum("edges"), count_if(col("edges") + col("own_star") > 1)).first()
    )


def _merge_within_partitions(edges: DataFrame, flush_threshold: float) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= flush_threshold:
                yield _contract_to_stars(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield _contract_to_stars(buffer)

    return materialize(edges.mapInArrow(merge_partition, edges.schema.toNullable()))


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("node", "root") for batch in batches]
    )
    node_ids = endpoints.unique().sort()
    src, dst = pc.index_in(endpoints, value_set=node_ids).to_numpy().reshape(2, -1)
    indices = np.arange(len(node_ids))
    root = indices.copy()
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_child = root != indices
    return pa.record_batch(
        {
            "node": node_ids.take(indices[is_child]),
            "root": node_ids.take(root[is_child]),
        }
    )
