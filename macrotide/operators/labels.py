"""Breadth-first label propagation over co-occurring terms."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, min_by, size, struct

from macrotide.operators.joins import join_lookup
from macrotide.storage.scratch import materialize, scratch_tables


def propagate_labels(term_sets: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate labels from ``seeds`` of ``(term, label)`` through ``term_sets`` of ``(set_id, weight, terms)``.

    In each iteration (``wave``), a term is labelled by a weighted vote of its labelled neighbours, with ties going
    to the smallest label. Seeds have ``wave`` 0, and unreachable terms are omitted.

    Each iteration joins only the previous frontier to the materialized memberships and writes only newly labelled
    terms. Votes are aggregated per set and label, which avoids generating term pairs.
    """
    with scratch_tables(seeds.sparkSession) as stage:
        multi_term_sets = term_sets.filter(size("terms") > 1)
        members = stage(
            multi_term_sets.select("set_id", "weight", explode("terms").alias("term"))
        )
        frontiers = [stage(seeds)]
        while not frontiers[-1].isEmpty():
            # Any labelled neighbour of the current frontier must be in one of the last two frontiers.
            visited = functools.reduce(DataFrame.union, frontiers[-2:])
            frontiers.append(stage(_vote_on_labels(members, frontiers[-1], visited)))
        numbered = (
            frontier.withColumn("wave", lit(iteration))
            for iteration, frontier in enumerate(frontiers)
        )
        return materialize(functools.reduce(DataFrame.union, numbered))


def _vote_on_labels(
    members: DataFrame, frontier: DataFrame, visited: DataFrame
) -> DataFrame:
    set_votes = (
        join_lookup(members, frontier, ["term"])
        .groupBy("set_id", "label")
        .agg(F.sum("weight").alias("votes"))
    )
    unvisited = join_lookup(members, visited.select("term"), ["term"], "left_anti")
    term_votes = (
        unvisited.join(set_votes, "set_id")
        .groupBy("term", "label")
        .agg(F.sum("votes").alias("votes"))
    )
    return term_votes.groupBy("term").agg(
        min_by("label", struct(-col("votes"), "label")).alias("label")
    )
