"""Column expressions and row filters shared by the corpus operators."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    from_json,
    lit,
    max_by,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from macrotide.operators.joins import join_lookup
from macrotide.storage.scratch import materialize, scratch_tables

# In JVM regexes, whitespace is exactly the space and tab through carriage return; a word is a run of anything else.
WHITESPACE = r"\s"
WORD = r"\S+"


def null_to_empty(text_col: str) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return coalesce(col(text_col).cast("string"), lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def in_fold(n_folds: int, fold_index: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold_index``. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding the JVM call per element that ``lit`` would make."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``df``, of any schema, to the single-column ``excluded_keys``. Rows with a null ``key`` are kept."""
    keyed_df = df.select(key.alias("key"), struct("*").alias("row"))
    filtered_df = join_lookup(keyed_df, excluded_keys.toDF("key"), ["key"], "left_anti")
    return filtered_df.select("row.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. All rows with a null id are kept.

    Only rows with duplicate ids are regrouped; a table without duplicates is returned unchanged.
    """
    id_counts = docs.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    dup_ids = materialize(id_counts.filter(col("count") > 1).select("doc_id"))
    if dup_ids.isEmpty():
        return docs
    duplicates = join_lookup(
        docs.select("doc_id", struct("*").alias("row")),
        dup_ids,
        ["doc_id"],
        "left_semi",
    )
    max_row = max_by("row", struct("row.text", col("row").cast("string")))
    deduplicated = (
        duplicates.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    )
    return exclude_keys(docs, col("doc_id"), dup_ids).union(deduplicated)


def sample_labelled_examples(
    examples: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample up to ``max_rows`` distinct, untruncated ``(text, label)`` examples totalling at most ``max_bytes``.

    Labels are balanced in expectation, provided each has enough rows. Sampling uses a hash of the text, so the
    sample and its order do not depend on partitioning. Examples with a null label, null or empty text, or text
    larger than an eighth of ``max_bytes`` are excluded.
    """
    labelled = examples.select("text", col(label_col).alias("label")).filter(
        col("label").isNotNull()
    )
    n_bytes = octet_length("text")
    with scratch_tables(examples.sparkSession) as persist:
        candidates = (
            join_lookup(labelled, persist(labelled.groupBy("label").count()), ["label"])
            .filter(n_bytes.between(1, max_bytes // 8))
            .withColumn(
                "draw",
                shiftrightunsigned(xxhash64("text", "label"), 1).cast("double")
                * col("count"),
            )
        )
        bottom_k = (
            candidates.select("draw", n_bytes.alias("size"))
            .distinct()
            .orderBy("draw")
            .limit(max_rows)
            .toArrow()
        )
        draws_in_budget = bottom_k["draw"].to_numpy()[
            np.cumsum(bottom_k["size"].to_numpy()) <= max_bytes
        ]
        sample = candidates.filter(
            col("draw") <= float(draws_in_budget.max(initial=-1))
        ).dropDuplicates(["draw"])
        return sample.toArrow().sort_by("draw").select(["text", "label"])
