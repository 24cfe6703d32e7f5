"""Multinomial naive Bayes over tag sets. The vocabulary is stored as a table, so its size is not capped."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    get,
    lit,
    log,
    monotonically_increasing_id,
    rint,
    size,
)

from macrotide.functions.numbers import total
from macrotide.operators.joins import join_lookup
from macrotide.operators.rows import create_small_df
from macrotide.storage.scratch import materialize

# Log probabilities are summed in fixed point (multiples of 1 / LOG_UNITS), so sums do not depend on row order.
LOG_UNITS = 2**32


def fit_tag_model(train_df: DataFrame, path: str, smoothing: float = 0.3) -> list[str]:
    """Fit a model on ``(label, tags)`` rows, save it to ``path``, and return the labels by descending frequency.

    Requires at least one row. Labels must have low cardinality, as each becomes a column. Tags have no such limit.
    """
    class_sizes = train_df.groupBy("label").agg(
        count("*").alias("rows"), F.sum(size("tags")).alias("tags")
    )
    classes = sorted(class_sizes.collect(), key=lambda row: (-row.rows, row.label))
    counts = array(*(count_if(col("label") == row.label) for row in classes)).alias(
        "counts"
    )
    vocabulary = materialize(
        train_df.select("label", explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(counts)
    )
    pseudocounts = smoothing * vocabulary.count()
    probs = (
        (col("counts")[index] + smoothing) / (row.tags + pseudocounts)
        for index, row in enumerate(classes)
    )
    log_probs = array(*(rint(log(prob) * LOG_UNITS).cast("long") for prob in probs))
    vocabulary.select("tag", log_probs.alias("logs")).write.parquet(f"{path}/data")
    priors = [
        (index, row.label, math.log(row.rows)) for index, row in enumerate(classes)
    ]
    labels = create_small_df(
        train_df.sparkSession, priors, "index int, label string, prior double"
    )
    labels.write.parquet(f"{path}/metadata")
    return [row.label for row in classes]


def classify_tags(df: DataFrame, path: str) -> DataFrame:
    """Add the predicted ``label`` and its ``confidence`` for each row's ``tags``. Unknown tags are ignored."""
    spark = df.sparkSession
    classes = sorted(spark.read.parquet(f"{path}/metadata").collect())
    indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
    tags = indexed.select("_row", explode_outer("tags").alias("tag"))
    scores = [
        total(col("logs")[index]) / LOG_UNITS + prior for index, _, prior in classes
    ]
    grouped = join_lookup(
        tags, spark.read.parquet(f"{path}/data"), ["tag"], "left"
    ).groupBy("_row")
    max_score = array_max("scores")

    def add_exp_score(acc: Column, score: Column) -> Column:
        return acc + exp(score - max_score)

    predictions = grouped.agg(array(*scores).alias("scores")).select(
        "_row",
        get(
            lit([row.label for row in classes]),
            array_position("scores", max_score).cast("int") - 1,
        ).alias("label"),
        (1 / aggregate("scores", lit(0.0), add_exp_score)).alias("confidence"),
    )
    return indexed.join(predictions, "_row").drop("_row")
