"""Corpus pipeline from raw documents to a token store: language ID, deduplication, decontamination, mixing, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. All stages but the last preserve the columns of ``docs``, including extras. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from macrotide.llm.decontamination import drop_leaks, find_leaks
from macrotide.llm.language import filter_by_language
from macrotide.llm.mixing import build_mixed_documents
from macrotide.llm.near_duplicates import drop_near_duplicates
from macrotide.llm.queries import train_language_model, store_tokens, plan_training_mix
from macrotide.sources.tables import SourceTables
from macrotide.storage.scratch import materialize, scratch_tables


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose top language probability exceeds 0.5, using a model trained on the labelled rows of ``docs``.

    Null texts and texts without letters are dropped. A row's own ``lang`` is ignored when scoring and left unchanged.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with no words or no id are retained."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and empty texts are retained."""
    return drop_leaks(
        docs, find_leaks(docs, SourceTables(spark, sf_dir).as_stored("benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, trim or drop rows to match the blocks sampled for the training mix. Rows with no words are dropped."""
    return build_mixed_documents(docs, plan_training_mix(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to a new token store in the shared directory and list its contents."""
    return store_tokens(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = SourceTables(spark, sf_dir).as_stored("documents")
    with scratch_tables(spark) as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
