"""Queries that run each corpus operator with production parameters on the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from macrotide.llm.context_mixing import fit_context_model, with_code_length
from macrotide.llm.corpus import in_fold
from macrotide.llm.decontamination import find_leaks, flag_leaks
from macrotide.llm.language import LanguageModel, fit_language_model, with_language
from macrotide.llm.mixing import MixPlan, cyclic_weights, plan_mix
from macrotide.llm.near_duplicates import find_near_duplicate_groups
from macrotide.llm.quality import fit_quality_model, evaluate_quality
from macrotide.llm.token_store import read_tokens, write_tokens
from macrotide.llm.toxicity import fit_toxicity_model, with_toxicity
from macrotide.llm.unigram import fit_unigram_model, unigram_scores
from macrotide.llm.warc import read_warc, write_warc
from macrotide.operators.joins import join_lookup
from macrotide.sources.tables import SourceTables
from macrotide.storage.scratch import materialize, scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# ``in_fold`` arguments for the folds held out from training for evaluation.
SCORING_FOLD = 5, 1
TOXICITY_FOLD = 3, 1
LANGUAGE_FOLD = 5, 0


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's predictability under context mixing (``score``) and word unigrams (``base_score``)."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", in_fold(*SCORING_FOLD).alias("held_out")
    )
    train_docs = docs.filter(~col("held_out"))
    unigram_model = fit_unigram_model(train_docs)
    scored = with_code_length(docs, fit_context_model(train_docs))
    return unigram_scores(scored, unigram_model, scored.drop("text").columns).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``output_dir`` (default: a new shared scratch path) and list their records."""
    output_dir = output_dir or scratch_path(spark, "warc")
    write_warc(SourceTables(spark, data_dir).as_stored("pages"), output_dir)
    records = read_warc(spark, output_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token ids of all documents to ``output_dir``, and read back one row per document."""
    return store_tokens(_read_documents(spark, data_dir), output_dir)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and locate the closest match."""
    docs = _read_documents(spark, data_dir)
    return flag_leaks(
        docs, find_leaks(docs, SourceTables(spark, data_dir).as_stored("benchmark"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and prediction, using a model trained on ``labels``."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", in_fold(*TOXICITY_FOLD).alias("held_out")
    )
    train_docs = join_lookup(
        docs.filter(~col("held_out")),
        _read_labels(spark, data_dir, "toxic"),
        ["doc_id"],
    )
    return with_toxicity(docs, fit_toxicity_model(train_docs)).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = _read_documents(spark, data_dir)
    predictions = with_language(
        docs.select("doc_id", "text"), train_language_model(docs)
    )
    return predictions.select(
        "doc_id", in_fold(*LANGUAGE_FOLD).alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, trusting the documents marked good in ``labels``."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    labelled = join_lookup(
        docs, _read_labels(spark, data_dir, "quality"), ["doc_id"], "left"
    )
    return evaluate_quality(docs, fit_quality_model(labelled, col("quality") == 1))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document, with its source's size and target."""
    return plan_training_mix(_read_documents(spark, data_dir)).usage()


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on the labelled documents outside ``LANGUAGE_FOLD``."""
    return fit_language_model(docs.filter(~in_fold(*LANGUAGE_FOLD)))


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2)


def store_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store with ``TOKENIZER``, and read back each document's location and checksum.

    ``output_dir`` defaults to a new shared scratch path, and ``tokenizer_dir`` to the ``TOKENIZER_DIR`` environment
    variable.
    """
    output_dir = output_dir or scratch_path(docs.sparkSession, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    write_tokens(docs, output_dir, tokenizer_file, END_ID, by_word=True)
    return read_tokens(docs.sparkSession, output_dir, with_ids=False)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceTables(spark, data_dir).as_stored("documents")


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return one row per labelled document, with its maximum ``label_col`` value."""
    labels = SourceTables(spark, data_dir).as_stored("labels")
    return materialize(labels.groupBy("doc_id").agg(F.max(label_col).alias(label_col)))
