"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run``
stores what a stage returns and hands it to the next.  All stages but the last
keep the columns of ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm import jaccard_join, language, mixing, packing, pii
from jobpulse.sources.tables import materialize, read_table, run_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts of no language; fill in the language where it is missing.
    If no text has a language to learn from, all documents stay as they are."""
    if docs.where("lang IS NOT NULL AND text IS NOT NULL").isEmpty():
        return docs
    labelled = language.label_rows(docs, F.lit(True)).where(F.col("lang_pred") != language.UNKNOWN)
    known = F.coalesce("row.lang", "lang_pred")
    return labelled.select(*[known.alias(c) if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns])


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_of_each_group(docs, width=5, similarity=(4, 5))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = pii.mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 1024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near copies", distinct_texts),
    ("personal data", without_personal_data),
    ("source mix", weighted_mix),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed sequences."""
    folder, docs = run_dir(spark, "corpus_pipeline"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{folder}/stage-{number}")
    return docs
