"""Prepares a corpus for training: from raw documents to packed token sequences.

    from corpus_pipeline import run
    run(spark, "/data/landing")

Each stage takes (spark, docs, folder) and returns a DataFrame. Its result is written to the
shared folder before the next one starts, so a stage never runs twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm import jobs, line_chunks, near_duplicates, packing, personal_data, quality
from casetally.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, jobs.trained_quality(spark, folder))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without runs of lines that an earlier document holds; documents left without a line go."""
    kept = line_chunks.without_repeats(docs).where("n_removed = 0 or n_removed < n_lines").select("row.*")
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once."""
    groups = near_duplicates.near_duplicates(docs, shingle=3, max_bits=2)
    chosen = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with e-mail addresses, IP addresses, card and phone numbers replaced by their kind."""
    kept = personal_data.masked(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 2,048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` of a landing folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
