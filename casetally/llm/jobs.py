"""Jobs over a landing folder with `documents`, `labels` and `embeddings`; each returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm import byte_pairs, language_model, line_chunks, near_duplicates, nearest, packing, personal_data, phrases, quality, quality_rules, repeated_passages, subwords


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _share(parts: int) -> Column:
    """A fixed split of documents: the checksum of doc_id, modulo `parts`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def trained_quality(spark: SparkSession, folder: str) -> quality.Network:
    """The quality classifier, learnt from labelled documents outside the held-out third."""
    return quality.train(*quality.labelled_sample(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _share(3) != 1))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted label."""
    found = quality.scores(_table(spark, folder, "documents"), trained_quality(spark, folder))
    return found.select("doc_id", (_share(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; one row per piece."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because an earlier one holds the same 50 words in a row."""
    kept = repeated_passages.kept_words(_table(spark, folder, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines removed from each document because an earlier one holds the same run of lines."""
    kept = line_chunks.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("row.text", F.lit("")), 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a language model learnt from six sevenths of them."""
    return language_model.text_scores(_table(spark, folder, "documents"), _share(7) == 2)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose SimHash fingerprints differ in at most two bits, grouped."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, and whether the rules keep it; good documents outside a held-out third set the limits of compression."""
    docs = _table(spark, folder, "documents")
    good = _table(spark, folder, "labels").where("quality = 1")
    return quality_rules.quality_rules(docs, quality_rules.learnt_bands(docs.where(_share(3) != 1), good))


def subword_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's subword ids and of the text decoded from them."""
    return subwords.subword_digests(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    rows = _table(spark, folder, "embeddings")
    return nearest.nearest(rows, rows.where("vec_id % 100 = 0"), k=10)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the plain finds, and all spans."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, personal_data.SPAN_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text decoded from them."""
    return byte_pairs.byte_pair_digests(_table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that occur most beyond what their parts suggest."""
    return phrases.collocations(_table(spark, folder, "documents"), least=100, top=2000)
