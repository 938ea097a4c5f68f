"""Corpus jobs as queries over a data folder: each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.llm import (
    bpe,
    collocations,
    compression_classifier,
    exact_dedup,
    language_model,
    line_runs,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
)
from reviewkit.llm.text import text_bytes
from reviewkit.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def rank_file() -> str:
    """The rank file of the English byte-level vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group stays."""
    return exact_dedup.mark_copies(read_documents(spark, data_dir))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and the verdict of the quality rules."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    order = quality_rules.order_rules(docs)
    counts = quality_rules.text_counts()
    counted = docs.select("*", *(count.alias(name) for name, count in counts.items()))
    rules = quality_rules.production_rules(counts={name: F.col(name) for name in counts})
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~failed & quality_rules.first_rejection(rules, order).isNull()
    return counted.select("doc_id", *counts, failed.alias("base_failed"), kept.alias("kept"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, and when, in training order."""
    mix = mixing.plan_mix(read_documents(spark, data_dir))
    return mixing.in_training_order(mix, F.get("positions", F.lit(0)), F.col("_order")).drop("_order")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded bytes."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, rank_file()).drop("text"), rank_file())
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels outside the held-out fifth."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = compression_classifier.train(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(text_bytes("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats in the corpus, with a digest of what is left."""
    found = repeated_passages.find_repeats(read_documents(spark, data_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and how many others it is linked to."""
    return near_duplicates.join_similar(read_documents(spark, data_dir)).drop("_row")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the language model finds every document; a fifth is held out of its training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = language_model.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later copies of repeated line runs in every document, with a digest of the lines that stay."""
    found = line_runs.delete_repeated_runs(read_documents(spark, data_dir))
    return found.select("doc_id", "n_lines", "n_removed", "runs", "repeats", F.sha2("kept_text", 256).alias("kept_sha256"))


def collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most closely."""
    return collocations.mine_collocations(read_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in the training sequences, with a checksum of each piece."""
    packed = packing.pack(read_documents(spark, data_dir), rank_file())
    digest = F.crc32("token_ids").alias("ids_crc32")
    return packed.select("doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset")
