"""The operators applied to whole tables: each job takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (collocations, conversations, decontamination, language_id, line_dedup, mixing, near_dedup,
                         packing, repeated_passages, sharding, source_audit, toxicity)

SHARDS = 8


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id, from which no model learns."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids in sequences of 1024, with a checksum of each piece."""
    return (packing.pack_sequences(documents(spark, tables_dir))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, its place there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    placed = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.shard_of("doc_id", [1.0] * SHARDS).alias("shard"),
        sharding.shard_of("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return (sharding.number_within_shards(placed, "shard", ["doc_id", "text_crc32", "size"])
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, one of each group kept."""
    return near_dedup.near_duplicates(documents(spark, tables_dir), width=2)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the others."""
    cut = repeated_passages.remove_repeated_passages(documents(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, tables_dir)
    model = language_id.train(docs.where(~held_out()))
    return (language_id.identify(docs, model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is toxic, learned from four fifths of the labelled ones."""
    docs = documents(spark, tables_dir)
    model = toxicity.train_by_id(docs.where(~held_out()), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def whole_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation that is no beginning of a longer one, rendered for training."""
    return conversations.collapse_snapshots(spark.read.parquet(f"{tables_dir}/conversations.parquet"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds, with their groups."""
    return line_dedup.remove_repeated_lines(documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.find_benchmark_items(documents(spark, tables_dir),
                                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of every source are from the other sources of its language, and which stand out."""
    return source_audit.source_divergence(documents(spark, tables_dir))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of its sources by weight."""
    return mixing.mix_sources(documents(spark, tables_dir))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words stand together far more often than chance."""
    return collocations.find_collocations(documents(spark, tables_dir))
