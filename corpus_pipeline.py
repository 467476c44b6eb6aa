"""From raw documents to packed token sequences, one stage after another.

Every stage takes the documents its predecessor kept and returns documents with the same columns; the
last one returns pieces of token sequences. :func:`run` writes each stage's result below the shared
checkpoint folder and goes on from the files, so a lost executor or a restart never costs more than
one stage. Documents without an id pass the filters, because no decision can be tied to them; rows
that share an id share decisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import decontamination, language_id, line_dedup, near_dedup, packing
from martkit.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids, which are stored first so that Spark knows their size."""
    return docs.join(materialize(rejected.select("doc_id").distinct()), "doc_id", "left_anti").select(COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language among the labelled ones."""
    found = language_id.identify(docs, language_id.train(docs))
    return _without(docs, found.where((F.col("lang_pred") == language_id.UNDECIDED) | (F.col("score") < 0.5)))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each line where it occurs first; drop documents of which nothing else was left."""
    cut = line_dedup.remove_repeated_lines(docs, keep=("lang", "source"))
    return (cut.where((F.size("removed") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return _without(docs, near_dedup.near_duplicates(docs).where("NOT kept"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, word for word or reworded."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, decontamination.find_benchmark_items(docs, benchmark))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of what is left, in sequences of 1024."""
    return packing.pack_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
