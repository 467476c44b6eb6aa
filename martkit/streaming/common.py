"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.sources.tables import read_source


def stream_source(spark: SparkSession, source_root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` as a stream of the files that land in it, with its stored schema.

    The glob matches the table whether it is a single Parquet file or a folder of part files.
    """
    schema = read_source(spark, source_root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_root.rstrip('/')}/{name}.parquet*")


def run_until_caught_up(writer) -> None:
    """Start a stream that processes everything available, then stops (``availableNow``)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
