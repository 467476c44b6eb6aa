"""Words, hashes and bounded batches for the operators that read whole texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (``doc_id``) and the text as UTF-8 bytes (``text``; null becomes empty)."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * _MULTIPLIERS[0]
    x = (x ^ (x >> np.uint64(27))) * _MULTIPLIERS[1]
    return x ^ (x >> np.uint64(31))


def hash_all(parts: list) -> np.ndarray:
    """One 64-bit hash for each string or bytes value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` word hashes, in text order; empty when there are fewer words."""
    n = len(words) - width + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, width):
        out = out * _STEP + words[i:i + n]
    return mix(out)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct shingles; a text with fewer words counts as one shingle, one without words as none."""
    if 0 < len(words) < width:
        return shingles(words, len(words))
    return np.unique(shingles(words, width))


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                  max_bytes: int = 12 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the values of a binary column stay near ``max_bytes`` in each piece."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)
