"""Passages that an earlier document holds already, found by parsing each text against an index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.hashing import hash_all, id_and_text, shingles, small_batches
from martkit.llm.linking import shared_keys

SCHEMA = "doc_id long, n_words long, n_removed long, factors array<struct<start:long,words:long>>, kept string"


def parse(known: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Greedy factors of a text: ``(start, words)`` of each longest run that the index covers.

    ``known[i]`` tells whether the ``width`` words from i on are in the index. A factor starts at the
    first such position and grows as long as the next one is known as well. The window across the
    border of two factors is looked up like any other, so factors may overlap and none is missed.
    """
    steps = np.diff(np.r_[False, known, False].astype(np.int8))
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    return [(int(a), int(b - a) + width - 1) for a, b in zip(starts, ends, strict=True)]


def remove_repeated_passages(docs: DataFrame, width: int = 13, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove every word inside ``width`` consecutive words that also occur in a smaller document id.

    Words are runs without ASCII white space, compared as they are. The reference is every document,
    indexed by all its runs of ``width`` words; the index is dealt over the cluster by key, and what
    it knows of a document comes back to parse the whole text. What counts is the input, not what is
    left of the earlier document. Returns ``doc_id, n_words, n_removed, factors`` (the repeated spans
    in words) and ``kept`` (the other words, joined by one space), one row for each input row. Null
    and empty texts have no words. Rows without an id are returned whole and are no reference; rows
    that share an id count as one document.
    """
    texts = id_and_text(docs, id_col, text_col)

    def keys_of(batch):
        for piece in small_batches([batch]):
            keys = [shingles(hash_all(t.split()), width) for t in piece.column("text").to_pylist()]
            ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
            yield np.concatenate(keys), np.repeat(ids, [len(k) for k in keys])

    def cut(batches):
        for batch in small_batches(batches):
            out = []
            for doc_id, text, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "keys")), strict=True):
                words, factors = text.split(), []
                if packed:
                    known = np.isin(shingles(hash_all(words), width), np.frombuffer(packed, np.uint64))
                    factors = parse(known, width)
                keep = np.ones(len(words), bool)
                for start, n in factors:
                    keep[start:start + n] = False
                kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
                out.append((doc_id, len(words), len(words) - len(kept),
                            [{"start": a, "words": n} for a, n in factors], b" ".join(kept).decode()))
            factor = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), factor, pa.string()))],
                ["doc_id", "n_words", "n_removed", "factors", "kept"])

    known = (shared_keys(texts.where("doc_id IS NOT NULL"), keys_of, with_keys=True)
             .withColumnRenamed("owner", "doc_id"))
    return texts.join(known, "doc_id", "left").select("doc_id", "text", "keys").mapInArrow(cut, SCHEMA)
