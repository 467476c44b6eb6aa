"""Near-duplicate documents by sketches of their word shingles, confirmed on the full sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.hashing import hash_all, id_and_text, mix, shingle_set, small_batches
from martkit.llm.linking import (connected_components, meetings, shared_keys, spanning_links,
                                 verified_links)
from martkit.session import materialize

# Two texts that share four fifths of their shingles miss all 36 bands with a chance of 0.0002;
# two that share a twentieth meet with a chance of 0.00000003.
BANDS, ROWS = 36, 7
# Shingles compared in one task at a time; a larger group is dealt into blocks.
BLOCK_SHINGLES = 1_000_000

_EMPTY = np.uint64(2**64 - 1)


def sketch(elements: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Similarity sketch of a non-empty set of 64-bit values.

    Round r throws every element into a hashed bin with a value between r and r + 1, and each bin
    keeps the smallest value; from round ``size`` on, all elements go into bin r - size, so that
    every bin fills. Two sets agree on a bin with a chance equal to their resemblance. Rounds that
    come after the last bin was filled change nothing, so as many as will likely do run at once.
    """
    out = np.full(size, _EMPTY)
    done = 0
    while (out == _EMPTY).any():
        if done >= size:
            r = np.flatnonzero(out == _EMPTY)
            for i in r:
                out[i] = (np.uint64(size + i) << np.uint64(48)) | (mix(elements + np.uint64(size + i)).min() >> np.uint64(16))
            break
        rounds = np.arange(done, min(size, done + 1 + 6 * size // len(elements)), dtype=np.uint64)
        h = mix(elements[None, :] + (mix(rounds + np.uint64(1)))[:, None])
        values = (rounds[:, None] << np.uint64(48)) | (h >> np.uint64(16))
        bins = (mix(h) % np.uint64(size)).astype(np.intp)
        np.minimum.at(out, bins.ravel(), values.ravel())
        done += len(rounds)
    return out


def band_keys(elements: np.ndarray) -> np.ndarray:
    """One key for each band of the sketch."""
    rows = sketch(elements).reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(31) + rows[:, i])
    return keys


def _set_id(elements: np.ndarray) -> int | None:
    """Equal sets have equal ids."""
    return int(hash_all([elements.tobytes()]).view(np.int64)[0]) if len(elements) else None


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles resemble each other.

    Words are runs without ASCII white space, with A to Z in lower case. Two documents are linked
    when ``100 * shared >= percent * union`` over their distinct shingles; groups follow links.
    Returns ``doc_id, n_shingles, component_id`` (the smallest id of the group) and ``kept`` (true
    for that document). A text without words, an empty or a null text is linked with nothing. Rows
    without an id belong to the group of an equal text that has one; others are linked with nothing and kept.
    Repeated rows are returned as often as they occur. Other columns are ignored.
    """
    texts = id_and_text(docs, id_col, text_col)

    def elements(text):
        return shingle_set(hash_all(text.lower().split()), width)

    def sets(batches):
        for batch in small_batches(batches):
            found = [elements(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in found], pa.int64()),
                 pa.array([_set_id(x) for x in found], pa.int64())], ["doc_id", "n_shingles", "set_id"])

    def keys_of(batch):
        for piece in small_batches([batch]):
            seen = {}
            for text in piece.column("text").to_pylist():
                x = elements(text)
                if len(x) and (k := _set_id(x)) not in seen:
                    seen[k] = band_keys(x)
            if seen:
                yield np.concatenate(list(seen.values())), np.repeat(np.fromiter(seen, np.int64, len(seen)), BANDS)

    def links_of(items, contents):
        sets = {k: x for k, x in zip(items, map(elements, contents), strict=True) if _set_id(x) == k}
        items, found = list(sets), list(sets.values())  # an id that several texts share brings the others along
        if len(items) < 2:
            return []
        values, flat = np.unique(np.concatenate(found), return_inverse=True)
        sizes = np.array([len(x) for x in found])
        starts = np.r_[0, np.cumsum(sizes)]
        mark = np.zeros(len(values), bool)
        state = {"n": 0}

        def similar(i, rest):
            if len(rest) < 0.7 * state["n"] or not state["n"]:  # gather what is left to compare
                state.update(n=len(rest), rest=rest, flat=np.concatenate([flat[starts[j]:starts[j + 1]] for j in rest]),
                             cuts=np.r_[0, np.cumsum(sizes[rest])[:-1]])
            own = flat[starts[i]:starts[i + 1]]
            mark[own] = True
            shared = np.add.reduceat(mark[state["flat"]], state["cuts"], dtype=np.int64)
            mark[own] = False
            shared = shared[np.searchsorted(state["rest"], rest)]
            return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

        return list(spanning_links(items, similar))

    rows = materialize(texts.mapInArrow(sets, "doc_id long, n_shingles long, set_id long"))
    groups = materialize(connected_components(shared_keys(texts, keys_of), "owner", "first"))
    holders = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("weight"))
    members = (groups.join(holders, groups.item == holders.set_id)
               .select("item", "component", "weight", "doc_id"))
    met = meetings(members, BLOCK_SHINGLES).join(texts, "doc_id").withColumnRenamed("text", "content")
    links = verified_links(met, links_of)
    linked = connected_components(links, "a", "b").select(F.col("item").alias("set_id"), "component")
    named = (holders.select("set_id", "doc_id").join(linked, "set_id", "left")
             .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component")))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", "component_id")
    return (rows.join(named, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
