"""Find benchmark items in documents, also when they are reworded, by latent semantic retrieval."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.hashing import id_and_text, small_batches

# Items searched for in one pass over the documents; more items take more passes.
BLOCK_ITEMS = 4096
# Dimensions of the latent space.
RANK = 64
# Passages: words in each and from one to the next.
PASSAGE, STEP = 24, 8
# Passages of a document and an item this close are compared word by word. Far below what an item gives
# that keeps only the share REWORDED of its words, also when rare words stand around it.
LEAST_COSINE = 0.1
# Share of an item's words found in order: enough alone, or together with its rarest words.
SAME, REWORDED = 0.8, 0.6
ANSWER_WORDS = 5


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, one machine operation for each row of the table."""
    at: dict = {}
    for i, x in enumerate(a):
        at[x] = at.get(x, 0) | 1 << i
    ones = (1 << len(a)) - 1
    row = ones
    for x in b:
        if same := at.get(x, 0) & row:
            row = (row + same | row - same) & ones
    return len(a) - row.bit_count()


@dataclass
class _Search:
    vocabulary: dict[bytes, int]
    items: list[tuple[int, list[int]]]
    rarity: np.ndarray
    directions: np.ndarray


def _numbers(text: bytes, vocabulary: dict[bytes, int]) -> np.ndarray:
    """Number of each word; 0 for words that no item has."""
    words = words_of(text)
    return np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, len(words))


def _passages(numbers: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each passage and the sum of its words' rows in ``table``."""
    starts = np.arange(0, max(1, min(len(numbers), len(numbers) - PASSAGE + STEP)), STEP)
    sums = np.concatenate([np.zeros((1, table.shape[1]), np.float32), np.cumsum(table[numbers], 0, dtype=np.float32)])
    return starts, sums[np.minimum(starts + PASSAGE, len(numbers))] - sums[starts]


class _Bounds:
    """Which items a document can hold at all, from its distinct words alone; never rules out a match."""

    def __init__(self, items: list[np.ndarray], rare: list[set[int]], size: int) -> None:
        words = np.concatenate(items)
        owners = np.repeat(np.arange(len(items)), [len(x) for x in items])
        order = np.argsort(words, kind="stable")
        self.owners = owners[order]
        self.starts = np.searchsorted(words[order], np.arange(size + 1))
        self.lengths = np.array([len(x) for x in items])
        pairs = np.array([(w, i) for i, own in enumerate(rare) for w in sorted(own)])
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.rare_owners, self.rare_starts = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(size + 1))
        self.rare_sizes = np.array([len(x) for x in rare])

    def possible(self, numbers: np.ndarray) -> np.ndarray:
        words = np.unique(numbers)
        covered = self._count(words, self.starts, self.owners) / self.lengths
        rare = self._count(words, self.rare_starts, self.rare_owners)
        return np.flatnonzero((covered >= SAME) | (covered >= REWORDED) & (2 * rare > self.rare_sizes))

    def _count(self, words: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
        sizes = starts[words + 1] - starts[words]
        at = np.repeat(starts[words] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(owners[at], minlength=len(self.lengths))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _cover(texts: list[np.ndarray], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct known word and the sum of the rows of all passages that hold it, once for each place.

    Passages are runs of whole steps, so the sums are made for steps and not for words.
    """
    steps = np.array([-(-len(x) // STEP) for x in texts])
    ends = np.cumsum(steps)
    numbers = np.zeros((ends[-1], STEP), np.int32)
    flat = numbers.reshape(-1)
    for x, start in zip(texts, (ends - steps).tolist(), strict=True):
        flat[start * STEP:start * STEP + len(x)] = x
    left = np.repeat(ends, steps) - np.arange(ends[-1])
    sums = table[numbers[:, 0]]
    for i in range(1, STEP):
        sums += table[numbers[:, i]]
    width = PASSAGE // STEP
    passages = sums.copy()
    for i in range(1, width):
        passages[:-i] += sums[i:] * (left[:-i, None] > i)
    # A passage is as wide as the others, or the only one of a short text.
    passages[(left < width) & (left < np.repeat(steps, steps))] = 0
    cover = passages.copy()
    for i in range(1, width):
        cover[i:] += passages[:-i] * (left[:-i, None] > i)
    known = np.flatnonzero(flat)
    order = known[np.argsort(flat[known], kind="stable")]
    new = np.flatnonzero(np.diff(flat[order], prepend=0))
    return flat[order[new]], np.add.reduceat(cover[order // STEP], new, axis=0) if len(new) else cover[:0]


def _fit(texts: DataFrame, search: _Search) -> None:
    """Rarity of each word over all documents, then a randomised singular value decomposition.

    The rows of the decomposed matrix are the passages of all documents, its columns words. Tasks
    multiply their passages with a thin matrix, Spark adds up the products, and only that thin result
    reaches the driver.
    """
    shared = texts.sparkSession.sparkContext.broadcast(search.vocabulary)
    size = len(search.vocabulary) + 1

    def frequency(batches):
        counts = np.zeros(size, np.int64)
        for batch in small_batches(batches):
            for text in batch.column("text").to_pylist():
                counts[np.unique(_numbers(text, shared.value))] += 1
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["word", "n"])

    counts = texts.mapInArrow(frequency, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    n_docs = max(1, texts.count())
    frequencies = np.ones(size)
    for r in counts:
        frequencies[r.word] = r.n
    search.rarity = np.log((n_docs + 1) / frequencies)
    search.rarity[0] = 0
    rank = min(RANK, size)

    def product(thin: np.ndarray) -> np.ndarray:
        sent = texts.sparkSession.sparkContext.broadcast((thin * search.rarity[:, None]).astype(np.float32))

        def multiply(batches):
            total = np.zeros((size, rank))
            for batch in small_batches(batches, max_bytes=1 << 18):
                texts = [n for t in batch.column("text").to_pylist() if len(n := _numbers(t, shared.value))]
                if not texts:
                    continue
                words, rows = _cover(texts, sent.value)
                total[words] += rows
            found = np.flatnonzero(np.abs(total).sum(1))
            yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(total[found, i]) for i in range(rank))],
                                             ["word", *(f"y{i}" for i in range(rank))])

        names = [f"y{i}" for i in range(rank)]
        out = np.zeros((size, rank))
        for r in (texts.mapInArrow(multiply, "word long, " + ", ".join(f"{n} double" for n in names))
                  .groupBy("word").agg(*(F.sum(n) for n in names)).collect()):
            out[r[0]] = r[1:]
        return out * search.rarity[:, None]

    basis, _ = np.linalg.qr(product(np.random.default_rng(0).standard_normal((size, rank))))
    projected = product(basis)
    values, turn = np.linalg.eigh(basis.T @ projected)
    # Each direction counts by the inverse of its strength, so that what all passages share weighs little.
    scale = 1 / np.sqrt(np.maximum(values, 1e-9 * max(values.max(), 1e-9)))
    search.directions = ((basis @ turn) * scale * search.rarity[:, None]).astype(np.float32)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, cosine, found, start`` for each benchmark item that a document holds.

    Every passage of every document is compared with all passages of all items in a latent space of
    word rarities, so an item is found however long it is. Where the cosine reaches ``LEAST_COSINE``
    (less for an item shorter than a passage, which fills only a part of one), the item's words are
    looked for in order around the passage: ``found`` is their share, and from ``REWORDED`` to ``SAME`` most of the item's rarest
    words, which tend to hold its answer, must be there too. ``start`` is the first word of the best
    passage. Words are lower-cased runs without ASCII white space. Null, empty and blank texts match
    nothing on either side; rows with equal ids give rows of their own; other columns are ignored.
    """
    texts = id_and_text(docs, id_col, text_col)
    items = (id_and_text(benchmark, item_id_col, item_text_col)
             .where(F.length(F.trim(F.col("text").cast("string"))) > 0))
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("doc_id").collect()
        part = _search_block(texts, [(r.doc_id, bytes(r.text)) for r in own])
        found = part if found is None else found.union(part)
    return found


def _search_block(texts: DataFrame, items: list[tuple[int, bytes]]) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    numbered = [(i, [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(t)]) for i, t in items if t.split()]
    schema = "doc_id long, item_id long, cosine double, found double, start long"
    if not numbered:
        return texts.sparkSession.createDataFrame([], schema)
    search = _Search(vocabulary, numbered, np.zeros(0), np.zeros(0))
    _fit(texts, search)
    shared = texts.sparkSession.sparkContext.broadcast(search)

    def look(batches):
        s = shared.value
        aims = [_unit(_passages(np.array(words), s.directions)[1]) for _, words in s.items]
        rare = [set(sorted(set(words), key=lambda w: -s.rarity[w])[:ANSWER_WORDS]) for _, words in s.items]
        bounds = _Bounds([np.array(words) for _, words in s.items], rare, len(s.vocabulary) + 1)
        for batch in small_batches(batches):
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                numbers = _numbers(text, s.vocabulary)
                if not len(numbers) or not len(possible := bounds.possible(numbers)):
                    continue
                starts, rows = _passages(numbers, s.directions)
                rows = _unit(rows)
                for i in possible.tolist():
                    item_id, words = s.items[i]
                    cosines = (rows @ aims[i].T).max(1)
                    best = None
                    for p in np.flatnonzero(cosines >= LEAST_COSINE * math.sqrt(min(1, len(words) / PASSAGE))).tolist():
                        at = int(starts[p])
                        near = numbers[max(0, at - len(words)):at + PASSAGE + len(words)].tolist()
                        answered = 2 * len(rare[i].intersection(near)) > len(rare[i])
                        share = common_subsequence(words, near) / len(words)
                        if share >= SAME or share >= REWORDED and answered:
                            best = max(best or (0, 0, 0), (share, float(cosines[p]), -at))
                    if best:
                        out.append((doc_id, item_id, best[1], best[0], -best[2]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()))],
                ["doc_id", "item_id", "cosine", "found", "start"])

    return texts.mapInArrow(look, schema)
