"""Pack token ids of documents into sequences of a fixed length with almost no padding."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from martkit.llm.hashing import id_and_text, small_batches

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
# Distinct words whose ids a task remembers; then it starts anew, which changes no result.
CACHE_WORDS = 400_000
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = re.compile(r" (?:\s|$)")


class Encoder(dict):
    """Token ids of texts as packed unsigned 32-bit values, remembered by word.

    The vocabulary splits texts before every space that precedes a word, so the ids of a text are
    those of its words in a row. Texts with other white space after a space are encoded whole. A token
    that was added to the vocabulary has its own id wherever it stands, and ends the text before it.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        model = json.loads(vocabulary)
        self.added = {t["content"]: array("I", [t["id"]]).tobytes() for t in model["added_tokens"]}
        self.border = re.compile("|".join(f"({re.escape(x)})" for x in sorted(self.added, key=len, reverse=True)) or r"(?!)")
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in self.added}
        self.plain = tiktoken.Encoding("documents", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self[word] = array("I", self.plain.encode_ordinary(word)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if self.border.search(text):
            return b"".join(self.added.get(part) or self.encode(part) for part in self.border.split(text) if part)
        first, *rest = text.split(" ")
        if _SPACES.search(text):
            return array("I", self.plain.encode_ordinary(text)).tobytes()
        return b"".join([self[first], *[self[" " + w] for w in rest]])


class SumOfSquares:
    """Online packing that keeps the counts of partly filled windows even.

    ``level[h]`` counts the open windows filled up to h. A piece goes to the level where the sum of
    squared counts grows least, which steers windows towards sums that end exactly full.
    """

    def __init__(self, size: int):
        self.size = size
        self.level = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list]] = {}

    def place(self, piece: tuple, length: int) -> list | None:
        """Put a piece shorter than a window in; returns the window if that fills it."""
        fills = np.arange(self.size - length + 1)
        after = self.level[fills + length]
        cost = 2 * (after - self.level[fills]) + 2
        cost[0] = 2 * after[0] + 1  # a new window
        cost[-1] = 1 - 2 * self.level[fills[-1]]  # a full one leaves
        cost[1:][self.level[fills[1:]] == 0] = np.iinfo(np.int64).max
        best = int(cost.argmin())
        window = self.open[best].pop() if best else []
        self.level[best] -= best > 0
        window.append(piece)
        if best + length == self.size:
            return window
        self.level[best + length] += 1
        self.open.setdefault(best + length, []).append(window)
        return None

    def rest(self) -> list[tuple]:
        """The pieces of all open windows, fullest windows first."""
        return [p for h in sorted(self.open, reverse=True) for window in self.open[h] for p in window]


def _windows(documents: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    """Pieces ``(doc_id, start, ids, doc_tokens)`` by window; ids are packed, 4 bytes each."""
    packer = SumOfSquares(size)
    for doc_id, ids in documents:
        n = len(ids) // 4
        whole = n - n % size
        for start in range(0, whole, size):
            yield [(doc_id, start, ids[4 * start:4 * (start + size)], n)]
        if n > whole and (full := packer.place((doc_id, whole, ids[4 * whole:], n), n - whole)):
            yield full
    # At most one open window for each level is typical; their pieces are cut to fill windows, and
    # the last ones to the powers of two that need no padding.
    left, window = packer.rest(), []
    total = sum(len(p[2]) // 4 for p in left)
    room = size if total >= size else 1 << max(0, total.bit_length() - 1)
    for doc_id, start, ids, n in left:
        while ids:
            now = ids[:4 * room]
            window.append((doc_id, start, now, n))
            start, ids, room, total = start + len(now) // 4, ids[len(now):], room - len(now) // 4, total - len(now) // 4
            if not room:
                yield window
                window, room = [], size if total >= size else 1 << max(0, total.bit_length() - 1)


def pack_sequences(docs: DataFrame, tokenizer_file: str | None = None, size: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of all documents, each followed by ``end_id``, in sequences of ``size`` ids.

    ``tokenizer_file`` is a byte-level BPE vocabulary (default: ``byte_bpe_50k.json`` in the folder
    that TOKENIZER_DIR names). Every task packs the documents of its partition: whole windows are
    cut off long documents, what is left goes to the open window that keeps fill levels even, and
    the windows still open at the end are cut together, so that only sequences of 1, 2, 4, ...
    ids are shorter than ``size``. Returns one row for each piece: ``doc_id, start`` (ids of its
    document before it), ``length, ids`` (unsigned little-endian 32-bit values), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there. Null and empty texts give only the end id; repeated rows
    are packed as often as they occur; other columns are ignored.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = Path(path).read_text()
    end = array("I", [end_id]).tobytes()

    def pack(batches):
        encoder, number = Encoder(vocabulary), TaskContext.get().partitionId() << 40

        def documents():
            for batch in small_batches(batches):
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                    yield doc_id, encoder.encode(text.decode()) + end

        rows = []
        for window in _windows(documents(), size):
            offset = 0
            for doc_id, start, ids, n in window:
                rows.append((doc_id, start, len(ids) // 4, ids, n, number, offset))
                offset += len(ids) // 4
            number += 1
            if len(rows) >= 4000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return id_and_text(docs, id_col, text_col).mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], pa.binary() if c == "ids" else pa.int64()) for i, c in enumerate(names)], names)
