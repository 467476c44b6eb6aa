"""Pointers to the words of many texts at once, and their order, without a Python object for each word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Lower-case A to Z; every other byte stays, so the other letters of UTF-8 texts do too.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a binary column, one after another, and the bounds between texts."""
    offsets = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_binary(column.type) else np.int32)
    bounds = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    text = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.empty(0, np.uint8)
    return text, bounds - bounds[0]


def find_words(text: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; ``in_word`` marks the 256 byte values that words consist of.

    A word never reaches from one text into the next.
    """
    inside = in_word[text]
    before = np.r_[False, inside[:-1]] if len(text) else inside
    after = np.r_[inside[1:], False] if len(text) else inside
    cuts = bounds[(bounds > 0) & (bounds < len(text))]
    before[cuts] = False
    after[cuts - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def sort_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct words in byte order: each word's number, and one word for each number.

    A multikey quicksort over pointers that takes eight bytes as one character: words are sorted by
    their next eight bytes, and only runs that are equal so far and go on are sorted further. Words
    hold no zero bytes.
    """
    padded = np.r_[text, np.zeros(8, np.uint8)]
    eight = np.ndarray(len(text) + 1, ">u8", padded, strides=(1,))
    place = np.zeros(len(starts), np.int64)  # where the run of equal words starts in the sorted order
    going, depth = np.arange(len(starts)), 0
    while len(going):
        at = starts[going] + depth
        left = ends[going] - at
        blank = (np.clip(8 - left, 0, 7) * 8).astype(np.uint64)
        key = np.where(left > 0, eight[np.minimum(at, len(text))].astype(np.uint64) >> blank << blank, np.uint64(0))
        run = place[going]
        order = np.lexsort((key, run)) if depth else np.argsort(key)
        key, run, going, left = key[order], run[order], going[order], left[order]
        new_run = np.r_[True, run[1:] != run[:-1]]
        new = new_run | np.r_[True, key[1:] != key[:-1]]
        begins = np.flatnonzero(new)
        index = np.arange(len(going))
        first = np.repeat(begins, np.diff(np.r_[begins, len(going)]))
        place[going] = run + first - np.maximum.accumulate(np.where(new_run, index, 0))
        alone = np.repeat(np.diff(np.r_[begins, len(going)]) == 1, np.diff(np.r_[begins, len(going)]))
        going, depth = going[(left >= 8) & ~alone], depth + 8
    taken = np.zeros(len(starts), bool)
    taken[place] = True
    number = (np.cumsum(taken) - 1)[place] if len(starts) else place
    example = np.empty(int(taken.sum()), np.int64)
    example[number] = np.arange(len(starts))
    return number, example


def words_at(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The words themselves."""
    data = text.tobytes()
    return [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def number_pairs(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ``a`` and ``b`` (each ``b`` below ``size``) in order, and how often each occurs."""
    both, counts = np.unique(a * size + b, return_counts=True)
    return both // size, both % size, counts
