"""Phrases whose words stand together more often than chance, counted on a graph of word sequences."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.hashing import hash_all, mix, shingles, small_batches
from martkit.llm.pointers import LOWER, buffer_of, find_words, sort_words, words_at
from martkit.session import materialize

# Bytes that end a piece of text, and those that separate words within one.
ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
WORDS = ~ENDS & ~np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
# Words may hold zero bytes, the sort may not; a blank, which no word holds, stands for them there.
SORTED = np.where(np.arange(256) == 0, 32, np.arange(256)).astype(np.uint8)

SLICE = 4 << 20
# Largest filter of frequent keys, in bits: 8 MB for each task.
FILTER_BITS = 1 << 26


class Slice:
    """The words of some texts: their numbers, the language of each, and whether the next one follows in the same piece."""

    def __init__(self, batch: pa.RecordBatch):
        langs = batch.column("lang").dictionary_encode()
        text, bounds = buffer_of(batch.column("text"))
        text = LOWER[text]
        starts, ends = find_words(text, bounds, WORDS)
        self.number, example = sort_words(SORTED[text], starts, ends)
        self.words = words_at(text, starts[example], ends[example])
        doc = np.searchsorted(bounds, starts, "right") - 1
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[doc].astype(np.int64)
        piece = np.cumsum(ENDS[text], dtype=np.int32)[starts]
        self.follows = (piece[1:] == piece[:-1]) & (doc[1:] == doc[:-1])

    def keys(self) -> np.ndarray:
        """A 64-bit key for each word in its language."""
        return mix(hash_all(self.words)[self.number] ^ mix(hash_all(self.langs.to_pylist()))[self.lang]) if len(self.words) else np.empty(0, np.uint64)


def _over_slices(texts: DataFrame, rows_of: Callable[[Slice], list], schema: str) -> DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, max_bytes=SLICE):
            yield pa.RecordBatch.from_arrays(rows_of(Slice(batch)), names)

    return texts.mapInArrow(run, schema)


def frequent_filter(keys: DataFrame) -> np.ndarray:
    """A bit for the key of each row, in at most ``FILTER_BITS`` bits.

    Other keys may fall on a set bit, so what passes the filter still has to be counted; nothing
    frequent is ever held back. Spark sets the bits, the driver only puts words of 64 bits in place.
    """
    bits = min(FILTER_BITS, max(1 << 16, 1 << (16 * keys.count()).bit_length()))
    at = F.col("key").bitwiseAND(F.lit(bits - 1))
    words = (keys.groupBy(F.shiftright(at, 6).alias("word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, cast((key & {bits - 1}) & 63 AS int)))").alias("bits")).toArrow())
    out = np.zeros(bits // 64, np.uint64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def _passes(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(len(found) * 64 - 1)
    return (found[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, word, n``; a row without a word holds the number of all words of a language."""
    def rows_of(part: Slice) -> list:
        both, n = np.unique(part.lang * (len(part.words) + 1) + part.number, return_counts=True)
        lang, word = both // (len(part.words) + 1), both % (len(part.words) + 1)
        every = np.bincount(part.lang, minlength=len(part.langs))
        words = pa.array([*part.words, None], pa.binary())
        return [part.langs.take(pa.array(np.r_[lang, np.arange(len(every))])),
                words.take(pa.array(np.r_[word, np.full(len(every), len(part.words))])), pa.array(np.r_[n, every])]

    return (_over_slices(texts, rows_of, "lang string, word binary, n long")
            .groupBy("lang", F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n")))


def word_keys(words: DataFrame) -> DataFrame:
    """``key`` of each word in its language, as :meth:`Slice.keys` gives it."""
    def keys(batches):
        for batch in batches:
            lang, word = (hash_all([x.encode() for x in batch.column(c).to_pylist()]) for c in ("lang", "word"))
            yield pa.RecordBatch.from_arrays([pa.array(mix(word ^ mix(lang)).view(np.int64))], ["key"])

    return words.select("lang", "word").mapInArrow(keys, "key long")


def frequent_pairs(texts: DataFrame, words: np.ndarray, min_count: int) -> DataFrame:
    """``key`` of every two neighbouring words that occur ``min_count`` times, given the filter of single words."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def rows_of(part: Slice) -> list:
        keys = part.keys()
        known = _passes(shared.value, keys)
        pairs, n = np.unique(shingles(keys, 2)[part.follows & known[1:] & known[:-1]], return_counts=True)
        return [pa.array(pairs.view(np.int64)), pa.array(n)]

    return (_over_slices(texts, rows_of, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count).select("key"))


def count_edges(texts: DataFrame, pairs: np.ndarray, longest: int) -> DataFrame:
    """``lang, edge, words, n``: the up to ``longest`` words from each position on, and how often they stand there.

    An edge of the graph leads from its first ``longest - 1`` words to its last. It is shorter where the
    piece ends, or where two words follow that are too rare together for any phrase.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def rows_of(part: Slice) -> list:
        going = part.follows & _passes(shared.value, shingles(part.keys(), 2)) if len(part.follows) else part.follows
        going = np.r_[going, np.zeros(longest, bool)]
        at = np.flatnonzero(going)
        code, length, more = part.lang[at], np.ones(len(at), np.int64), np.ones(len(at), bool)
        for k in range(longest):  # number the distinct edges, one word after another
            word = np.where(more, part.number[np.minimum(at + k, len(part.number) - 1)] + 1, 0) if len(at) else at
            _, code = np.unique(code * (len(part.words) + 1) + word, return_inverse=True)
            more &= going[at + k] & (k < longest - 1)
            length += more
        _, first, n = np.unique(code, return_index=True, return_counts=True)
        at, length = at[first], length[first]
        ends = np.cumsum(length)
        flat = np.repeat(at - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
        words = pa.array(part.words, pa.binary()).take(pa.array(part.number[flat]))
        edges = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), words), b" ")
        return [part.langs.take(pa.array(part.lang[at])), edges, pa.array(length), pa.array(n)]

    return (_over_slices(texts, rows_of, "lang string, edge binary, words long, n long")
            .groupBy("lang", F.col("edge").cast("string").alias("edge"), F.col("words").cast("int").alias("words"))
            .agg(F.sum("n").alias("n")))


def phrase_counts(edges: DataFrame, min_count: int) -> DataFrame:
    """``lang, phrase, words, a`` for every phrase of two words or more that occurs ``min_count`` times.

    What flows through a node is the sum of the edges that start with its words, those included that
    end there with the piece.
    """
    return (edges.select("lang", "edge", "n", F.explode(F.sequence(F.lit(2), "words")).alias("words"))
            .groupBy("lang", F.expr("substring_index(edge, ' ', words)").alias("phrase"), "words")
            .agg(F.sum("n").alias("a")).where(F.col("a") >= min_count))


def top_rows(df: DataFrame, by: str, order: list[Column], most: int, rank: str = "rank") -> DataFrame:
    """The first ``most`` rows of each group with their rank; groups are cut down in parts before they meet."""
    parts = df.withColumn("part", F.pmod(F.xxhash64(*df.columns), F.lit(256)))
    parts = parts.withColumn(rank, F.row_number().over(Window.partitionBy(by, "part").orderBy(*order)))
    return (parts.where(F.col(rank) <= most).drop("part")
            .withColumn(rank, F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col(rank) <= most))


def find_collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, most: int = 2000, covered: int = 100,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The phrases of each language whose parts stand together most, compared with chance.

    Texts, lower-cased from A to Z, end a piece at ``. , ; : ! ?`` and line breaks; words are separated by
    blanks and tabs. A phrase has 2 to ``longest`` words and occurs at least ``min_count`` times within
    pieces. It is cut in two where that tells least: with ``a`` occurrences of the phrase, ``l`` and ``r``
    of the two parts and ``n`` words in the language, the score is ``1000 * a * n / (l * r)``, rounded
    down. Paths of the graph that do not branch are one phrase: a phrase is left out if ``covered``
    percent of its occurrences lie within one longer phrase.

    Returns ``lang, rank, phrase, a, l, r, n, score``, the best ``most`` of each language. A missing language
    counts as ``und``; null and empty texts have no words; repeated rows count each time; an empty table or
    one without frequent phrases has no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    words = materialize(count_words(texts).where(F.col("word").isNull() | (F.col("n") >= min_count)))
    single = words.where("word IS NOT NULL")
    pairs = frequent_pairs(texts, frequent_filter(word_keys(single)), min_count)
    edges = count_edges(texts, frequent_filter(materialize(pairs)), longest)
    phrases = materialize(phrase_counts(edges, min_count))

    # One more word is enough to look at: what a longer phrase covers, those in between cover too.
    longer = phrases.where("words > 2").select("lang", F.col("a").alias("within"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    open_ended = (phrases.join(longer, ["lang", "phrase"], "left")
                  .where(F.col("within").isNull() | (100 * F.col("within") < covered * F.col("a"))))

    parts = (phrases.select("lang", "phrase", "a").unionByName(single.select("lang", F.col("word").alias("phrase"), F.col("n").alias("a"))))
    cuts = (open_ended.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
            .join(parts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
            .join(words.where("word IS NULL").select("lang", "n"), "lang"))
    score = F.expr("(1000BD * a * n) div (cast(l AS decimal(19, 0)) * r)").cast("long")
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    return (top_rows(best, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
