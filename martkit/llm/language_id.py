"""Language of a text from word frequencies, with shorter and shorter character runs for new words."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from martkit.llm.hashing import hash_all, id_and_text, small_batches

# The bound of the model: about so many labelled texts of each language are learned from.
TRAINING_TEXTS = 1500
LONGEST_RUN = 5
CACHE_WORDS = 300_000
UNDECIDED = "und"

# ASCII punctuation, digits and controls separate words.
_CLEAN = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Words in lower case, as UTF-8."""
    return text.lower().encode().translate(_CLEAN).split()


def runs(word: bytes, n: int) -> list[str]:
    """Runs of n characters of a word with its borders marked."""
    marked = f" {word.decode()} "
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


@dataclass
class Table:
    """Log frequency in each language of many strings: the strings' hashes in order, and a row for each."""

    known: np.ndarray
    logs: np.ndarray

    @classmethod
    def of(cls, known: np.ndarray, counts: np.ndarray) -> Table:
        counts = counts + 0.1
        logs = np.log(counts / counts.sum(0))
        return cls(known, (logs - logs.mean(1, keepdims=True)).astype(np.float32))

    @cached_property
    def row(self) -> dict[int, int]:
        """The row of each hash; made where texts are read, so that it is neither sent nor held elsewhere."""
        return {known: i for i, known in enumerate(self.known.tolist())}

    def rows(self, strings: list) -> list[int]:
        """The rows of those strings that are known."""
        return [at for x in strings if (at := self.row.get(xxh3_64_intdigest(x))) is not None]


@dataclass
class LanguageModel:
    """What is known of each language: its words, and its character runs by length."""

    languages: list[str]
    words: Table
    runs: list[Table]

    def score(self, word: bytes) -> np.ndarray:
        """Log frequency of the word in each language; of its longest known runs if it is new."""
        if found := self.words.rows([word]):
            return self.words.logs[found[0]]
        for n in range(LONGEST_RUN, 0, -1):
            table = self.runs[n - 1]
            if found := table.rows(runs(word, n)):
                return table.logs[found].mean(0)
        return np.zeros(len(self.languages), np.float32)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from texts whose language is given.

    At most about ``TRAINING_TEXTS`` texts of each language are used, chosen by a hash of the text;
    Spark counts their words, and all of them make the model. Rows with a
    null text or language are left out; without any rows the model knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], Table(np.empty(0, np.uint64), np.zeros((0, 0))), [])
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, TRAINING_TEXTS / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches):
        for batch in small_batches(batches):
            found = defaultdict(Counter)
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                found[lang].update(words_of(text.decode()))
            rows = [(lang, word, n) for lang, words in found.items() for word, n in words.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.binary(), pa.int64()))],
                ["lang", "word", "n"])

    counted = (chosen.select(F.col("text").cast("binary").alias("text"), "lang")
               .mapInArrow(count, "lang string, word binary, n long")
               .groupBy("word").pivot("lang", sorted(sizes)).agg(F.sum("n")).na.fill(0))
    languages = sorted(sizes)
    learned = counted.toArrow()
    counts = np.stack([learned.column(i + 1).to_numpy() for i in range(len(languages))], 1).astype(float)

    def table(parts_of) -> Table:
        """Counts of the parts of all words. Only hashes are held, and the strings of a few words at a time."""
        hashes, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for batch in learned.column("word").chunks:
            for start in range(0, len(batch), 10_000):
                parts = [parts_of(word) for word in batch.slice(start, 10_000).to_pylist()]
                hashes.append(hash_all([part for own in parts for part in own]))
                sizes.append(np.array([len(own) for own in parts]))
        known, at = np.unique(np.concatenate(hashes), return_inverse=True)
        word = np.repeat(np.arange(len(counts)), np.concatenate(sizes))
        return Table.of(known, np.stack([np.bincount(at, counts[word, i], len(known)) for i in range(len(languages))], 1))

    return LanguageModel(languages, table(lambda word: [word]),
                         [table(lambda word, n=n: runs(word, n)) for n in range(1, LONGEST_RUN + 1)])


class _Scores(dict):
    """Row of each word in a growing table of its scores."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.table = model, np.zeros((CACHE_WORDS + 1, len(model.languages)), np.float32)

    def __missing__(self, word: bytes) -> int:
        at = self[word] = len(self)
        self.table[at] = self.model.score(word)
        return at

    def of(self, words: list[bytes]) -> np.ndarray:
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), 10_000):
            if len(self) + 10_000 > CACHE_WORDS:
                self.clear()
            part = words[start:start + 10_000]
            total += self.table[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(0)
        return total


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for each row: the likeliest language and its probability.

    Null texts and texts without a letter are ``und`` with score 0. Whole texts are read. Repeated
    rows get equal answers; ties go to the first language by name; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        scores = _Scores(shared.value)
        names = scores.model.languages
        for batch in small_batches(batches):
            langs, sure = [], []
            for text in map(bytes.decode, batch.column("text").to_pylist()):
                if not names or not any(map(str.isalpha, text)):
                    langs.append(UNDECIDED)
                    sure.append(0.0)
                    continue
                total = scores.of(words_of(text))
                best = int(total.argmax())
                langs.append(names[best])
                sure.append(float(1 / np.exp(np.maximum(total - total[best], -700)).sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(sure, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(predict, "doc_id long, lang_pred string, score double")
