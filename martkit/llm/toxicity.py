"""Toxicity of texts by a string-kernel machine that also knows insults with gaps and extra letters."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.hashing import id_and_text, small_batches
from martkit.session import materialize

# The bounds of what is learned from: about so many labelled texts of each kind, chosen by a hash of
# the text, and so many words of clean ones.
TRAINING_TEXTS, CLEAN_WORDS = 2000, 20_000
LANDMARKS, FRAGMENTS = 64, (6, 8)
# A letter run becomes a landmark if it is so many times more frequent among toxic texts, and if
# chance would not explain that: the log likelihood ratio of its counts is at least this.
LEAST_ODDS, LEAST_EVIDENCE = 3, 15
SUBSEQUENCE, DECAY = 3, 0.6
LONGEST, OVERLAP = 24, 8
CACHE_WORDS = 300_000
# A text is judged by so many of its words; missing ones have the lowest margin.
TELLING_WORDS, LOWEST = 3, -1.5

# Lower case for A to Z; every other ASCII character except white space is dropped, which also joins
# words that are broken up by dots or dashes.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_DROPPED = bytes(c for c in range(128) if not chr(c).isalpha() and not chr(c).isspace())


def words_of(text: bytes) -> set[bytes]:
    """Distinct words with their borders marked; very long ones as overlapping parts."""
    out = set()
    for word in set(text.translate(_LOWER, _DROPPED).split()):
        if len(word) <= LONGEST:
            out.add(b" " + word + b" ")
        else:
            out.update(word[i:i + LONGEST] for i in range(0, len(word) - OVERLAP, LONGEST - OVERLAP))
    return out


def kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Gap-weighted subsequence kernel of words and landmarks, 1 for a landmark with itself.

    Sums over all common subsequences of ``SUBSEQUENCE`` letters; each letter that a subsequence
    spans, gaps included, costs a factor of ``DECAY``. A letter put into an insult breaks one of its
    letter pairs only, so words with fewer than half of a landmark's pairs count as 0 for it.
    """
    s, t = _letters(words), _letters(landmarks)
    pairs = np.zeros((1 << 16, len(landmarks)), np.uint8)
    needed = np.zeros(len(landmarks))
    for j, x in enumerate(landmarks):
        own = {x[k] << 8 | x[k + 1] for k in range(len(x) - 1)}
        pairs[list(own), j], needed[j] = 1, max(1, len(own) / 2)
    held = pairs[s[:, :-1].astype(np.int32) << 8 | s[:, 1:]].sum(1)
    i, j = np.nonzero(held >= needed)
    out = np.zeros(held.shape, np.float32)
    out[i, j] = _sum(s[i], t[j]) / np.maximum(_sum(t, t), 1e-9)[j]
    return out


def _letters(words: list[bytes]) -> np.ndarray:
    length = max(2, *map(len, words))
    return np.array(words, f"S{length}").view(np.uint8).reshape(len(words), length)


def _sum(s: np.ndarray, t: np.ndarray) -> np.ndarray:
    shape = np.broadcast_shapes(s.shape[:-1], t.shape[:-1])
    n, decay = t.shape[-1], np.float32(DECAY)
    # begun[i][j]: subsequences of i letters in the word so far and the first j letters of the other
    begun = [np.ones((n + 1, *shape), np.float32)] + [np.zeros((n + 1, *shape), np.float32) for _ in range(SUBSEQUENCE - 1)]
    total = np.zeros(shape, np.float32)
    for a in range(s.shape[-1]):
        letter = s[..., a]
        same = [((letter == t[..., j]) & (letter != 0)) * (decay * decay) for j in range(n)]
        for j in range(n):
            total += same[j] * begun[-1][j]
        for i in range(SUBSEQUENCE - 1, 0, -1):
            ending = np.zeros(shape, np.float32)
            begun[i] *= decay
            for j in range(n):
                ending = decay * ending + same[j] * begun[i - 1][j]
                begun[i][j + 1] += ending
    return total


@dataclass
class ToxicityModel:
    """Landmarks, the weight of each word's kernel with them, and the curve from margins to probability."""

    landmarks: list[bytes]
    weights: np.ndarray
    offset: float
    curve: tuple[float, float, float] = (1.0, 0.0, -3.0)

    def margins(self, words: list[bytes]) -> np.ndarray:
        if not self.landmarks:
            return np.full(len(words), -1.0)
        words, out = np.array(words, object), np.empty(len(words))
        length = np.array([len(w) for w in words])
        order = np.argsort(length, kind="stable")  # words of like length share an array
        for start in range(0, len(order), 1000):
            part = order[start:start + 1000]
            out[part] = kernel(words[part].tolist(), self.landmarks) @ self.weights + self.offset
        return np.minimum(out, 1.0)  # beyond the margin of the machine, more is no stronger sign


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the offset."""
    x, w = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    ridge = penalty * np.eye(len(w)) * weight.sum()
    for _ in range(30):
        inside = y * (x @ w) < 1
        xi, ci = x[inside], weight[inside]
        new = np.linalg.solve(ridge + (xi * ci[:, None]).T @ xi, (xi * ci[:, None]).T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0.

    Letter runs that toxic texts hold more often than clean ones become the landmarks of a Nyström
    map, each unlike those before it. Words of toxic texts with such a run, also with a letter put
    in, are set against words of clean texts. Rows with a null text or label are left out; with one
    kind of label only, every text scores low.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).dropna()
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel([], np.zeros(0), -1.0)
    chosen = (rows.where(_chosen(F.xxhash64("text"), sizes)).dropDuplicates(["text"])
              .select(F.xxhash64("text").alias("doc_id"), F.col("text").cast("binary").alias("text"), "toxic"))
    return _fit(materialize(chosen), sizes)


def train_by_id(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "toxic") -> ToxicityModel:
    """As :func:`train`, for labels in a table of their own: what is learned from is chosen by id and hash.

    Only ids, hashes and labels meet in the join of the two tables; of the texts, no more than the chosen
    ones leave their place.
    """
    hashes = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    rows = materialize(hashes.join(known, "id"))
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel([], np.zeros(0), -1.0)
    chosen = rows.where(_chosen(F.col("hash"), sizes)).dropDuplicates(["hash"]).dropDuplicates(["id"])
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
             .join(F.broadcast(chosen), "id").where(F.xxhash64(F.col("text").cast("string")) == F.col("hash"))
             .dropDuplicates(["id"]).select(F.col("hash").alias("doc_id"), "text", "toxic"))
    return _fit(materialize(texts), sizes)


def _chosen(text_hash: Column, sizes: dict[int, int]) -> Column:
    """Whether a labelled text is learned from: about ``TRAINING_TEXTS`` of each kind, by hash."""
    share = F.when(F.col("toxic") == 1, min(1.0, TRAINING_TEXTS / sizes[1])).otherwise(min(1.0, TRAINING_TEXTS / sizes[0]))
    return F.pmod(text_hash, F.lit(1_000_000)) < share * 1_000_000


def _fit(chosen: DataFrame, sizes: dict[int, int]) -> ToxicityModel:
    def count(parts_of):
        def run(batches):
            for batch in small_batches(batches):
                found = {0: Counter(), 1: Counter()}
                for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                    found[toxic].update({p for w in words_of(text) for p in parts_of(w)})
                rows = [(p, found[1][p], found[0][p]) for p in found[0].keys() | found[1].keys()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.binary(), pa.int64(), pa.int64()))],
                    ["part", "toxic", "clean"])
        return (chosen.mapInArrow(run, "part binary, toxic long, clean long")
                .groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))

    seen = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    odds = (F.col("toxic") / seen.get(1, 1)) / ((F.col("clean") + 0.5) / seen.get(0, 1))
    share_toxic = seen.get(1, 1) / max(1, sum(seen.values()))
    n = F.col("toxic") + F.col("clean")
    evidence = (F.col("toxic") * F.log(F.col("toxic") / (n * share_toxic))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share_toxic)))).otherwise(0.0))
    runs = (count(lambda w: [w[i:i + n] for n in FRAGMENTS for i in range(max(1, len(w) - n + 1))])
            .where((F.col("toxic") >= 3) & (odds > LEAST_ODDS)).withColumn("evidence", evidence)
            .where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "part").limit(1000).collect())
    landmarks: list[bytes] = []
    for r in runs:
        part = bytes(r.part)
        if len(landmarks) < LANDMARKS and (not landmarks or kernel([part], landmarks).max() < 0.4):
            landmarks.append(part)
    if not landmarks:
        return ToxicityModel([], np.zeros(0), -1.0)
    telling = F.lit(False)
    for x in landmarks:
        telling = telling | F.col("part").contains(F.lit(x))
    words = materialize(count(lambda w: [w]))
    telling_words = words.where(telling).orderBy(F.desc("toxic"), "part").limit(CLEAN_WORDS).collect()
    toxic = [bytes(r.part) for r in telling_words]
    often, seldom = (np.array([r[i] for r in telling_words], float) / seen.get(k, 1) for i, k in ((1, 1), (2, 0)))
    clean = [bytes(r.part) for r in words.where((F.col("clean") > 0) & ~telling).orderBy(F.xxhash64("part")).limit(CLEAN_WORDS).collect()]
    rng = np.random.default_rng(0)
    stretched = [w[:k] + bytes([int(rng.integers(97, 123))]) + w[k:] for w in toxic for k in [int(rng.integers(2, max(3, len(w) - 1)))]]
    model = ToxicityModel(landmarks, np.zeros(len(landmarks)), 0.0)
    near = kernel(landmarks, landmarks)
    values, vectors = np.linalg.eigh((near + near.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 0.2)) @ vectors.T
    # A word counts for either side by the share of texts that hold it.
    both = toxic + stretched + toxic + clean
    y = np.r_[np.ones(2 * len(toxic)), -np.ones(len(toxic) + len(clean))]
    weight = np.r_[often, 0.3 * often, 3 * seldom, np.full(len(clean), often.sum() / max(1, len(clean)))]
    mapped = np.concatenate([kernel(both[i:i + 1000], landmarks) for i in range(0, len(both), 1000)]) @ root
    w = _machine(mapped, y, weight / weight.sum())
    model.weights, model.offset = root @ w[:-1], float(w[-1])
    scored = (_strongest(chosen, model).join(chosen.select("doc_id", "toxic"), "doc_id")
              .select("most", "mean", "toxic").collect())
    margins, label = np.array([r[:2] for r in scored], float), np.array([r.toxic for r in scored], float)
    # Each kind counts as often as among all labelled texts.
    weight = np.where(label == 1, sizes[1] / max(1, label.sum()), sizes[0] / max(1, (1 - label).sum()))
    model.curve = _curve(margins, label, weight / weight.sum())
    return model


def _curve(margins: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Slopes and shift of the logistic curve from both margins to labels."""
    x, w = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0, 0.0])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(3)
        w = w - np.clip(np.linalg.solve(hessian, x.T @ (weight * (p - label)) + 1e-4 * w), -2, 2)
    return tuple(map(float, w))


def _strongest(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def measure(batches):
        model, known = shared.value, {}
        for batch in small_batches(batches, max_bytes=4 << 20):
            found = [words_of(t) for t in batch.column("text").to_pylist()]
            new = list(set().union(*found) - known.keys())
            if len(known) + len(new) > CACHE_WORDS:
                known, new = {}, list(set().union(*found))
            if new:
                known.update(zip(new, model.margins(new).tolist(), strict=True))
            top = [nlargest(TELLING_WORDS, map(known.__getitem__, words)) for words in found]
            top = np.array([x + [LOWEST] * (TELLING_WORDS - len(x)) for x in top])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(top[:, 0]), pa.array(top.mean(1))],
                                             ["doc_id", "most", "mean"])

    return texts.select("doc_id", "text").mapInArrow(measure, "doc_id long, most double, mean double")


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for each row: the probability that the text is toxic.

    What counts is the most toxic word and the mean of the few most toxic ones, wherever they stand. Null and empty texts score lowest;
    repeated rows get equal scores; other columns are ignored.
    """
    a, b, c = model.curve
    curve = 1 / (1 + F.exp(-(F.col("most") * a + F.col("mean") * b + c)))
    return (_strongest(id_and_text(docs, id_col, text_col), model)
            .select("doc_id", curve.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
