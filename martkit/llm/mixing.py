"""Mix sources by weight: how often each document is taken so that every source meets its share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Documents that one task balances, documents it weighs at once, and those it leaves open for the next round.
BUCKET, WINDOW, OPEN = 50_000, 32, 12

UNITS = "id long, source string, size long, chance double"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How much to take from each source: ``source, source_size, target``.

    The sources share ``share`` times the size of everything by their weights, which repeat over the
    sources in the order of their names, null last. No source gives more than ``most`` times its size;
    what it can't give goes to the others by weight. Sources fill up in the order of ``most`` times size
    over weight, so the level at which the remaining ones share is known after one ordered pass.
    """
    named = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
               .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / sharing
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def decide_large_first(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Decide documents from the largest on; all smaller ones together make up for each decision.

    ``sizes`` fall. Taking or leaving a document changes the expected size and number of what is taken,
    so the chances of all later documents move by ``a + b * size``, which restores both totals. Where
    that would push a later chance out of 0 to 1, only the size is restored and the number stays due
    until smaller documents can make up for it; where even that fails, the document stays open. So
    chances hold on average but for a few very large documents, which are decided as the others allow.
    """
    n, draw, chances = len(sizes), np.random.default_rng(len(sizes)), chances.copy()

    def later(values, reduce):
        return np.r_[reduce(values[::-1])[::-1][1:], 0.0].tolist()

    sums, squares = later(sizes, np.cumsum), later(sizes**2, np.cumsum)
    lowest, highest = later(chances, np.minimum.accumulate), later(chances, np.maximum.accumulate)
    size, drawn, a, b, due = sizes.tolist(), draw.random(n).tolist(), 0.0, 0.0, 0.0
    for i in range(n):
        chances[i] = p = min(1.0, max(0.0, chances[i] + a + b * size[i]))
        rest = n - i - 1
        if not rest or p in (0.0, 1.0):
            continue
        taken = float(drawn[i] < p)
        owed, spread = p - taken, rest * squares[i] - sums[i]**2
        ways = []
        if spread > 1e-9 * rest * squares[i]:
            for number in (owed + due, owed + due / 4, owed):
                slope = (owed * rest * size[i] - number * sums[i]) / spread
                ways.append(((number - slope * sums[i]) / rest, slope))
        if sums[i]:
            ways.append((owed * size[i] / sums[i], 0.0))
        elif not size[i]:
            ways.append(((owed + due) / rest, 0.0))
        for more_a, more_b in ways:
            ends = a + more_a + (b + more_b) * size[i + 1], a + more_a + (b + more_b) * size[-1]
            if lowest[i] + min(ends) >= 0 and highest[i] + max(ends) <= 1:
                due += owed - more_a * rest - more_b * sums[i]
                a, b, chances[i] = a + more_a, b + more_b, taken
                break
    return chances


def fly(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Move open chances to 0 or 1 while the expected size and number of what is taken stay as they are.

    ``sizes`` fall. Each step moves a window of open documents along a direction that changes neither
    total: a large document moves most and the others make up for it. Which way is drawn, so that every
    chance holds on average. The step ends where a document reaches 0 or 1 and leaves the window. At
    most ``OPEN`` documents stay in between.
    """
    chances, draw = chances.copy(), np.random.default_rng(len(sizes))
    coming = np.flatnonzero((chances > 0) & (chances < 1))
    window, coming = coming[:WINDOW], coming[WINDOW:]
    while len(window) > OPEN:
        size = sizes[window] - sizes[window].mean()
        size = size / (np.sqrt(size @ size) or 1.0)
        free = 1 - 1 / len(window) - size**2  # how far each document can move on its own account
        i = int(np.argmax(free > 0.1))
        step = -1 / len(window) - size * size[i]
        step[i] += 1
        p = chances[window]
        with np.errstate(divide="ignore"):
            up = np.where(step > 0, 1 - p, p) / np.abs(step)
            down = np.where(step > 0, p, 1 - p) / np.abs(step)
        up, down = up.min(), down.min()
        p = np.clip(np.round(p + step * (up if draw.random() * (up + down) < down else -down), 12), 0, 1)
        chances[window] = p
        window = window[(p > 0) & (p < 1)]
        more = WINDOW - len(window)
        window, coming = np.r_[window, coming[:more]], coming[more:]
    return chances


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Decide the last open documents: of all choices, the one nearest in size, then in number."""
    chances, last = chances.copy(), np.flatnonzero((chances > 0) & (chances < 1))
    taken = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
    off = np.abs((taken - chances[last]) @ np.stack([sizes[last], np.ones(len(last))], 1))
    chances[last] = taken[np.lexsort((off[:, 1], np.round(off[:, 0], 6)))[0]]
    return chances


def balanced_sample(units: DataFrame) -> DataFrame:
    """Decide ``chance`` to 0 or 1 for every unit so that each source keeps its expected size and number.

    ``units`` has ``id, source, size, chance``. Each source is balanced in buckets of bounded size, by a
    hash of the ids; the few documents that a bucket leaves open are balanced again with those of
    other buckets, until one bucket for each source is left, whose last documents are decided together.
    The result depends on the rows alone, not on how they were stored or dealt.
    """
    buckets, decided = -(-units.count() // BUCKET) or 1, []
    while True:
        last = buckets == 1

        def balance(table: pa.Table) -> pa.Table:
            table = table.sort_by([("size", "descending"), ("id", "ascending"), ("chance", "ascending")])
            sizes, chances = (table.column(c).to_numpy().astype(float) for c in ("size", "chance"))
            chances = fly(sizes, decide_large_first(sizes, chances))
            chances = land(sizes, chances) if last else chances
            return table.select(["id", "source", "size"]).append_column("chance", pa.array(chances))

        moved = materialize(units.withColumn("bucket", F.pmod(F.xxhash64("id", "size"), F.lit(buckets)))
                            .groupBy("source", "bucket").applyInArrow(balance, UNITS))
        decided.append(moved.where("chance IN (0, 1)"))
        if last:
            break
        units, buckets = moved.where("chance NOT IN (0, 1)"), -(-buckets // 1000)
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often to take each document so that every source gives the words that its weight asks for.

    A source that owes 1.3 times its words gives each document once and three tenths of them twice; which
    ones is a sample balanced by words and by number of documents (cube method). Returns ``doc_id,
    source, size, source_size, target, copies, taken``: words of the document and of its source, words
    the source should give (see :func:`source_targets`), times the document is taken, and words taken.
    Every input row is a document, repeated rows and rows without an id included. Null and empty texts
    have no words, documents without a source form a source of their own, and an empty table has no rows.
    """
    sizes = materialize(docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = materialize(source_targets(sizes, weights, share, most)
                          .withColumn("each", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
    units = sizes.join(targets.select(F.col("source").alias("of"), "each"), F.col("source").eqNullSafe(F.col("of")))
    sample = balanced_sample(units.select("id", "source", "size", (F.col("each") - F.floor("each")).alias("chance")))
    return (sample.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", (F.floor("each") + F.col("chance")).cast("int"))
            .select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken")))
