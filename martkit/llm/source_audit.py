"""How far the vocabulary of each source of a language is from the language and from its other sources."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.hashing import small_batches
from martkit.llm.pointers import LOWER, buffer_of, find_words, number_pairs, sort_words, words_at
from martkit.session import materialize

# Terms are runs of letters: A to Z, a to z and everything outside ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

TERM_COUNTS = "lang string, source string, term binary, n long, docs long"
PAIR_SUMS = "lang string, source string, item string, value long"

# Smoothed share of a term, in billionths: every kept term counts twice more than it occurs.
SHARE = "1 + (1000000000BD * ({count} + 2)) div ({total} + 2 * {terms})"


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """How often each term occurs in each source of a language, and in how many of its documents.

    Every task sorts pointers to the word starts of a slice of texts; a run of equal words gives the
    counts of one term. Spark adds up the slices. Returns ``lang, source, term, n, docs``; nulls count
    as empty texts and names, and only A to Z are lower-cased.
    """
    def count(batches):
        for batch in small_batches(batches):
            names = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True))
            known = {name: i for i, name in enumerate(dict.fromkeys(names))}
            group = np.array([known[name] for name in names])
            text, bounds = buffer_of(batch.column("text"))
            text = LOWER[text]
            starts, ends = find_words(text, bounds, LETTERS)
            word, example = sort_words(text, starts, ends)
            doc = np.searchsorted(bounds, starts, "right") - 1
            word, doc, n = number_pairs(word, doc, len(names))
            key, at = np.unique(word * len(known) + group[doc], return_inverse=True)
            terms = pa.array(words_at(text, starts[example], ends[example]), pa.binary())
            lang, source = (pa.array([name[i] for name in known], pa.string()).take(pa.array(key % len(known))) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [lang, source, terms.take(pa.array(key // len(known))),
                 pa.array(np.bincount(at, n, len(key)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(key)))],
                ["lang", "source", "term", "n", "docs"])

    def named(column):
        return F.coalesce(F.col(column), F.lit(""))

    return (docs.select(named(lang_col).alias("lang"), named(source_col).alias("source"),
                        named(text_col).cast("binary").alias("text"))
            .mapInArrow(count, TERM_COUNTS).withColumn("term", F.col("term").cast("string"))
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _add_up_pairs(batches):
    """Sum the distance of every two sources over the terms of a task; all in whole numbers."""
    sums, names = {}, {}
    for batch in batches:
        for lang, sources, totals, terms, counts in zip(*(batch.column(c) for c in range(5)), strict=True):
            lang = lang.as_py()
            if lang not in sums:
                names[lang] = sources.as_py()
                sums[lang] = [np.zeros((len(names[lang]),) * 2, np.int64), [], np.array(totals.as_py()), terms.as_py()]
            if counts.is_valid:
                sums[lang][1].append(counts.values.to_numpy())
                if len(sums[lang][1]) * len(names[lang]) >= 1 << 18:
                    _add(*sums[lang])
    for lang, state in sums.items():
        _add(*state)
        n = len(names[lang])
        a, b = np.nonzero(~np.eye(n, dtype=bool))
        name = pa.array(names[lang], pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(a), pa.string()), name.take(pa.array(a)), name.take(pa.array(b)), pa.array(state[0][a, b])],
            ["lang", "source", "item", "value"])


def _add(total: np.ndarray, waiting: list, sizes: np.ndarray, terms: int) -> None:
    if not waiting:
        return
    counts = np.stack(waiting)
    waiting.clear()
    if counts.max() >= 1 << 32:  # a billion times such a count needs more than 64 bits
        counts, sizes = counts.astype(object), sizes.astype(object)
    share = (1 + 1_000_000_000 * (counts + 2) // (sizes + 2 * terms)).astype(np.int64)
    for i in range(len(total)):
        own = share[:, i:i + 1]
        total[i] += ((own - share) ** 2 // (own + share)).sum(0)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, text_col: str = "text", lang_col: str = "lang",
                      source_col: str = "source") -> DataFrame:
    """Compare every source with the other sources of its language and with the whole language.

    Terms are runs of letters; a language keeps those that ``min_docs`` of its documents hold. With
    ``p`` and ``q`` the smoothed shares of a term in billionths, its distance is ``(p - q)^2 / (p + q)``,
    rounded down. Returns ``lang, source, part, item, value, rank``:

    * part ``pair``: each other source of the language with the distance summed over all kept terms;
    * part ``term``: the ``top`` kept terms that the source holds more often than its language.

    Ranks go by value, then by item. Nulls count as empty texts and names; a source without terms is
    compared like any other, a language without kept terms has pairs of value 0, an empty table has no
    rows. Counts are held for each term and source of a language, and the result has a row for every
    two sources, so sources should be collections, not single pages.
    """
    counts = term_counts(docs, text_col, lang_col, source_col)
    kept = materialize(counts.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"),
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts")).where(F.col("docs") >= min_docs))

    groups = docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(source_col, F.lit("")).alias("source")).distinct()
    held = kept.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    whole = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("total"))
    groups = materialize(groups.join(held, ["lang", "source"], "left").join(whole, "lang", "left").na.fill(0))

    langs = (groups.groupBy("lang", "terms").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("groups"))
             .select("lang", F.col("groups.source").alias("sources"), F.col("groups.n").alias("totals"), "terms"))
    in_order = F.transform("sources", lambda s: F.coalesce(F.element_at("counts", s), F.lit(0).cast("long")))
    by_term = kept.join(langs, "lang").select("lang", "sources", "totals", "terms", in_order.alias("counts"))
    pairs = (by_term.unionByName(langs.withColumn("counts", F.lit(None).cast("array<long>")))
             .mapInArrow(_add_up_pairs, PAIR_SUMS)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    p = F.expr(SHARE.format(count="count", total="n", terms="terms"))
    q = F.expr(SHARE.format(count="in_lang", total="total", terms="terms"))
    terms = (kept.select("lang", F.col("term").alias("item"), F.col("total").alias("in_lang"), F.explode("counts").alias("source", "count"))
             .join(groups, ["lang", "source"]).where("count > 0").select("lang", "source", "item", p.alias("p"), q.alias("q"))
             .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = terms.withColumn("rank", rank).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    return pairs.withColumn("rank", rank).unionByName(terms).select("lang", "source", "part", "item", "value", "rank")
