"""The distances between sources against a plain recount, and the pointer sort against Python's own sorting."""
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.llm import pointers, source_audit

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def recount(rows, min_docs, top):
    found, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source, terms = lang or "", source or "", TERM.findall(lower(text or ""))
        groups[lang].add(source)
        found[lang, source].update(terms)
        holders[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        whole = sum((found[lang, s] for s in sources), Counter())

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        shares, q = {s: share(found[lang, s]) for s in sources}, share(whole)
        for s, p in shares.items():
            far = {o: sum((p[t] - r[t]) ** 2 // (p[t] + r[t]) for t in kept) for o, r in shares.items() if o != s}
            own = {t: (p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept if found[lang, s][t] and p[t] > q[t]}
            for part, values, most in (("pair", far, len(far)), ("term", own, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


SCHEMA = "text string, lang string, source string, n long, docs long, term string"


def test_distances_equal_a_plain_recount(spark):
    draw = random.Random(5)
    words = ["the", "The", "Éa", "éa", "nightingales", "nightingale", "naïve", "x", "日本語", "don't", "a1b", "zz" * 20]
    rows = [(draw.choice(["", " ", "-"]).join(draw.choices(words, k=draw.randint(0, 30))),
             draw.choice(["en", "en", "fr", None]), draw.choice(["a", "b", "B", None, ""])) for _ in range(150)]
    rows += [(None, "en", "a"), ("", "de", "only empty"), (None, "de", None), ("the " * 5000, "en", "long")] + [rows[0]] * 5
    df = spark.createDataFrame([(*r, 1, 2, "clash") for r in rows], SCHEMA).repartition(5)
    assert rows_of(source_audit.source_divergence(df, min_docs=4, top=3)) == recount(rows, 4, 3)


def test_no_documents_no_rows(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_beyond_64_bits_stay_exact():
    n = 10**11
    row = pa.record_batch([["en"], [["a", "b"]], [[n, 4]], [2], [[n, 1]]], names=["lang", "sources", "totals", "terms", "counts"])
    p, q = 1 + 10**9 * (n + 2) // (n + 4), 1 + 10**9 * 3 // 8
    (out,) = source_audit._add_up_pairs([row])
    assert out.column("value").to_pylist() == [(p - q) ** 2 // (p + q)] * 2


@settings(deadline=None)
@given(st.lists(st.text("abAB é\n日", max_size=40), max_size=20))
def test_words_are_numbered_in_byte_order(texts):
    text, bounds = pointers.buffer_of(pa.array([t.encode() for t in ["skipped", *texts]], pa.binary())[1:])
    text = pointers.LOWER[text]
    starts, ends = pointers.find_words(text, bounds, source_audit.LETTERS)
    number, example = pointers.sort_words(text, starts, ends)
    words = [w.encode() for t in texts for w in TERM.findall(lower(t))]
    assert pointers.words_at(text, starts, ends) == words
    assert pointers.words_at(text, starts[example], ends[example]) == sorted(set(words))
    assert np.array_equal(number, [sorted(set(words)).index(w) for w in words])
