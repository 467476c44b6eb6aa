import random
import re

from martkit.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, width):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - width + 1):
            first.setdefault(tuple(words[d][i:i + width]), d)
    out = set()
    for d, w in words.items():
        cut = {k for i in range(len(w) - width + 1) if first[tuple(w[i:i + width])] < d for k in range(i, i + width)}
        out.add((d, len(w), len(cut), " ".join(x for i, x in enumerate(w) if i not in cut)))
    return out


def test_removed_words_equal_a_search_for_every_window(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    passages = [rng.choices(vocabulary, k=k) for k in (12, 13, 14, 40, 90)]
    texts = [None, "", "  ", "a b", "a b", " ".join(["x"] * 60), " ".join(["x"] * 50)]
    for _ in range(120):
        text = []
        for _ in range(rng.randrange(1, 5)):
            text += rng.choices(vocabulary, k=rng.randrange(40)) + rng.choice(passages)[rng.randrange(3):]
        texts.append("\n".join(text))
    texts += [texts[-1]] * 3 + [" ".join(rng.choices(vocabulary, k=20_000)) + " " + texts[-1].replace("\n", " ")]
    rows = list(zip(rng.sample(range(-500, 5000), len(texts)), texts, strict=True))
    docs = spark.createDataFrame([(d, t, b"") for d, t in rows], "doc_id long, text string, keys binary").repartition(5)
    found = remove_repeated_passages(docs).collect()
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept) for r in found} == brute_force(rows, 13)
    assert len(found) == len(rows)
    assert all(f.words >= 13 for r in found for f in r.factors)


def test_no_rows_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join("abcdefghijklmnop")
    rows = [(1, text), (1, text), (None, text), (2, text)]
    found = remove_repeated_passages(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in found) == [("1", 0), ("1", 0), ("2", 16), ("None", 0)]
