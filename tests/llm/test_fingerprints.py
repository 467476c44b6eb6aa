import random

from pyspark.sql import functions as F

from martkit.llm import fingerprints as fp


def test_estimates_are_near_the_exact_values(spark):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([40, 400, 1500]))]
        cut = rng.randrange(len(words))
        rows.append((i, " ".join(words), "\n".join(words[:cut] + [f"v{rng.randrange(5000)}" for _ in words[cut:]])))

    def exact(text):
        w = text.split()
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    df = spark.createDataFrame(rows, "id long, a string, b string")
    df = fp.with_fingerprint(fp.with_fingerprint(df, "a", "fa"), "b", "fb")
    a, b = F.col("fa"), F.col("fb")
    found = df.select("id", fp.resemblance(a, b).alias("r"), fp.containment(a, b).alias("c"), fp.distinct_shingles(a).alias("n")).collect()
    errors = []
    for r in found:
        x, y = exact(rows[r.id][1]), exact(rows[r.id][2])
        errors.append((abs(r.r - len(x & y) / len(x | y)), abs(r.c - len(x & y) / len(x)), abs(r.n / len(x) - 1)))
    assert all(sum(e) / len(e) < 0.12 and max(e) < 0.5 for e in zip(*errors, strict=True))


def test_merged_parts_short_and_empty_texts(spark):
    rows = [("x", "a b c d e f g"), ("x", "e f g h i j"), ("y", "one two"), ("y", None), ("y", " "), ("y", "one  two")]
    df = fp.with_fingerprint(spark.createDataFrame(rows, "g string, text string"), "text", "f")
    prints = [r.f for r in df.collect()]
    assert [len(p) for p in prints] == [3, 2, 1, 0, 0, 1] and prints[2] == prints[5]
    merged = {r.g: r.f for r in fp.merge_groups(df, "g", "f", size=4).collect()}
    assert merged == {"x": sorted(prints[0] + prints[1])[:4], "y": prints[2]}
    assert df.select(fp.resemblance(F.col("f"), F.col("f"))).distinct().collect() == [(1.0,)]
    assert df.select(F.length(fp.as_text(F.col("f")))).first()[0] == 48
    named = fp.with_fingerprint(df.withColumn("f_words0", F.lit("own")), "text", "f")
    assert named.columns == ["g", "text", "f", "f_words0"] and named.where("f_words0 = 'own'").count() == 6
