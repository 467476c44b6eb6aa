from martkit.llm.conversations import collapse_snapshots

SCHEMA = "conv_id long, turn long, role string, text string, at string"


def test_only_the_longest_snapshots_stay(spark):
    # Conversations made up for the test: 1 grows into 2, 5 repeats 2, 3 branches off, 4 is one turn.
    talk = ["hi", "hello", "how are you", "fine"]
    rows = [(1, i, "user", t, "") for i, t in enumerate(talk[:2])]
    rows += [(c, i, "user", t, "") for c in (2, 5) for i, t in enumerate(talk)]
    rows += [(3, 0, "user", "hi", ""), (3, 1, "user", "bye", ""), (4, 7, "user", "hi", ""), (4, 7, "user", "hi", "")]
    rows += [(6, None, None, None, ""), (6, 1, "user", "hi", ""), (None, 0, "user", "hi", "")]
    found = {r.conv_id: r for r in collapse_snapshots(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {c: (r.n_turns, r.n_copies) for c, r in found.items()} == {2: (4, 2), 3: (2, 1), 6: (2, 1)}
    assert found[3].rendered == "<|user|>\nhi\n<|end|>\n<|user|>\nbye\n<|end|>\n"
    assert collapse_snapshots(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equals_a_comparison_of_all_conversations(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet")
    talks = {}
    for r in turns.collect():
        talks.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    talks = {c: tuple((r, t) for _, r, t in sorted(x)) for c, x in talks.items()}
    begun = {x[:i] for x in talks.values() for i in range(1, len(x))}
    expected = {min(c for c, y in talks.items() if y == x) for x in set(talks.values()) - begun}
    found = collapse_snapshots(turns)
    assert {r.conv_id for r in found.collect()} == expected
    assert "Python" not in found._jdf.queryExecution().toString()
