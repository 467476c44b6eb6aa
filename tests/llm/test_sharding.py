import os

import pytest
from pyspark.sql import functions as F

from martkit.llm.sharding import number_within_shards, shard_of, write_shards


def test_a_new_shard_only_takes_rows_and_shares_follow_weights(spark):
    ids = spark.range(40_000)
    before = dict(ids.select("id", shard_of("id", [1.0, 1.0, 2.0]).alias("s")).collect())
    after = dict(ids.select("id", shard_of("id", [1.0, 1.0, 2.0, 1.0]).alias("s")).collect())
    moved = [i for i in before if before[i] != after[i]]
    assert {after[i] for i in moved} == {3}
    assert abs(len(moved) / 40_000 - 0.2) < 0.01
    assert [round(list(before.values()).count(s) / 10_000, 1) for s in range(3)] == [1.0, 1.0, 2.0]


def test_rows_are_numbered_without_a_gap(spark, out_dir):
    rows = [(i % 700, f"t{i % 5}", i) for i in range(3000)] + [(None, None, 1)] * 40
    df = spark.createDataFrame(rows, "doc_id long, text string, slot_ long").withColumn("shard", shard_of("doc_id", [1.0] * 4))
    numbered = number_within_shards(df, "shard", ["doc_id", "text"]).collect()
    assert len(numbered) == len(rows)
    for shard in range(4):
        slots = sorted(r.slot for r in numbered if r.shard == shard)
        assert slots == list(range(len(slots)))
    write_shards(df.drop("shard"), "doc_id", [1.0] * 4, os.path.join(out_dir, "shards"))
    assert spark.read.parquet(os.path.join(out_dir, "shards")).count() == len(rows)
    # Columns of the table may bear any name; only an old slot is replaced.
    own = df.select("*", *[F.lit("own").alias(c) for c in ("row", "part", "order", "start", "at", "_group", "slot", "a.b")])
    named = number_within_shards(own, "shard", ["doc_id", "text"])
    assert named.columns == [c for c in own.columns if c != "slot"] + ["slot"]
    assert named.where("row = 'own' AND part = 'own' AND at = 'own' AND `a.b` = 'own' AND slot >= 0").count() == len(rows)
    with pytest.raises(ValueError):
        shard_of("doc_id", [1.0, 0.0])
