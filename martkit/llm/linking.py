"""Find items that share keys, group linked items, and compare the members of a group exactly.

The similarity operators work in three steps. Each item gives keys such that similar items share at
least one. :func:`shared_keys` sends the keys through one shuffle and links every holder of a key to
the smallest holder, so a key that a million items hold costs a million links and not their square.
:func:`connected_components` groups the linked items, and :func:`verified_links` compares the items
of each group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.hashing import mix
from martkit.session import materialize

# Keys as steps from one to the next and owners as distances from the smallest, in as few bytes as
# hold them, with their number; or links that are settled already, in full and without a number.
_PACKED = "part int, owners binary, firsts binary, keys binary, squeezed int"


def shuffle_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def shared_keys(items: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]],
                with_keys: bool = False, direct: bool = False) -> DataFrame:
    """Link the holders of each key to its smallest holder.

    ``keys_of`` turns an Arrow batch of ``items`` into pairs of arrays: 64-bit keys and the 64-bit
    ids of the items that hold them. Returns ``owner, first`` once for each two linked items of a
    task, or, ``with_keys``, one row ``owner, keys`` for each item that shares any: the keys (packed 64-bit
    values) that a smaller item holds too. Keys that several items of one batch hold are reduced to the smallest holder
    before the shuffle, so a very frequent key sends one row for each batch, not for each holder. Its holders are
    then linked through one another; ``direct`` sends them all and links each to the smallest of all.
    The shuffle deals keys evenly by value; a task holds one such share, so
    ``spark.sql.shuffle.partitions`` should grow with the data.
    """
    parts = shuffle_parts(items)

    def pack(batches):
        for batch in batches:
            for keys, owners in keys_of(batch):
                if not len(keys):
                    continue
                keys, owners, firsts, new = _by_key(keys, owners)
                if direct:
                    firsts, new = owners, np.ones(len(keys), bool)
                part = ((keys[new] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
                key, owner = keys[new], owners[new]
                sent = [(p, _squeeze(owner[a:b] - owner[a:b].min()), owner[a:b].min().tobytes(),
                         _squeeze(np.diff(key[a:b], prepend=np.uint64(0))[1:]) + key[a].tobytes(), int(b - a))
                        for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
                linked = owners != firsts
                if linked.any():  # settled here; they only pass through the shuffle
                    at = int(keys[0] % np.uint64(parts))
                    sent.append((at, owners[linked].tobytes(), firsts[linked].tobytes(), keys[linked].tobytes(), None))
                yield _rows(sent, ["part", "owners", "firsts", "keys", "squeezed"],
                            [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int32()])

    def link(batches):
        open_keys, open_owners = [], []
        for batch in batches:
            for row in batch.to_pylist():
                firsts = np.frombuffer(row["firsts"], np.int64)
                if n := row["squeezed"]:
                    start = np.frombuffer(row["keys"][-8:], np.uint64)
                    open_keys.append(np.cumsum(np.r_[start, _widen(row["keys"][:-8], n - 1)], dtype=np.uint64))
                    open_owners.append(_widen(row["owners"], n).view(np.int64) + firsts)
                else:
                    yield from out(np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["owners"], np.int64), firsts)
        if open_keys:
            keys, owners, firsts, _ = _by_key(np.concatenate(open_keys), np.concatenate(open_owners))
            linked = owners != firsts
            yield from out(keys[linked], owners[linked], firsts[linked])

    def out(keys, owners, firsts):
        if not len(keys):
            return
        if not with_keys:
            both = np.unique(np.stack([owners, firsts], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["owner", "first"])
            return
        part = (mix(owners.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        keys, owners, part = keys[order], owners[order], part[order]
        cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
        yield _rows([(int(part[a]), owners[a:b].tobytes(), keys[a:b].tobytes()) for a, b in zip(cuts, cuts[1:], strict=False)],
                    ["part", "owners", "keys"], [pa.int32(), pa.binary(), pa.binary()])

    def by_owner(batches):
        owners, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for batch in batches:
            owners += [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("owners")]
            keys += [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("keys")]
        owners, keys = np.concatenate(owners), np.concatenate(keys)
        order = np.argsort(owners, kind="stable")
        owners, keys = owners[order], keys[order]
        cuts = np.r_[0, np.flatnonzero(np.diff(owners)) + 1, len(owners)] if len(owners) else np.zeros(1, int)
        for some in range(0, len(cuts) - 1, 1000):
            ends = cuts[some:some + 1001]
            yield _rows([(int(owners[a]), keys[a:b].tobytes()) for a, b in zip(ends, ends[1:], strict=False)],
                        ["owner", "keys"], [pa.int64(), pa.binary()])

    dealt = items.mapInArrow(pack, _PACKED).repartitionById(parts, "part")
    if not with_keys:
        return dealt.mapInArrow(link, "owner long, first long")
    # What each task knows of an item goes to that item's task, so an item costs one row and not one for each task.
    return (dealt.mapInArrow(link, "part int, owners binary, keys binary").repartitionById(parts, "part")
            .mapInArrow(by_owner, "owner long, keys binary"))


def _by_key(keys: np.ndarray, owners: np.ndarray):
    """Sorted by key and owner, with the smallest owner of each key and a mark on its first row."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    return keys, owners, owners[new][np.cumsum(new) - 1], new


def _squeeze(x: np.ndarray) -> bytes:
    """64-bit values in the smallest number of bytes that holds each of them."""
    if not len(x):
        return b""
    width = max(1, (int(x.view(np.uint64).max()).bit_length() + 7) // 8)
    return x.astype("<i8" if x.dtype == np.int64 else "<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _widen(data: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    if n:
        out[:, :len(data) // n] = np.frombuffer(data, np.uint8).reshape(n, -1)
    return out.view("<u8").ravel()


def _rows(rows: list[tuple], names: list[str], types: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], names)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``item, component`` for every item on a link; the component is its smallest item.

    Alternates two steps until nothing changes: every item hands its larger neighbours, then its
    smaller ones, to the smallest item it knows. The links never outgrow the input, no group is
    gathered in one place, and each round is a written table, so a lost executor costs one round.
    """
    pairs = materialize(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    def state(df):
        return df.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()

    before = state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where("v > u").join(low, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        larger = materialize(larger)
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = materialize(smaller.union(low).distinct())
        now = state(pairs)
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("v").alias("item"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("item"), F.col("v").alias("component")).union(roots)


def meetings(members: DataFrame, block_weight: int) -> DataFrame:
    """Where the members of each group meet to be compared: ``members`` with ``component, i, j``.

    ``members`` has ``item, component, weight`` and any other columns. A group up to
    ``block_weight`` meets in one place. A larger one is dealt into blocks, and each two blocks
    meet: memory stays bounded and no two members are missed.
    """
    sizes = (members.groupBy("component").agg(F.sum("weight").alias("total"))
             .select("component", F.ceil(F.greatest(F.lit(1), F.col("total")) / block_weight).cast("int").alias("blocks")))
    return (members.join(sizes, "component")
            .withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.expr("filter(sequence(0, blocks - 1), x -> blocks = 1 OR x != block)")))
            .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
            .drop("weight", "blocks", "block", "other"))


def verified_links(met: DataFrame, links_of: Callable[[list, list], list[tuple[int, int]]]) -> DataFrame:
    """Compare what meets and return ``a, b`` links that join all similar items.

    ``met`` has ``component, i, j`` from :func:`meetings`, ``item`` and its ``content``;
    ``links_of(items, contents)`` compares the items of one meeting.
    """
    keys = ["component", "i", "j"]

    def compare(batches):
        key, items, contents = None, [], []
        for batch in batches:
            found = []
            for *now, item, content in zip(*(batch.column(x).to_pylist() for x in (*keys, "item", "content")), strict=True):
                if now != key:
                    found += links_of(items, contents) if len(items) > 1 else []
                    key, items, contents = now, [], []
                items.append(item)
                contents.append(content)
            yield _rows(found, ["a", "b"], [pa.int64(), pa.int64()])
        if len(items) > 1:
            yield _rows(links_of(items, contents), ["a", "b"], [pa.int64(), pa.int64()])

    return (met.select(*keys, "item", "content").repartition(shuffle_parts(met), *keys)
            .sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long"))


def spanning_links(items: list, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join every two similar items, directly or through others.

    ``similar(i, rest)`` marks which of the positions ``rest`` are similar to position ``i``. An item
    that was reached is only compared with items not reached yet, so a group of close copies costs
    little more than one comparison each.
    """
    rest = np.arange(len(items))
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            i = waiting.pop()
            found = similar(i, rest)
            for j in rest[found]:
                yield items[i], items[j]
            waiting += rest[found].tolist()
            rest = rest[~found]
