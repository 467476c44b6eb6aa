"""Join helpers written for skewed keys and small lookups.

Two facts shape these helpers at scale:

* Lookups (regions, categories) are tiny, but a lookup is only broadcast after its size has been
  checked against a bound; beyond the bound the join is left to Spark's shuffle join.
* Order keys are skewed: one house account can hold a third of all orders. Joins that keep every
  order therefore put the orders on the side that adaptive execution may split, and existence
  tests work on keys that were first reduced map-side with ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import materialize

# Largest lookup, in rows, that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Pieces of a hot key that make up one task's even share; more pieces fill the tasks more evenly.
PIECES_PER_SHARE = 8


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned unmarked, so the
    join falls back to a shuffle join (which adaptive execution can still turn into a broadcast
    once it has measured the side).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def enrich(df: DataFrame, lookup: DataFrame, key: str, columns: list[str], default="Unknown",
           max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach lookup columns by exact key match; unmatched, null keys and null values give ``default``.

    The lookup is deduplicated on its key first so that the join can never multiply rows.
    """
    lk = lookup.select(F.col(key).alias("__lk_key"), *columns).dropDuplicates(["__lk_key"])
    lk = bounded_broadcast(lk, max_rows)
    joined = df.join(lk, df[key] == lk["__lk_key"], "left")
    out = [F.coalesce(lk[c], F.lit(default)).alias(c) for c in columns]
    return joined.select(*[df[c] for c in df.columns], *out)


def keys_not_in(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-null child keys that no parent row holds (a single column ``child_key``).

    Both sides are reduced to distinct keys before the anti join, so a hot key costs one row per
    map task instead of a third of the table in one reduce task.
    """
    ck = child.select(child_key).where(F.col(child_key).isNotNull()).distinct()
    pk = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return ck.join(pk, child_key, "left_anti")


def flag_keys(df: DataFrame, key: str, keys: DataFrame, flag: str,
              max_rows: int | None = None) -> DataFrame:
    """Add boolean ``flag``: whether the row's ``key`` is among ``keys`` (one column, distinct).

    With ``max_rows``, ``keys`` is broadcast when it has at most that many rows (pass a
    materialized frame, so the check does not recompute it). Otherwise the join is left to Spark:
    adaptive execution broadcasts ``keys`` once it has measured it small, and can split a skewed
    partition of ``df``, which is on the splittable (left) side of the outer join.
    """
    k = keys.select(F.col(key).alias("__flag_key")).withColumn("__hit", F.lit(True))
    if max_rows is not None:
        k = bounded_broadcast(k, max_rows)
    joined = df.join(k, df[key] == k["__flag_key"], "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce(k["__hit"], F.lit(False)).alias(flag))


def left_join_skewed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` for a ``right`` side with hot keys.

    Written as the inner join (where adaptive execution may split skewed partitions of either
    side) plus the left rows without a match (an anti join against right's distinct keys). The
    result equals the left join: every matching pair, and each unmatched left row once with null
    right columns.
    """
    matched = left.join(right, key, "inner")
    right_keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = left.join(right_keys, key, "left_anti")
    fill = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right.columns if c != key]
    unmatched = unmatched.select(*[F.col(c) for c in unmatched.columns], *fill)
    return matched.unionByName(unmatched)


def hot_keys(df: DataFrame, key: str, parts: int) -> DataFrame:
    """Keys that alone hold more rows than half an even share of ``parts`` tasks: ``key, __pieces``.

    One pass with a sketch of frequent items, whose counts never miss a key above the limit. At most
    ``2 * parts`` keys can be that frequent. ``__pieces`` says into how many pieces a key's rows should
    be dealt.
    """
    at_most = 2 * parts
    found = df.where(F.col(key).isNotNull()).agg(F.count(key).alias("n"), F.expr(f"approx_top_k(`{key}`, {at_most}, {8 * at_most})").alias("top"))
    pieces = F.ceil(F.col("item.count") * PIECES_PER_SHARE * parts / F.col("n")).cast("int")
    return (found.select("n", F.explode("top").alias("item"))
            .select(F.col("item.item").alias(key), pieces.alias("__pieces")).where(F.col("__pieces") > PIECES_PER_SHARE / 2))


def join_spreading_hot_keys(left: DataFrame, right: DataFrame, key: str, spread_by: str, how: str = "inner") -> DataFrame:
    """``left JOIN right USING (key)``, inner or left, for a ``left`` side with a few very frequent keys.

    The rows of a hot key are dealt into pieces by a hash of ``spread_by``, a column that differs among
    them, and the right rows of that key are repeated once for each piece. All other keys are joined as
    usual. Rows without a key match nothing and are spread as well. Unlike the splitting of skewed
    partitions at run time this also helps when a hot partition is below the size Spark splits at.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins can spread the keys of the left side")
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = materialize(hot_keys(left, key, parts)).select(F.col(key).alias("__hot"), "__pieces")
    hot = F.broadcast(hot)  # at most two rows for each shuffle partition

    def with_pieces(df: DataFrame) -> DataFrame:
        return df.join(hot, df[key] == hot["__hot"], "left").drop("__hot")

    pieces = F.when(F.col(key).isNull(), PIECES_PER_SHARE * parts).otherwise(F.coalesce("__pieces", F.lit(1)))
    dealt = with_pieces(left).withColumn("__piece", F.pmod(F.xxhash64(spread_by), pieces).cast("int")).drop("__pieces")
    repeated = (with_pieces(right.where(F.col(key).isNotNull()))
                .withColumn("__piece", F.explode(F.sequence(F.lit(0), F.coalesce("__pieces", F.lit(1)) - 1))).drop("__pieces"))
    return dealt.join(repeated, [key, "__piece"], how).drop("__piece")
