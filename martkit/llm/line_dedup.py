"""Remove lines that repeat another document's line, exactly or up to a few edits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.hashing import hash_all, id_and_text, small_batches
from martkit.llm.linking import (connected_components, meetings, shared_keys, shuffle_parts, spanning_links,
                                 verified_links)
from martkit.session import materialize

EDITS = 2
# The shorter of two lines must have so many characters for the full number of edits, and so many for
# one edit; still shorter lines must be equal, as an edit would change too much of them.
LEAST_CHARS, LEAST_CHARS_ONE_EDIT = 32, 16
# Lines below this length are looked up by two segments together, as one alone is soon shared by chance.
LONG_CHARS = 64
# Lines compared in one task at a time; a larger group is dealt into blocks.
BLOCK_LINES = 3000


def lines_of(text: bytes) -> list[str]:
    return text.decode().split("\n")


def segments(length: int, count: int) -> list[tuple[int, int]]:
    """Start and size of ``count`` segments of a line, of almost equal size."""
    size, longer = divmod(length, count)
    sizes = [size + (i >= count - longer) for i in range(count)]
    return [(sum(sizes[:i]), n) for i, n in enumerate(sizes)]


def edits_allowed(length: int, edits: int) -> int:
    """How many edits may separate a line of this length from an equally long or longer one."""
    return edits if length >= LEAST_CHARS else min(edits, 1) if length >= LEAST_CHARS_ONE_EDIT else 0


def probes(length: int, edits: int) -> list[tuple[int, int, int, int, int]]:
    """``(seed, start, end, start, end)`` of the substrings under which a line of this length is looked up.

    Of two lines within ``edits``, the longer one holds a whole segment of the shorter one, shifted
    by no more than the edits before it and the edits after it allow. The seed names the shorter
    line's length and the segments. Short lines are cut into one segment more, so that two of them are
    whole, and these are looked up together: what chance lets two lines share falls with its length,
    while the number of lines grows with the data.
    """
    out = set()
    for shorter in range(max(length - edits, 1), length + 1):
        extra, allowed = length - shorter, edits_allowed(shorter, edits)
        if not allowed or extra > allowed:
            continue
        if shorter < LONG_CHARS:
            parts = segments(shorter, allowed + 2)
            for i, j, s, t in whole_pairs(allowed, extra):
                (a, n), (b, m) = parts[i], parts[j]
                if 0 <= a + s and a + s + n <= b + t and b + t + m <= length:
                    out.add(((shorter * (edits + 2) + i) * (edits + 2) + j, a + s, a + s + n, b + t, b + t + m))
            continue
        for i, (start, size) in enumerate(segments(shorter, allowed + 1)):
            left, right = max(-i, extra - (allowed - i)), min(i, extra + (allowed - i))
            out |= {((shorter * (edits + 2) + i) * (edits + 2) + i, start + s, start + s + size, 0, 0)
                    for s in range(left, right + 1) if 0 <= start + s <= length - size}
    return sorted(out)


def whole_pairs(edits: int, extra: int) -> set[tuple[int, int, int, int]]:
    """``(i, j, shift of i, shift of j)`` of the first two whole ones among edits + 2 segments.

    Each segment before them and between them has an edit, and the edits left over may lie anywhere; all
    edits together make the line ``extra`` characters longer.
    """
    return {(i, j, s, t)
            for i in range(edits + 1) for j in range(i + 1, edits + 2)
            for before in range(i, edits + 1) for between in range(j - i - 1, edits - before + 1)
            if (i or not before) and (j > i + 1 or not between)
            for s in range(-before, before + 1) for t in range(s - between, s + between + 1)
            if abs(extra - t) <= edits - before - between}


def within(a: str, b: str, edits: int) -> bool:
    """Whether two strings are at most ``edits`` insertions, deletions or replacements apart.

    Follows the band of 2 * edits + 1 cells around the diagonal, one machine word for each column.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start, end = 0, min(len(a), len(b))
    while start < end:  # skip what both begin with
        half = (start + end + 1) // 2
        start, end = (half, end) if a[start:half] == b[start:half] else (start, half - 1)
    a, b = a[start:], b[start:]
    if not a or not b:
        return True
    at = {}
    for i, c in enumerate(a):
        at[c] = at.get(c, 0) | 1 << i
    ones = (1 << 2 * edits + 1) - 1
    up, down, distance = ones << edits & ones, 0, min(edits, len(a))
    for j, c in enumerate(b, 1):
        mask, top = at.get(c, 0), j - 1 - edits
        equal = (mask >> top if top >= 0 else mask << -top) & ones
        same = ((((equal & up) + up) ^ up) | equal | down) & ones
        right, left = (down | ~(same | up)) & ones, same & up
        if j + edits <= len(a):
            distance += not same >> 2 * edits & 1
        else:
            row = len(a) - j + edits
            distance += (right >> row & 1) - (left >> row & 1)
        if distance > 2 * edits + len(b) - len(a):  # below the last row it falls by one a column at most
            return False
        up, down = (left | ~(same >> 1 | right)) & ones, same >> 1 & right
    return distance <= edits


def letter_counts(lines: list[str]) -> np.ndarray:
    """How often each of 16 classes of characters occurs in a line, modulo 16, in one 64-bit value."""
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    letters = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32) & 15
    counts = np.bincount(np.repeat(np.arange(len(lines)) * 16, sizes) + letters, minlength=16 * len(lines))
    halves = (counts & 15).astype(np.uint8).reshape(-1, 8, 2)
    return (halves[:, :, 0] | halves[:, :, 1] << 4).view(np.int64).ravel()


def maybe_near(letters: np.ndarray, chars: np.ndarray, edits: int) -> np.ndarray:
    """Which lines have another one within ``edits``, as far as lengths and :func:`letter_counts` tell.

    An edit changes the count of two classes at most, by one, so no line that has one is missed.
    """
    packed = np.ascontiguousarray(letters).view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([packed & 15, packed >> 4], 1)
    found, step = np.zeros(len(counts), bool), max(1, 200_000 // max(1, len(counts)))
    for start in range(0, len(counts), step):
        some = slice(start, start + step)
        apart = (counts[some, None] - counts) & 15
        near = np.minimum(apart, 16 - apart).sum(2, dtype=np.uint8) <= 2 * edits
        found[some] = (near & (np.abs(chars[some, None] - chars) <= edits)).sum(1) > 1
    return found


def _likely(met: DataFrame, edits: int) -> DataFrame:
    """The lines of each meeting that may have a near copy there; no text is needed to tell."""
    def choose(batches):
        waiting = []
        for batch in batches:
            waiting.append(batch)
            table = pa.Table.from_batches(waiting).combine_chunks()
            keys = np.stack([table.column(k).to_numpy() for k in ("component", "i", "j")])
            cuts = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1]
            yield from chosen(table.slice(0, cuts[-1]), cuts)
            waiting = table.slice(cuts[-1]).to_batches()  # the last meeting may go on
        if waiting:
            table = pa.Table.from_batches(waiting).combine_chunks()
            yield from chosen(table, np.array([0, len(table)]))

    def chosen(table, cuts):
        letters, chars = table.column("letters").to_numpy(), table.column("chars").to_numpy()
        found = [maybe_near(letters[a:b], chars[a:b], edits) for a, b in zip(cuts, cuts[1:], strict=False)]
        if found:
            yield from table.filter(pa.array(np.concatenate(found))).to_batches()

    keys = ["component", "i", "j"]
    met = met.select(*keys, "item", "doc_id", "line", "letters", "chars")
    return (met.repartition(shuffle_parts(met), *keys).sortWithinPartitions(*keys)
            .mapInArrow(choose, "component long, i int, j int, item long, doc_id long, line int, letters long, chars int"))


def _links_of(edits: int):
    def links_of(items, contents):
        lines = dict(zip(items, contents, strict=True))
        items, lines = list(lines), list(lines.values())
        if len(items) < 2:
            return []
        length = np.array([len(x) for x in lines])
        limits = np.array([edits_allowed(n, edits) for n in range(length.max() + 1)])
        letters = np.stack([np.bincount(np.frombuffer(x.encode("utf-32-le"), np.uint32) % 61, minlength=61)
                            for x in lines]).astype(np.int32)

        def similar(i, rest):
            allowed = limits[np.minimum(length[rest], length[i])]
            # An edit changes the count of two letters at most.
            near = (np.abs(length[rest] - length[i]) <= allowed) & (np.abs(letters[rest] - letters[i]).sum(1) <= 2 * allowed)
            near[near] = [within(lines[i], lines[j], int(n)) for j, n in zip(rest[near], allowed[near], strict=True)]
            return near

        return list(spanning_links(items, similar))

    return links_of


def remove_repeated_lines(docs: DataFrame, edits: int = EDITS, id_col: str = "doc_id", text_col: str = "text",
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the first of each group of equal or nearly equal lines and remove the others.

    Lines are split at line feeds and compared without white space at their ends. Two lines are linked
    up to ``edits`` edits if both have ``LEAST_CHARS`` or more, up to one edit if both have
    ``LEAST_CHARS_ONE_EDIT`` or more, and otherwise if they are equal; groups follow links. The first line
    is that of the smallest document id, then the smallest line number. Blank lines stay. Returns one
    row for each input row: ``doc_id, n_lines, removed`` (line number, group and the document that
    keeps the line) and ``text`` without those lines, and the row's own columns named in ``keep``; a null
    text becomes empty. Rows without an id are left as they are. Rows that share an id lose the same line
    numbers.
    """
    texts = id_and_text(docs, id_col, text_col)
    positions: dict[int, list] = {}

    def keys_of(batch):
        for piece in small_batches([batch]):
            keys, owners = [], []
            lines = {x for text in piece.column("text").to_pylist() for line in lines_of(text) if len(x := line.strip()) >= LEAST_CHARS_ONE_EDIT}
            for line in lines:
                n = len(line)
                own = positions.get(n) or positions.setdefault(n, probes(n, edits))
                keys += [xxhash.xxh3_64_intdigest(line[a:b] + line[c:d] if d else line[a:b], seed) for seed, a, b, c, d in own]
                owners.append(len(own))
            ids = hash_all(list(lines)).view(np.int64)
            yield np.array(keys, np.uint64), np.repeat(ids, owners)

    def occurrences(batches):
        for batch in small_batches(batches, max_bytes=2 << 20):
            found = [[(i, x) for i, line in enumerate(lines_of(t)) if (x := line.strip())] for t in batch.column("text").to_pylist()]
            sizes = [len(x) for x in found]
            at, lines = [i for own in found for i, _ in own], [x for own in found for _, x in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), sizes), pa.int64()),
                 pa.array(at, pa.int32()), pa.array(hash_all(lines).view(np.int64)),
                 pa.array([len(x) for x in lines], pa.int32()), pa.array(letter_counts(lines))],
                ["doc_id", "line", "line_id", "chars", "letters"])

    def pick(batches):
        for batch in small_batches(batches):
            out = []
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist(), strict=True):
                lines = lines_of(text)
                out += [(w["component"], w["i"], w["j"], w["item"], lines[w["line"]].strip()) for w in wanted if w["line"] < len(lines)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in out], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string()))],
                ["component", "i", "j", "item", "content"])

    def cut(batches):
        for batch in small_batches(batches):
            counts, kept = [], []
            for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist(), strict=True):
                lines = lines_of(text)
                gone = {r["line"] for r in removed or ()}
                counts.append(len(lines) if text else 0)
                kept.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text.decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), batch.column("removed"),
                                              pa.array(kept, pa.string()), batch.column("own")], ["doc_id", "n_lines", "removed", "text", "own"])

    known = texts.where("doc_id IS NOT NULL")
    rows = materialize(known.mapInArrow(occurrences, "doc_id long, line int, line_id long, chars int, letters long"))
    # Lines that share a key meet where its smallest holder is. Following such chance links further would
    # join ever more lines into one group as the data grow.
    links = materialize(shared_keys(known, keys_of, direct=True).distinct())
    groups = links.select(F.col("owner").alias("item"), F.col("first").alias("component")).unionByName(
        links.select(F.col("first").alias("item"), F.col("first").alias("component")).distinct())
    places = (rows.groupBy(F.col("line_id").alias("item")).agg(F.min(F.struct("doc_id", "line", "letters", "chars")).alias("at"))
              .select("item", "at.*"))
    members = places.join(groups, "item").withColumn("weight", F.lit(1))
    wanted = (_likely(meetings(members, BLOCK_LINES), edits).select("doc_id", F.struct("component", "i", "j", "item", "line").alias("w"))
              .groupBy("doc_id").agg(F.collect_list("w").alias("wanted")))
    met = texts.join(wanted, "doc_id").select("text", "wanted").mapInArrow(
        pick, "component long, i int, j int, item long, content string")
    linked = connected_components(verified_links(met, _links_of(edits)), "a", "b")
    grouped = (rows.join(linked, rows.line_id == linked.item, "left")
               .select("doc_id", "line", F.coalesce("component", "line_id").alias("group_id")))
    first = (grouped.groupBy("group_id").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    removed = (grouped.join(first, "group_id").where("struct(doc_id, line) != first")
               .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("line", "group_id", F.col("first.doc_id").alias("kept_in")))).alias("removed")))
    item = "array<struct<line:int,group_id:long,kept_in:long>>"
    own = F.struct(F.lit(True).alias("row"), *[F.col(c).alias(f"own_{c}") for c in keep]).alias("own")
    whole = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), own)
    done = (whole.join(removed, "doc_id", "left")
            .select("doc_id", "text", F.coalesce("removed", F.array().cast(item)).alias("removed"), "own"))
    schema = f"doc_id long, n_lines long, removed {item}, text string, own {done.schema['own'].dataType.simpleString()}"
    return done.mapInArrow(cut, schema).select(
        "doc_id", "n_lines", "removed", "text", *[F.col(f"own.own_{c}").alias(c) for c in keep])
