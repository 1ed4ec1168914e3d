"""From signatures to groups of similar texts: candidate pairs by banding, then exact Jaccard.

In every bucket of equal band keys the smallest member leads: all others are compared
with it, which joins most buckets to one component.  The members of the other buckets meet
in blocks, where every two are compared that are not in one component yet.  A block gives
only the links that join components, so their number grows with the members, not the pairs.

Most candidates are far from similar.  Their marks show it without a look at the texts:
a mark has a bit for each class of shingles, set if the text holds an odd number of
them, so two texts differ in at least as many shingles as their marks do in bits.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import rolling
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.repeats import MaybeRepeated, find_maybe_repeated, sketch_bits, sketch_turns
from ledgerloom.llm.scratch import Scratch

PAIRS_AT_ONCE, BYTES_AT_ONCE = 500, 16 << 20
BLOCK_MEMBERS = 500         # two blocks of about so many members, or BYTES_AT_ONCE, meet in one task
MARKS = [f"mark_{i}" for i in range(16)]    # 64 bits each
SHORT_MARKS = MARKS[:4]
ROW_SHIFT = 54              # a row's number takes the top ten bits, the shingle hash all others


def unique_in_rows(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs in order, and how often each occurs."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    at = np.flatnonzero(fresh)
    return rows[at], values[at], np.diff(at, append=len(rows))


def distinct_shingles(shingles: Callable, texts: pa.Array) -> np.ndarray:
    """Sorted distinct shingles of at most 1,024 texts, the row's number in the top bits of each."""
    # the row's number keeps its shingles together, so one plain sort is enough
    parts = [rows.astype(np.uint64) << np.uint64(ROW_SHIFT) | hashes >> np.uint64(64 - ROW_SHIFT)
             for rows, hashes in shingles(texts)]
    values = np.sort(np.concatenate([np.zeros(0, np.uint64), *parts]))
    return values[np.diff(values, prepend=~values[:1]) != 0]


def _per_row(values: np.ndarray, count: int) -> np.ndarray:
    return np.bincount((values >> np.uint64(ROW_SHIFT)).astype(np.int64), minlength=count)


def count_shared(shingles: Callable, left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each pair of texts (at most 1,024 pairs): in both, on the left, on the right."""
    sides = [distinct_shingles(shingles, texts) for texts in (left, right)]
    both = np.sort(np.concatenate(sides))
    return tuple(_per_row(values, len(left)) for values in (both[1:][both[1:] == both[:-1]], *sides))


def mark_texts(shingles: Callable, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct shingles and mark (a row of longs) of each of at most 1,024 texts."""
    values, bits = distinct_shingles(shingles, texts), 64 * len(MARKS)
    cells = (values >> np.uint64(ROW_SHIFT)) * np.uint64(bits) + values % np.uint64(bits)
    odd = np.bincount(cells.astype(np.int64), minlength=len(texts) * bits) & 1
    return _per_row(values, len(texts)), np.packbits(odd.astype(bool)).view(np.int64).reshape(-1, len(MARKS))


def short_marks() -> list:
    """The marks folded to a quarter: each bit tells whether the bits it stands for are odd in number."""
    return [reduce(Column.bitwiseXOR, map(F.col, MARKS[i::len(SHORT_MARKS)])).alias(m) for i, m in enumerate(SHORT_MARKS)]


def runs_of_rows(*texts: pa.Array):
    """Cut rows of texts into runs (first, count) of bounded number and bytes; a longer row is a run of its own."""
    ends = np.cumsum(sum(pc.fill_null(pc.binary_length(t), 0).to_numpy(zero_copy_only=False).astype(np.int64) for t in texts))
    lo, done = 0, 0
    while lo < len(ends):
        hi = min(lo + PAIRS_AT_ONCE, max(lo + 1, int(np.searchsorted(ends, done + BYTES_AT_ONCE, "right"))))
        yield lo, hi - lo
        lo, done = hi, ends[hi - 1]


def may_be_similar(min_jaccard: float, marks: list[str]):
    """Condition on two marked rows a and b; true for all texts with ``min_jaccard`` or more."""
    apart = sum(F.bit_count(F.col(f"a.{m}").bitwiseXOR(F.col(f"b.{m}"))) for m in marks)
    apart = F.greatest(apart, F.abs(F.col("a.size") - F.col("b.size")))
    return apart * (1 + min_jaccard) <= (F.col("a.size") + F.col("b.size")) * (1 - min_jaccard) + 1e-6


def shared_keys(scratch: Scratch, signed: DataFrame) -> DataFrame:
    """(node, key) for every key of ``signed`` (node, keys) that more than one row may have.

    A sketch tells which keys repeat.  If there are more keys than it can tell apart, they
    take turns, so the share of needless rows stays the same for any corpus.
    """
    count = signed.agg(F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()[0]
    turns = sketch_turns(count)

    def rows_in_turn(turn: int) -> DataFrame:
        def in_turn(keys):
            return rolling.mix(keys.copy()) % np.uint64(turns) == turn if turns > 1 else slice(None)

        def keys_of(batch):
            keys = batch["keys"].flatten().to_numpy().view(np.uint64)
            yield keys[in_turn(keys)]

        def repeated(batches):
            for batch in batches:
                keys = batch["keys"].flatten().to_numpy().view(np.uint64)
                nodes = np.repeat(batch["node"].to_numpy(), np.diff(batch["keys"].offsets.to_numpy()))
                mine = in_turn(keys)
                keys, nodes = keys[mine], nodes[mine]
                hit = maybe(keys)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[hit]), pa.array(keys[hit].view(np.int64))], ["node", "key"])

        maybe = find_maybe_repeated(signed.select("keys"), keys_of, sketch_bits(count // turns))
        rows = scratch.write(signed.select("node", "keys").mapInArrow(repeated, "node long, key long"))
        maybe.release()
        return rows

    return reduce(DataFrame.union, map(rows_in_turn, range(turns)))


def _sets_of(shingles: Callable, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, numbered from 0, one text after the other; and the texts' bounds among them."""
    parts = [(distinct_shingles(shingles, texts.slice(*run)), run[1]) for run in runs_of_rows(texts)]
    hashes = np.concatenate([values << np.uint64(64 - ROW_SHIFT) for values, _ in parts])
    return np.unique(hashes, return_inverse=True)[1], np.cumsum([0, *np.concatenate([_per_row(*part) for part in parts])])


def joining_links(shingles: Callable, min_jaccard: float, rows: pa.Table) -> pa.Table:
    """Links (a, b) that join the parts of marked rows wherever two texts of equal key are similar.

    Rows of one block are compared with those of the other; if there is only one, all are.
    """
    key, part, block, size = (rows[name].to_numpy() for name in ("key", "part", "block", "size"))
    wanted = (key[:, None] == key) & (part[:, None] != part)
    i, j = np.nonzero(wanted & (block[:, None] < block) if block.min() < block.max() else np.triu(wanted))
    rows = rows.flatten()
    for names in ([f"short.{m}" for m in SHORT_MARKS], MARKS):      # short marks are quickly compared and settle most pairs
        apart = np.abs(size[i] - size[j])
        marks = [rows[name].to_numpy().view(np.uint64) for name in names]
        apart = np.maximum(apart, sum(np.bitwise_count(m[i] ^ m[j]).astype(np.int64) for m in marks))
        near = apart * (1 + min_jaccard) <= (size[i] + size[j]) * (1 - min_jaccard) + 1e-6
        i, j = i[near], j[near]
    links = []
    if len(i):
        used, places = np.unique(np.concatenate([i, j]), return_inverse=True)
        part, (i, j) = part[used], places.reshape(2, -1)
        values, bounds = _sets_of(shingles, rows["text"].take(pa.array(used)).combine_chunks())
        size, home = np.diff(bounds), part.copy()
        mine = np.zeros(values.max(initial=0) + 1, bool)
        for row, others in zip(i[(at := np.flatnonzero(np.diff(i, prepend=-1)))], np.split(j, at[1:]), strict=True):
            own = values[bounds[row]:bounds[row + 1]]
            mine[own] = True
            for other in others:
                if home[other] != home[row]:
                    shared = np.count_nonzero(mine[values[bounds[other]:bounds[other + 1]]])
                    if shared and shared >= min_jaccard * (size[row] + size[other] - shared) - 1e-9:
                        links.append((part[row], part[other]))
                        home[home == home[other]] = home[row]
            mine[own] = False
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _lookup_of(nodes: DataFrame) -> MaybeRepeated:
    """Lookup that knows every node in the columns of a written table, and few others."""

    def twice(batch):       # every node counts as repeated, so the sketch knows them all
        for column in batch.columns:
            yield np.tile(column.to_numpy().view(np.uint64), 2)

    return find_maybe_repeated(nodes, twice, sketch_bits(2 * len(nodes.columns) * nodes.count()))


def group_similar(scratch: Scratch, signed: DataFrame, shingles: Callable, min_jaccard: float) -> DataFrame:
    """Group rows of ``signed`` (node: long, keys: array<long>, text) that share a band key and are similar.

    ``signed`` has one row per node and must be a written table.  ``shingles`` turns a
    text column into (row, shingle hash) arrays.  Two rows are linked if the exact Jaccard
    similarity of their shingle sets is ``min_jaccard`` or more.  Returns one row (node,
    component) per linked node, as ``connected_components`` does.
    """

    def marked_texts(nodes: DataFrame) -> DataFrame:
        """Text and marks of the nodes in the columns of a written table; few other texts are looked at."""
        wanted = _lookup_of(nodes)

        def some(batches):
            for batch in batches:
                yield batch.filter(pa.array(wanted(batch["node"].to_numpy().view(np.uint64))))

        found = scratch.write(signed.select("node", "text").mapInArrow(
            lambda batches: marks_of(some(batches)), "node long, text string, size long, " + ", ".join(f"{m} long" for m in MARKS)))
        wanted.release()
        return found

    def marks_of(batches):
        for batch in (b.slice(*run) for b in batches for run in runs_of_rows(b["text"])):
            size, marks = mark_texts(shingles, batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["text"], pa.array(size), *(pa.array(np.ascontiguousarray(m)) for m in marks.T)],
                ["node", "text", "size", *MARKS])

    def verified(batches):
        for batch in (b.slice(*run) for b in batches for run in runs_of_rows(b["text_a"], b["text_b"])):
            shared, of_a, of_b = count_shared(shingles, batch["text_a"], batch["text_b"])
            total = of_a + of_b - shared
            similar = pa.array((total > 0) & (shared >= min_jaccard * total - 1e-9))
            yield pa.RecordBatch.from_arrays([batch["a"].filter(similar), batch["b"].filter(similar)], ["a", "b"])

    shared = shared_keys(scratch, signed)
    buckets = scratch.write(shared.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                            .where("low < high").select("key", "low"))
    # the smallest member leads, and the others are left
    others = scratch.write(shared.join(buckets, "key").where("node != low"))
    met = scratch.write(others.select(F.col("node").alias("a_node"), F.col("low").alias("b_node")).distinct())
    for table in (shared, buckets):
        scratch.drop(table)
    marked = marked_texts(met)
    marks, texts = marked.drop("text"), marked.select("node", "text")
    pairs = scratch.write(
        met.join(marks.alias("a"), F.col("a_node") == F.col("a.node"))
        .join(marks.alias("b"), (F.col("b_node") == F.col("b.node")) & may_be_similar(min_jaccard, MARKS))
        .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))
    links = scratch.write(
        pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b").mapInArrow(verified, "a long, b long"))
    parts = connected_components(scratch, links)
    for table in (met, pairs, links):
        scratch.drop(table)

    # a bucket is done once the others are in one component; of buckets with the same members one is enough
    placed = scratch.write(others.join(parts, "node", "left").join(texts.select("node", F.octet_length("text").alias("bytes")), "node")
                           .select("key", "node", F.coalesce("component", "node").alias("part"), "bytes"))
    scratch.drop(others)
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_MEMBERS, F.col("bytes") / BYTES_AT_ONCE)).cast("int")
    buckets = scratch.write(
        placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("members"),
                                  F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("node")).alias("who"))
        .where("low < high").groupBy("who", "members", "bytes").agg(F.min("key").alias("key")))
    # buckets of one block share groups, for each group has a cost of its own
    groups = buckets.agg(F.sum("members").alias("members"), F.sum("bytes").alias("bytes")).select(blocks).first()[0] or 1
    buckets = buckets.select("key", blocks.alias("blocks")).withColumn(
        "dealt", F.when(F.col("blocks") > 1, F.col("key")).otherwise(F.pmod(F.xxhash64("key"), F.lit(groups))))
    members = (placed.select("key", "node", "part").join(buckets, "key")
               .join(marked.withColumn("short", F.struct(*short_marks())), "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
               .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("key", "dealt", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"),
                       "part", "block", "size", "short", *MARKS, "text"))
    links = scratch.write(
        members.groupBy("dealt", "low", "high").applyInArrow(
            lambda rows: joining_links(shingles, min_jaccard, rows), "a long, b long"))
    # only components are joined here, so the links found before need not be followed again
    joined = connected_components(scratch, links)
    whole = scratch.write(
        parts.join(joined.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component", "left")
        .select("node", F.coalesce("whole", "component").alias("component")).union(joined))
    for table in (placed, buckets, marked, links, parts, joined):
        scratch.drop(table)
    return whole
