"""Remove repeated byte passages by a distributed merge sort of text suffixes.

A passage of 100 bytes that repeats repeats with everything in it, so also with
its anchor: the 32-byte string in it with the smallest hash.  It is enough to sort
the suffixes that start at anchors, and of these only those whose anchor string may
occur twice (a merged count-min sketch knows).

Every task sorts its suffixes and sends the sorted runs front-coded: each suffix
as the length of the prefix it shares with the one before, and the rest.  The
receiving task merges the runs with a loser tree that knows these lengths and so
never compares a shared prefix again.  Suffixes that follow each other with the
same anchor string form a group, in which the passages around the anchors are
compared; each passage stays where it starts first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import rolling
from ledgerloom.llm.repeats import find_maybe_repeated, hash_ranges
from ledgerloom.llm.scratch import Scratch
from ledgerloom.llm.window_dedup import text_digest
from ledgerloom.sources.tables import read_table

LENGTH = 100
ANCHOR = 32
SKETCH_BITS = 27
FLUSH = 150_000


def _pieces(texts: pa.Array):
    """Runs of texts; a text longer than 2**22 bytes comes in pieces that overlap.

    Yields (row of each text, bytes, bounds of texts, place of the piece in its text)."""
    limit = 1 << 22
    for row, data, bounds in rolling.text_blocks(texts):
        if len(data) <= limit:
            yield row, data, bounds, 0
        else:               # a single long text
            for lo in range(0, max(1, len(data) - LENGTH + 1), limit):
                part = data[lo:lo + limit + LENGTH - 1]
                yield row, part, np.array([0, len(part)]), lo


def _anchored(data: np.ndarray, bounds: np.ndarray):
    """Group the passages of every text by anchor.

    Returns arrays (text, first passage start, last passage start, anchor place,
    anchor hash), one entry per anchor and text.
    """
    hashes = rolling.window_hashes(rolling.byte_values(data), ANCHOR)
    span = LENGTH - ANCHOR + 1
    if len(hashes) < span:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    anchor = rolling.smallest_in_windows(hashes, span)
    change = np.ones(len(anchor) + 1, bool)
    change[1:-1] = anchor[1:] != anchor[:-1]
    change[bounds[:-1][bounds[:-1] < len(anchor)]] = True
    ends = bounds[1:] - LENGTH + 1              # the first start that no longer fits, per text
    change[ends[(ends > 0) & (ends < len(anchor))]] = True
    start = np.flatnonzero(change[:-1])
    last = np.flatnonzero(change[1:])
    text = np.searchsorted(bounds, start, "right") - 1
    fits = last + LENGTH <= bounds[text + 1]
    start, last, text = start[fits], last[fits], text[fits]
    return text, start, last, anchor[start], hashes[anchor[start]]


def _shared(rows: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row of a byte matrix shares with the row before."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    shared = differs.argmax(axis=1)
    shared[:1] = 0
    return shared


def _copies(whole, reach, before, keys, ids, starts):
    """Split off what a task can settle alone: surroundings of an anchor that it has
    seen whole before, at an earlier place.

    Returns the numbers of the others, and key, start and end of those passages.
    """
    order = np.lexsort((starts, ids, before, whole))
    same = np.zeros(len(order), bool)
    same[1:] = (whole[order[1:]] == whole[order[:-1]]) & (before[order[1:]] == before[order[:-1]])
    first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    later = (ids[order] != ids[first]) | (starts[order] != starts[first])
    gone = order[later]
    return order[~later], (keys[gone], starts[gone], starts[gone] + before[gone] + reach[gone])


def _runs(ranges, suffix, reach, left, before, keys, ids, starts, hashes, whole):
    """Sort one task's suffixes and front-code them, dealt out by their anchor string.

    suffix: bytes from the anchor on, of which ``reach`` count; left: the bytes before
    the anchor, nearest first, of which ``before`` count.
    """
    own, settled = _copies(whole, reach, before, keys, ids, starts)
    suffix, reach, left, before, keys, ids, starts, hashes = (
        x[own] for x in (suffix, reach, left, before, keys, ids, starts, hashes))
    group = (hashes >> np.uint64(20)).astype(np.int64) % ranges
    order = np.lexsort((suffix.view(f"S{suffix.shape[1]}").ravel(), group))
    suffix, reach, left, before, keys, ids, starts, group = (
        x[order] for x in (suffix, reach, left, before, keys, ids, starts, group))
    cuts = np.searchsorted(group, np.arange(ranges + 1))
    shared = np.minimum(_shared(suffix), reach)
    shared[cuts[:-1][cuts[:-1] < len(shared)]] = 0
    column = np.arange(LENGTH)
    rest = (column >= shared[:, None]) & (column < reach[:, None])
    near = column < before[:, None]
    rows = []
    for r, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if lo < hi:
            numbers = [x[lo:hi] for x in (shared.astype(np.uint8), reach.astype(np.uint8), before.astype(np.uint8),
                                          keys.view(np.uint64), ids.view(np.uint64), starts.astype(np.uint32))]
            rows.append((r, *map(rolling.pack_numbers, [
                *numbers, suffix[lo:hi][rest[lo:hi]], left[lo:hi][near[lo:hi]]])))
    if len(settled[0]):     # a negative range only carries passages that are settled
        turn = int(TaskContext.get().partitionId()) % ranges
        rows.append((-1 - turn, *(rolling.pack_numbers(x.astype(np.uint64)) for x in settled), *[b""] * 5))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 8, strict=True)],
        RUN_COLUMNS)


RUN_COLUMNS = ["range", "shared", "reach", "before", "keys", "ids", "starts", "rest", "near"]
RUN_SCHEMA = "range int, " + ", ".join(f"{c} binary" for c in RUN_COLUMNS[1:])


def _decoded(shared: list[int], reach: list[int], rest: bytes) -> list[bytes]:
    """The suffixes of one front-coded run."""
    out, at, text = [], 0, b""
    for same, length in zip(shared, reach, strict=True):
        text = text[:same] + rest[at:at + length - same]
        at += length - same
        out.append(text)
    return out


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, comparing only from ``known`` on."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while a[known:known + 8] == b[known:known + 8]:
        known += 8
    while a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list[list[bytes]], shared: list[list[int]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of suffixes with a loser tree.

    ``shared`` has, for each run, the prefix that every suffix shares with the one
    before.  Returns for every merged suffix its run, and the prefix it shares with
    the suffix merged before it.

    Each waiting suffix knows the prefix it shares with the last winner of its match.
    The one that shares more comes first, without a look at the texts; only equal
    lengths need a comparison, which starts behind the shared prefix.
    """
    slots = 1 << max(1, (len(runs) - 1).bit_length())
    place = [0] * slots
    head = [runs[r][0] if r < len(runs) and runs[r] else None for r in range(slots)]
    losers: list[tuple[int, int]] = [(0, 0)] * slots         # (run, shared prefix with the winner)

    def match(a: int, a_shared: int, b: int, b_shared: int):
        """(winner, its shared prefix, loser, its shared prefix)"""
        left, right = head[a], head[b]
        if right is None or left is not None and a_shared > b_shared:
            return a, a_shared, b, b_shared
        if left is None or b_shared > a_shared:
            return b, b_shared, a, a_shared
        common = _common(left, right, a_shared)
        if left[common:common + 1] <= right[common:common + 1]:
            return a, a_shared, b, common
        return b, b_shared, a, common

    def build(node: int) -> tuple[int, int]:
        if node >= slots:
            return node - slots, 0
        winner, known, loser, common = match(*build(2 * node), *build(2 * node + 1))
        losers[node] = loser, common
        return winner, known

    order, prefix = [], []
    winner, known = build(1)
    while head[winner] is not None:
        order.append(winner)
        prefix.append(known)
        place[winner] = at = place[winner] + 1
        more = at < len(runs[winner])
        head[winner] = runs[winner][at] if more else None
        known = shared[winner][at] if more else 0
        node = winner + slots >> 1
        while node:
            loser, common = losers[node]
            if common > known and head[loser] is not None or head[winner] is None:
                losers[node], winner, known = (winner, known), loser, common
            elif common == known or head[loser] is None:
                winner, known, *losers_now = match(winner, known, loser, common)
                losers[node] = tuple(losers_now)
            node >>= 1
    return order, prefix


def _later(text: np.ndarray, bounds: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages that start earlier elsewhere.  Records must be in order of ids, then starts.

    Returns (record, first passage, passages) for every run of such passages.
    """
    hashes = rolling.window_hashes(rolling.byte_values(text, 3), LENGTH, 3)
    count = np.diff(bounds) - LENGTH + 1
    record = np.repeat(np.arange(len(count)), count)
    offset = np.arange(len(record)) - np.repeat(np.cumsum(count) - count, count)
    hashes = hashes[bounds[record] + offset]
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    source, target = record[first], record[order]
    later = np.zeros(len(order) + 1, bool)
    later[order] = (ids[source] != ids[target]) | (starts[source] + offset[first] != starts[target] + offset[order])
    begins = later[:-1] & ~(np.concatenate([[False], later[:-2]]) & (offset > 0))
    ends = later[:-1] & ~(later[1:] & np.append(offset[1:] > 0, False))
    at = np.flatnonzero(begins)
    return record[at], offset[at], np.flatnonzero(ends) - at + 1


def _repeats(runs: pa.Table) -> pa.Table:
    """Merge the runs of one range and find the passages to remove."""
    if runs["range"][0].as_py() < 0:
        key, start, end = (np.concatenate([rolling.unpack_numbers(x) for x in runs[c].to_pylist()])
                           for c in RUN_COLUMNS[1:4])
        return pa.table({"key": key.view(np.int64), "start": start.astype(np.int32), "end": end.astype(np.int32)})
    columns = {c: [rolling.unpack_numbers(x) for x in runs[c].to_pylist()] for c in RUN_COLUMNS[1:]}
    shared = [x.tolist() for x in columns["shared"]]
    texts = [_decoded(s, r.tolist(), rest.tobytes())
             for s, r, rest in zip(shared, columns["reach"], columns["rest"], strict=True)]
    order, prefix = merge_runs(texts, shared)
    order, prefix = np.array(order), np.array(prefix)
    rank = np.empty(len(order), np.int64)       # place in the runs, one behind the other, of each merged suffix
    rank[np.arange(len(order))] = np.argsort(np.argsort(order, kind="stable"), kind="stable")
    apart = np.append(prefix < ANCHOR, True)
    apart[0] = True
    grouped = rank[~(apart[:-1] & apart[1:])]   # an anchor string that is alone repeats nothing
    if not len(grouped):
        return pa.table({"key": np.zeros(0, np.int64), "start": np.zeros(0, np.int32), "end": np.zeros(0, np.int32)})
    ids, starts, keys = (np.concatenate(columns[c]) for c in ("ids", "starts", "keys"))
    ids = ids.view(np.int64)
    grouped = grouped[np.lexsort((starts[grouped], ids[grouped]))]
    before = np.concatenate(columns["before"]).astype(np.int64)
    near = np.concatenate(columns["near"]).tobytes()
    near_end = np.cumsum(before)
    flat = [t for run in texts for t in run]
    pieces = [near[near_end[i] - before[i]:near_end[i]][::-1] + flat[i] for i in grouped.tolist()]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    record, first, count = _later(np.frombuffer(b"".join(pieces), np.uint8), bounds, ids[grouped],
                                  starts[grouped].astype(np.int64))
    start = starts[grouped][record] + first
    return pa.table({"key": keys[grouped][record].view(np.int64), "start": start.astype(np.int32),
                     "end": (start + count + LENGTH - 1).astype(np.int32)})


def remove_repeated_bytes(scratch: Scratch, docs: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Return doc_id, n_bytes, n_removed, n_spans and kept (binary), one row per document.

    ``docs`` has doc_id (long) and text.  Every byte goes that is covered by a string
    of 100 bytes which also starts earlier: in a document with a smaller doc_id, or
    before it in the same document.  Passages never cross documents.  NULL is read as
    empty; a NULL doc_id comes before all others.  Rows with the same doc_id and text
    count as one document.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"),
                        F.coalesce("doc_id", F.lit(-1 << 63)).alias("id"))

    def hashes_of(batch):
        for _, data, bounds, _ in _pieces(batch["text"]):
            yield _anchored(data, bounds)[-1]

    ranges = hash_ranges(texts)
    maybe = find_maybe_repeated(texts.select("text"), hashes_of, bits)

    def sorted_runs(batches):
        waiting, count = [], 0
        for batch in batches:
            keys, ids = batch["key"].to_numpy(), batch["id"].to_numpy()
            for row, data, bounds, offset in _pieces(batch["text"]):
                text, start, last, anchor, hashes = _anchored(data, bounds)
                hit = maybe(hashes)
                text, start, last, anchor, hashes = (x[hit] for x in (text, start, last, anchor, hashes))
                padded = np.concatenate([np.zeros(LENGTH, np.uint8), data, np.zeros(LENGTH, np.uint8)])
                reach, before = last + LENGTH - anchor, anchor - start
                column = np.arange(LENGTH)
                suffix = padded[anchor[:, None] + LENGTH + column]
                suffix[column >= reach[:, None]] = 0
                left = padded[anchor[:, None] + LENGTH - 1 - column]
                waiting.append((suffix, reach, left, before, keys[row + text], ids[row + text],
                                start - bounds[text] + offset, hashes,
                                rolling.span_hashes(rolling.byte_values(data, 5), start, last + LENGTH, 5)))
                count += len(text)
                if count >= FLUSH:
                    yield _runs(ranges, *map(np.concatenate, zip(*waiting, strict=True)))
                    waiting, count = [], 0
        if count:
            yield _runs(ranges, *map(np.concatenate, zip(*waiting, strict=True)))

    spans = (texts.select("text", "key", "id").mapInArrow(sorted_runs, RUN_SCHEMA)
             .groupBy("range").applyInArrow(_repeats, "key long, start int, end int")
             .distinct().groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def cleaned(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"], strict=True):
                text = text or b""
                kept, at, removed, runs = [], 0, 0, 0
                if spans.is_valid:
                    start, end = (spans.values.field(k).to_numpy() for k in (0, 1))
                    for i in np.argsort(start, kind="stable").tolist():
                        if start[i] > at or not runs:
                            kept.append(text[at:start[i]])
                            runs += 1
                            at = int(start[i])
                        if end[i] > at:
                            removed += int(end[i]) - at
                            at = int(end[i])
                kept.append(text[at:])
                rows.append((len(text), removed, runs, b"".join(kept)))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in
                                    zip(columns, [pa.int64()] * 3 + [pa.binary()], strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(scratch.write(spans), "key", "left").select("doc_id", "text", "spans").mapInArrow(
        cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when repeated strings of 100 bytes go, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeated_bytes(Scratch(spark), docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", text_digest())
