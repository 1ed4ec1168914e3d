"""Find benchmark items inside a corpus by size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is close to nothing, so
items are partitioned by size, and every document is searched once per partition in
overlapping windows of a matching size.  An item always lies in one window whole, and
then shares at least a fifth of its shingles; one equal MinHash value of 48 makes the
pair a candidate.  Candidates are verified by exact containment in the whole document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import rolling
from ledgerloom.llm.banding import PAIRS_AT_ONCE, count_shared, unique_in_rows
from ledgerloom.llm.near_dedup import SHINGLE_WORDS, word_shingles
from ledgerloom.llm.repeats import find_maybe_repeated, sketch_bits
from ledgerloom.llm.scratch import Scratch
from ledgerloom.sources.tables import read_table

MIN_CONTAINMENT = 0.8
HASHES = 48
FACTORS = rolling.mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def _size_class(count: np.ndarray) -> np.ndarray:
    """Partition c holds sets of 2**c to 2**(c + 1) - 1 shingles."""
    return np.frexp(np.maximum(count, 1))[1] - 1


def _minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    with np.errstate(over="ignore"):
        return np.stack([np.minimum.reduceat(values * f, starts) for f in FACTORS])


def _keys(minima: np.ndarray, size_class) -> np.ndarray:
    """64-bit keys of (hash function, partition, value)."""
    part = np.arange(HASHES, dtype=np.uint64)[:, None] * np.uint64(64) + np.asarray(size_class, np.uint64)
    return rolling.mix(minima.astype(np.uint64) | (part + np.uint64(1)) << np.uint64(32))


def _item_keys(batches):
    for batch in batches:
        for rows, hashes in word_shingles(batch["text"]):
            rows, hashes, _ = unique_in_rows(rows, hashes)
            if len(rows):
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                part = _size_class(np.diff(starts, append=len(rows)))
                keys = _keys(_minima(hashes, starts), part)
                items = np.tile(batch["item_id"].to_numpy()[rows[starts]], HASHES)
                yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(keys.ravel().view(np.int64)),
                                                  pa.array(np.tile(part, HASHES), pa.int32())],
                                                 ["item_id", "probe", "part"])


def _window_keys(rows: np.ndarray, hashes: np.ndarray, classes: list[int]):
    """(row, key) arrays of all windows: for partition c windows of 2**(c + 2) shingles
    that start every 2**(c + 1)."""
    texts = np.flatnonzero(np.diff(rows, prepend=-1))
    length = np.diff(texts, append=len(rows))
    unit = 1 << min(classes) + 1

    def blocks(count: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and number within the text of every block of ``size`` among ``count`` things per text."""
        per_text = -(-count // size)
        text = np.repeat(np.arange(len(count)), per_text)
        return text, np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)

    text, turn = blocks(length, unit)
    units = _minima(hashes, texts[text] + turn * unit)
    unit_count = np.bincount(text, minlength=len(texts))
    unit_start = np.cumsum(unit_count) - unit_count
    for c in classes:
        step = 1 << c - min(classes)
        text, turn = blocks(unit_count, step)
        block = np.minimum.reduceat(units, unit_start[text] + turn * step, axis=1)
        window = block.copy()
        follows = np.flatnonzero(text[1:] == text[:-1])
        window[:, follows] = np.minimum(block[:, follows], block[:, follows + 1])
        yield np.broadcast_to(rows[texts[text]], window.shape).ravel(), _keys(window, c).ravel()


def find_benchmark_items(scratch: Scratch, docs: DataFrame, items: DataFrame,
                         min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Return (key, doc_id, item_id, containment) for every item found in a document.

    ``docs`` has doc_id and text, ``items`` item_id (long) and text; ``key`` is
    ``document_key()``.  Containment is the share of the item's distinct five-word
    shingles that occur in the document.  Items with fewer than five words say too
    little and are not searched; NULL and empty texts contain nothing.
    """
    items = items.where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= SHINGLE_WORDS).select("item_id", "text")
    probes = scratch.write(items.mapInArrow(_item_keys, "item_id long, probe long, part int"))
    classes = sorted(r.part for r in probes.select("part").distinct().collect())     # 63 at most
    if not classes:
        return docs.select(document_key().alias("key"), "doc_id", F.lit(0).cast("long").alias("item_id"),
                           F.lit(0.0).alias("containment")).limit(0)

    def twice(batch):       # every probe counts as repeated, so the sketch knows them all
        probe = batch["probe"].to_numpy().view(np.uint64)
        yield np.concatenate([probe, probe])

    maybe = find_maybe_repeated(probes.select("probe"), twice, sketch_bits(2 * probes.count()))

    def searched(batches):
        for batch in batches:
            for rows, hashes in word_shingles(batch["text"]):
                order = np.argsort(rows, kind="stable")
                rows, hashes = rows[order], hashes[order]
                if not len(rows):
                    continue
                for row, keys in _window_keys(rows, hashes, classes):
                    hit = maybe(keys)
                    row, keys, _ = unique_in_rows(row[hit], keys[hit])
                    yield pa.RecordBatch.from_arrays(
                        [batch["key"].take(pa.array(row)), pa.array(keys.view(np.int64))], ["key", "probe"])

    keyed = docs.select(document_key().alias("key"), "doc_id", "text")
    found = scratch.write(keyed.select("key", "text").mapInArrow(searched, "key long, probe long"))
    maybe.release()
    pairs = scratch.write(found.join(probes, "probe").select("key", "item_id").distinct())

    def contained(batches):
        for batch in (b.slice(lo, PAIRS_AT_ONCE) for b in batches for lo in range(0, b.num_rows, PAIRS_AT_ONCE)):
            shared, in_item, _ = count_shared(word_shingles, batch["item"], batch["text"])
            share = shared / np.maximum(in_item, 1)
            found = pa.array(share >= min_containment - 1e-12)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].filter(found) for c in ("key", "doc_id", "item_id")), pa.array(share).filter(found)],
                ["key", "doc_id", "item_id", "containment"])

    return (pairs.join(keyed, "key").join(items.withColumnRenamed("text", "item"), "item_id")
            .select("key", "doc_id", "item_id", "text", "item")
            .mapInArrow(contained, "key long, doc_id long, item_id long, containment double"))


def document_key():
    """Identity of a document row; rows that repeat doc_id and text share it."""
    return F.xxhash64("doc_id", "text")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return find_benchmark_items(Scratch(spark), docs, items).select("doc_id", "item_id", "containment")
