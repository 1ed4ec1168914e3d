"""Remove word passages that occur more than once anywhere in a corpus.

A first pass estimates how often each window of 35 words occurs, in a merged
count-min sketch.  To keep the sketch small, neighbouring windows share a count:
that of their anchor, the 24-word string in them with the smallest hash.  A window
cannot occur more often than its anchor, so no count is too low.

A second pass groups only the windows that may repeat, by 128-bit hashes, and finds
those that were reported by mistake.  What is left is exactly the set of repeated
windows; every word they cover goes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import rolling
from ledgerloom.llm.repeats import find_maybe_repeated, hash_ranges
from ledgerloom.llm.scratch import Scratch
from ledgerloom.sources.tables import read_table

WINDOW = 35
ANCHOR = 24
SKETCH_BITS = 28
REPORTED_AT_ONCE = 500_000


def _windows(texts: pa.Array, length: int):
    """Per run of texts: first row, word bounds of the texts, places of the windows that lie
    in one text, places of their anchors, anchor hashes by place, and the words' hashes."""
    width = min(ANCHOR, length)
    for row, data, bounds in rolling.text_blocks(texts):
        start, end, cuts = rolling.words_of(data, bounds)
        words = [rolling.span_hashes(rolling.byte_values(data, salt), start, end, salt) for salt in (0, 1)]
        anchors = rolling.window_hashes(words[0], width, 10)
        anchor = rolling.smallest_in_windows(anchors, length - width + 1)
        text_end = np.repeat(cuts[1:], np.diff(cuts))[:len(anchor)]
        inside = np.flatnonzero(np.arange(len(anchor)) + length <= text_end)
        yield row, cuts, inside, anchor[inside], anchors, words


def _range_rows(ranges, first, second, keys, places):
    """Reported windows of one task, sorted and dealt out by ranges of their hash.

    Of windows that repeat within the task one goes on as a witness (place 0); the
    others need no check.  Real places count from 1.
    """
    order = np.lexsort((second, first))
    first, second, keys, places = first[order], second[order], keys[order], places[order]
    fresh = np.ones(len(first), bool)
    fresh[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    at = np.flatnonzero(fresh)
    proven = np.diff(at, append=len(first)) > 1
    first, second, keys, places = first[at], second[at], keys[at], places[at]
    places[proven], keys[proven] = 0, 0
    cuts = np.searchsorted((first >> np.uint64(48)).astype(np.int64) * ranges >> 16, np.arange(ranges + 1))
    rows = [(r, *(rolling.pack_numbers(x[lo:hi]) for x in (first, second, keys, places)))
            for r, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if lo < hi]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 4, strict=True)],
        ["range", "first", "second", "keys", "places"])


def _single(group: pa.Table) -> pa.Table:
    """Windows of one hash range that occur once after all, by text."""
    first, second, keys, places = (np.concatenate([rolling.unpack_numbers(x) for x in group[c].to_pylist()])
                                   for c in ("first", "second", "keys", "places"))
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    differs = np.ones(len(first) + 1, bool)
    differs[1:-1] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    alone = order[differs[:-1] & differs[1:]]
    alone = alone[places[alone] > 0]
    return pa.table({"key": keys[alone].view(np.int64), "place": places[alone].astype(np.int32) - 1})


def remove_repeated_windows(scratch: Scratch, docs: DataFrame, length: int = WINDOW,
                            bits: int = SKETCH_BITS) -> DataFrame:
    """Return doc_id, n_words, n_removed and kept (binary: the words left, joined by a space).

    ``docs`` has doc_id and text; one row comes back for each.  Words are runs of
    anything but ASCII blanks.  A window counts as repeated when its words also
    start at another place, in the same text or another one; rows that occur
    twice therefore lose all of their windows.  NULL and texts shorter than the
    window lose nothing.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))

    def hashes_of(batch):
        for _, _, _, anchor, anchors, _ in _windows(batch["text"], length):
            yield anchors[np.unique(anchor)]

    ranges = hash_ranges(texts)
    maybe = find_maybe_repeated(texts.select("text"), hashes_of, bits)

    def reported(batches):
        waiting, count = [], 0
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            for row, cuts, places, anchor, anchors, words in _windows(batch["text"], length):
                places = places[maybe(anchors)[anchor]]
                text = np.searchsorted(cuts, places, "right") - 1
                waiting.append((*(rolling.window_hashes(w, length, 11 + i)[places] for i, w in enumerate(words)),
                                keys[row + text], (places - cuts[text] + 1).astype(np.uint32)))
                count += len(text)
                if count >= REPORTED_AT_ONCE:
                    yield _range_rows(ranges, *map(np.concatenate, zip(*waiting, strict=True)))
                    waiting, count = [], 0
        if count:
            yield _range_rows(ranges, *map(np.concatenate, zip(*waiting, strict=True)))

    mistaken = (texts.select("text", "key")
                .mapInArrow(reported, "range int, first binary, second binary, keys binary, places binary")
                .groupBy("range").applyInArrow(_single, "key long, place int")
                .groupBy("key").agg(F.collect_list("place").alias("mistaken")))

    def cleaned(batches):
        for batch in batches:
            text_bytes = batch["text"].cast(pa.binary()).to_pylist()
            n_words, n_removed, kept = [], [], []
            single = batch["mistaken"]
            for row, cuts, places, anchor, anchors, _ in _windows(batch["text"], length):
                n = len(cuts) - 1
                wrong = single.slice(row, n)
                lengths = np.array([len(x) if x is not None else 0 for x in wrong.to_pylist()])
                flat = wrong.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                cover = np.zeros(cuts[-1] + 1, np.int32)
                repeated = places[maybe(anchors)[anchor]]
                repeated = repeated[~np.isin(repeated, flat + np.repeat(cuts[:-1], lengths))]
                np.add.at(cover, repeated, 1)
                np.subtract.at(cover, repeated + length, 1)
                gone = np.cumsum(cover[:-1]) > 0
                before = np.concatenate([[0], np.cumsum(gone)])
                removed = before[cuts[1:]] - before[cuts[:-1]]
                n_words += np.diff(cuts).tolist()
                n_removed += removed.tolist()
                for i in range(n):
                    words = (text_bytes[row + i] or b"").split()
                    if removed[i]:
                        words = compress(words, (~gone[cuts[i]:cuts[i + 1]]).tolist())
                    kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(scratch.write(mistaken), "key", "left").select("doc_id", "text", "mistaken").mapInArrow(
        cleaned, "doc_id long, n_words long, n_removed long, kept binary")


def text_digest(kept: str = "kept"):
    return F.sha2(F.col(kept), 256).alias("kept_sha256")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when repeated passages of 35 words go, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeated_windows(Scratch(spark), docs).select(
        "doc_id", "n_words", "n_removed", text_digest())
