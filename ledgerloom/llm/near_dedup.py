"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Every shingle sends out arrivals like a Poisson process whose rate is its weight;
each arrival falls into one of the signature's registers, which keeps the earliest.
A shingle stops as soon as its next arrival comes later than all registers.  Two
signatures agree in a register with the probability Jaccard similarity of the
weighted shingles.  Banding then finds candidates, which are verified exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import rolling
from ledgerloom.llm.banding import group_similar, unique_in_rows
from ledgerloom.llm.scratch import Scratch
from ledgerloom.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_JACCARD = 0.8
BANDS, BAND_ROWS = 16, 4


def word_shingles(texts: pa.Array, words: int = SHINGLE_WORDS, block_bytes: int = rolling.BLOCK_BYTES):
    """(text row, shingle hash) arrays, run by run.  A text with fewer words is one shingle."""
    for first, data, bounds in rolling.text_blocks(texts, block_bytes):
        start, end, cuts = rolling.words_of(data, bounds)
        hashes = rolling.span_hashes(rolling.byte_values(data), start, end)
        row = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        whole = rolling.window_hashes(hashes, words, 20)
        inside = row[:len(whole)] == row[len(row) - len(whole):]
        short = np.flatnonzero((np.diff(cuts) > 0) & (np.diff(cuts) < words))
        yield (first + np.concatenate([row[:len(whole)][inside], short]),
               np.concatenate([whole[inside], rolling.span_hashes(hashes, cuts[short], cuts[short + 1], 20)]))


def signatures(rows: np.ndarray, shingles: np.ndarray, weights: np.ndarray, count: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures (count x registers) of the weighted shingles of ``count`` texts."""
    # a register holds the arrival time (high half) and who arrived (low half), so the smaller value wins
    table = np.full((count, registers), np.uint64(0xFFFFFFFFFFFFFFFF))
    time = np.zeros(len(rows))
    who = shingles & np.uint64(0xFFFFFFFF)
    turn = 0
    while len(rows):
        turn += 1
        with np.errstate(over="ignore"):
            chance = rolling.mix(shingles + np.uint64(turn) * np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((chance >> np.uint64(11)).astype(float) + 1) / (1 << 53)) / weights
        arrival = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | who
        np.minimum.at(table.reshape(-1), rows * registers + (chance % np.uint64(registers)).astype(np.int64), arrival)
        latest = (table.max(axis=1) >> np.uint64(32)).astype(np.uint32)
        going = arrival >> np.uint64(32) < latest[rows]
        rows, shingles, weights, time, who = (x[going] for x in (rows, shingles, weights, time, who))
    return table & np.uint64(0xFFFFFFFF)


def band_keys(table: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per text and band of its signature."""
    width = table.shape[1] // bands
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(table), 1))
    for k in range(width):
        keys = rolling.mix(keys * np.uint64(0x9E3779B97F4A7C15) + table[:, k::width][:, :bands])
    return keys


def _signed(batches):
    for batch in batches:
        keys, bounds = [], []
        at = 0
        for first, data, cuts in rolling.text_blocks(batch["text"], 1 << 20):
            count = len(cuts) - 1
            part = batch["text"].slice(first, count)
            rows, hashes = map(np.concatenate, zip(*word_shingles(part, block_bytes=len(data) + 1), strict=True))
            rows, hashes, times = unique_in_rows(rows, hashes)
            table = signatures(rows, hashes, 1 + np.log(times), count, BANDS * BAND_ROWS)
            some = np.bincount(rows, minlength=count) > 0
            keys.append(band_keys(table[some], BANDS).ravel())
            bounds.append(at + np.cumsum(some * BANDS))
            at = bounds[-1][-1]
        if bounds:
            offsets = pa.array(np.concatenate([[0], *bounds]), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["node"], lists, batch["text"]], ["node", "keys", "text"])


def near_duplicate_groups(scratch: Scratch, docs: DataFrame, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Return (node, group_id, first_row) for every distinct text of ``docs`` (row, doc_id, text).

    ``node`` is ``text_node()`` of the text; ``group_id`` the smallest doc_id among all
    documents whose texts are linked, directly or through others, and ``first_row`` the
    smallest ``row`` that has it.  Shingles are weighted
    by 1 + ln(count) for the signatures; links need a Jaccard similarity of the shingle
    sets of ``min_jaccard`` or more.
    """
    texts = docs.select(text_node().alias("node"), "text", F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "row").alias("place"))
    distinct = scratch.write(texts.where("text IS NOT NULL").groupBy("node").agg(F.first("text").alias("text"))
                             .select("node", "text").mapInArrow(_signed, "node long, keys array<long>, text string"))
    parts = group_similar(scratch, distinct, word_shingles, min_jaccard)
    scratch.drop(distinct)
    firsts = scratch.write(texts.groupBy("node").agg(F.min("place").alias("place"))
                           .join(parts, "node", "left")
                           .select("node", "place", F.coalesce("component", "node").alias("part")))
    groups = scratch.write(firsts.groupBy("part").agg(F.min("place").alias("first")))
    return scratch.write(firsts.join(groups, "part").select(
        "node", F.col("first.doc_id").alias("group_id"), F.col("first.row").alias("first_row")))


def text_node():
    """Identity of a text: a 64-bit hash."""
    return F.xxhash64("text")


def mark_near_duplicates(scratch: Scratch, docs: DataFrame, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """``docs`` with group_id (smallest doc_id of the group) and kept (this document stays).

    Texts without any word resemble nothing: their documents stay, each in a group of
    its own.  Of every other group exactly one row stays, also if rows repeat a doc_id.
    A NULL doc_id counts as larger than all others.
    """
    blank = F.coalesce(F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")), F.lit(0)) == 0
    # written once, so that every later step sees the same row numbers
    rows = scratch.write(docs.select(F.struct("*").alias("doc"), text_node().alias("node"), blank.alias("blank"),
                                     F.monotonically_increasing_id().alias("row")))
    groups = near_duplicate_groups(scratch, rows.select("row", "doc.doc_id", "doc.text"), min_jaccard)
    return (rows.join(groups, "node", "left")
            .select("doc", F.when(F.col("blank"), F.col("doc.doc_id")).otherwise(F.col("group_id")).alias("group_id"),
                    (F.col("blank") | (F.col("row") == F.col("first_row"))).alias("kept")))


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: five-word shingles, Jaccard 0.8 or more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_near_duplicates(Scratch(spark), docs).select(F.col("doc.doc_id").alias("doc_id"), "group_id", "kept")
