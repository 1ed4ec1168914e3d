"""Fuzzy line deduplication: one line stays of each group of similar lines.

Distinct lines get MinHash signatures over their five-character shingles.  Bands of
six values find candidates: 99.8% of the pairs at the smallest similarity that counts, but
few of the unlike lines that meet by chance, whose number grows with the square of the
corpus.  Exact Jaccard similarity confirms the candidates, and union-find joins the links
to components.  Of each component the line that comes
first (by doc_id, then line number) stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import rolling
from ledgerloom.llm.banding import group_similar
from ledgerloom.llm.near_dedup import band_keys
from ledgerloom.llm.scratch import Scratch
from ledgerloom.sources.tables import read_table

SHINGLE_CHARS = 5
MIN_JACCARD = 0.8
BANDS, BAND_ROWS = 20, 6
BYTES_AT_ONCE = 1 << 16      # arrays of so few values stay in the processor's cache
VALUES_AT_ONCE, PRODUCTS_AT_ONCE = 1 << 14, 1 << 17


def char_shingles(lines: pa.Array, chars: int = SHINGLE_CHARS):
    """(line row, shingle hash) arrays, run by run and in order.  A shorter line is one shingle."""
    for first, data, bounds in rolling.text_blocks(lines, BYTES_AT_ONCE):
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        # a character starts at each byte that continues none
        cuts = bounds if len(codes) == len(data) else np.append(0, np.cumsum(data & 0xC0 != 0x80))[bounds]
        lengths, ends = np.diff(cuts), cuts[1:]
        values = rolling.mix(codes + np.uint64(1))
        windows = rolling.window_hashes(values, chars, 30)
        hashes = np.append(windows, np.zeros(len(values) - len(windows), np.uint64))
        inside = np.ones(len(hashes), bool)
        for left in range(1, chars):        # a window does not run on into the next line
            inside[ends[lengths >= left] - left] = False
        short = np.flatnonzero((lengths > 0) & (lengths < chars))
        inside[cuts[short]] = True
        hashes[cuts[short]] = rolling.span_hashes(values, cuts[short], ends[short], 30)
        counts = np.where(lengths > 0, np.maximum(lengths - chars + 1, 1), 0)
        yield np.repeat(np.arange(first, first + len(counts)), counts), hashes[inside]


def smallest_products(values: np.ndarray, starts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """(runs x factors): the smallest product of each factor and the 32-bit values of each run."""
    table = np.empty((len(factors), len(starts)), np.uint32)
    ends, lo = np.append(starts, len(values)), 0
    while lo < len(starts):     # so many runs and factors at once that their products stay in the processor's cache
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + VALUES_AT_ONCE, "right")) - 1)
        some = values[ends[lo]:ends[hi]]
        step = max(1, PRODUCTS_AT_ONCE // len(some))
        for k in range(0, len(factors), step):
            np.minimum.reduceat(some * factors[k:k + step, None], starts[lo:hi] - ends[lo], axis=1, out=table[k:k + step, lo:hi])
        lo = hi
    return table.T


def _signed(batches):
    """MinHash: the smallest value of each of 120 hash functions over a line's shingles."""
    factors = rolling.mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    for batch in batches:
        keys = []
        for rows, hashes in char_shingles(batch["text"]):
            starts = np.flatnonzero(rows != np.append(-1, rows[:-1]))
            values = (hashes >> np.uint64(32)).astype(np.uint32)
            table = smallest_products(values, starts, factors)
            keys.append(band_keys(table.astype(np.uint64), BANDS).ravel())
        if keys:
            offsets = pa.array(np.arange(batch.num_rows + 1) * BANDS, pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["node"], lists, batch["text"], batch["place"]],
                                             ["node", "keys", "text", "place"])


def _is_blank(line):
    # trimmed on the left only, which stops at the first letter
    return F.ltrim(line, F.lit(" \t\n\v\f\r")) == ""


def dedup_lines(scratch: Scratch, docs: DataFrame, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """Return (doc: struct of all columns, kept_text, n_lines, n_removed), one row per document.

    ``docs`` has doc_id and text.  Lines end with a line feed.  Blank lines always stay.
    NULL texts stay NULL with no lines.  A NULL doc_id comes first in the order of
    documents; rows that repeat doc_id and text count as one document.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    lines = (docs.select("doc_id", key, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .where(~_is_blank(F.col("line"))))
    # one pass over the lines gives each distinct one its text and the place where it comes first
    distinct = lines.groupBy(F.xxhash64("line").alias("node")).agg(
        F.first("line").alias("text"), F.min(F.struct("doc_id", "line_no", "key")).alias("place"))
    place_type = distinct.schema["place"].dataType.simpleString()
    signed = scratch.write(distinct.mapInArrow(
        _signed, f"node long, keys array<long>, text string, place {place_type}"))
    parts = group_similar(scratch, signed, char_shingles, min_jaccard)
    kept = scratch.write(
        signed.select("node", "place").join(parts, "node", "left").groupBy(F.coalesce("component", "node").alias("part"))
        .agg(F.min("place").alias("place"))
        .groupBy("place.key").agg(F.collect_list("place.line_no").alias("first_lines")))
    scratch.drop(signed)
    stays = F.transform("lines", lambda line, i: _is_blank(line) | F.coalesce(F.array_contains("first_lines", i), F.lit(False)))
    return (docs.select(F.struct("*").alias("doc"), key).join(kept, "key", "left")
            .withColumn("lines", F.split("doc.text", "\n")).withColumn("stays", stays)
            .select("doc", F.array_join(F.filter("lines", lambda _, i: F.get("stays", i)), "\n").alias("kept_text"),
                    F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size(F.filter("stays", lambda s: ~s)), F.lit(0)).alias("n_removed"))
            .withColumn("n_lines", F.greatest("n_lines", F.lit(0)))
            .withColumn("n_removed", F.greatest("n_removed", F.lit(0))))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with one line of each group of similar lines in the whole corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return dedup_lines(Scratch(spark), docs).select(
        F.col("doc.doc_id").alias("doc_id"), "n_lines", "n_removed", F.col("kept_text").alias("text"))
