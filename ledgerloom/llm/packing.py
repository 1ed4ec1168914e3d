"""Pack documents into fixed-length training sequences by constrained best fit.

A bin (one sequence) carries a bitmap of the sources in it and a bitmap of its
duplicate clusters.  Pieces go, longest first, to the tightest bin with room:
the search starts at the smallest sufficient residual and goes on to the next
one until a bin is found that the piece does not conflict with.

A piece conflicts with a bin that already holds its duplicate cluster, or that
holds ``per_source`` pieces of its source (each source has so many bits).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_table

CAPACITY = 2048
PER_SOURCE = 4
BLOCK_ROWS = 2000
WORD = r"[^\x20\x09-\x0D]+"


def best_fit(sizes, sources, clusters, capacity: int, per_source: int) -> list[int]:
    """Bin number of each piece.  Equal pieces of one cluster continue the search
    where the last one ended: every bin before that point already holds the cluster."""
    source_bits = {s: i * per_source for i, s in enumerate(dict.fromkeys(sources))}
    cluster_bit = {c: 1 << i for i, c in enumerate(dict.fromkeys(clusters))}
    unary = (1 << per_source) - 1
    by_residual: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_residuals = 0          # bit r is set while some bin has residual r
    held_sources: list[int] = []
    held_clusters: list[int] = []
    placed = [0] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], cluster_bit[clusters[i]], i))
    last, resume = None, (0, 0)
    for i in order:
        size, cluster, shift = sizes[i], cluster_bit[clusters[i]], source_bits[sources[i]]
        full = unary << shift
        same = (size, cluster, shift)
        residual, start = resume if same == last else (size, 0)
        found = -1
        while rest := open_residuals >> residual:
            skipped = (rest & -rest).bit_length() - 1
            residual, start = residual + skipped, 0 if skipped else start
            bins = by_residual[residual]
            for at in range(start, len(bins)):
                b = bins[at]
                if not held_clusters[b] & cluster and held_sources[b] & full != full:
                    found = b
                    break
            if found >= 0:
                break
            residual, start = residual + 1, 0
        if found >= 0:
            bins.pop(at)
            if not bins:
                open_residuals &= ~(1 << residual)
            last, resume = same, (residual, at)
        else:
            found, residual = len(held_sources), capacity
            held_sources.append(0)
            held_clusters.append(0)
            last, resume = same, (capacity + 1, 0)
        taken = held_sources[found] >> shift & unary
        held_sources[found] |= (taken << 1 | 1) << shift
        held_clusters[found] |= cluster
        by_residual[residual - size].append(found)
        open_residuals |= 1 << residual - size
        placed[i] = found
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE,
         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign bins to (doc_id, words: long, source, cluster: long), one row per document.

    A document longer than ``capacity`` is cut into pieces of that length and a
    rest.  Returns doc_id, piece, start_word, n_words, bin_id and bin_words.
    Documents without words need no room and get one piece in no bin (NULL).
    The rows are dealt at random into blocks of about ``block_rows`` pieces that
    are packed independently, so a hot source or cluster spreads over all blocks.
    NULL sources count as one source; a NULL cluster conflicts with nothing.
    """
    cut = pieces.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"), "cluster", "words",
        F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("words") / capacity) - 1,
                                                  F.lit(0)).cast("int"))).alias("piece"))
    cut = (cut.withColumn("start_word", F.col("piece").cast("long") * capacity)
           .withColumn("n_words", F.least(F.lit(capacity).cast("long"),
                                          F.col("words") - F.col("start_word")))
           .withColumn("place", F.monotonically_increasing_id()))
    blocks = pieces.count() // block_rows + 1
    cut = cut.withColumn("block", F.pmod(F.xxhash64("place"), F.lit(blocks)))

    def pack_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        filled = block.n_words > 0
        rows = block[filled]
        clusters = [("alone", p) if pd.isna(c) else c for c, p in zip(rows.cluster, rows.place, strict=True)]
        bins = best_fit(rows.n_words.tolist(), rows.source.tolist(), clusters, capacity, per_source)
        out = block[["doc_id", "piece", "start_word", "n_words"]].copy()
        out["bin_id"] = pd.Series(bins, rows.index, dtype="Int64") + (int(block.block.iloc[0]) << 32)
        out["bin_words"] = out.groupby("bin_id").n_words.transform("sum").astype("Int64")
        return out

    return cut.select("block", "place", "doc_id", "piece", "start_word", "n_words", "source",
                      F.col("cluster").cast("string").alias("cluster")).groupBy("block").applyInPandas(
        pack_block, "doc_id long, piece int, start_word long, n_words long, bin_id long, bin_words long")


def pack_texts(docs: DataFrame, **options) -> DataFrame:
    """Pack a table with doc_id, text and source, measured in words.

    Texts that are equal but for case and spacing form one duplicate cluster.
    """
    text = F.coalesce("text", F.lit(""))
    return pack(docs.select(
        "doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.xxhash64(F.lower(F.regexp_replace(F.trim(text), r"\s+", " "))).alias("cluster")), **options)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence (2048 words) that every piece of every document goes to."""
    return pack_texts(read_table(spark, tables_dir, "documents"))
