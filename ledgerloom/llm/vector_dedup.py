"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with cosine c lie at squared distance 2 - 2c.  The vectors are
rotated and split into low-dimensional blocks, each with a share of that squared
distance proportional to its width.  Two linked vectors keep within the share in
one block at least, so a range join per block finds every link; the union of the
candidates is verified exactly.

A pair counts in the first block whose share it keeps.  So links are counted and
contracted where they are found, and no list of pairs is ever shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.scratch import Scratch
from ledgerloom.sources.tables import read_table

BLOCK_WIDTH = 8
PAIRS_AT_ONCE = 100_000


def _rotation(width: int) -> np.ndarray:
    """A fixed random rotation, which spreads every difference over all blocks."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((width, width)))[0]


def _blocks(width: int) -> list[slice]:
    return [slice(lo, min(lo + BLOCK_WIDTH, width)) for lo in range(0, width, BLOCK_WIDTH)]


def _shares(width: int, min_cosine: float) -> list[float]:
    """Squared distance allowed in each block, with room for rounding."""
    return [(2 - 2 * min_cosine) * (b.stop - b.start) / width + 1e-12 for b in _blocks(width)]


def _block_distance(a: np.ndarray, b: np.ndarray, block: slice) -> np.ndarray:
    """Column by column, so that a pair gives the same value wherever it is compared."""
    total = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]))
    for k in range(block.start, block.stop):
        total += (a[..., k] - b[..., k]) ** 2
    return total


def _links_in(x: np.ndarray, home: int, block: int, min_cosine: float):
    """Linked index pairs (i < home, i < j) of one slab, each in its first block only."""
    width = x.shape[1]
    blocks, shares = _blocks(width), _shares(width, min_cosine)
    axis = blocks[block].start + (blocks[block].stop - blocks[block].start > 1)
    reach = np.sqrt(shares[block])
    order = np.argsort(x[:, axis], kind="stable")
    along = x[order, axis]
    lo = np.searchsorted(along, along - reach, "left")
    hi = np.searchsorted(along, along + reach, "right")
    at = 0
    while at < len(order):
        # rows [at, end) against the candidates that any of them can reach
        end = at + max(1, min(len(order) - at, PAIRS_AT_ONCE // max(1, hi[min(at + 64, len(order) - 1)] - lo[at])))
        rows, near = order[at:end], order[lo[at]:hi[end - 1]]
        at = end
        close = _block_distance(x[rows, None], x[None, near], blocks[block]) <= shares[block]
        i, j = np.nonzero(close)
        i, j = rows[i], near[j]
        keep = (i < j) & (i < home)
        i, j = i[keep], j[keep]
        for part in range(0, len(i), PAIRS_AT_ONCE):
            a, b = i[part:part + PAIRS_AT_ONCE], j[part:part + PAIRS_AT_ONCE]
            for earlier in range(block):
                later = _block_distance(x[a], x[b], blocks[earlier]) > shares[earlier]
                a, b = a[later], b[later]
            linked = np.einsum("ij,ij->i", x[a], x[b]) >= min_cosine
            yield a[linked], b[linked]


def link_vectors(scratch: Scratch, vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label with cosine >= ``min_cosine`` (double precision).

    ``vectors`` has vec_id (long), embedding (array) and label.  Returns one row per
    input row: vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept (vec_id is the component's smallest).
    Vectors without label, NULL or zero vectors, and those with NULL or non-finite
    components link with nothing; so do vectors of different length.  Equal vectors
    are compared once and counted as often as they occur.
    """
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x"))
    usable = F.expr("label IS NOT NULL AND size(x) > 0 AND exists(x, v -> v != 0) AND "
                    "forall(x, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('infinity'))")
    marked = vectors.withColumn("x", F.when(F.coalesce(usable, F.lit(False)), F.col("x")))
    groups = scratch.write(marked.where("x IS NOT NULL").groupBy("label", "x")
                           .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))

    def dealt(frames):
        """One row per vector, block and slab that it takes part in."""
        for frame in frames:
            for width, rows in frame.groupby(frame.x.str.len()):
                x = np.stack(rows.x.to_numpy())
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = x / np.linalg.norm(x, axis=1, keepdims=True) @ _rotation(width)
                for k, (block, share) in enumerate(zip(_blocks(width), _shares(width, min_cosine), strict=True)):
                    slab = np.floor(x[:, block.start] / np.sqrt(share)).astype(int)
                    for guest in (0, 1):
                        yield pd.DataFrame({
                            "label": rows.label, "width": width, "block": k, "slab": slab + guest,
                            "guest": guest, "first_id": rows.first_id, "copies": rows.copies, "x": list(x)})

    def counted(slab: pd.DataFrame) -> pd.DataFrame:
        """Links found in one slab: how many each vector has, and a spanning forest."""
        slab = slab.sort_values(["guest", "first_id"], ignore_index=True)
        home = int((slab.guest == 0).sum())
        ids, copies = slab.first_id.to_numpy(), slab.copies.to_numpy()
        found, root = np.zeros(len(slab), np.int64), np.arange(len(slab))
        if home:
            for i, j in _links_in(np.stack(slab.x.to_numpy()), home, int(slab.block.iloc[0]), min_cosine):
                found += np.bincount(i, copies[j], len(slab)).astype(np.int64)
                found += np.bincount(j, copies[i], len(slab)).astype(np.int64)
                while len(i):     # hook the roots of linked vectors, then flatten, until all agree
                    a, b = root[i], root[j]
                    np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                    while (root[root] != root).any():
                        root = root[root]
                    apart = root[i] != root[j]
                    i, j = i[apart], j[apart]
        seen = found > 0
        return pd.DataFrame({"a": ids[seen], "b": ids[root][seen], "links": found[seen]})

    label = vectors.schema["label"].dataType.simpleString()
    found = scratch.write(
        groups.mapInPandas(dealt, f"label {label}, width int, block int, slab int, guest int, "
                                  "first_id long, copies long, x array<double>")
        .groupBy("label", "width", "block", "slab").applyInPandas(counted, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    parts = connected_components(scratch, found.select("a", "b"))
    classes = scratch.write(
        groups.join(links, "first_id", "left")
        .join(parts.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("label", "x", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first_id").alias("component_id")))
    return marked.join(classes, ["label", "x"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors (cosine 0.98 or more) of the whole ``embeddings`` table."""
    return link_vectors(Scratch(spark), read_table(spark, tables_dir, "embeddings"))
