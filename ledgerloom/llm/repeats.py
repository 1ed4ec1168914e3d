"""Which hashes may occur more than once in a corpus: a merged count-min sketch.

Every task counts its hashes in a sketch of its own and sends it as a sparse list
of cells.  The merged sketch keeps one bit per cell: counted twice or more.  Its
counts are never too low, so a hash that repeats is always reported; some others
are too, and the caller must check what is reported exactly.

The merged sketch has ``DEPTH`` x 2**``bits`` bits and is broadcast; ``sketch_bits`` suits
it to its input, up to 256 MB.  More bits keep the share of needless reports low; the
results do not depend on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.rolling import pack_numbers, unpack_numbers

DEPTH = 2
SLICES = 64
FLUSH = 1_000_000
MIN_BITS, MAX_BITS = 16, 30


def sketch_bits(hashes: int) -> int:
    """Bits that give a sketch four to eight cells for each hash."""
    return min(MAX_BITS, max(MIN_BITS, (4 * hashes).bit_length()))


def sketch_turns(hashes: int) -> int:
    """How many sketches it takes until each has four cells or more for each of its hashes."""
    return max(1, -(-4 * hashes // (1 << MAX_BITS)))


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each hash in one row of the sketch; rows use separate bits of it."""
    return (hashes >> np.uint64(64 - bits) if row == 0 else hashes & np.uint64((1 << bits) - 1)).astype(np.uint32)


def _sketch(hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    slices, payloads = [], []
    width = 1 << bits - SLICES.bit_length() + 1
    for row in range(DEPTH):
        cells = np.sort(_cells(hashes, row, bits))
        fresh = np.ones(len(cells), bool)
        fresh[1:] = cells[1:] != cells[:-1]
        at = np.flatnonzero(fresh)
        twice = (np.diff(at, append=len(cells)) > 1).astype(np.uint32)
        cells = cells[at]
        cuts = np.searchsorted(cells, np.arange(SLICES + 1, dtype=np.int64) * width)
        for s, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if lo < hi:
                steps = np.diff(cells[lo:hi], prepend=np.uint32(s * width))
                slices.append(row * SLICES + s)
                payloads.append(pack_numbers(steps << np.uint32(1) | twice[lo:hi]))
    return pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(payloads, pa.binary())],
                                      ["slice", "cells"])


def _merge(batches, bits: int):
    """Add up sparse sketches slice by slice; counts stop at two."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for s, packed in zip(batch["slice"].to_pylist(), batch["cells"].to_pylist(), strict=True):
            count = counts.setdefault(s, np.zeros(1 << bits - SLICES.bit_length() + 1, np.uint8))
            steps = unpack_numbers(packed)
            cells = np.cumsum(steps >> np.uint32(1), dtype=np.int64)
            count[cells] = np.minimum(count[cells] + 1 + (steps & np.uint32(1)), 2)
    for s, count in counts.items():
        bitmap = pa.compress(np.packbits(count > 1).tobytes(), "zstd", asbytes=True)
        yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([bitmap], pa.binary())],
                                         ["slice", "cells"])


class MaybeRepeated:
    """Lookup of the merged sketch inside tasks."""

    def __init__(self, broadcast, bits: int):
        self._broadcast, self._bits = broadcast, bits

    def release(self) -> None:
        """Remove the sketch from all executors; what reads it must have run."""
        self._broadcast.destroy()

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        table = self._broadcast.value
        out = np.ones(len(hashes), bool)
        for row in range(DEPTH):
            cells = _cells(hashes, row, self._bits)
            out &= table[row][cells >> np.uint32(3)] >> (np.uint8(7) - (cells & np.uint32(7)).astype(np.uint8)) & 1 > 0
        return out


def hash_ranges(docs: DataFrame) -> int:
    """How many groups to deal a corpus's hashes into: one for each 4 MB of text, so that a
    group keeps its size when the corpus grows."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(1 << 16, max(64, total >> 22))


def find_maybe_repeated(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                        bits: int) -> MaybeRepeated:
    """Sketch all hashes that ``hashes_of`` yields for the batches of ``rows``."""

    def sketched(batches):
        waiting, count = [], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                waiting.append(hashes)
                count += len(hashes)
                if count >= FLUSH:
                    yield _sketch(np.concatenate(waiting), bits)
                    waiting, count = [], 0
        if count:
            yield _sketch(np.concatenate(waiting), bits)

    merged = (rows.mapInArrow(sketched, "slice int, cells binary").repartition("slice")
              .mapInArrow(lambda batches: _merge(batches, bits), "slice int, cells binary"))
    size = (1 << bits) // 8
    table = [np.zeros(size, np.uint8) for _ in range(DEPTH)]
    part = size // SLICES
    # DEPTH * SLICES rows, of fixed total size; one job merges all slices at once
    for batch in merged.toArrow().to_batches():
        for s, bitmap in zip(batch["slice"].to_pylist(), batch["cells"], strict=True):
            row, at = divmod(s, SLICES)
            table[row][at * part:(at + 1) * part] = np.frombuffer(
                pa.decompress(bitmap.as_buffer(), part, "zstd"), np.uint8)
    return MaybeRepeated(rows.sparkSession.sparkContext.broadcast(table), bits)
