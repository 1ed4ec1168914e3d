"""Vectorised hashes of byte and word windows over whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
PLACE_BITS = 24
WORD_GAPS = np.zeros(256, bool)
WORD_GAPS[[0x20, *range(0x09, 0x0E)]] = True        # space and the ASCII control blanks

ASCII_PUNCTUATION = np.zeros(256, bool)             # all of ASCII but letters and digits
ASCII_PUNCTUATION[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
LOWER_CASE = np.arange(256, dtype=np.uint8)         # of ASCII letters; other bytes stay
LOWER_CASE[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value, in place."""
    with np.errstate(over="ignore"):
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


@lru_cache(4)
def _byte_values(salt: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(salt * 1000))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(salt: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse; kept for the next call."""
    if salt not in _POWERS or len(_POWERS[salt][0]) < count:
        base = int(mix(np.array([salt + 77], np.uint64))[0]) | 1
        factors = np.ones((2, 1 << max(12, count.bit_length())), np.uint64)
        factors[0, 1:], factors[1, 1:] = base, pow(base, -1, 1 << 64)
        with np.errstate(over="ignore"):
            _POWERS[salt] = tuple(np.multiply.accumulate(factors, axis=1))
    return _POWERS[salt]


def _sums(values: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = _powers(salt, len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(values * power[:len(values)], out=out[1:])
    return out, inverse


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, salt: int = 0) -> np.ndarray:
    """64-bit hashes of values[start:end] for arrays of bounds."""
    total, inverse = _sums(values, salt)
    with np.errstate(over="ignore"):
        return mix((total[end] - total[start]) * inverse[start])


def window_hashes(values: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """64-bit hashes of all windows of ``length`` consecutive values."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    total, inverse = _sums(values, salt)
    with np.errstate(over="ignore"):
        return mix((total[length:] - total[:-length]) * inverse[:len(values) - length + 1])


def smallest_in_windows(hashes: np.ndarray, span: int) -> np.ndarray:
    """Place of the smallest hash among each ``span`` consecutive ones, the first of equal ones.

    Equal windows have it at the same place, whatever stands around them.
    """
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    if len(hashes) > 1 << PLACE_BITS:       # more places than fit beside a hash: go piece by piece
        step = (1 << PLACE_BITS) - span + 1
        return np.concatenate([lo + smallest_in_windows(hashes[lo:lo + step + span - 1], span)
                               for lo in range(0, len(hashes) - span + 1, step)])
    mask = np.uint64((1 << PLACE_BITS) - 1)
    least = hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    return (least & mask).astype(np.int64)


def byte_values(data: np.ndarray, salt: int = 0) -> np.ndarray:
    return _byte_values(salt)[data]


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``block_bytes``.

    Yields (first row, UTF-8 bytes, bounds): text i of the run is
    bytes[bounds[i]:bounds[i + 1]].  NULL is read as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + block_bytes, "right")) - 1)
        yield lo, data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo]
        lo = hi


def words_of(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = WORD_GAPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of a run of texts, and the texts' bounds among the words."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = gaps[data]
    inside = ~gap[1:-1]
    first, last = inside & gap[:-2], inside & gap[2:]
    for cut in bounds[1:-1]:          # a word does not run on into the next text
        if 0 < cut < len(data) and inside[cut] and inside[cut - 1]:
            first[cut] = last[cut - 1] = True
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, bounds)


def pack_numbers(values: np.ndarray) -> bytes:
    """Compress unsigned numbers byte plane by byte plane, so that small ones cost little."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return values.dtype.str.encode() + len(values).to_bytes(8, "little") + (
        pa.compress(np.ascontiguousarray(planes).tobytes(), "zstd", asbytes=True) if len(values) else b"")


def unpack_numbers(packed: bytes) -> np.ndarray:
    kind, count = np.dtype(packed[:3].decode()), int.from_bytes(packed[3:11], "little")
    if not count:
        return np.zeros(0, kind)
    planes = pa.decompress(packed[11:], count * kind.itemsize, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(-1, count).T).view(kind).ravel()
