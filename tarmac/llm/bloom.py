"""Bloom filters over 64-bit hashes, built by Spark tasks and merged slice by slice.

A filter has a fixed size limit. Beyond the number of items it was made for it
answers "maybe" more often; every caller confirms such answers exactly, so a
full filter costs time and never changes a result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.textbytes import Piece, mix, pieces

PROBES = 3
MOST_BITS = 1 << 29
SLICE_BYTES = 1 << 20  # of a filter that one row carries


def bits_for(items: int, each: int = 12, most: int = MOST_BITS) -> int:
    """Filter size for so many items: a power of two between 2**16 and `most`."""
    return min(most, 1 << max(16, int(max(1, items) * each - 1).bit_length()))


def slots(hashes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The bit numbers of each hash, one array per probe."""
    step = mix(hashes + np.uint64(0x5851F42D4C957F2D)) | np.uint64(1)
    for k in range(PROBES):
        yield ((hashes + np.uint64(k) * step) & np.uint64(bits - 1)).astype(np.int64)


def add(bitmap: np.ndarray, hashes: np.ndarray) -> None:
    for at in slots(hashes, len(bitmap) * 8):
        np.bitwise_or.at(bitmap, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))


def contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for at in slots(hashes, len(bitmap) * 8):
        found &= (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return found


def pack(bitmap: np.ndarray) -> bytes:
    return zlib.compress(bitmap.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8)


def _slices(once: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    for k, at in enumerate(range(0, len(twice), SLICE_BYTES)):
        parts = [pack(b[at : at + SLICE_BYTES]) for b in (once, twice)]
        yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "once": parts[:1], "twice": parts[1:]})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring rows of the same slice: what two of them have each seen once was seen twice."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    for k, parts in groupby(rows, itemgetter(0)):
        once = twice = np.zeros(1, np.uint8)
        for _, more_once, more_twice in parts:
            more_once = unpack(more_once)
            once, twice = once | more_once, twice | unpack(more_twice) | (once & more_once)
        yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "twice": [pack(twice)]})


def _merged(parts: DataFrame, bits: int) -> np.ndarray:
    """The filter of items seen twice from the slices of all tasks."""
    merged = parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge, "slice int, twice binary")
    out = np.zeros(bits // 8, np.uint8)
    for k, twice in merged.collect():
        out[k * SLICE_BYTES : (k + 1) * SLICE_BYTES] = unpack(twice)
    return out


def seen_twice(texts: DataFrame, bits: int, items: Callable[[Piece], np.ndarray], cut: Callable[[pa.Array], Iterator[Piece]] = pieces) -> np.ndarray:
    """The filter of items that may occur twice in `texts` (one string column).

    `cut` cuts a batch of texts into pieces, and `items` gives the hashes of a piece's
    items, one per occurrence. Each task
    keeps a filter of items seen once and one of items seen again. Both are cut into
    slices, which are merged apart from each other.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for piece in cut(batch.column(0)):
                found, count = np.unique(items(piece), return_counts=True)
                add(twice, found[(count > 1) | contains(once, found)])
                add(once, found)
        yield from _slices(once, twice)

    return _merged(texts.mapInArrow(build, "slice int, once binary, twice binary"), bits)


def filter_of(hashes: DataFrame, bits: int) -> np.ndarray:
    """One filter of all values of a DataFrame with a single long column."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.zeros(bits // 8, np.uint8)
        for b in batches:
            add(bitmap, b.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        yield from _slices(np.zeros_like(bitmap), bitmap)

    return _merged(hashes.mapInArrow(build, "slice int, once binary, twice binary"), bits)
