"""Word vectors by random indexing, and texts as the mean of their words.

Every token has a fixed random index vector, derived from its hash. Its context
vector sums the index vectors of its neighbours over a corpus. Tokens are runs of
one kind of character (capitals, other letters, digits, symbols), so that
punctuation and writing style have vectors too; a token that repeats the
word before it also counts as a marker for repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.textbytes import SPACE, Hasher, Piece, mix, pieces, words

BUCKETS, SIZE = 1 << 15, 32
REPEATED = 0  # the marker's bucket
PIECE = 1 << 18

_KIND = np.full(256, 3, np.uint8)
_KIND[65:91], _KIND[97:123], _KIND[128:], _KIND[48:58] = 0, 1, 1, 2
_KIND[SPACE] = 4


def index_vectors() -> np.ndarray:
    """The random index vector of every bucket: a few entries of 1 or -1."""
    rng = np.random.default_rng(11)
    return rng.choice(np.array([-1, 0, 0, 0, 0, 1], np.float32), (BUCKETS, SIZE))


def tokens(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every token, in text order."""
    kind = _KIND[piece.data]
    if not len(kind):
        return np.zeros(0, int), np.zeros(0, int)
    new = np.r_[True, kind[1:] != kind[:-1]]
    new[piece.starts[:-1][piece.starts[:-1] < len(kind)]] = True
    start = np.flatnonzero(new)
    end = np.r_[start[1:], len(kind)]
    solid = kind[start] != 4
    hasher = Hasher(piece.data)
    start, bucket = start[solid], (hasher.spans(start[solid], end[solid]) % np.uint64(BUCKETS - 1) + np.uint64(1)).astype(int)
    a, b, owner = words(piece)
    word = hasher.spans(a, b)
    again = a[1:][(word[1:] == word[:-1]) & (owner[1:] == owner[:-1])]
    start, bucket = np.r_[start, again], np.r_[bucket, np.full(len(again), REPEATED)]
    order = np.argsort(start, kind="stable")
    return bucket[order], np.searchsorted(piece.starts, start[order], "right") - 1


def _summed(keys: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """For each key in 0..n-1 the sum of its rows."""
    return np.stack([np.bincount(keys, weights=column, minlength=n) for column in rows.T], axis=1).astype(np.float32)


def learn_vectors(texts: DataFrame, reach: int = 2) -> np.ndarray:
    """A unit vector per bucket: its index vector and its neighbours' in the texts (one string column)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros((BUCKETS, SIZE), np.float32)
        for batch in batches:
            for piece in pieces(batch.column(0), PIECE):
                bucket, text = tokens(piece)
                for k in range(1, min(reach, len(bucket) - 1) + 1):
                    near = text[k:] == text[:-k]
                    left, right = bucket[:-k][near], bucket[k:][near]
                    total += _summed(left, index[right], BUCKETS) + _summed(right, index[left], BUCKETS)
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    parts = texts.coalesce(8).mapInArrow(partial, "sums binary").rdd.map(lambda r: np.frombuffer(bytes(r[0]), np.float32))
    context = parts.treeReduce(np.add).reshape(BUCKETS, SIZE) if parts.getNumPartitions() else np.zeros((BUCKETS, SIZE), np.float32)
    return unit(index_vectors()) + unit(context)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def pooled(texts: pa.Array, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For pieces of a batch: first row, mean token vector of each text, and its number of tokens. Texts without tokens are all zeros."""
    for piece in pieces(texts, PIECE):
        bucket, text = tokens(piece)
        count = np.bincount(text, minlength=len(piece))
        yield piece.first, (_summed(text, vectors[bucket], len(piece)) / np.maximum(count, 1)[:, None]).astype(np.float32), np.bincount(text[bucket != REPEATED], minlength=len(piece))
