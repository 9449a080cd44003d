"""Vectorised access to the UTF-8 bytes of many texts at once.

Operators that look at every word, window or line of a corpus work on whole
Arrow string batches: the texts of a batch lie behind each other in one byte
buffer, and NumPy finds and hashes all words of the buffer together. A batch
is cut into pieces of a few megabytes (at least one text each), so memory does
not follow the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C13  # odd, 3 modulo 8: its powers differ in as many low bits as possible
_P = (1 << 31) - 1
_BASES = (1_103_515_245, 747_796_405)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Piece:
    """Some texts of a batch: the rows first..first+n, their bytes, and where each text starts (n + 1 offsets)."""

    first: int
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


def pieces(texts: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """The texts' bytes in pieces of about `limit` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Piece(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a one-to-one mapping)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power(n: int, base: int) -> np.ndarray:
    size = 1 << max(16, int(n).bit_length())
    return _powers(size, base)[:n]


@lru_cache(maxsize=8)
def _letters(seed: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407) + np.uint64(seed))


class Hasher:
    """64-bit hashes of any substrings of one byte array, from prefix sums of a
    polynomial modulo 2**64 with random letter values.

    Quick, and good for windows and words. Some regular patterns of a thousand letters
    and more collide whatever the letter values are; StrongHasher has no such patterns.
    """

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_letters(0)[data] * _power(len(data) + 1, _BASE)[: len(data)], out=self.sums[1:])
        self.back = _power(len(data) + 1, pow(_BASE, -1, 1 << 64))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def _folded(x: np.ndarray) -> np.ndarray:
    """A smaller number with the same remainder modulo the prime _P, which is one below a power of two."""
    return (x & _P) + (x >> 31)


def _remainder(x: np.ndarray) -> np.ndarray:
    x = _folded(_folded(x))
    return np.where(x >= _P, x - _P, x)


@lru_cache(maxsize=4)
def _residues(size: int, base: int) -> np.ndarray:
    """The first `size` powers of a base modulo _P."""
    out = np.ones(1, np.int64)
    while len(out) < size:
        out = np.concatenate([out, _remainder(out * pow(base, len(out), _P))])
    return out.astype(np.uint32)


class StrongHasher:
    """62-bit hashes of any substrings of one byte array, from prefix sums of two
    polynomials modulo a prime.

    Slower than Hasher, but without its collisions: use it where equal hashes stand
    for equal strings of any length.
    """

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, len(data).bit_length())
        self.sums, self.back = [], []
        for seed, base in enumerate(_BASES):
            sums = np.zeros(len(data) + 1, np.int64)
            np.cumsum(_folded((_letters(seed) >> np.uint64(33)).astype(np.int64)[data] * _residues(size, base)[: len(data)]), out=sums[1:])
            self.sums.append(sums)
            self.back.append(_residues(size, pow(base, -1, _P)))

    def _joined(self, parts: list[np.ndarray], length: np.ndarray | int) -> np.ndarray:
        high, low = (p.view(np.uint64) for p in parts)
        return mix(mix((high << np.uint64(31)) + low) + np.asarray(length).astype(np.uint64))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._joined([_remainder(_remainder(s[end] - s[start]) * b[start]) for s, b in zip(self.sums, self.back, strict=True)], end - start)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + (((data >= 65) & (data <= 90)) * np.uint8(32)).astype(np.uint8)


def words(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word (a run without ASCII white space)."""
    inside = ~SPACE[piece.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = piece.starts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(piece.starts, start, "right") - 1


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each `width` neighbouring hashes, by the position of the first."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)


def windows(hasher: Hasher, width: int) -> np.ndarray:
    """Hash of the `width` bytes from every position on; the same values as spans() gives."""
    sums = hasher.sums
    n = max(0, len(sums) - width)
    return mix((sums[width:] - sums[:n]) * hasher.back[:n] + np.uint64(width))


def lines(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every line: texts are split at each newline, and an empty text is one empty line."""
    breaks = np.flatnonzero(piece.data == 10)
    start = np.concatenate([piece.starts[:-1], breaks + 1])
    end = np.concatenate([breaks, piece.starts[1:]])
    text = np.searchsorted(piece.starts[1:], breaks, "right")
    owner = np.concatenate([np.arange(len(piece)), text])
    order = np.lexsort((start, owner))
    enders = np.concatenate([text, np.arange(len(piece))])
    return start[order], end[np.lexsort((end, enders))], owner[order]


def stripped(piece: Piece, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans without ASCII white space at both ends; a span of white space only becomes empty."""
    solid = np.flatnonzero(~SPACE[piece.data])
    a, b = np.searchsorted(solid, start), np.searchsorted(solid, end)
    some = b > a
    if not len(solid):
        return start, start
    return np.where(some, solid[np.minimum(a, len(solid) - 1)], start), np.where(some, solid[b - 1] + 1, start)


def running(mask: np.ndarray) -> np.ndarray:
    """Running totals with a leading 0: a span's total is running[end] - running[start]."""
    out = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=out[1:])
    return out


def code_points(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of each code point."""
    return (data & 0xC0) != 0x80


def as_long(hashes: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's signed longs."""
    return np.ascontiguousarray(hashes).view(np.int64)
