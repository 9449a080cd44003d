"""Removal of long byte strings that occur more than once, by anchored windows.

A string's rank is a number that equal strings share. Positions whose string is
unique at a short length are unique at every greater one and drop out, so each
step sorts fewer positions. Prefix doubling would start at every byte; here the
first step starts at sampled positions only:

1. Among the starting points of the short strings (three quarters of the length
   sought) inside each window of full length, the one with the smallest hash
   is its anchor. Equal windows have equal anchors at the same distance. Most
   anchors occur once, which a pair of Bloom filters finds without a shuffle,
   and their windows drop out.
2. Neighbouring windows with the same anchor form a run. Runs that are equal as
   a whole repeat in all their windows, and one of them stays to stand for all.
3. Only where different runs share an anchor are single windows ranked: Spark
   sorts the ranks of their full length and finds the equal ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm import bloom
from tarmac.llm.tables import id_and_text, stored
from tarmac.llm.textbytes import Hasher, Piece, as_long, mix, pieces, windows

LENGTH = 400
BLOCK_BYTES = 1 << 19  # bytes that are searched at once, at about 90 bytes of memory for each
_PLACE_BITS = 30  # room for a position in a text of up to 1 GB


def blocks(texts: pa.Array, length: int) -> Iterator[tuple[int, Piece]]:
    """Texts in pieces of about BLOCK_BYTES. Longer texts come in several pieces that
    share length - 1 bytes, so each window lies in exactly one; the number says where
    the piece begins in its text."""
    for piece in pieces(texts, BLOCK_BYTES):
        if len(piece) > 1:
            yield 0, piece
            continue
        for at in range(0, max(1, len(piece.data) - length + 1), BLOCK_BYTES):
            data = piece.data[at : at + BLOCK_BYTES + length - 1]
            yield at, Piece(piece.first, data, np.array([0, len(data)]))


@dataclass
class Runs:
    """Runs of neighbouring windows with one anchor: text number, first window's start, windows, anchor's rank, run's rank."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    rank: np.ndarray


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[rest:], values[: len(values) - rest]) if rest else values


def window_runs(piece: Piece, length: int) -> tuple[Runs, Hasher]:
    """All windows of `length` bytes inside the piece's texts, in runs."""
    short, hasher = length * 3 // 4, Hasher(piece.data)
    none = np.zeros(0, np.int64)
    if len(piece.data) < length:
        return Runs(none, none, none, none.astype(np.uint64), none.astype(np.uint64)), hasher
    rank = windows(hasher, short)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    anchor = (_smallest((rank & ~low) | np.arange(len(rank), dtype=np.uint64), length - short + 1) & low).astype(np.int64)
    lengths = np.maximum(np.diff(piece.starts) - length + 1, 0)
    start = np.arange(lengths.sum()) + np.repeat(piece.starts[:-1] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    text = np.repeat(np.arange(len(piece)), lengths)
    at = anchor[start]
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])]) if len(at) else none
    count = np.diff(np.r_[new, len(at)])
    first, at = start[new], at[new]
    whole = hasher.spans(first, first + count + length - 1)
    return Runs(text[new], first, count, rank[at], mix(whole + (at - first).astype(np.uint64))), hasher


def _run_id(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(mix(doc_id.view(np.uint64)) + start.astype(np.uint64))


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, count, repeated): runs with a repeated window; `repeated` marks the windows in
    numbers of 64 bits, or is null where all are repeated."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = spark.sparkContext.broadcast(
        bloom.seen_twice(
            docs.select("text"), bloom.bits_for(size // 48), lambda piece: window_runs(piece, length)[0].anchor, lambda texts: (piece for _, piece in blocks(texts, length))
        )
    )

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, piece in blocks(batch.column(1), length):
                found, _ = window_runs(piece, length)
                s = np.flatnonzero(bloom.contains(known.value, found.anchor))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(piece.first + found.text[s])),
                        pa.array(found.start[s] - piece.starts[found.text[s]] + begin),
                        pa.array(found.count[s].astype(np.int32)),
                        pa.array(as_long(found.anchor[s])),
                        pa.array(as_long(found.rank[s])),
                    ],
                    ["doc_id", "start", "count", "anchor", "rank"],
                )

    runs = stored(docs.mapInArrow(suspects, "doc_id long, start long, count int, anchor long, rank long"), "runs")
    ranks = stored(runs.groupBy("anchor", "rank").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("first")), "ranks")
    mixed = ranks.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_ranks")).where("n_ranks > 1").select("anchor")
    speakers = stored(ranks.join(mixed, "anchor").select("first.doc_id", "first.start"), "speakers")
    chosen = speakers.mapInArrow(_hashed, "id long")
    speaks = spark.sparkContext.broadcast(bloom.filter_of(chosen, bloom.bits_for(speakers.count())))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy()
            for begin, piece in blocks(batch.column(1), length):
                found, hasher = window_runs(piece, length)
                s = bloom.contains(speaks.value, _run_id(ids[piece.first + found.text], found.start - piece.starts[found.text] + begin))
                count = found.count[s]
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(found.start[s], count) + place
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_long(hasher.spans(at, at + length))), pa.array(as_long(np.repeat(found.rank[s], count))), pa.array(place.astype(np.int32))],
                    ["window", "rank", "place"],
                )

    same = Window.partitionBy("window")
    equal = (
        docs.mapInArrow(single, "window long, rank long, place int")
        .withColumns({"low": F.min("rank").over(same), "high": F.max("rank").over(same)})
        .where("low != high")
    )
    parts = range(-(-(length - length * 3 // 4 + 1) // 64))
    bit = F.expr("shiftleft(1L, place % 64)")
    marks = equal.groupBy("rank").agg(*[F.coalesce(F.bit_or(F.when(F.floor(F.col("place") / 64) == k, bit)), F.lit(0)).alias(f"bits_{k}") for k in parts])
    verdict = (
        ranks.select("rank", "n").join(marks, "rank", "left")
        .where("n > 1 or bits_0 is not null")
        .select("rank", F.when(F.col("n") == 1, F.array(*[f"bits_{k}" for k in parts])).alias("repeated"))
    )
    return runs.join(verdict, "rank").select("doc_id", "start", "count", "repeated")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, start = (batch.column(i).fill_null(0).to_numpy() for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(as_long(_run_id(ids, start)))], ["id"])


def drop_long_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, kept (binary: the bytes that stay), n_bytes, n_removed, n_spans, kept_sha256.

    Texts are UTF-8 bytes. Every byte goes that lies in a string of `length`
    bytes which starts anywhere else too, in the same document or another; no
    string crosses documents, and all are judged on the unchanged input. n_spans
    counts the maximal removed stretches. Null and empty texts have no bytes.
    Ids must be unique: rows that share an id, or have none, are all treated as
    copies of each other, and lose what any of them loses at the same place. An
    empty table gives an empty result.
    """
    docs = id_and_text(docs, id_col=id_col, text_col=text_col)
    found = repeated_runs(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "repeated")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                rows = []
                for i in range(len(piece)):
                    data = memoryview(piece.data[piece.starts[i] : piece.starts[i + 1]])
                    gone = _removed(batch.column(2)[piece.first + i], len(data), length)
                    kept = b"".join(data[a:b] for a, b in zip([0, *(b for _, b in gone)], [*(a for a, _ in gone), len(data)], strict=True))
                    rows.append((kept, len(data), len(data) - len(kept), len(gone), hashlib.sha256(kept).hexdigest()))
                kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, len(piece)), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True))],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
                )

    return docs.join(found, "doc_id", "left").mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _removed(runs: pa.Scalar, n_bytes: int, length: int) -> list[tuple[int, int]]:
    """The stretches of bytes inside repeated windows, from first to last; neighbours are joined."""
    found = []
    for run in runs.as_py() or []:
        first, last = np.array([0]), np.array([run["count"] - 1])
        if run["repeated"] is not None:
            place, bits = np.arange(run["count"]), np.array(run["repeated"], np.int64)
            marked = np.flatnonzero((bits[place // 64] >> (place % 64)) & 1)
            gaps = np.diff(marked) > 1
            first, last = marked[np.r_[True, gaps][: len(marked)]], marked[np.r_[gaps, True][: len(marked)]]
        first, last = run["start"] + first, np.minimum(run["start"] + last, n_bytes - length)
        found += [(a, b + length) for a, b in zip(first.tolist(), last.tolist(), strict=True) if a <= b]
    joined: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if joined and a <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(b, joined[-1][1]))
        else:
            joined.append((a, b))
    return joined
