"""Document quality rules with cross-document line frequencies.

Rules on the document itself reject texts that are too short or repeat
themselves. Then normalised lines are hashed and counted per host: a line that
many documents of one host carry is page furniture. Such lines are cut from the
text, and a document that has little else is rejected.

A copied document should not make its own lines look like furniture, so
documents with the same text count once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import id_and_text, stored
from tarmac.llm.textbytes import SPACE, Piece, StrongHasher, as_long, code_points, lines, lower_ascii, mix, pieces, running, runs, stripped, words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
MAX_DOCS_PER_LINE = 20  # documents of one host that may carry the same line, however small the host
MAX_SHARE_PER_LINE = 0.01  # and so may this part of its documents
MIN_LEFT_PERCENT = 20  # words that must be left without frequent lines

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_frequent_words")


def _repeats(key: np.ndarray) -> np.ndarray:
    """Marks values that occur more than once."""
    _, place, count = np.unique(key, return_inverse=True, return_counts=True)
    return count[place] > 1


def keyed_lines(piece: Piece) -> tuple[np.ndarray, ...]:
    """Start, end, text number and key of every line; the last mask marks lines with a word.

    A key is the hash of the line without ASCII white space at both ends, A-Z in lower case.
    """
    start, end, text = lines(piece)
    a, b = stripped(piece, start, end)
    return start, end, text, StrongHasher(lower_ascii(piece.data)).spans(a, b), b > a


def measure(piece: Piece, start: np.ndarray, end: np.ndarray, text: np.ndarray, frequent: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of each text, given its lines with a word and which of them are frequent."""
    data, starts = piece.data, piece.starts
    per_text = lambda totals: totals[starts[1:]] - totals[starts[:-1]]
    word_start, word_end, owner = words(piece)
    n_words = np.bincount(owner, minlength=len(piece))
    out = {"n_words": n_words, "word_chars": per_text(running(code_points(data) & ~SPACE[data])), "n_symbols": per_text(running(_SYMBOLS[data]))}

    raw = StrongHasher(data)
    window = runs(raw.spans(word_start, word_end), WINDOW)
    inside = np.flatnonzero(owner[WINDOW - 1 :] == owner[: len(window)]) if len(window) else np.zeros(0, int)
    twice = inside[_repeats(mix(window[inside]) + owner[inside].astype(np.uint64))]
    edges = np.zeros(len(owner) + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + WINDOW, -1)
    out["n_repeat_words"] = np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=len(piece))

    _, first = np.unique(mix(raw.spans(start, end)) + text.astype(np.uint64), return_index=True)
    out["n_dup_lines"] = np.bincount(text, minlength=len(piece)) - np.bincount(text[first], minlength=len(piece))
    n_line_words = np.searchsorted(word_start, end) - np.searchsorted(word_start, start)
    out["n_frequent_words"] = np.bincount(np.repeat(text[frequent], n_line_words[frequent]), minlength=len(piece))
    return out


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct lines with a word."""
    for batch in batches:
        for piece in pieces(batch.column(0)):
            _, _, text, key, worded = keyed_lines(piece)
            text, key = text[worded], key[worded]
            _, first = np.unique(mix(key) + text.astype(np.uint64), return_index=True)
            first.sort()
            rows = pa.array(piece.first + text[first])
            yield pa.RecordBatch.from_arrays([*(batch.column(i).take(rows) for i in (1, 2, 3)), pa.array(as_long(key[first]))], ["host", "whole", "row", "line"])


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The measures of each document, and its text without the frequent lines."""
    for batch in batches:
        for piece in pieces(batch.column(1)):
            start, end, text, key, worded = keyed_lines(piece)
            lost = batch.column(3).slice(piece.first, len(piece))
            owner = np.repeat(np.arange(len(piece)), lost.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            gone = lost.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            frequent = worded & np.isin(mix(key) + text.astype(np.uint64), mix(gone) + owner.astype(np.uint64))
            measures = measure(piece, start[worded], end[worded], text[worded], frequent[worded])

            data, bounds = piece.data.tobytes(), np.searchsorted(text, np.arange(len(piece) + 1))
            out = [data[a:b] for a, b in zip(piece.starts[:-1], piece.starts[1:], strict=True)]
            for i in np.unique(text[frequent]):
                stays = bounds[i] + np.flatnonzero(~frequent[bounds[i] : bounds[i + 1]])
                out[i] = b"\n".join(data[a:b] for a, b in zip(start[stays], end[stays], strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(piece.first, len(piece)),
                    pa.array(out, pa.binary()).cast(pa.string()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in out], pa.string()),
                    *(pa.array(measures[m].astype(np.int64)) for m in _MEASURES),
                    batch.column(2).slice(piece.first, len(piece)),
                ],
                ["doc_id", "text", "kept_sha256", *_MEASURES, "carried"],
            )


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    max_docs_per_line: int = MAX_DOCS_PER_LINE,
    max_share_per_line: float = MAX_SHARE_PER_LINE,
    carry: Sequence[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: doc_id, text, kept_sha256, the measures, base_failed, kept, carried.

    text: the document without the lines that are too frequent on its host, and
    kept_sha256 its digest; n_words: runs without ASCII white space; word_chars:
    their code points; n_symbols: characters of #*$%&|<>; n_dup_lines: lines with
    a word equal to an earlier one; n_repeat_words: words in 8-word windows that
    occur twice or more in the text; n_frequent_words: words in the lines that
    were cut. All measures are those of the whole text. A document fails on its
    own with under 20 words or over 30 percent repeated words, and is rejected
    when under 20 percent of its words are left without frequent lines. `carried`
    is a struct of the columns named in `carry`, unchanged.

    A line is too frequent when more than `max_docs_per_line` documents of one
    host with different texts hold it, and more than the part `max_share_per_line`
    of all such documents: short ordinary lines recur on every large host. Null and empty texts have no words, fail
    and come back as an empty text. Documents without a host form one host. Rows
    without an id, and rows that repeat one, are judged one by one. An empty
    table gives an empty result.
    """
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    docs = id_and_text(docs, host.alias("host"), F.struct(F.lit(1).alias("row"), *carry).alias("carried"), id_col=id_col, text_col=text_col)
    row = F.xxhash64("doc_id", "host", "text").alias("row")  # rows that share it have the same lines
    held = stored(docs.select("text", "host", F.xxhash64("text").alias("whole"), row).mapInArrow(_held, "host string, whole long, row long, line long"), "lines")
    sizes = held.select("host", "whole").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("n_all"))
    frequent = (
        held.groupBy("host", "line", "whole").agg(F.lit(1).alias("one"))
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n_docs"))
        .where(F.col("n_docs") > max_docs_per_line)
        .join(sizes, "host")
        .where(F.col("n_docs") > max_share_per_line * F.col("n_all"))
        .select("host", "line")
    )
    lost = held.join(frequent, ["host", "line"]).groupBy("row").agg(F.collect_set("line").alias("lost"))
    columns = ", ".join(f"{m} long" for m in _MEASURES)
    judged = (
        docs.select("doc_id", "text", "carried", row).join(lost, "row", "left").select("doc_id", "text", "carried", "lost")
        .mapInArrow(_judged, f"doc_id long, text string, kept_sha256 string, {columns}, carried {docs.schema['carried'].dataType.simpleString()}")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = 100 * (F.col("n_words") - F.col("n_frequent_words")) >= MIN_LEFT_PERCENT * F.col("n_words")
    return judged.select("doc_id", "text", "kept_sha256", *_MEASURES, failed.alias("base_failed"), (~failed & left).alias("kept"), "carried")
