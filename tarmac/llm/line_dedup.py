"""Line deduplication with two Bloom filters.

The first pass puts every line hash into a filter of lines seen once and, when
it was there already, into a filter of lines seen twice. Partial filters merge
pairwise: what two parts have each seen once was seen twice. Only lines that
the second filter knows are shuffled, for an exact count of their documents and
the choice of the document that keeps them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import bloom
from tarmac.llm.tables import id_and_text, stored
from tarmac.llm.textbytes import Piece, StrongHasher, as_long, code_points, lines, lower_ascii, mix, pieces, running, stripped

LINES_PER_DOC = 16  # for the size of the filters


def line_keys(piece: Piece, min_chars: int) -> tuple[np.ndarray, ...]:
    """Start, end, text number and hash of each line; whether its key has at least `min_chars` code points; where the key starts and ends.

    A key is the line without ASCII white space at both ends, A-Z in lower case.
    """
    start, end, text = lines(piece)
    a, b = stripped(piece, start, end)
    points = running(code_points(piece.data))
    return start, end, text, StrongHasher(lower_ascii(piece.data)).spans(a, b), points[b] - points[a] >= min_chars, a, b


def repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keys): for each document the hashes of the lines it loses.

    A line loses its place when at least `min_docs` documents hold its key of at
    least `min_chars` code points, except in the document with the largest id.
    """
    docs = id_and_text(docs, id_col=id_col, text_col=text_col)

    def per_text(piece: Piece) -> np.ndarray:
        _, _, text, key, long_enough, *_ = line_keys(piece, min_chars)
        _, first = np.unique(mix(key[long_enough]) + text[long_enough].astype(np.uint64), return_index=True)
        return key[long_enough][first]

    bits = bloom.bits_for(docs.count() * LINES_PER_DOC)
    seen_twice = docs.sparkSession.sparkContext.broadcast(bloom.seen_twice(docs.select("text"), bits, per_text))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for piece in pieces(batch.column(1)):
                _, _, text, key, long_enough, start, end = line_keys(piece, min_chars)
                at = np.flatnonzero(long_enough)
                at = at[bloom.contains(seen_twice.value, key[at])]
                _, first = np.unique(mix(key[at]) + text[at].astype(np.uint64), return_index=True)
                at = at[first]
                low = lower_ascii(piece.data).tobytes()
                check = [hashlib.sha256(low[a:b]).digest()[:16] for a, b in zip(start[at], end[at], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(piece.first + text[at])), pa.array(as_long(key[at])), pa.array(check, pa.binary())],
                    ["doc_id", "key", "check"],
                )

    held = stored(docs.mapInArrow(suspects, "doc_id long, key long, check binary"), "repeated-lines")
    repeated = held.groupBy("key", "check").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeps")).where(F.col("n") >= min_docs)
    return (
        held.join(repeated, ["key", "check"])
        .where(F.col("doc_id") != F.col("keeps"))
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("keys"))
    )


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, carry: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, text, n_lines, n_dropped, kept_sha256, carried.

    `carried` is a struct of the columns named in `carry`, unchanged.

    Null and empty texts are one empty line and come back as an empty text. A
    line that occurs several times in one document counts once there, and all
    its places go or stay together. Rows without an id keep all their lines,
    yet count as documents that hold them. Rows that repeat an id count one by
    one. An empty table gives an empty result.
    """
    docs = id_and_text(docs, F.struct(F.lit(1).alias("row"), *carry).alias("carried"), id_col=id_col, text_col=text_col)
    lost = repeated_lines(docs, min_docs, min_chars)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(3)
            for piece in pieces(batch.column(1)):
                start, end, text, key, long_enough, *_ = line_keys(piece, min_chars)
                bounds = np.searchsorted(text, np.arange(len(piece) + 1))
                data = piece.data.tobytes()
                out, n_dropped, digests = [], [], []
                for i in range(len(piece)):
                    a, b, drop = bounds[i], bounds[i + 1], keys[piece.first + i]
                    stays = np.ones(b - a, bool)
                    if drop.is_valid:
                        gone = np.asarray(drop.values, np.int64).view(np.uint64)
                        stays = ~(np.isin(key[a:b], gone) & long_enough[a:b])
                    if stays.all():
                        kept = data[piece.starts[i] : piece.starts[i + 1]]
                    else:
                        kept = b"\n".join(data[s:e] for s, e in zip(start[a:b][stays], end[a:b][stays], strict=True))
                    out.append(kept)
                    n_dropped.append(int(b - a - stays.sum()))
                    digests.append(hashlib.sha256(kept).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(piece.first, len(piece)),
                        pa.array(out, pa.binary()).cast(pa.string()),
                        pa.array(np.diff(bounds).astype(np.int64)),
                        pa.array(n_dropped, pa.int64()),
                        pa.array(digests, pa.string()),
                        batch.column(2).slice(piece.first, len(piece)),
                    ],
                    ["doc_id", "text", "n_lines", "n_dropped", "kept_sha256", "carried"],
                )

    schema = f"doc_id long, text string, n_lines long, n_dropped long, kept_sha256 string, carried {docs.schema['carried'].dataType.simpleString()}"
    return docs.join(lost, "doc_id", "left").mapInArrow(rewrite, schema)
