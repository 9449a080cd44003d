"""Token ids as length-delimited binary records with an offset index.

A record is: payload length (8 bytes), masked CRC-32 of the length (4), payload,
masked CRC-32 of the payload (4), newline. All numbers are little-endian. The
payload is the document id (8 bytes), the bytes per token id (1) and the ids.
Two bytes hold an id when the vocabulary allows it. Masking rotates the checksum
by 15 bits and adds a constant, so that checksums of data that holds checksums
stay useful.

The newline lets Spark's text writer write the records: files appear on any file
system that Spark knows, and only when their task has committed. The offset
index beside them is a Parquet table with one row per record, from which any
record can be read without its neighbours, for example in shuffled order.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.bpe import byte_letters
from tarmac.llm.tables import id_and_text

BYTE_FILE = "byte_bpe_50k.json"
END_ID = 2
FILE_BYTES = 256 << 20  # a file ends with the record that reaches this size
NO_ID = -(2**63)
_HEAD, _CHECK, _LEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<qB")
_CACHED_BYTES, _ENTRY_BYTES = 200_000_000, 200
_JOINED_PARTS = 500
# White space at a part's ends that may belong together with that of its neighbours; "\n" alone is sound.
_ODD_ENDS = re.compile(r"\A(?:\n(?=\s)|(?!\n)\s|\Z)|\s\Z")
INDEX_COLUMNS = "file string, doc_id long, offset long, length long, start_in_file long, n_tokens long, ids_crc32 long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    """One record, apart from the newline that the writer of lines adds."""
    head = _HEAD.pack(len(payload))
    return b"".join((head, _CHECK.pack(masked_crc(head)), payload, _CHECK.pack(masked_crc(payload))))


def read_record(data: memoryview | bytes, at: int) -> tuple[bytes, int]:
    """The payload of the record at an offset and the offset behind it; raises ValueError when a checksum is wrong."""
    head = bytes(data[at : at + 8])
    if len(head) < 8 or _CHECK.unpack_from(data, at + 8)[0] != masked_crc(head):
        raise ValueError(f"damaged record length at byte {at}")
    end = at + 12 + _HEAD.unpack(head)[0]
    payload = bytes(data[at + 12 : end])
    if len(data) < end + 5 or _CHECK.unpack_from(data, end)[0] != masked_crc(payload):
        raise ValueError(f"damaged record at byte {at}")
    return payload, end + 5


def payload_of(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """The payload of a document; `ids` has `width` bytes for each id."""
    return _LEAD.pack(NO_ID if doc_id is None else doc_id, width) + ids


def ids_of(payload: bytes) -> tuple[int, np.ndarray]:
    """Document id and token ids (unsigned 32-bit) of a payload."""
    doc_id, width = _LEAD.unpack_from(payload)
    return doc_id, np.frombuffer(payload, f"<u{width}", offset=_LEAD.size).astype("<u4")


class TextEncoder:
    """Encodes texts with a byte-level vocabulary of the tokenizers library.

    Such vocabularies never join text across a space or line break between visible
    characters. Texts are cut there, and the library sees each distinct part once while
    the cache holds it, many at a time: each token that begins with a space or line
    break then starts the next part. Texts with longer runs of white space, or with
    special tokens, go to the library as they are.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        size = self.library.get_vocab_size()
        self.width = 2 if size <= 1 << 16 else 4
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        letters = byte_letters()
        self.begins = np.array([(self.library.id_to_token(i) or "").startswith((letters[0x20], letters[0x0A])) for i in range(size)])
        self.heads: dict[str, bytes] = {}  # what stands before a text's first cut
        self.parts: dict[str, bytes] = {}  # what stands behind a cut: without the space, with the line break
        self.held = 0  # about the bytes in both

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        for found in self.library.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(found.ids, f"<u{self.width}")

    def _learn_parts(self, parts: list[str]) -> None:
        groups = [parts[at : at + _JOINED_PARTS] for at in range(0, len(parts), _JOINED_PARTS)]
        for group, ids in zip(groups, self._ids(["".join([p if p[0] == "\n" else " " + p for p in g]) for g in groups]), strict=True):
            bounds = [*(np.flatnonzero(self.begins[ids]) * self.width).tolist(), len(ids) * self.width]
            data = ids.tobytes()
            self.parts.update(zip(group, (data[a:b] for a, b in pairwise(bounds)), strict=True))

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """For each text its ids, little-endian, `width` bytes each."""
        cut = [text.replace("\n", " \n").split(" ") for text in texts]
        heads = [parts.pop(0) for parts in cut]
        wanted, wanted_heads = set().union(*cut), set(heads)
        if self.held > _CACHED_BYTES:
            self.heads, self.parts, self.held = {}, {}, 0
        missing = wanted.difference(self.parts)
        odd = set(filter(_ODD_ENDS.search, missing)) - {"\n"}
        missing -= odd
        self._learn_parts(list(missing))
        missing_heads = [h for h in wanted_heads.difference(self.heads) if not _ODD_ENDS.search(h)]
        self.heads.update(zip(missing_heads, (ids.tobytes() for ids in self._ids(missing_heads)), strict=True))
        self.held += sum(map(len, missing)) + sum(map(len, missing_heads)) + _ENTRY_BYTES * (len(missing) + len(missing_heads))

        out, whole = [], []
        for text, head, parts in zip(texts, heads, cut, strict=True):
            if head not in self.heads or text[-1] == "\n" or any(token in text for token in self.special) or "\n\n\n" in text or "\n\n " in text or odd and not odd.isdisjoint(parts):
                whole.append(len(out))
                out.append(b"")
            else:
                out.append(self.heads[head] + b"".join(map(self.parts.__getitem__, parts)))
        for i, ids in zip(whole, self._ids([texts[i] for i in whole]), strict=True):
            out[i] = ids.tobytes()
        return out


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept by each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return TextEncoder(path)


def _as_text(records: list[bytes]) -> pa.Array:
    """Bytes as a string column, unchecked: Spark's text writer writes strings byte by byte."""
    binary = pa.array(records, pa.binary())
    return pa.StringArray.from_buffers(len(binary), binary.buffers()[1], binary.buffers()[2])


@contextmanager
def _rows_in_order(spark: SparkSession) -> Iterator[None]:
    """Lets a task write several folders without sorting its rows by folder first, which would mix up their order."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, 10_000)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text", file_bytes: int = FILE_BYTES
) -> None:
    """Write `folder`/records and `folder`/index, both new.

    A file ends with the record that brings it to `file_bytes`, so only a single
    record can make it much larger.

    Every row of `docs` becomes one record of its ids and `end_id`, in ascending
    order of document ids over all files. `vocabulary` is the file's path on
    every machine; the default is byte_bpe_50k.json in the folder named by
    TOKENIZER_DIR. Null and empty texts have the end id only. Rows without an id
    come first and keep no id; rows that repeat an id are neighbours in any order.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE))
        end, written = end_id.to_bytes(encoder.width, "little"), 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = encoder.encode_batch([t or "" for t in part.column(1).to_pylist()])
                records = [framed(payload_of(n, i + end, encoder.width)) for n, i in zip(part.column(0).to_pylist(), ids, strict=True)]
                ends = written + np.cumsum([len(r) + 1 for r in records])
                files = np.array([written, *ends[:-1]]) // file_bytes
                written = int(ends[-1])
                yield pa.RecordBatch.from_arrays([_as_text(records), pa.array(files)], ["value", "file"])

    ordered = id_and_text(docs, id_col=id_col, text_col=text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with _rows_in_order(spark):
        ordered.mapInArrow(run, "value string, file long").write.partitionBy("file").text(f"{folder}/records")
    _indexed(spark, folder).write.parquet(f"{folder}/index")


def _indexed(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, from the files alone."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data, at, start, rows = memoryview(content.as_buffer()), 0, 0, []
                while at < len(data):
                    payload, after = read_record(data, at)
                    doc_id, ids = ids_of(payload)
                    rows.append((file, None if doc_id == NO_ID else doc_id, at, after - at, start, len(ids), zlib.crc32(ids.tobytes())))
                    at, start = after, start + len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.string(), *[pa.int64()] * 6], strict=True)],
                        [c.split()[0] for c in INDEX_COLUMNS.split(", ")],
                    )

    files = spark.read.format("binaryFile").load(f"{folder}/records").select("path", "content")
    return files.mapInArrow(scan, INDEX_COLUMNS)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: doc_id, start (ids of all records before it), n_tokens, ids_crc32, file, offset, length.

    ids_crc32 is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    doc_id = F.coalesce("doc_id", F.lit(NO_ID))
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"), F.struct(F.min(doc_id), F.max(doc_id), "file").alias("first"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start"))
    return index.join(starts, "file").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32", "file", "offset", "length"
    )
