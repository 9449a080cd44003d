"""Exact deduplication by merging sorted digest runs in a tree.

Each text becomes one SHA-256 digest. Every partition sorts its digests into a
run with the smallest document id and the number of texts per digest. The
partitions then exchange parts of their runs in a few rounds: in round r a
node passes each row to the partner that agrees with the digest in one more
digit, and merges the sorted runs that it receives. After the last round every
node holds one slice of the digests, fully merged. No node ever holds all
digests, and a text with a third of all rows is one row per node from the first
round on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import id_and_text, stored

FAN_IN = 16
_COLUMNS = ["digest", "n_bytes", "keep_id", "size"]
_RUN = "digest string, n_bytes long, keep_id long, size long"


def normalised(text: F.Column) -> F.Column:
    """`text` with each run of ASCII white space as one space; null as empty.
    The pattern skips single spaces, which are already right."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x09-\x0D\x20]*|\x20[\x09-\x0D\x20]+", " ")


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of the same text (digest and length) become one row with
    the smallest id and the summed size. Keeps one batch in memory."""
    held = None
    for batch in batches:
        t = pa.table([batch.column(name) for name in _COLUMNS], names=_COLUMNS)  # batches differ in what may be null
        t = pa.concat_tables([held, t]) if held is not None else t
        if not len(t):
            continue
        digest, length = t["digest"].combine_chunks(), t["n_bytes"].to_numpy()
        same = pc.equal(digest[1:], digest[:-1]).to_numpy(zero_copy_only=False) & (length[1:] == length[:-1])
        first = np.flatnonzero(np.r_[True, ~same])
        ids = np.minimum.reduceat(t["keep_id"].to_numpy(), first)
        sizes = np.add.reduceat(t["size"].to_numpy(), first)
        out = t.take(pa.array(first)).set_column(2, "keep_id", pa.array(ids)).set_column(3, "size", pa.array(sizes))
        held = out.slice(len(out) - 1)
        yield from out.slice(0, len(out) - 1).combine_chunks().to_batches()
    if held is not None:
        yield from held.combine_chunks().to_batches()


def merged_runs(digests: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """(digest, n_bytes, keep_id, size), one row per distinct text, from rows (digest, n_bytes, doc_id)."""
    nodes = max(2, int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rounds = max(1, math.ceil(math.log(nodes, fan_in)))
    radix = math.ceil(nodes ** (1 / rounds))
    nodes = radix**rounds
    home = F.pmod(F.xxhash64("digest"), F.lit(nodes))
    runs = (
        digests.select("digest", "n_bytes", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("keep_id"), F.lit(1).cast("long").alias("size"))
        .sortWithinPartitions("digest", "n_bytes")
        .mapInArrow(merge_sorted, _RUN)
        .withColumn("node", F.pmod(F.spark_partition_id(), F.lit(nodes)).cast("long"))
    )
    for r in range(rounds):
        unit = radix**r
        digit = lambda c: F.floor(c / unit) % radix
        runs = runs.withColumn("node", (F.col("node") + (digit(home) - digit(F.col("node"))) * unit).cast("int"))
        runs = (
            runs.repartitionById(nodes, "node")
            .sortWithinPartitions("digest", "n_bytes")
            .mapInArrow(merge_sorted, _RUN)
            .withColumn("node", F.spark_partition_id().cast("long"))
        )
    return runs.drop("node")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of ASCII white space
    became one space; null counts as empty. The smallest id of equal texts
    stays. A row without an id counts in its group and never stays itself; keep_id
    is null where no row of the group has an id. Rows that repeat an id count
    one by one. An empty table gives an empty result.
    """
    text = normalised(F.col("text"))
    digests = id_and_text(docs, id_col=id_col, text_col=text_col).select("doc_id", text.alias("text"))
    digests = stored(
        digests.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(F.col("text").cast("binary"), 256).alias("digest"), F.octet_length("text").cast("long").alias("n_bytes")),
        "digests",
    )
    merged = merged_runs(digests).withColumn("keep_id", F.when(F.col("keep_id") < 2**63 - 1, F.col("keep_id")))
    return digests.join(merged, ["digest", "n_bytes"]).select(
        "doc_id",
        "keep_id",
        F.col("size").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
