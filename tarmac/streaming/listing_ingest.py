"""Fold polled sightings, read as a stream, into the stored daily slices.

Each micro-batch is merged insert-only: its first row per (dt, corp, link) is
appended unless the slices already hold that key. The slices themselves are
the state: there is no state store to grow, a replayed batch finds its keys
present and adds nothing, and a restart resumes from the checkpointed source
offsets. Polls arrive in crawl-time order, so the first arrival of a key is
its earliest sighting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.accumulate import SLICE_KEY, first_per_slice_key
from tarmac.schemas import POLL_ROW_SCHEMA
from tarmac.sources.slices import STORED_SLICE_COLUMNS, append_slices, days_of, read_slices


def merge_batch_into_slices(spark: SparkSession, batch: DataFrame, slices_path: str) -> None:
    """Append a batch's first row per slice key, unless the slices already hold that key."""
    new = first_per_slice_key(batch.select(*STORED_SLICE_COLUMNS))
    stored = read_slices(spark, slices_path)
    if stored is not None:
        keys = days_of(stored, new).select(*SLICE_KEY)
        cond = reduce(lambda a, b: a & b, [new[k].eqNullSafe(keys[k]) for k in SLICE_KEY])
        new = new.join(keys, cond, "left_anti")
    append_slices(new, slices_path)


def start_listing_ingest(
    spark: SparkSession,
    source_path: str,
    slices_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest over Parquet poll files arriving under ``source_path``.

    The stream reads with the fixed poll-row schema. With ``available_now`` it
    processes what is there in batches and stops; otherwise it keeps polling.
    """
    reader = spark.readStream.schema(POLL_ROW_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    polls = reader.load(source_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch_into_slices(spark, batch, slices_path)

    writer = polls.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
