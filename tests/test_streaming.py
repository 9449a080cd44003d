"""The streaming ingest equals the batch merge, for any batch size and across restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from tarmac.operators.accumulate import first_per_slice_key
from tarmac.schemas import POLL_ROW_COLUMNS, SLICE_COLUMNS
from tarmac.sources.slices import read_slices
from tarmac.streaming.listing_ingest import start_listing_ingest
from tests.conftest import data_dir


def _poll_files(spark, n_files):
    """The stored polls split into files in crawl-time order, each crawl whole."""
    polls = spark.read.parquet(os.path.join(data_dir("odd"), "poll_rows.parquet"))
    crawls = sorted({(r.query_date, r.corp) for r in polls.select("query_date", "corp").distinct().collect()})
    src = tempfile.mkdtemp(prefix="polls-src-")
    size = max(1, len(crawls) // n_files)
    rows = polls.collect()
    for i in range(0, len(crawls), size):
        group = set(crawls[i : i + size])
        part = [r for r in rows if (r.query_date, r.corp) in group]
        path = os.path.join(src, f"part-{i:06d}")
        spark.createDataFrame(part, polls.schema).select(*POLL_ROW_COLUMNS).coalesce(1).write.parquet(path)
        # File streams order by modification time; keep it increasing.
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + i, 1_700_000_000 + i))
    return polls, src


def _expected(polls):
    return sorted(tuple(r) for r in first_per_slice_key(polls).select(*SLICE_COLUMNS).collect())


def test_stream_equals_batch_and_survives_restart(spark):
    polls, src = _poll_files(spark, 6)
    work = tempfile.mkdtemp(prefix="stream-")
    slices, ckpt = f"{work}/slices", f"{work}/ckpt"
    # First run: only two files, then stop, as if the job were interrupted.
    q = start_listing_ingest(spark, f"{src}/*", slices, ckpt, max_files_per_trigger=1, available_now=True)
    q.awaitTermination()
    first = read_slices(spark, slices).count()
    # Restart from the saved progress; a second restart must change nothing.
    for _ in range(2):
        q = start_listing_ingest(spark, f"{src}/*", slices, ckpt, max_files_per_trigger=2, available_now=True)
        q.awaitTermination()
    got = sorted(tuple(r) for r in read_slices(spark, slices).select(*SLICE_COLUMNS).collect())
    assert first > 0
    assert got == _expected(polls)


def test_replayed_batch_adds_nothing(spark):
    from tarmac.streaming.listing_ingest import merge_batch_into_slices

    polls = spark.read.parquet(os.path.join(data_dir("odd"), "poll_rows.parquet"))
    slices = f"{tempfile.mkdtemp(prefix='replay-')}/slices"
    batch = polls.filter(F.col("dt") < F.lit("2025-09-10").cast("date"))
    merge_batch_into_slices(spark, batch, slices)
    n = read_slices(spark, slices).count()
    merge_batch_into_slices(spark, batch, slices)
    assert read_slices(spark, slices).count() == n
