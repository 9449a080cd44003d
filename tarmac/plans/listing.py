"""Listing jobs: valid pages, extracted sightings, hourly snapshots and the
daily slices that accumulate polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.dates import truncated
from tarmac.functions.text import split_airport_codes as split_codes
from tarmac.operators import listing as L
from tarmac.operators.accumulate import merge_into_slices
from tarmac.operators.dedup import keep_first
from tarmac.plans.common import output_store
from tarmac.schemas import CARRIERS, DEFAULT_BASE_URL, SIGHTING_FIELDS, SLICE_COLUMNS, carrier_rank
from tarmac.session import new_work_dir, small_batches
from tarmac.sources.slices import days_of, publish_leftovers, read_slices, rewrite_slices, slice_counts, slices_complete, write_slices
from tarmac.sources.store import TableStore
from tarmac.sources.tables import read_table
from tarmac.streaming.listing_ingest import start_listing_ingest


def listing_pages_valid(spark: SparkSession, root: str) -> DataFrame:
    """Each crawl's stored pages before its first empty page."""
    return L.listing_pages_valid(read_table(spark, root, "listing_pages"))


def extract_sightings(store: TableStore, pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Sightings of the valid pages; linkless rows are written to rejects.

    The pages are parsed once: all extracted rows are written, then split.
    """
    with small_batches(store.spark):
        rows = store.replace("listing_rows", L.listing_rows(L.cut_at_first_empty(L.parse_listing_pages(pages)), base_url))
    store.replace("listing_rejects", rows.filter(~F.col("has_link")).drop("has_link"))
    return rows.filter(F.col("has_link")).select(*L.LISTING_ROW_COLUMNS)


def listing_rows_extract(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Sightings of the valid stored listing pages; rows without a link are written to rejects."""
    store = output_store(spark, root, "listing_rows")
    return extract_sightings(store, store.read("listing_pages"), base_url)


def split_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every listing code text split into two airport codes."""
    texts = L.code_texts(read_table(spark, root, "listing_pages"))
    c1, c2 = split_codes("code_text")
    return texts.select("code_text", c1.alias("code_1"), c2.alias("code_2"))


SNAPSHOT_COLUMNS = ["run_hour", "corp", "query_date", *SIGHTING_FIELDS, "link"]


def listing_snapshot(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL, carriers=CARRIERS) -> DataFrame:
    """One poll of all carriers per run hour, first row per link, published by day.

    All run hours are computed in one plan. Each day's folder ``dt=<date>``
    receives the rows of its last run hour, written with dynamic partition
    overwrite so that only the days present in the write are replaced.
    """
    store = output_store(spark, root, "listing_snapshot")
    rows = extract_sightings(store, store.read("listing_pages"), base_url)
    hourly = rows.withColumn("run_hour", truncated("query_date", "hour"))
    order = [
        carrier_rank("corp", carriers).asc(),
        F.col("corp").asc(),
        F.col("query_date").asc(),
        F.col("page_offset").asc(),
        F.col("row_pos").asc(),
    ]
    snap = keep_first(hourly, ["run_hour", "link"], order).select(*SNAPSHOT_COLUMNS)
    snap = store.replace("listing_snapshots", snap)
    publish_last_run_per_day(snap, f"{store.root}/published")
    return snap


def publish_last_run_per_day(snapshots: DataFrame, path: str) -> None:
    """Write each day's last run hour under ``dt=<date>``, replacing only those days."""
    with_day = snapshots.withColumn("dt", F.to_date("run_hour"))
    last = with_day.groupBy("dt").agg(F.max("run_hour").alias("__last"))
    latest = with_day.join(last, "dt").filter(F.col("run_hour") == F.col("__last")).drop("__last")
    (
        latest.hint("rebalance", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )


def accumulate_listings(
    spark: SparkSession,
    slices_path: str,
    stored: DataFrame | None,
    pages: DataFrame,
    store: TableStore,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Merge the sightings of ``pages`` into the slices at ``slices_path`` and
    rewrite only the slices that gained rows (all of them on the first write).

    ``stored`` seeds the slices until a first write has finished. Later merges
    read and rewrite only the days that the new rows touch.
    """
    new = L.with_crawl_day(extract_sightings(store, pages, base_url))
    publish_leftovers(spark, slices_path)
    if slices_complete(spark, slices_path):
        merged, entries = merge_into_slices(days_of(read_slices(spark, slices_path), new), new)
        rewrite_slices(spark, merged, entries, slices_path)
    else:
        write_slices(merge_into_slices(stored, new)[0], slices_path)
    return read_slices(spark, slices_path)


def listing_accumulate(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Merge stored listing pages into the daily slices seeded from the stored polls."""
    store = output_store(spark, root, "listing_accumulate")
    slices = f"{store.root}/slices"
    out = accumulate_listings(
        spark, slices, store.read("poll_rows"), store.read("listing_pages"), store, base_url
    )
    return out.select(*SLICE_COLUMNS)


def ingest_polls_stream(spark: SparkSession, root: str) -> str:
    """Run the streaming ingest over the stored poll rows; returns the slices folder."""
    work = new_work_dir(spark, "listing_stream")
    slices = f"{work}/slices"
    q = start_listing_ingest(
        spark,
        source_path=f"{root.rstrip('/')}/[p]oll_rows.parquet",  # a pattern: one file and a folder of parts both load
        slices_path=slices,
        checkpoint_path=f"{work}/checkpoint",
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"listing ingest failed: {q.exception()}")
    return slices


def listing_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The daily slices after folding the stored polls in with the streaming ingest."""
    slices = ingest_polls_stream(spark, root)
    return read_slices(spark, slices).select(*SLICE_COLUMNS)


def daily_slice_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row and link counts of each slice after the streaming ingest."""
    return slice_counts(read_slices(spark, ingest_polls_stream(spark, root)))
