"""Jobs over the stored sightings (poll rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.ids import next_id_start as next_id_start_expr
from tarmac.functions.text import clean_airport_name
from tarmac.operators import coverage
from tarmac.operators import master as M
from tarmac.operators import sync as S
from tarmac.operators.dedup import keep_first, merge_keep_existing as merge_keep_existing_op
from tarmac.schemas import CARRIERS, FLIGHT_MASTER_COLUMNS, POLL_ROW_COLUMNS, POLL_ROW_SCHEMA, sighting_order
from tarmac.session import new_work_dir
from tarmac.sources.slices import publish_leftovers, rewrite_slices, slices_complete, write_slices
from tarmac.sources.tables import read_table
from tarmac.streaming.due_links import read_due_links, start_due_links

# End of the stored collection window: sightings run to 2025-10-31, so every
# flight is due for its details by this time.
DEFAULT_AS_OF = "2025-11-02 00:00:00"


def _polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poll_rows")


def dedup_keep_first(spark: SparkSession, root: str, carriers=CARRIERS) -> DataFrame:
    """The first stored sighting of each link in crawl order (null links are one key)."""
    return keep_first(_polls(spark, root), ["link"], sighting_order(carriers)).select(*POLL_ROW_COLUMNS)


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Sightings with no null in a business column."""
    return M.drop_incomplete(_polls(spark, root))


def filter_due(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Unsynced sightings at least 48 hours old at ``as_of``, ready for detail fetching."""
    return S.filter_due(_polls(spark, root), F.lit(as_of).cast("timestamp_ntz"))


def pending_links(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Due links without stored details: the work list of the detail fetch."""
    return S.pending_links(
        _polls(spark, root), read_table(spark, root, "flight_details"), F.lit(as_of).cast("timestamp_ntz")
    )


def sync_slices(spark: SparkSession, path: str, polls: DataFrame, details: DataFrame) -> DataFrame:
    """Set sync on the sightings in the slices at ``path`` whose link has details.

    ``polls`` seeds the slices until a first write has finished. Later runs rewrite
    only the slices in which a flag changes.
    """
    publish_leftovers(spark, path)
    if slices_complete(spark, path):
        stored = spark.read.schema(POLL_ROW_SCHEMA).parquet(path)
        rewrite_slices(spark, S.mark_synced(stored, details), S.newly_synced(stored, details), path, POLL_ROW_COLUMNS)
    else:
        write_slices(S.mark_synced(polls, details), path, POLL_ROW_COLUMNS)
    return spark.read.schema(POLL_ROW_SCHEMA).parquet(path).select(*POLL_ROW_COLUMNS)


def mark_synced(spark: SparkSession, root: str) -> DataFrame:
    """Set sync on sightings whose link has details and write the slices back."""
    slices = f"{new_work_dir(spark, 'mark_synced')}/poll_rows"
    return sync_slices(spark, slices, _polls(spark, root), read_table(spark, root, "flight_details"))


def stack_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Departure and arrival of every distinct sighting as one airport column set.

    Rows that share a crawl position are whole-row copies, so deduplicating on
    that key drops exactly the copies.
    """
    polls = _polls(spark, root).dropDuplicates(["corp", "query_date", "page_offset", "row_pos"])
    return M.stack_endpoints(polls, keep=["corp", "query_date", "page_offset", "row_pos"])


def clean_airport_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct listed airport name with its Int'l/Intl markers and outer spaces removed."""
    polls = _polls(spark, root)
    names = polls.select(F.explode(F.array("departure_airport", "arrival_airport")).alias("raw_name"))
    return (
        names.filter(F.col("raw_name").isNotNull())
        .distinct()
        .select("raw_name", clean_airport_name("raw_name").alias("clean_name"))
    )


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct sighted link numbered FLT_001... in crawl order."""
    return M.assign_ids(_polls(spark, root))


def merge_keep_existing(spark: SparkSession, root: str, carriers=CARRIERS) -> DataFrame:
    """Insert-only merge of sightings into the stored master, by link."""
    stored = read_table(spark, root, "stored_flights").select(*FLIGHT_MASTER_COLUMNS)
    incoming = _polls(spark, root).withColumn("flight_id", F.lit(None).cast("string"))
    return merge_keep_existing_op(stored, incoming, ["link"], sighting_order(carriers)).select(
        *FLIGHT_MASTER_COLUMNS
    )


def next_id_start(spark: SparkSession, root: str) -> DataFrame:
    """First free ID number of each stored table with prefixed IDs."""
    parts = [
        ("stored_flights", "flight_id"),
        ("stored_airports", "APT_id"),
        ("stored_routes", "ARL_id"),
    ]
    frames = [
        read_table(spark, root, t).agg(next_id_start_expr(c).alias("next_start")).select(
            F.lit(t).alias("table_name"), "next_start"
        )
        for t, c in parts
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def collection_coverage(spark: SparkSession, root: str, carriers=CARRIERS) -> DataFrame:
    """Silent polling hours and the share of listed flights with details, per day and carrier."""
    return coverage.collection_coverage(
        _polls(spark, root), read_table(spark, root, "detail_pages"), read_table(spark, root, "flight_details"), carriers
    )


def due_link_stream(spark: SparkSession, root: str) -> DataFrame:
    """The detail fetch's work list, given out link by link from the stored polls and pages read as streams."""
    work, root = new_work_dir(spark, "due_links"), root.rstrip("/")
    # Patterns: one file and a folder of parts both load.
    query = start_due_links(spark, f"{root}/[p]oll_rows.parquet", f"{root}/[d]etail_pages.parquet", f"{work}/links", f"{work}/checkpoint")
    query.awaitTermination()
    return read_due_links(spark, f"{work}/links")
