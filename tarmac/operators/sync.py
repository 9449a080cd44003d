"""The detail work list: which sightings are due, pending, or already synced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schemas import CARRIERS, carrier_rank

# Details are fetched once a flight has certainly landed: two whole days
# (elapsed time, not calendar days) after it was sighted.
DUE_AFTER_HOURS = 48


def filter_due(polls: DataFrame, as_of: Column) -> DataFrame:
    """Unsynced sightings crawled at least 48 hours before ``as_of``."""
    limit = F.timestamp_add("HOUR", F.lit(-DUE_AFTER_HOURS), as_of.cast("timestamp_ntz"))
    return polls.filter((F.col("sync") == F.lit(0)) & (F.col("query_date") <= limit))


def pending_links(polls: DataFrame, details: DataFrame, as_of: Column, carriers=CARRIERS) -> DataFrame:
    """Due links with no stored detail row: one row per link with its first
    due sighting's carrier, day and crawl time, and its number of due rows.

    One aggregation per link yields both the count and the first sighting
    (``min_by`` over the crawl order), with partial aggregation before the
    shuffle, so a link seen in a third of all polls costs one row per task.
    Links with details leave only then, when each link is one row.
    """
    due = filter_due(polls, as_of).filter(F.col("link").isNotNull())
    order = F.struct(
        F.col("dt"), carrier_rank("corp", carriers), F.col("corp"), F.col("query_date"), F.col("page_offset"), F.col("row_pos")
    )
    first = F.min_by(F.struct("corp", "dt", "query_date"), order)
    return (
        due.groupBy("link")
        .agg(first.alias("f"), F.count(F.lit(1)).cast("bigint").alias("due_rows"))
        .join(details.select("link"), "link", "left_anti")
        .select("link", "f.corp", "f.dt", "f.query_date", "due_rows")
    )


def newly_synced(polls: DataFrame, details: DataFrame) -> DataFrame:
    """Sightings whose link has a detail row but whose flag does not say so yet."""
    return polls.where(~F.col("sync").eqNullSafe(F.lit(1))).join(details.select("link"), "link", "left_semi")


def mark_synced(polls: DataFrame, details: DataFrame) -> DataFrame:
    """Every sighting, with sync = 1 where its link has a detail row."""
    done = details.select(F.col("link").alias("__l")).filter(F.col("__l").isNotNull()).distinct()
    hit = polls.join(done, polls["link"] == done["__l"], "left")
    return hit.withColumn(
        "sync", F.when(F.col("__l").isNotNull(), F.lit(1)).otherwise(F.col("sync")).cast("int")
    ).select(*polls.columns)
