"""Moving collected history, one CSV file per day and carrier, into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.schemas import DETAIL_COLUMNS, DETAIL_FIELDS, SIGHTING_FIELDS, SLICE_COLUMNS
from tarmac.sources.history import by_header, read_collected_files
from tarmac.sources.store import TableStore
from tarmac.streaming.listing_ingest import merge_batch_into_slices

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def import_history(store: TableStore, folder: str, slices_path: str) -> DataFrame:
    """Import a folder of collected files; returns the sightings in its listing files.

    Listing files (..._FlightList.csv) add their sightings to the slices at
    ``slices_path``, and table files (..._FlightsTable.csv) their flights to the
    store's ``flight_details``, with the day and carrier of the file name. What is
    stored already stays, so importing again changes nothing. Records of files with
    other names go to ``history_set_aside``.
    """
    # The records are written once: headers, both kinds and rejects come from that copy.
    records = store.replace("history_records", read_collected_files(store.spark, folder))
    store.replace("history_set_aside", records.where("kind is null").select("name", "line", "fields"))

    listed = by_header(records.where("kind = 'FlightList'"), ["query_date", *SIGHTING_FIELDS, "link"])
    sightings = listed.withColumn("query_date", F.try_to_timestamp("query_date", F.lit(TIME_FORMAT)).cast("timestamp_ntz")).select(*SLICE_COLUMNS)
    positions = {c: F.lit(None).cast("int") for c in ("page_offset", "row_pos")}
    merge_batch_into_slices(store.spark, sightings.withColumns(positions), slices_path)

    details = by_header(records.where("kind = 'FlightsTable'"), DETAIL_FIELDS).select(*DETAIL_COLUMNS)
    if store.has("flight_details"):
        stored = store.read("flight_details").select(*DETAIL_COLUMNS)
        details = stored.unionByName(details.join(stored.select("link"), "link", "left_anti"))
    store.replace("flight_details", details)
    return sightings
