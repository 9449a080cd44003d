"""Detail jobs: page readiness, field extraction and the detail merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.dates import parse_chinese_date
from tarmac.functions.text import split_time_zone as split_tz
from tarmac.operators import details as X
from tarmac.operators.dedup import any_row_per_key, keep_first
from tarmac.plans.common import as_date, days_after_last_dt, output_store
from tarmac.schemas import CARRIERS, DETAIL_COLUMNS, sighting_order
from tarmac.session import small_batches
from tarmac.sources.store import TableStore
from tarmac.sources.tables import read_table

SUMMARY_COLUMNS = [
    "flight_no",
    "flight_type",
    "flight_company",
    "fly_distance",
    "departure_airport_code",
    "departure_city",
    "arrival_airport_code",
    "arrival_city",
    "departure_date",
    "arrival_date",
]
TIME_OUTPUT_COLUMNS = [
    "leave_gate_estimate",
    "leave_gate_actual",
    "departure_time_estimate",
    "departure_time_actual",
    "departure_timezone",
    "landing_time_estimate",
    "landing_time_actual",
    "arrive_gate_estimate",
    "arrive_gate_actual",
    "arrive_timezone",
]


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return X.parse_detail_pages(read_table(spark, root, "detail_pages"))


def detail_pages_ready(spark: SparkSession, root: str) -> DataFrame:
    """Each stored page with its ready flag; pages not ready go to rejects."""
    store = output_store(spark, root, "detail_ready")
    with small_batches(spark):
        flags = store.replace(
            "detail_page_flags", X.parse_detail_pages(store.read("detail_pages")).select("link", "fetched_at", "ready")
        )
    store.replace("detail_rejects", flags.filter(~F.col("ready")))
    return flags


def detail_gate_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stored detail page mentions a gate, which decides its time-block layout."""
    return _parsed(spark, root).select("link", "fetched_at", "gate_exist")


def detail_summary_extract(spark: SparkSession, root: str) -> DataFrame:
    """Identity, aircraft, company, distance, airports, cities and dates of each ready page."""
    ready = _parsed(spark, root).filter(F.col("ready"))
    return ready.withColumns(X.summary_columns()).select("link", "fetched_at", *SUMMARY_COLUMNS)


def detail_times_extract(spark: SparkSession, root: str) -> DataFrame:
    """Estimated and actual local clock times and take-off and landing zones of each ready page."""
    ready = _parsed(spark, root).filter(F.col("ready"))
    return X.detail_times(ready).select("link", "fetched_at", *TIME_OUTPUT_COLUMNS)


def split_time_zone(spark: SparkSession, root: str) -> DataFrame:
    """Every raw time text of the ready pages split into clock and zone."""
    texts = X.raw_time_texts(_parsed(spark, root).filter(F.col("ready")))
    clock, zone = split_tz("time_text")
    return texts.select("time_text", clock.alias("clock"), zone.alias("zone"))


def drop_unfinished(spark: SparkSession, root: str) -> DataFrame:
    """Stored detail rows of flights that have landed and have an arrival date."""
    return X.drop_unfinished(read_table(spark, root, "flight_details"))


def merge_details(
    store: TableStore, run_date=None, carriers=CARRIERS, polls: DataFrame | None = None
) -> DataFrame:
    """Extract details of due links without stored details and merge them by link.

    Stored links are removed from the work list before any page is parsed;
    pages of the remaining links are parsed once, rejects (pages not ready)
    are written aside, and each new flight takes its earliest ready page.
    """
    polls = store.read("poll_rows") if polls is None else polls
    stored = store.read("flight_details")
    day = days_after_last_dt(polls, 2) if run_date is None else as_date(run_date)
    due = keep_first(
        polls.filter(F.col("link").isNotNull() & (F.col("dt") <= F.date_sub(day, 2))),
        ["link"],
        sighting_order(carriers),
    ).select("link", "dt", "corp")
    todo = due.join(stored.select("link").distinct(), "link", "left_anti")
    pages = store.read("detail_pages").join(todo.select("link"), "link", "left_semi")
    # Parsed once and written, so rejects and extraction share one parse.
    with small_batches(store.spark):
        parsed = store.replace("detail_pages_parsed", X.parse_detail_pages(pages))
    store.replace("detail_rejects", parsed.filter(~F.col("ready")).select("link", "fetched_at"))
    ready = parsed.filter(F.col("ready"))
    earliest = keep_first(ready, ["link"], [F.col("fetched_at").asc()])
    new = X.drop_unfinished(X.detail_rows(earliest)).join(todo, "link").select(*DETAIL_COLUMNS)
    merged = any_row_per_key(stored.select(*DETAIL_COLUMNS), ["link"]).unionByName(new)
    return store.replace("flight_details", merged)


def details_merge(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Merge the details of due, not yet stored flights into the stored details."""
    return merge_details(output_store(spark, root, "details_merge"), run_date).select(*DETAIL_COLUMNS)


def recover_unlisted(store: TableStore, carriers=CARRIERS) -> DataFrame:
    """Add flights that no listing shows, but whose pages are stored, to the stored details.

    Carrier and day come from the page. Pages that are not ready and flights
    without a known carrier or day go to ``unlisted_rejects``. Returns the added
    rows; a second run adds none.
    """
    pages, stored = store.read("detail_pages"), store.read("flight_details")
    known = store.read("poll_rows").select("link").unionByName(stored.select("link")).distinct()
    # Only links meet here; the pages themselves then join a short list.
    missing = pages.select("link").distinct().join(known, "link", "left_anti")
    with small_batches(store.spark):
        parsed = store.replace("unlisted_pages_parsed", X.parse_detail_pages(pages.join(missing, "link", "left_semi")))
    earliest = keep_first(parsed.where("ready"), ["link"], [F.col("fetched_at").asc()])
    carrier = F.coalesce(*[F.when(F.col("flight_no").startswith(c), c) for c in carriers])
    flights = X.detail_rows(earliest).withColumns({"dt": parse_chinese_date("departure_date"), "corp": carrier})
    placed = F.col("dt").isNotNull() & F.col("corp").isNotNull()
    rejects = parsed.where(~F.col("ready")).select("link", "fetched_at", F.lit("not ready").alias("reason"))
    unplaced = flights.where(~placed).select("link", "fetched_at", F.lit("no carrier or day").alias("reason"))
    store.replace("unlisted_rejects", rejects.unionByName(unplaced))
    added = store.replace("unlisted_details", X.drop_unfinished(flights.where(placed)).select(*DETAIL_COLUMNS))
    store.replace("flight_details", stored.select(*DETAIL_COLUMNS).unionByName(added))
    return added


def unlisted_details(spark: SparkSession, root: str) -> DataFrame:
    """Details of flights that the listings missed, recovered from their stored pages."""
    return recover_unlisted(output_store(spark, root, "unlisted_details"))


def page_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Stored detail pages by layout, and how many lack each field, so that a change of the site shows."""
    parsed = X.parse_detail_pages(read_table(spark, root, "detail_pages"), with_layout=True)
    return X.layout_fields(parsed, SUMMARY_COLUMNS + TIME_OUTPUT_COLUMNS)
