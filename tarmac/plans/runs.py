"""End-to-end jobs: flight facts, the route report and the scheduled daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import delays as D
from tarmac.operators import master as M
from tarmac.operators import utc as U
from tarmac.plans import details as details_jobs
from tarmac.plans import listing as listing_jobs
from tarmac.plans import master as master_jobs
from tarmac.plans import times as time_jobs
from tarmac.plans.common import days_after_last_dt, output_store
from tarmac.plans.delays import sighted_flight_delays
from tarmac.schemas import ENDPOINT_COLUMNS
from tarmac.sources.store import TableStore
from tarmac.sources.tables import read_table


def _inputs(spark: SparkSession, root: str, numbered: bool = True):
    polls = read_table(spark, root, "poll_rows")
    details = read_table(spark, root, "flight_details")
    master = M.flights_master(read_table(spark, root, "stored_flights"), polls, numbered=numbered)
    return polls, details, master


def flight_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per master flight with details: ID, route, UTC times, delays."""
    _, details, master = _inputs(spark, root)
    utc = U.flights_utc(details, read_table(spark, root, "zone_offsets"))
    delays = D.flight_delays(details)
    return (
        master.select("flight_id", "link", "corp", "flight_no", "departure_airport", "arrival_airport")
        .join(utc.select("link", "departure_time_actual_utc", "arrive_time_actual_utc"), "link")
        .join(delays.select("link", "departure_delay_min", "arrival_delay_min", "delayed"), "link", "left")
        .select(
            "flight_id",
            "link",
            "corp",
            "flight_no",
            "departure_airport",
            "arrival_airport",
            "departure_time_actual_utc",
            "arrive_time_actual_utc",
            "departure_delay_min",
            "arrival_delay_min",
            "delayed",
        )
    )


def route_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """Late-arrival rates per route of the route table and per carrier."""
    polls, details, master = _inputs(spark, root, numbered=False)
    routes = M.route_dim(read_table(spark, root, "stored_routes"), polls)
    delays = D.flight_delays(details).filter(F.col("arrival_delay_min").isNotNull())
    cond = [master[c].eqNullSafe(routes[c]) for c in ENDPOINT_COLUMNS]
    joined = master.join(routes, cond[0] & cond[1] & cond[2] & cond[3] & cond[4] & cond[5]).select(
        "ARL_id", master["corp"], master["link"]
    )
    facts = joined.join(delays.select("link", "delayed"), "link")
    return (
        facts.groupBy("ARL_id", "corp")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flights"),
            F.count_if(F.col("delayed")).cast("bigint").alias("delayed_flights"),
        )
        .withColumn("delay_rate", F.col("delayed_flights") / F.col("flights"))
    )


def run_daily(store: TableStore, run_date=None) -> DataFrame:
    """One scheduled run over ``store``; each step reads what the previous
    steps wrote there, and every write is a complete new snapshot, so a
    retried step leaves no duplicates and a rerun changes nothing."""
    spark = store.spark
    counts = []

    slices_path = f"{store.root}/slices"
    slices = listing_jobs.accumulate_listings(
        spark, slices_path, store.read("poll_rows"), store.read("listing_pages"), store
    )
    counts.append(("slices", slices))
    day = days_after_last_dt(slices, 2) if run_date is None else F.lit(run_date).cast("date")
    flights = master_jobs.build_flights_master(store, day, polls=slices)
    counts.append(("flights", flights))
    counts.append(("airports", master_jobs.build_airport_dim(store, slices)))
    counts.append(("routes", master_jobs.build_route_dim(store, slices)))
    merged = details_jobs.merge_details(store, day, polls=slices)
    counts.append(("details", merged))
    counts.append(("details_utc", time_jobs.convert_details(store)))
    report = store.replace("carrier_report", D.delay_rate_by_carrier(sighted_flight_delays(slices, merged)))
    counts.append(("carrier_report", report))
    out = None
    for name, df in counts:
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def daily_run(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Entry point of one scheduled run over the stored tables."""
    return run_daily(output_store(spark, root, "daily_run"), run_date)
