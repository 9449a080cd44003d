"""Date, zone and UTC jobs over the stored flight details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.dates import parse_chinese_date
from tarmac.operators import utc as U
from tarmac.plans.common import output_store
from tarmac.schemas import DETAIL_UTC_COLUMNS
from tarmac.sources.store import TableStore
from tarmac.sources.tables import read_table


def _details(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_details")


def parse_chinese_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct Chinese date text of the details parsed to a date."""
    d = _details(spark, root)
    texts = d.select(F.explode(F.array("departure_date", "arrival_date")).alias("date_text"))
    return (
        texts.filter(F.col("date_text").isNotNull())
        .distinct()
        .select("date_text", parse_chinese_date("date_text").alias("parsed_date"))
    )


def timezone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each (airport, zone) shown in the details resolved to a fixed offset."""
    d = _details(spark, root)
    pairs = (
        d.select(
            F.explode(
                F.array(
                    F.struct(F.col("departure_airport_code").alias("airport_code"), F.col("departure_timezone").alias("zone")),
                    F.struct(F.col("arrival_airport_code").alias("airport_code"), F.col("arrive_timezone").alias("zone")),
                )
            ).alias("p")
        )
        .select("p.airport_code", "p.zone")
        .filter(F.col("zone").isNotNull())
        .distinct()
    )
    return U.attach_offsets(pairs, read_table(spark, root, "zone_offsets"), "airport_code", "zone", "offset_min")


def local_to_utc(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (airport, date text, clock, zone) of the details in UTC."""
    d = _details(spark, root)

    def side(code, date, clock, zone):
        return F.struct(
            F.col(code).alias("airport_code"),
            F.col(date).alias("date_text"),
            F.col(clock).alias("clock"),
            F.col(zone).alias("zone"),
        )

    items = F.array(
        side("departure_airport_code", "departure_date", "departure_time_estimate", "departure_timezone"),
        side("departure_airport_code", "departure_date", "departure_time_actual", "departure_timezone"),
        side("arrival_airport_code", "arrival_date", "landing_time_estimate", "arrive_timezone"),
        side("arrival_airport_code", "arrival_date", "landing_time_actual", "arrive_timezone"),
    )
    q = d.select(F.inline(items)).filter(F.col("clock").isNotNull()).distinct()
    q = U.attach_offsets(q, read_table(spark, root, "zone_offsets"), "airport_code", "zone", "__off")
    return q.select(
        "airport_code",
        "date_text",
        "clock",
        "zone",
        U.local_to_utc(F.col("date_text"), F.col("clock"), F.col("__off")).alias("utc"),
    )


def convert_details(store: TableStore) -> DataFrame:
    """Convert the store's details to UTC and merge them by link into the
    stored UTC table (stored rows first), reading and writing the same store."""
    converted = U.flights_utc(store.read("flight_details"), store.read("zone_offsets"))
    if store.has("flight_details_utc"):
        old = store.read("flight_details_utc").select(*DETAIL_UTC_COLUMNS)
        new = converted.join(old.select("link"), "link", "left_anti")
        converted = old.unionByName(new.select(*DETAIL_UTC_COLUMNS))
    return store.replace("flight_details_utc", converted.select(*DETAIL_UTC_COLUMNS))


def flights_utc(spark: SparkSession, root: str) -> DataFrame:
    """Finished flights with UTC take-off and landing times, merged into the stored UTC table."""
    return convert_details(output_store(spark, root, "flights_utc"))


def zone_inference(spark: SparkSession, root: str) -> DataFrame:
    """Each zone shown at an airport with its known offset and the one that flights show.

    Offsets of pairs that the zone table lacks are added to the stored zone table.
    """
    store = output_store(spark, root, "zone_inference")
    found = store.replace("zone_inference", U.infer_zones(timezone_lookup(spark, root), store.read("flight_details")))
    new = found.where("known_offset_min is null and seen_offset_min is not null and airport_code is not null")
    new = new.select(F.col("zone").alias("abbr"), "airport_code", F.col("seen_offset_min").alias("offset_min"))
    store.replace("zone_offsets", store.read("zone_offsets").select("abbr", "airport_code", "offset_min").unionByName(new))
    return found
