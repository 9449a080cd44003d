"""Table schemas, carrier ranking and column groups shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four Taiwanese carriers, in the rank order used to break ties between
# listings of the same day.
CARRIERS: tuple[str, ...] = ("EVA", "CAL", "SJX", "TTW")

# Site origin prefixed to the relative links of listing rows.
DEFAULT_BASE_URL = "https://flights.example.net"

ENDPOINT_COLUMNS = [
    "departure_airport",
    "departure_airport_code_1",
    "departure_airport_code_2",
    "arrival_airport",
    "arrival_airport_code_1",
    "arrival_airport_code_2",
]

# The nine listing fields of a sighting besides its crawl time and link.
SIGHTING_FIELDS = ["flight_no", "flight_type", *ENDPOINT_COLUMNS]

# Columns a sighting must have filled to enter the master or dimensions.
SIGHTING_BUSINESS_COLUMNS = ["query_date", *SIGHTING_FIELDS, "link"]

POLL_ROW_COLUMNS = [
    "query_date",
    *SIGHTING_FIELDS,
    "link",
    "corp",
    "dt",
    "page_offset",
    "row_pos",
    "sync",
]

POLL_ROW_SCHEMA = T.StructType(
    [T.StructField("query_date", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in SIGHTING_FIELDS]
    + [
        T.StructField("link", T.StringType()),
        T.StructField("corp", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("sync", T.IntegerType()),
    ]
)

# Columns of an accumulated daily slice.
SLICE_COLUMNS = ["dt", "corp", "query_date", *SIGHTING_FIELDS, "link"]

FLIGHT_MASTER_COLUMNS = [
    "flight_id",
    "flight_no",
    "corp",
    "flight_type",
    *ENDPOINT_COLUMNS,
    "link",
    "query_date",
]

AIRPORT_COLUMNS = ["airport", "code_1", "code_2", "APT_id"]
ROUTE_COLUMNS = [*ENDPOINT_COLUMNS, "ARL_id"]

DETAIL_FIELDS = [
    "flight_no",
    "flight_type",
    "flight_company",
    "fly_distance",
    "departure_airport_code",
    "departure_city",
    "arrival_airport_code",
    "arrival_city",
    "departure_date",
    "leave_gate_estimate",
    "leave_gate_actual",
    "departure_time_estimate",
    "departure_time_actual",
    "departure_timezone",
    "arrival_date",
    "landing_time_estimate",
    "landing_time_actual",
    "arrive_gate_estimate",
    "arrive_gate_actual",
    "arrive_timezone",
    "link",
]

DETAIL_COLUMNS = [*DETAIL_FIELDS, "dt", "corp"]

DETAIL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in DETAIL_FIELDS]
    + [T.StructField("dt", T.DateType()), T.StructField("corp", T.StringType())]
)

DETAIL_UTC_COLUMNS = [
    "flight_no",
    "flight_type",
    "flight_company",
    "fly_distance",
    "departure_airport_code",
    "departure_city",
    "arrival_airport_code",
    "arrival_city",
    "leave_gate_estimate",
    "leave_gate_actual",
    "arrive_gate_estimate",
    "arrive_gate_actual",
    "link",
    "departure_time_actual_utc",
    "departure_time_estimate_utc",
    "arrive_time_actual_utc",
    "arrive_time_estimate_utc",
]

PLACE_COLUMNS = [
    "name",
    "place_id",
    "business_status",
    "address",
    "phone",
    "opening_hours",
    "rating",
    "rating_total",
    "longitude",
    "latitude",
    "map_url",
    "newest_review",
]


def carrier_rank(corp: Column | str = "corp", carriers=CARRIERS) -> Column:
    """0-based position of the carrier in ``carriers``; unknown carriers sort last."""
    c = F.col(corp) if isinstance(corp, str) else corp
    pos = F.array_position(F.array(*[F.lit(x) for x in carriers]), c)
    return F.when(pos > 0, pos - 1).otherwise(F.lit(len(carriers))).cast("int")


def sighting_order(carriers=CARRIERS) -> list[Column]:
    """Crawl order of sightings: day, carrier rank, crawl time, page, row.

    ``corp`` follows the rank so that carriers outside the list still get a
    total order.
    """
    return [
        F.col("dt").asc_nulls_first(),
        carrier_rank("corp", carriers).asc(),
        F.col("corp").asc_nulls_first(),
        F.col("query_date").asc_nulls_first(),
        F.col("page_offset").asc_nulls_first(),
        F.col("row_pos").asc_nulls_first(),
    ]
