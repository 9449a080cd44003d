"""Local site times to UTC through a fixed-offset zone table.

Zone abbreviations are never handed to Spark's time-zone parser: it reads
'CST' as Chicago and rejects 'HKT'. An abbreviation already says whether
daylight time applies, so a table of fixed offsets (with per-airport
overrides for ambiguous abbreviations) maps it to minutes east of UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clocks import CLOCK_PATTERN, clock_minutes
from tarmac.functions.dates import parse_chinese_date
from tarmac.operators.dedup import any_row_per_key
from tarmac.operators.details import drop_unfinished

# A numeric zone such as '+07' or '-0930'.
NUMERIC_ZONE = r"^([+-])([0-9]{2})([0-9]{2})?\z"


def numeric_zone_offset(zone: Column) -> Column:
    """Minutes east of UTC of a numeric zone such as '+07' or '-0930', else null."""
    sign = F.when(F.regexp_extract(zone, NUMERIC_ZONE, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.regexp_extract(zone, NUMERIC_ZONE, 2).cast("int")
    mm = F.coalesce(F.nullif(F.regexp_extract(zone, NUMERIC_ZONE, 3), F.lit("")).cast("int"), F.lit(0))
    return F.when(zone.rlike(NUMERIC_ZONE), sign * (hh * 60 + mm)).cast("int")


def attach_offsets(pairs: DataFrame, zones: DataFrame, airport_col: str, zone_col: str, out: str) -> DataFrame:
    """Add ``out`` = UTC offset in minutes of ``zone_col`` shown at ``airport_col``.

    Airport-specific zone rows win, then the default row of the abbreviation
    (null airport), then a numeric zone; otherwise null. Matching is exact.
    """
    z = zones.select("abbr", "airport_code", "offset_min")
    z = z.dropDuplicates(["abbr", "airport_code"])
    specific = z.filter(F.col("airport_code").isNotNull()).select(
        F.col("abbr").alias("__sa"), F.col("airport_code").alias("__sc"), F.col("offset_min").alias("__so")
    )
    default = z.filter(F.col("airport_code").isNull()).select(
        F.col("abbr").alias("__da"), F.col("offset_min").alias("__do")
    )
    j = pairs.join(
        specific,
        (pairs[zone_col] == specific["__sa"]) & (pairs[airport_col] == specific["__sc"]),
        "left",
    )
    j = j.join(default, j[zone_col] == default["__da"], "left")
    return j.withColumn(
        out, F.coalesce(F.col("__so"), F.col("__do"), numeric_zone_offset(F.col(zone_col))).cast("int")
    ).drop("__sa", "__sc", "__so", "__da", "__do")


def local_to_utc(date_text: Column, clock: Column, offset_min: Column) -> Column:
    """UTC time to the minute of a local date text and clock at an offset;
    null when the date, the clock or the offset is missing or invalid."""
    day = parse_chinese_date(date_text)
    m = clock_minutes(clock)
    local = F.timestamp_add("MINUTE", m, day.cast("timestamp_ntz"))
    ok = day.isNotNull() & m.isNotNull() & offset_min.isNotNull() & clock.rlike(CLOCK_PATTERN)
    return F.when(ok, F.timestamp_add("MINUTE", -offset_min, local))


def flights_utc(details: DataFrame, zones: DataFrame) -> DataFrame:
    """Finished flights, one row per link, with take-off and landing in UTC.

    Estimate and actual share the page's date; gate times stay local text.
    """
    d = any_row_per_key(drop_unfinished(details), ["link"])
    d = attach_offsets(d, zones, "departure_airport_code", "departure_timezone", "__dep_off")
    d = attach_offsets(d, zones, "arrival_airport_code", "arrive_timezone", "__arr_off")
    dep, arr = F.col("__dep_off"), F.col("__arr_off")
    return d.select(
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
        local_to_utc(F.col("departure_date"), F.col("departure_time_actual"), dep).alias("departure_time_actual_utc"),
        local_to_utc(F.col("departure_date"), F.col("departure_time_estimate"), dep).alias(
            "departure_time_estimate_utc"
        ),
        local_to_utc(F.col("arrival_date"), F.col("landing_time_actual"), arr).alias("arrive_time_actual_utc"),
        local_to_utc(F.col("arrival_date"), F.col("landing_time_estimate"), arr).alias("arrive_time_estimate_utc"),
    )


# A link's planned take-off in UTC: .../history/20251005/0810Z/...
PLANNED_UTC = r"/history/([0-9]{8})/([0-9]{2})([0-9]{2})Z/"
LEAST_OFFSET, MOST_OFFSET = -720, 840


def seen_offsets(details: DataFrame) -> DataFrame:
    """UTC offsets that flights show, by departure airport and zone.

    A flight's offset is its planned local take-off minus the planned UTC time in its
    link, to the nearest quarter of an hour. Returns airport_code, zone, flights, the
    most frequent offset (of equally frequent ones the smallest) as seen_offset_min, and
    agreeing, the number of flights with it. Flights without a valid offset do not count.
    """
    one = any_row_per_key(details.select("link", "departure_airport_code", "departure_timezone", "departure_date", "departure_time_estimate"), ["link"])
    clock = F.concat_ws(":", F.regexp_extract("link", PLANNED_UTC, 2), F.regexp_extract("link", PLANNED_UTC, 3))
    utc_day = F.try_to_date(F.nullif(F.regexp_extract("link", PLANNED_UTC, 1), F.lit("")), "yyyyMMdd")
    days = F.datediff(parse_chinese_date("departure_date"), utc_day)
    minutes = days * 1440 + clock_minutes("departure_time_estimate") - clock_minutes(clock)
    offset = (F.round(minutes / 15) * 15).cast("int")
    counted = (
        one.select(F.col("departure_airport_code").alias("airport_code"), F.col("departure_timezone").alias("zone"), offset.alias("offset"))
        .where(F.col("offset").between(LEAST_OFFSET, MOST_OFFSET))
        .groupBy("airport_code", "zone", "offset")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    most = F.struct("n", -F.col("offset"))
    return counted.groupBy("airport_code", "zone").agg(F.max_by("offset", most).alias("seen_offset_min"), F.sum("n").alias("flights"), F.max("n").alias("agreeing"))


def infer_zones(known: DataFrame, details: DataFrame) -> DataFrame:
    """Each (airport_code, zone, offset_min) of ``known`` beside the offset that flights show there."""
    seen = seen_offsets(details).withColumnsRenamed({"airport_code": "__code", "zone": "__zone"})
    same = F.col("airport_code").eqNullSafe(F.col("__code")) & (F.col("zone") == F.col("__zone"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("flights", "agreeing")]
    return known.join(seen, same, "left").select("airport_code", "zone", F.col("offset_min").alias("known_offset_min"), "seen_offset_min", *counts)
