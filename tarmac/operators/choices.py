"""Delay figures that help to choose flights or to run them better: where delay
arises, what was known of a flight's risk beforehand, and missed connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.clocks import clock_minutes, wrapped_delay
from tarmac.operators.dedup import any_row_per_key
from tarmac.operators.delays import flight_delays
from tarmac.operators.details import drop_unfinished
from tarmac.operators.utc import attach_offsets, local_to_utc

MILESTONES = {
    "leave": ("leave_gate_estimate", "leave_gate_actual"),
    "take_off": ("departure_time_estimate", "departure_time_actual"),
    "landing": ("landing_time_estimate", "landing_time_actual"),
    "arrive": ("arrive_gate_estimate", "arrive_gate_actual"),
}


def delay_breakdown(details: DataFrame) -> DataFrame:
    """Mean minutes of delay that arise at the gate, taxiing out, in the air and
    taxiing in, per flight number, per carrier (null flight number) and overall
    (both null). Negative values are time made up.

    Flights that lack one of the four delays are left out.
    """
    times = [c for pair in MILESTONES.values() for c in pair]
    one = any_row_per_key(details.select("link", "corp", "flight_no", *times), ["link"])
    delays = one.select(
        "corp", "flight_no", *[wrapped_delay(clock_minutes(e), clock_minutes(a)).alias(m) for m, (e, a) in MILESTONES.items()]
    ).dropna(subset=list(MILESTONES))
    return delays.rollup("corp", "flight_no").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("leave").alias("avg_gate_min"),
        F.avg(F.col("take_off") - F.col("leave")).alias("avg_taxi_out_min"),
        F.avg(F.col("landing") - F.col("take_off")).alias("avg_air_min"),
        F.avg(F.col("arrive") - F.col("landing")).alias("avg_taxi_in_min"),
        F.avg("arrive").alias("avg_arrival_delay_min"),
    )


def past_delay_risk(delays: DataFrame, min_flights: int = 3, lag_days: int = 2) -> DataFrame:
    """Each flight's share of late arrivals as known on its departure day ``dt``.

    Known are flights that left at least ``lag_days`` earlier and have an arrival
    delay. The share comes from flights of the same number, or of the carrier
    where there are fewer than ``min_flights`` of them, or is null.

    Outcomes are first counted per day, so the running sums see one row per
    number (or carrier) and day, however many flights there are.
    """
    daily = delays.groupBy("corp", "flight_no", "dt").agg(
        F.count("arrival_delay_min").alias("n"), F.count_if("delayed").alias("late")
    )

    def before(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy(F.unix_date("dt")).rangeBetween(Window.unboundedPreceding, -lag_days)

    own = before("corp", "flight_no")
    by_number = daily.select(
        "corp", "flight_no", "dt", F.sum("n").over(own).alias("own_n"), F.sum("late").over(own).alias("own_late")
    )
    carrier = before("corp")
    by_carrier = (
        daily.groupBy("corp", "dt")
        .agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
        .select("corp", "dt", F.sum("n").over(carrier).alias("all_n"), F.sum("late").over(carrier).alias("all_late"))
    )
    known = by_number.join(by_carrier, ["corp", "dt"])
    basis = F.when(F.col("own_n") >= min_flights, "flight").when(F.col("all_n") >= min_flights, "carrier")
    n = F.when(F.col("basis") == "flight", F.col("own_n")).when(F.col("basis") == "carrier", F.col("all_n"))
    late = F.when(F.col("basis") == "flight", F.col("own_late")).otherwise(F.col("all_late"))
    return (
        delays.join(known, ["corp", "flight_no", "dt"], "left")
        .withColumn("basis", basis)
        .select("link", "corp", "flight_no", "dt", "basis", F.coalesce(n, F.lit(0)).alias("past_flights"), (late / n).alias("risk"), "delayed")
    )


def utc_minute(t: Column) -> Column:
    """Minutes since 1970 of a naive time, whatever the session's time zone."""
    return F.unix_date(t.cast("date")).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t)


def planned_flights(details: DataFrame, zones: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Finished flights, one row per link: flight_delays() with planned take-off and
    landing in UTC as ``takes_off`` and ``touches_down``, null where unknown."""
    local = ("departure_date", "departure_timezone", "arrival_date", "arrive_timezone", "departure_time_estimate", "landing_time_estimate")
    d = flight_delays(drop_unfinished(details), keep=(*local, *keep))
    d = attach_offsets(d, zones, "departure_airport_code", "departure_timezone", "dep_offset")
    d = attach_offsets(d, zones, "arrival_airport_code", "arrive_timezone", "arr_offset")
    takes_off = local_to_utc(F.col("departure_date"), F.col("departure_time_estimate"), F.col("dep_offset"))
    touches_down = local_to_utc(F.col("arrival_date"), F.col("landing_time_estimate"), F.col("arr_offset"))
    return d.withColumns({"takes_off": takes_off, "touches_down": touches_down}).drop(*local, "dep_offset", "arr_offset")


def scheduled_flights(details: DataFrame, zones: DataFrame) -> DataFrame:
    """Finished flights with both airports, planned take-off and landing (UTC minutes) and both delays."""
    return planned_flights(details, zones).select(
        F.col("departure_airport_code").alias("origin"),
        F.col("arrival_airport_code").alias("destination"),
        utc_minute(F.col("takes_off")).alias("leaves"),
        utc_minute(F.col("touches_down")).alias("lands"),
        F.col("departure_delay_min").alias("leaves_late"),
        F.col("arrival_delay_min").alias("lands_late"),
    ).dropna()


def connection_risk(flights: DataFrame, min_layover: int = 60, max_layover: int = 240) -> DataFrame:
    """How often a one-stop journey fails, per pair of routes that share an airport.

    Two flights connect when the planned layover is from ``min_layover`` to
    ``max_layover`` minutes; the connection is missed when the real one is
    shorter than ``min_layover``.

    Departures lie in time slots of ``max_layover`` minutes and arrivals look
    only into the two slots they can reach, so a busy airport is split by time.
    Flights with equal times (codeshares) are counted before the join.
    """
    if not 0 <= min_layover <= max_layover or max_layover == 0:
        raise ValueError("layovers must be 0 <= min_layover <= max_layover, and max_layover above 0")

    def slot(minute: Column) -> Column:
        return F.floor(minute / max_layover)

    first = (
        flights.groupBy(F.col("origin").alias("departure_airport_code"), F.col("destination").alias("via_airport_code"), "lands", "lands_late")
        .agg(F.count(F.lit(1)).alias("first_flights"))
        .withColumn("slot", F.explode(F.sequence(slot(F.col("lands") + min_layover), slot(F.col("lands") + max_layover))))
    )
    second = (
        flights.groupBy(F.col("origin").alias("via_airport_code"), F.col("destination").alias("arrival_airport_code"), "leaves", "leaves_late")
        .agg(F.count(F.lit(1)).alias("second_flights"))
        .withColumn("slot", slot(F.col("leaves")))
    )
    layover = F.col("leaves") - F.col("lands")
    pairs = F.col("first_flights") * F.col("second_flights")
    missed = layover + F.col("leaves_late") - F.col("lands_late") < min_layover
    return (
        first.join(second, ["via_airport_code", "slot"])
        .where(layover.between(min_layover, max_layover) & (F.col("departure_airport_code") != F.col("arrival_airport_code")))
        .groupBy("departure_airport_code", "via_airport_code", "arrival_airport_code")
        .agg(F.sum(pairs).alias("connections"), F.sum(F.when(missed, pairs).otherwise(0)).alias("missed"))
        .withColumn("missed_rate", F.col("missed") / F.col("connections"))
    )
