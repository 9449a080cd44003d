"""The timetable over time, and hours in which an airport ran late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.choices import utc_minute
from tarmac.operators.dedup import any_row_per_key

SCHEDULE = ["departure_airport_code", "arrival_airport_code", "flight_type", "departure_time_estimate"]


def schedule_history(details: DataFrame) -> DataFrame:
    """From when to when each flight number kept its route, aircraft and take-off time.

    One row per unbroken period: corp, flight_no, valid_from, valid_to (null for the
    last period), the schedule and its flown days. Days without a flight do not end a
    period, so every day from the first flight on lies in exactly one. With several
    flights on a day the one with the smallest link counts.

    Flights are reduced to one row per number and day before the window, whose size
    follows the calendar and not the data.
    """
    one = any_row_per_key(details.select("link", "corp", "flight_no", "dt", *SCHEDULE), ["link"])
    daily = one.groupBy("corp", "flight_no", "dt").agg(F.min_by(F.struct(*SCHEDULE), "link").alias("schedule"))
    by_day = Window.partitionBy("corp", "flight_no").orderBy("dt")
    changed = (~F.col("schedule").eqNullSafe(F.lag("schedule").over(by_day))).cast("int")
    periods = (
        daily.withColumn("changed", changed)
        .withColumn("period", F.sum("changed").over(by_day))
        .groupBy("corp", "flight_no", "period")
        .agg(F.min("dt").alias("valid_from"), F.min("schedule").alias("schedule"), F.count(F.lit(1)).alias("days"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("corp", "flight_no").orderBy("valid_from"))
    return periods.select("corp", "flight_no", "valid_from", F.date_sub(following, 1).alias("valid_to"), "schedule.*", "days")


def schedules_on(history: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (corp, flight_no, day, ...) with the schedule that was valid on each day; null before the first flight."""
    valid = history.select(F.col("corp").alias("__corp"), F.col("flight_no").alias("__no"), "valid_from", "valid_to", *SCHEDULE)
    during = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to")))
    same = (asked["corp"] == F.col("__corp")) & (asked["flight_no"] == F.col("__no"))
    return asked.join(valid, same & during, "left").select(*asked.columns, *SCHEDULE)


def disruption_episodes(flights: DataFrame, min_late: int = 2, threshold_min: int = 15) -> DataFrame:
    """Unbroken runs of hours in which many flights at an airport ran late.

    ``flights`` comes from planned_flights(). Each is a movement at its departure and at
    its arrival airport, in the UTC hour it was planned for; one without airport, time
    or delay there is left out. An hour is disrupted when at least ``min_late`` movements
    and half of them all are ``threshold_min`` minutes late or more. Any other hour
    ends the episode.
    """
    ends = F.array(
        F.struct(F.col("departure_airport_code").alias("airport_code"), F.col("takes_off").alias("planned"), F.col("departure_delay_min").alias("delay")),
        F.struct(F.col("arrival_airport_code").alias("airport_code"), F.col("touches_down").alias("planned"), F.col("arrival_delay_min").alias("delay")),
    )
    hours = (
        flights.select(F.inline(ends)).dropna()
        .groupBy("airport_code", F.floor(utc_minute(F.col("planned")) / 60).alias("hour"))
        .agg(F.count(F.lit(1)).alias("movements"), F.count_if(F.col("delay") >= threshold_min).alias("late"))
        .where((F.col("late") >= min_late) & (2 * F.col("late") >= F.col("movements")))
    )
    # Hours of one run differ from their row number by the same amount.
    run = F.col("hour") - F.row_number().over(Window.partitionBy("airport_code").orderBy("hour"))

    def moment(hour):
        return F.timestamp_add("HOUR", hour.cast("int"), F.lit("1970-01-01").cast("timestamp_ntz"))

    return (
        hours.withColumn("run", run)
        .groupBy("airport_code", "run")
        .agg(moment(F.min("hour")).alias("start_utc"), moment(F.max("hour") + 1).alias("end_utc"), F.sum("movements").alias("movements"), F.sum("late").alias("late_movements"))
        .drop("run")
    )
