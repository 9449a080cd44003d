"""Journeys of several flights that are least likely to run late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.choices import utc_minute


def journey_search(flights: DataFrame, rates: DataFrame, max_flights: int = 3, min_layover: int = 60, max_layover: int = 240) -> DataFrame:
    """The best journey of up to ``max_flights`` flights per day and pair of airports.

    ``flights`` comes from planned_flights() with dt, ``rates`` from
    delay_rate_by_flight(). The risk is the chance that any flight is late. Of equal
    risks (to nine decimals) the earlier arrival wins, then fewer flights, then the
    smaller links. No airport occurs twice.

    The search adds one flight at a time. Of partial journeys that passed the same
    airports and end with the same flight only the best goes on, as all that can follow
    is the same for each. Departures lie in time slots, of which a connection looks
    into the two it can reach.
    """
    if max_flights < 1 or not 0 <= min_layover <= max_layover or max_layover == 0:
        raise ValueError("needs max_flights of 1 or more, and 0 <= min_layover <= max_layover, above 0")

    def slot(minute: Column) -> Column:
        return F.floor(minute / max_layover)

    legs = (
        flights.join(rates.select("corp", "flight_no", "delay_rate"), ["corp", "flight_no"])
        .select(
            "dt", "link", F.col("departure_airport_code").alias("origin"), F.col("arrival_airport_code").alias("destination"),
            "takes_off", "touches_down", utc_minute(F.col("takes_off")).alias("leaves"), utc_minute(F.col("touches_down")).alias("lands"),
            (1 - F.col("delay_rate")).alias("on_time"),
        )
        .dropna()
        .where("origin != destination")
    )
    reached = legs.select("dt", F.array("origin", "destination").alias("path"), F.array("link").alias("links"), "takes_off", "touches_down", "lands", "on_time")
    following = legs.select("link", "origin", "destination", F.col("touches_down").alias("next_down"), "leaves", F.col("lands").alias("next_lands"), F.col("on_time").alias("next_on_time"), slot(F.col("leaves")).alias("slot"))
    found = reached
    for _ in range(max_flights - 1):
        waiting = reached.withColumn("origin", F.element_at("path", -1)).withColumn(
            "slot", F.explode(F.sequence(slot(F.col("lands") + min_layover), slot(F.col("lands") + max_layover)))
        )
        longer = (
            waiting.join(following, ["origin", "slot"])
            .where((F.col("leaves") - F.col("lands")).between(min_layover, max_layover) & ~F.array_contains("path", F.col("destination")))
            .select(
                "dt", F.array_append("path", F.col("destination")).alias("path"), F.array_append("links", F.col("link")).alias("links"), "takes_off",
                F.col("next_down").alias("touches_down"), F.col("next_lands").alias("lands"), (F.col("on_time") * F.col("next_on_time")).alias("on_time"),
            )
        )
        # Risks that differ by rounding errors only are equal.
        best = F.min_by(F.struct("links", "takes_off", "touches_down", "lands", "on_time"), F.struct(F.round(1 - F.col("on_time"), 12), "links"))
        reached = longer.groupBy("dt", "path", F.element_at("links", -1).alias("last")).agg(best.alias("best")).select("dt", "path", "best.*")
        found = found.unionByName(reached)
    risk = 1 - F.col("on_time")
    rank = F.struct(F.round(risk, 9), "touches_down", F.size("links"), "links")
    return (
        found.groupBy("dt", F.element_at("path", 1).alias("departure_airport_code"), F.element_at("path", -1).alias("arrival_airport_code"))
        .agg(F.min_by(F.struct(F.size("links").alias("flights"), "links", F.col("takes_off").alias("departure_time_utc"), F.col("touches_down").alias("arrive_time_utc"), risk.alias("risk")), rank).alias("best"))
        .select("dt", "departure_airport_code", "arrival_airport_code", "best.*")
    )
