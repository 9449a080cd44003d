"""Delay minutes per flight and late-arrival rates.

A flight's delay is actual minus estimated clock time, preferring gate times
when both are present and runway times otherwise. A flight is late when it
arrives at least ``threshold_min`` minutes after its estimate. Flights
without an arrival delay are left out of every rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.clocks import clock_minutes, wrapped_delay
from tarmac.operators.dedup import any_row_per_key

DEFAULT_THRESHOLD_MIN = 15


def _pair_delay(estimate: str, actual: str):
    e, a = clock_minutes(estimate), clock_minutes(actual)
    return F.when(e.isNotNull() & a.isNotNull(), wrapped_delay(e, a))


# The detail columns a delay needs; the rest of a detail row is never read.
DELAY_INPUT_COLUMNS = [
    "link",
    "corp",
    "flight_no",
    "departure_airport_code",
    "arrival_airport_code",
    "leave_gate_estimate",
    "leave_gate_actual",
    "departure_time_estimate",
    "departure_time_actual",
    "landing_time_estimate",
    "landing_time_actual",
    "arrive_gate_estimate",
    "arrive_gate_actual",
]


def flight_delay_inputs(details: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns that flight_delays() reads when it carries ``keep`` along."""
    return details.select(*DELAY_INPUT_COLUMNS, *(c for c in keep if c not in DELAY_INPUT_COLUMNS))


def flight_delays(
    details: DataFrame,
    threshold_min: int = DEFAULT_THRESHOLD_MIN,
    one_row_per_link: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per link: departure and arrival delay in minutes and the late flag.

    The row of a link with several detail rows is chosen among the projected
    delay columns (then ``keep``), so the scan reads only those.
    ``one_row_per_link`` skips the choice when the input already has one row
    per link; ``keep`` carries further detail columns into the result.
    """
    cols = flight_delay_inputs(details, keep)
    one = cols if one_row_per_link else any_row_per_key(cols, ["link"])
    dep = F.coalesce(
        _pair_delay("leave_gate_estimate", "leave_gate_actual"),
        _pair_delay("departure_time_estimate", "departure_time_actual"),
    )
    arr = F.coalesce(
        _pair_delay("arrive_gate_estimate", "arrive_gate_actual"),
        _pair_delay("landing_time_estimate", "landing_time_actual"),
    )
    return one.select(
        "link",
        "corp",
        "flight_no",
        "departure_airport_code",
        "arrival_airport_code",
        dep.alias("departure_delay_min"),
        arr.alias("arrival_delay_min"),
        *[F.col(c) for c in keep],
    ).withColumn(
        "delayed",
        F.when(
            F.col("arrival_delay_min").isNotNull(),
            F.col("arrival_delay_min") >= F.lit(threshold_min),
        ),
    )


def _counted(delays: DataFrame) -> DataFrame:
    return delays.filter(F.col("arrival_delay_min").isNotNull())


def _rate_aggs():
    flights = F.count(F.lit(1)).cast("bigint")
    late = F.count_if(F.col("delayed")).cast("bigint")
    return flights, late


def delay_rate_by_carrier(delays: DataFrame) -> DataFrame:
    """One row per carrier plus an overall row with a null carrier.

    ``rollup`` computes both levels in one aggregation pass with map-side
    partial aggregation.
    """
    flights, late = _rate_aggs()
    return (
        _counted(delays)
        .rollup("corp")
        .agg(
            flights.alias("flights"),
            late.alias("delayed_flights"),
            F.avg("arrival_delay_min").cast("double").alias("avg_arrival_delay_min"),
        )
        .withColumn("delay_rate", F.col("delayed_flights") / F.col("flights"))
        .select("corp", "flights", "delayed_flights", "delay_rate", "avg_arrival_delay_min")
    )


def delay_rate_by_flight(delays: DataFrame) -> DataFrame:
    """Per (carrier, flight number) counts and rate, ranked within the carrier
    with the worst flight first and ties sharing a rank.

    The ranking window runs over the aggregate (one row per flight number),
    whose size is bounded by the carriers' flight-number space, not by data
    volume.
    """
    flights, late = _rate_aggs()
    agg = (
        _counted(delays)
        .groupBy("corp", "flight_no")
        .agg(flights.alias("flights"), late.alias("delayed_flights"))
        .withColumn("delay_rate", F.col("delayed_flights") / F.col("flights"))
    )
    w = Window.partitionBy("corp").orderBy(F.col("delay_rate").desc())
    return agg.withColumn("rate_rank", F.rank().over(w).cast("int")).select(
        "corp", "flight_no", "flights", "delayed_flights", "delay_rate", "rate_rank"
    )


ROUTE_KEYS = ["departure_airport_code", "arrival_airport_code"]


def delay_rate_by_route(delays: DataFrame) -> DataFrame:
    """Per directed route and carrier, beside the route's all-carrier rate.

    The route totals are window sums over the per-carrier aggregate, so the
    facts are aggregated once and only a handful of rows per route meet in
    the window.
    """
    flights, late = _rate_aggs()
    agg = (
        _counted(delays)
        .groupBy(*ROUTE_KEYS, "corp")
        .agg(flights.alias("flights"), late.alias("delayed_flights"))
    )
    w = Window.partitionBy(*ROUTE_KEYS)
    return (
        agg.withColumn("delay_rate", F.col("delayed_flights") / F.col("flights"))
        .withColumn("route_flights", F.sum("flights").over(w).cast("bigint"))
        .withColumn("route_delayed_flights", F.sum("delayed_flights").over(w).cast("bigint"))
        .withColumn("route_delay_rate", F.col("route_delayed_flights") / F.col("route_flights"))
        .select(
            *ROUTE_KEYS,
            "corp",
            "flights",
            "delayed_flights",
            "delay_rate",
            "route_flights",
            "route_delayed_flights",
            "route_delay_rate",
        )
    )


def delay_risk_top_k(
    delays: DataFrame,
    by: list[str],
    candidate: list[str],
    k: int = 3,
    min_flights: int = 3,
    worst: bool = False,
) -> DataFrame:
    """The k lowest-risk (or, with ``worst``, highest-risk) candidates per group.

    Candidates need ``min_flights`` counted flights. Ties on the rate are broken
    by the candidate columns in ascending order. The top-k is a
    ``row_number() <= k`` window, which Spark plans with a partial group limit
    before the shuffle.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    flights, late = _rate_aggs()
    agg = (
        _counted(delays)
        .groupBy(*by, *candidate)
        .agg(flights.alias("flights"), late.alias("delayed_flights"))
        .filter(F.col("flights") >= F.lit(min_flights))
        .withColumn("delay_rate", F.col("delayed_flights") / F.col("flights"))
    )
    rate = F.col("delay_rate").desc() if worst else F.col("delay_rate").asc()
    extra = [F.col(c).asc() for c in candidate if c not in by]
    w = Window.partitionBy(*by).orderBy(rate, *extra)
    return (
        agg.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= F.lit(k))
        .select(*by, "rank", *[c for c in candidate if c not in by], "flights", "delay_rate")
    )


def delay_rate_by_departure_hour(delays: DataFrame) -> DataFrame:
    """Late-arrival share per carrier and scheduled (estimated) local take-off
    hour, 0-23; flights without a valid estimate clock are left out.

    Needs ``departure_time_estimate`` carried through :func:`flight_delays`.
    """
    flights, late = _rate_aggs()
    hour = (clock_minutes("departure_time_estimate") / F.lit(60)).cast("int")
    return (
        _counted(delays)
        .withColumn("departure_hour", hour)
        .filter(F.col("departure_hour").isNotNull())
        .groupBy("corp", "departure_hour")
        .agg(flights.alias("flights"), late.alias("delayed_flights"))
        .withColumn("delay_rate", F.col("delayed_flights") / F.col("flights"))
    )


def delay_rate_by_week(delays: DataFrame, by: tuple[str, ...] = ("corp",)) -> DataFrame:
    """Late-arrival share per ``by`` group (the carrier by default) and week
    (weeks start on Monday) of the departure day ``dt`` carried through
    :func:`flight_delays`."""
    flights, late = _rate_aggs()
    return (
        _counted(delays)
        .withColumn("week_start", F.date_trunc("week", F.col("dt")).cast("date"))
        .groupBy(*by, "week_start")
        .agg(flights.alias("flights"), late.alias("delayed_flights"))
        .withColumn("delay_rate", F.col("delayed_flights") / F.col("flights"))
    )
