"""Delay analysis jobs: per-flight delays and late-arrival rates."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import choices, forecast, journeys, summaries, timetable
from tarmac.operators import delays as D
from tarmac.operators.dedup import any_row_per_key, keep_first
from tarmac.operators.details import drop_unfinished
from tarmac.plans.common import as_date, output_store
from tarmac.schemas import CARRIERS, sighting_order
from tarmac.session import path_exists
from tarmac.sources.partitions import partition_publish
from tarmac.sources.tables import read_table


def _delays(spark: SparkSession, root: str, threshold_min: int = D.DEFAULT_THRESHOLD_MIN) -> DataFrame:
    return D.flight_delays(read_table(spark, root, "flight_details"), threshold_min)


def flight_delays(spark: SparkSession, root: str, threshold_min: int = D.DEFAULT_THRESHOLD_MIN) -> DataFrame:
    """Departure and arrival delay of every stored flight, and the late flag."""
    return _delays(spark, root, threshold_min)


def delay_rate_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Share of stored flights arriving at least 15 minutes late, per carrier and overall."""
    return D.delay_rate_by_carrier(_delays(spark, root))


def delay_rate_by_flight(spark: SparkSession, root: str) -> DataFrame:
    """Late-arrival share per carrier and flight number, ranked worst first within the carrier."""
    return D.delay_rate_by_flight(_delays(spark, root))


def delay_rate_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Late-arrival share per directed route and carrier, beside the route's all-carrier share."""
    return D.delay_rate_by_route(_delays(spark, root))


def delay_risk_top_k_route(spark: SparkSession, root: str, k: int = 3, min_flights: int = 3) -> DataFrame:
    """For travellers: the lowest-risk flight numbers on each directed route."""
    return D.delay_risk_top_k(
        _delays(spark, root), by=D.ROUTE_KEYS, candidate=["corp", "flight_no"], k=k, min_flights=min_flights
    )


def delay_risk_top_k_carrier(spark: SparkSession, root: str, k: int = 3, min_flights: int = 3) -> DataFrame:
    """For operators: the highest-risk flight numbers of each carrier."""
    return D.delay_risk_top_k(
        _delays(spark, root), by=["corp"], candidate=["flight_no"], k=k, min_flights=min_flights, worst=True
    )


def sighted_flight_delays(
    polls: DataFrame, details: DataFrame, threshold_min: int = D.DEFAULT_THRESHOLD_MIN, carriers=CARRIERS
) -> DataFrame:
    """Delays of the sighted flights that have finished details, with the
    carrier taken from the flight's first sighting."""
    first = keep_first(polls.filter(F.col("link").isNotNull()), ["link"], sighting_order(carriers))
    # The detail's own carrier is replaced by the sighting's, so it takes no part in the row choice.
    needed = [c for c in D.DELAY_INPUT_COLUMNS if c != "corp"]
    done = any_row_per_key(drop_unfinished(details).select(*needed), ["link"])
    joined = done.join(first.select("link", "corp"), "link")
    return D.flight_delays(joined, threshold_min, one_row_per_link=True)


def carrier_delay_report(spark: SparkSession, root: str, threshold_min: int = D.DEFAULT_THRESHOLD_MIN) -> DataFrame:
    """End to end: each carrier's late-arrival rate from stored sightings and details."""
    polls = read_table(spark, root, "poll_rows")
    details = read_table(spark, root, "flight_details")
    return D.delay_rate_by_carrier(sighted_flight_delays(polls, details, threshold_min))


def delay_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Late-arrival share per carrier by scheduled local take-off hour, to see
    whether later departures run later."""
    details = read_table(spark, root, "flight_details")
    return D.delay_rate_by_departure_hour(D.flight_delays(details, keep=("departure_time_estimate",)))


def carrier_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """Late-arrival share per carrier and departure week, to follow punctuality over time."""
    details = read_table(spark, root, "flight_details")
    return D.delay_rate_by_week(D.flight_delays(details, keep=("dt",)))


def route_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """Late-arrival share per directed route and departure week, to see which routes are getting worse."""
    details = read_table(spark, root, "flight_details")
    return D.delay_rate_by_week(D.flight_delays(details, keep=("dt",)), by=tuple(D.ROUTE_KEYS))


def delay_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """For operators: mean delay at the gate, taxiing and in the air, per flight number, carrier and overall."""
    return choices.delay_breakdown(read_table(spark, root, "flight_details"))


def past_delay_risk(spark: SparkSession, root: str, min_flights: int = 3) -> DataFrame:
    """Each flight's delay risk as known on its departure day, beside its real outcome."""
    details = read_table(spark, root, "flight_details")
    return choices.past_delay_risk(D.flight_delays(details, keep=("dt",)), min_flights)


def connection_risk(spark: SparkSession, root: str, min_layover: int = 60, max_layover: int = 240) -> DataFrame:
    """For travellers: how often a late first flight breaks a one-stop journey."""
    flights = choices.scheduled_flights(read_table(spark, root, "flight_details"), read_table(spark, root, "zone_offsets"))
    return choices.connection_risk(flights, min_layover, max_layover)


def schedule_history(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each flight number kept its route, aircraft and take-off time."""
    return timetable.schedule_history(read_table(spark, root, "flight_details"))


def disruption_episodes(spark: SparkSession, root: str, min_late: int = 2) -> DataFrame:
    """For operators: unbroken stretches of hours in which many flights at an airport ran late."""
    flights = choices.planned_flights(read_table(spark, root, "flight_details"), read_table(spark, root, "zone_offsets"))
    return timetable.disruption_episodes(flights, min_late)


def journey_search(spark: SparkSession, root: str, max_flights: int = 3, min_layover: int = 60, max_layover: int = 240) -> DataFrame:
    """For travellers: the journey of up to three flights that is least likely to run late, per day and pair of airports."""
    store = output_store(spark, root, "journey_search")
    details = store.read("flight_details")
    # Written once, since the search goes back to the flights for each leg.
    flights = store.replace("planned_flights", choices.planned_flights(details, store.read("zone_offsets"), keep=("dt",)))
    return journeys.journey_search(flights, D.delay_rate_by_flight(D.flight_delays(details)), max_flights, min_layover, max_layover)


def summarize_days(details: DataFrame, path: str) -> None:
    """Write one delay summary per day and carrier under ``path``, replacing those of the days in ``details``."""
    partition_publish(summaries.daily_delay_summaries(D.flight_delays(details, keep=("dt",))), path)


def period_quantiles(spark: SparkSession, path: str, from_day, to_day) -> DataFrame:
    """How late typical, bad and very bad flights arrived from one day to another, from the stored summaries alone."""
    return summaries.delay_quantiles(spark.read.parquet(path).where(F.col("dt").between(as_date(from_day), as_date(to_day))))


def delay_quantiles(spark: SparkSession, root: str, from_day="2025-09-01", to_day="2025-09-30") -> DataFrame:
    """For operators and insurers: arrival delay quantiles per carrier and overall in a period."""
    path = f"{output_store(spark, root, 'delay_quantiles').root}/daily"
    summarize_days(read_table(spark, root, "flight_details"), path)
    return period_quantiles(spark, path, from_day, to_day)


def learn_forecast(details: DataFrame, path: str) -> None:
    """Store under ``path``, a new folder, what the flights in ``details`` tell about lateness; nothing when no outcome is known."""
    model = forecast.learn_lateness(D.flight_delays(details, keep=forecast.PLAN_COLUMNS))
    if model is not None:
        model.save(path)


def stored_forecast(details: DataFrame, path: str) -> DataFrame:
    """The chance that each flight in ``details`` arrives late, by what was stored under ``path``."""
    model = PipelineModel.load(path) if path_exists(details.sparkSession, path) else None
    flights = D.flight_delays(details, keep=forecast.PLAN_COLUMNS)
    return forecast.forecast_lateness(flights, model).select("link", "corp", "flight_no", "dt", "late_chance", "delayed")


def delay_forecast(spark: SparkSession, root: str, from_day="2025-10-15") -> DataFrame:
    """For travellers and insurers: the chance that each flight from a day on arrives late, learned from flights
    at least two days older. The table forecast_error beside the forecasts compares them with the plain late share."""
    store = output_store(spark, root, "delay_forecast")
    # One row per link over all days, so that a flight is either known or forecast.
    details = store.replace("details", any_row_per_key(D.flight_delay_inputs(store.read("flight_details"), forecast.PLAN_COLUMNS), ["link"]))
    known = details.where(F.col("dt") <= F.date_sub(as_date(from_day), 2))
    learn_forecast(known, f"{store.root}/model")
    forecasts = store.replace("forecasts", stored_forecast(details.where(F.col("dt") >= as_date(from_day)), f"{store.root}/model"))
    late_share = D.flight_delays(known).agg(F.avg(F.col("delayed").cast("double"))).first()[0]
    store.replace("forecast_error", forecast.forecast_error(forecasts, late_share))
    return forecasts
