"""The chance that a coming flight arrives late, learned from earlier flights.

A logistic regression on what is known before departure. Values are hashed into
a vector of fixed length, so no list of flight numbers or routes is collected.
The regularisation weighs as much as a fixed number of flights: a value seen
rarely says little, and one seen often counts in full, however large the table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clocks import clock_minutes

PLAN_COLUMNS = ("dt", "flight_type", "leave_gate_estimate", "departure_time_estimate")  # used beside those of flight_delays()
PRIOR_FLIGHTS = 20
LENGTH = 1 << 14


def _described(flights: DataFrame) -> DataFrame:
    """`flights` with what is known before departure, as text; nulls say nothing."""
    planned = F.coalesce(clock_minutes("departure_time_estimate"), clock_minutes("leave_gate_estimate"))
    return flights.withColumns(
        {
            "known_carrier": F.col("corp"),
            "known_number": F.concat("corp", F.lit(" "), "flight_no"),
            "known_route": F.concat("departure_airport_code", F.lit(" "), "arrival_airport_code"),
            "known_aircraft": F.col("flight_type"),
            "known_weekday": F.dayofweek("dt").cast("string"),
            "known_hour": F.floor(planned / 60).cast("string"),
        }
    )


def learn_lateness(flights: DataFrame) -> PipelineModel | None:
    """A model of `delayed`, from all flights where it is not null; None when there are none."""
    known = _described(flights.where(F.col("delayed").isNotNull())).withColumn("label", F.col("delayed").cast("double"))
    n = known.count()
    if n == 0:
        return None
    hasher = FeatureHasher(inputCols=[c for c in known.columns if c.startswith("known_")], outputCol="features", numFeatures=LENGTH)
    regression = LogisticRegression(family="binomial", regParam=PRIOR_FLIGHTS / n, standardization=False, maxIter=50)
    return PipelineModel([hasher, regression.fit(hasher.transform(known))])


def forecast_lateness(flights: DataFrame, model: PipelineModel | None) -> DataFrame:
    """`flights` with late_chance, from 0 to 1; null without a model."""
    if model is None:
        return flights.withColumn("late_chance", F.lit(None).cast("double"))
    return model.transform(_described(flights)).select(*flights.columns, vector_to_array("probability")[1].alias("late_chance"))


def forecast_error(forecasts: DataFrame, late_share: float | None) -> DataFrame:
    """Mean squared error of the forecasts and of giving each flight `late_share`, over the flights whose outcome is known."""
    late = F.col("delayed").cast("double")
    return forecasts.where("delayed is not null").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(F.pow(F.col("late_chance") - late, 2)).alias("forecast_error"),
        F.avg(F.pow(F.lit(late_share).cast("double") - late, 2)).alias("plain_error"),
    )
