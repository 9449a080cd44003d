"""Place jobs: flattened lookup responses, enriched requests, opening hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import hours as H
from tarmac.operators import places as P
from tarmac.plans.common import output_store
from tarmac.sources.tables import read_table


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "place_responses")


def place_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Stored place lookup responses flattened to twelve typed columns."""
    return P.place_flatten(_responses(spark, root))


def records_to_table(spark: SparkSession, root: str) -> DataFrame:
    """The review records inside stored place responses as rows."""
    return P.review_records(_responses(spark, root))


def place_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each lookup request with the details of its place, or its own name when there are none."""
    return P.place_enrich(read_table(spark, root, "place_requests"), P.place_flatten(_responses(spark, root)))


def range_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours covered by each distinct opening-time range of the stored weekday texts."""
    texts = P.range_texts(P.place_flatten(_responses(spark, root)))
    return texts.select("range_text", H.range_hours("range_text").alias("hours"))


def weekly_hours(spark: SparkSession, root: str) -> DataFrame:
    """Weekly opening hours of each stored place with weekday texts."""
    places = P.place_flatten(_responses(spark, root)).filter(F.col("opening_hours").isNotNull())
    return places.select("place_id", H.weekly_hours("opening_hours").alias("weekly_hours"))


def normalize_hours(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct saved opening-hours value as weekly hours, 0 when unusable."""
    vals = read_table(spark, root, "place_requests").select("op_time").distinct()
    return vals.select("op_time", H.normalize_hours("op_time").alias("op_hours"))


def places_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the place table: enriched requests plus weekly hours.

    Responses are parsed with a fixed schema; bodies that are not valid JSON
    are set aside in their own table.
    """
    store = output_store(spark, root, "places_refresh")
    responses = store.read("place_responses")
    store.replace("place_responses_invalid", responses.filter(~P.valid_json_object(F.col("body"))))
    enriched = P.place_enrich(store.read("place_requests"), P.place_flatten(responses))
    out = enriched.withColumn("op_hours", H.list_hours("opening_hours"))
    return store.replace("places", out)
