"""Place lookups: stored JSON responses flattened, joined to requests, and
weekly opening hours."""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.hours import CLOSED, OPEN_24H, day_spec, range_pieces
from tarmac.operators.dedup import any_row_per_key
from tarmac.schemas import PLACE_COLUMNS

RESPONSE_SCHEMA = (
    "result STRUCT<name: STRING, business_status: STRING, formatted_address: STRING, "
    "adr_address: STRING, formatted_phone_number: STRING, "
    "opening_hours: STRUCT<weekday_text: ARRAY<STRING>>, rating: DOUBLE, "
    "user_ratings_total: BIGINT, geometry: STRUCT<location: STRUCT<lat: DOUBLE, lng: DOUBLE>>, "
    "url: STRING, reviews: ARRAY<STRUCT<time: BIGINT, rating: BIGINT, text: STRING>>>"
)

# Place IDs that mean "no place was found".
MISSING_PLACE_IDS = ("", "nan")


@F.pandas_udf(T.StringType())
def unescape_html(s: pd.Series) -> pd.Series:
    """Decode HTML entities (Arrow-batched; used only for address fallbacks)."""
    return s.map(lambda v: None if v is None else _html.unescape(v))


def valid_json_object(body: Column) -> Column:
    """True when the text is a JSON object (truncated bodies are not)."""
    return F.json_object_keys(body).isNotNull()


def parse_responses(responses: DataFrame) -> DataFrame:
    """(place_id, r) for bodies that are a JSON object holding a 'result'
    object, one body per place_id."""
    parsed = responses.select(
        "place_id", "body", F.from_json("body", RESPONSE_SCHEMA).alias("doc")
    ).filter(valid_json_object(F.col("body")) & F.col("doc.result").isNotNull())
    one = any_row_per_key(parsed.select("place_id", "body"), ["place_id"])
    return one.select("place_id", F.from_json("body", RESPONSE_SCHEMA)["result"].alias("r"))


def _address(r: Column) -> Column:
    formatted = F.nullif(r["formatted_address"], F.lit(""))
    # Spark runs Python functions for every row, whatever stands around them, so only fallbacks get a text.
    adr = F.when(formatted.isNull(), F.regexp_replace(r["adr_address"], r"<[^>]*>", ""))
    return F.coalesce(formatted, unescape_html(adr))


def place_flatten(responses: DataFrame) -> DataFrame:
    """Twelve typed place columns per place_id."""
    p = parse_responses(responses)
    r = F.col("r")
    newest = F.array_max(F.transform(r["reviews"], lambda x: x["time"]))
    return p.select(
        r["name"].alias("name"),
        "place_id",
        r["business_status"].alias("business_status"),
        _address(r).alias("address"),
        F.replace(r["formatted_phone_number"], F.lit(" "), F.lit("")).alias("phone"),
        r["opening_hours"]["weekday_text"].alias("opening_hours"),
        r["rating"].alias("rating"),
        r["user_ratings_total"].alias("rating_total"),
        r["geometry"]["location"]["lng"].alias("longitude"),
        r["geometry"]["location"]["lat"].alias("latitude"),
        r["url"].alias("map_url"),
        F.date_from_unix_date(F.floor(newest / F.lit(86400)).cast("int")).alias("newest_review"),
    )


def review_records(responses: DataFrame) -> DataFrame:
    """One row per review record with its position; missing keys are null."""
    p = parse_responses(responses)
    return p.select("place_id", F.posexplode(F.col("r")["reviews"]).alias("pos", "rec")).select(
        "place_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("rec")["time"].alias("time"),
        F.col("rec")["rating"].alias("rating"),
        F.col("rec")["text"].alias("text"),
    )


def positional_records(batches: DataFrame, records: str, columns: list[str]) -> DataFrame:
    """One row per record of an array of arrays, named by position: the first value goes
    to the first of ``columns``. Missing values are null, surplus ones are left out; the
    other columns of ``batches`` stay."""
    rows = batches.withColumn("__record", F.explode(records)).drop(records)
    return rows.select(*[c for c in rows.columns if c != "__record"], *(F.get("__record", F.lit(i)).alias(c) for i, c in enumerate(columns)))


def place_enrich(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Every request row with the details of its place. A missing ID (null,
    '' or 'nan') or an ID without details keeps the requested name; a missing
    ID also becomes null."""
    missing = F.col("place_id").isNull() | F.col("place_id").isin(*MISSING_PLACE_IDS)
    req = requests.withColumn("__pid", F.when(~missing, F.col("place_id")))
    det = places.select(*[F.col(c).alias(f"__d_{c}") for c in PLACE_COLUMNS])
    j = req.join(det, req["__pid"] == det["__d_place_id"], "left")
    hit = F.col("__d_place_id").isNotNull()
    cols = [F.col("ori_name"), F.when(hit, F.col("__d_name")).otherwise(F.col("ori_name")).alias("name")]
    cols.append(F.col("__pid").alias("place_id"))
    for c in PLACE_COLUMNS:
        if c in ("name", "place_id"):
            continue
        cols.append(F.col(f"__d_{c}").alias(c))
    return j.select(*cols)


def weekday_entries(places: DataFrame) -> DataFrame:
    """(place_id, entry) for every weekday text of the flattened places."""
    return places.select("place_id", F.explode("opening_hours").alias("entry"))


def range_texts(places: DataFrame) -> DataFrame:
    """Every distinct range piece of the weekday texts."""
    e = weekday_entries(places)
    pieces = e.select(F.explode(range_pieces(day_spec(F.col("entry")))).alias("range_text"))
    return pieces.filter(
        F.col("range_text").isNotNull() & ~F.col("range_text").isin(CLOSED, OPEN_24H)
    ).distinct()

