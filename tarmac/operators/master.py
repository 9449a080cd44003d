"""Flight master, airport and route tables with stable prefixed IDs.

Every table follows the same recipe: candidates in a defined order (stored
rows first), keep the first candidate per key, drop incomplete rows, keep the
stored IDs and number the rest consecutively after the largest stored number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.ids import format_id, id_number, is_blank, next_id_start
from tarmac.functions.text import clean_airport_name
from tarmac.operators.dedup import keep_first
from tarmac.operators.numbering import number_rows
from tarmac.schemas import (
    AIRPORT_COLUMNS,
    CARRIERS,
    ENDPOINT_COLUMNS,
    FLIGHT_MASTER_COLUMNS,
    ROUTE_COLUMNS,
    SIGHTING_BUSINESS_COLUMNS,
    carrier_rank,
    sighting_order,
)

AIRPORT_KEY = ["airport", "code_1", "code_2"]


def clean_sightings(polls: DataFrame) -> DataFrame:
    """Sightings with both airport names cleaned of the Int'l/Intl markers."""
    return polls.withColumns(
        {
            "departure_airport": clean_airport_name("departure_airport"),
            "arrival_airport": clean_airport_name("arrival_airport"),
        }
    )


def distinct_endpoints(cleaned: DataFrame, carriers=CARRIERS) -> DataFrame:
    """The first sighting of each link with each pair of endpoints: all that the
    master, airport and route tables can take from cleaned sightings."""
    return keep_first(cleaned, ["link", *ENDPOINT_COLUMNS], sighting_order(carriers))


def _order_columns(carriers) -> dict[str, Column]:
    return {
        "__dt": F.col("dt"),
        "__rank": carrier_rank("corp", carriers),
        "__corp": F.col("corp"),
        "__qd": F.col("query_date"),
        "__po": F.col("page_offset"),
        "__rp": F.col("row_pos"),
    }


_SIGHTING_ORDER = ["__dt", "__rank", "__corp", "__qd", "__po", "__rp"]


def assign_missing_ids(
    rows: DataFrame,
    id_col: str,
    prefix: str,
    order_by: Sequence[Column],
    start: Column,
    width: int = 3,
    renumber: bool = False,
) -> DataFrame:
    """Keep non-blank IDs and give blank ones consecutive numbers from
    ``start`` in ``order_by`` order. With ``renumber`` every row is numbered.

    Only the rows to number are sorted; a table that grows by a few rows keeps
    the others as they are.
    """
    todo = rows if renumber else rows.filter(is_blank(id_col))
    numbered = number_rows(todo, order_by, start=start, out="__num")
    numbered = numbered.withColumn(id_col, format_id(prefix, F.col("__num"), width)).drop("__num")
    return numbered if renumber else numbered.unionByName(rows.filter(~is_blank(id_col)))


def _stored_start(stored: DataFrame, id_col: str) -> Column:
    return stored.select(next_id_start(id_col)).scalar()


def flights_master(
    stored: DataFrame,
    sightings: DataFrame,
    carriers=CARRIERS,
    renumber: bool = False,
    width: int = 3,
    prefix: str = "FLT_",
    names_cleaned: bool = False,
    numbered: bool = True,
) -> DataFrame:
    """Add cleaned sightings to the master, first row per link, then drop
    incomplete rows (dedup comes first, so a link whose first row is
    incomplete is absent) and number new flights after the stored ones.

    Without ``numbered`` new flights have no ID yet."""
    s = stored.select(*FLIGHT_MASTER_COLUMNS).withColumns(
        {"__src": F.lit(0), "__idn": id_number("flight_id")}
    )
    n = (
        (sightings if names_cleaned else clean_sightings(sightings))
        .withColumns(_order_columns(carriers))
        .withColumns({"flight_id": F.lit(None).cast("string"), "__src": F.lit(1)})
        .select(*FLIGHT_MASTER_COLUMNS, "__src", *_SIGHTING_ORDER)
    )
    order = [F.col(c).asc_nulls_first() for c in ["__src", "__idn", *_SIGHTING_ORDER]]
    kept = keep_first(s, ["link"], order[1:2])
    new = keep_first(n, ["link"], order[2:]).join(kept.select("link"), "link", "left_anti")
    first = kept.unionByName(new, allowMissingColumns=True)
    complete = first.na.drop("any", subset=[c for c in FLIGHT_MASTER_COLUMNS if c != "flight_id"])
    if not numbered:
        return complete.select(*FLIGHT_MASTER_COLUMNS)
    start = F.lit(1) if renumber else _stored_start(stored, "flight_id")
    out = assign_missing_ids(
        complete,
        "flight_id",
        prefix,
        [*order, F.col("link").asc()],
        start,
        width,
        renumber,
    )
    return out.select(*FLIGHT_MASTER_COLUMNS)


def _first_stored(stored: DataFrame) -> DataFrame:
    """The complete rows among the first stored row of each link."""
    return keep_first(
        stored.select(*FLIGHT_MASTER_COLUMNS).withColumn("__idn", id_number("flight_id")),
        ["link"],
        [F.col("__idn").asc_nulls_first(), F.col("flight_id").asc_nulls_first()],
    ).na.drop("any", subset=[c for c in FLIGHT_MASTER_COLUMNS if c != "flight_id"])


def master_daily_replay(
    stored: DataFrame,
    sightings: DataFrame,
    carriers=CARRIERS,
    width: int = 3,
    prefix: str = "FLT_",
) -> tuple[DataFrame, DataFrame]:
    """The master left by running :func:`flights_master` once per day in date
    order, computed in one pass.

    A day's run keeps the master's rows and adds each new link's first row of
    that day if it is complete. So a link enters on the earliest day whose
    first row is complete, with that row, and new IDs follow (entry day,
    carrier rank, crawl time, page, row). Returns the final master and the
    entries with their ``entry_dt``, from which :func:`master_as_of` restores
    the master after any day. Entries without a day are stored rows that got an
    ID in the first run.
    """
    s = _first_stored(stored)
    day_first = keep_first(
        clean_sightings(sightings).withColumns(_order_columns(carriers)),
        ["link", "dt"],
        [F.col(c).asc_nulls_first() for c in _SIGHTING_ORDER[1:]],
    ).na.drop("any", subset=[c for c in FLIGHT_MASTER_COLUMNS if c != "flight_id"])
    entry = keep_first(day_first, ["link"], [F.col("__dt").asc()])
    new = entry.join(s.select("link"), "link", "left_anti").withColumn(
        "flight_id", F.lit(None).cast("string")
    )
    start = _stored_start(stored, "flight_id")
    order = [F.col(c).asc_nulls_first() for c in _SIGHTING_ORDER] + [F.col("link").asc()]
    blank_stored = s.filter(is_blank("flight_id"))
    kept_stored = s.filter(~is_blank("flight_id")).select(*FLIGHT_MASTER_COLUMNS)
    # Blank stored IDs are numbered in the first day's run, before that day's flights.
    todo = blank_stored.withColumns({"__src": F.lit(0)}).unionByName(
        new.withColumn("__src", F.lit(1)), allowMissingColumns=True
    )
    numbered = assign_missing_ids(
        todo,
        "flight_id",
        prefix,
        [F.col("__src").asc(), F.col("__idn").asc_nulls_first(), *order],
        start,
        width,
        renumber=True,
    )
    entries = numbered.select(*FLIGHT_MASTER_COLUMNS, F.col("__dt").alias("entry_dt"))
    master = kept_stored.unionByName(entries.select(*FLIGHT_MASTER_COLUMNS))
    return master, entries


def master_as_of(stored: DataFrame, entries: DataFrame, first_day: Column, day: Column) -> DataFrame:
    """The master after the daily run of ``day``, from the stored master and the
    entries of all runs; before ``first_day``, the first run, the stored master as it is."""
    begun = day >= first_day
    before = stored.select(*FLIGHT_MASTER_COLUMNS).filter(F.coalesce(~begun, F.lit(True)))
    kept = _first_stored(stored).filter(~is_blank("flight_id") & begun).select(*FLIGHT_MASTER_COLUMNS)
    added = entries.filter(begun & (F.col("entry_dt").isNull() | (F.col("entry_dt") <= day))).select(*FLIGHT_MASTER_COLUMNS)
    return before.unionByName(kept).unionByName(added)


def stack_endpoints(polls: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Two rows per sighting: role 0 is the departure airport, role 1 the
    arrival, each as (airport, code_1, code_2). One scan, no union."""
    pair = F.array(
        F.struct(
            F.col("departure_airport").alias("airport"),
            F.col("departure_airport_code_1").alias("code_1"),
            F.col("departure_airport_code_2").alias("code_2"),
        ),
        F.struct(
            F.col("arrival_airport").alias("airport"),
            F.col("arrival_airport_code_1").alias("code_1"),
            F.col("arrival_airport_code_2").alias("code_2"),
        ),
    )
    return polls.select(*keep, F.posexplode(pair).alias("role", "ep")).select(
        *keep, F.col("role").cast("int").alias("role"), "ep.airport", "ep.code_1", "ep.code_2"
    )


def airport_dim(
    stored: DataFrame,
    sightings: DataFrame,
    carriers=CARRIERS,
    width: int = 3,
    prefix: str = "APT",
    names_cleaned: bool = False,
) -> DataFrame:
    """Distinct airports with stable IDs. Candidates: stored rows by name and
    codes, then per day and carrier all departures before all arrivals."""
    s = stored.select(*AIRPORT_COLUMNS).withColumns(
        {"__src": F.lit(0), "__k1": F.col("airport"), "__k2": F.col("code_1"), "__k3": F.col("code_2")}
    )
    cleaned = (sightings if names_cleaned else clean_sightings(sightings)).withColumns(
        _order_columns(carriers)
    )
    n = stack_endpoints(cleaned, keep=_SIGHTING_ORDER).withColumns(
        {"__src": F.lit(1), "APT_id": F.lit(None).cast("string")}
    )
    cand = s.unionByName(n, allowMissingColumns=True)
    order = [
        F.col(c).asc_nulls_first()
        for c in ["__src", "__k1", "__k2", "__k3", "__dt", "__rank", "__corp", "role", "__qd", "__po", "__rp"]
    ]
    first = keep_first(cand, AIRPORT_KEY, order).na.drop("any", subset=AIRPORT_KEY)
    out = assign_missing_ids(first, "APT_id", prefix, order, _stored_start(stored, "APT_id"), width)
    return out.select(*AIRPORT_COLUMNS)


def route_dim(
    stored: DataFrame,
    sightings: DataFrame,
    carriers=CARRIERS,
    width: int = 3,
    prefix: str = "ARL",
    names_cleaned: bool = False,
) -> DataFrame:
    """Distinct directed routes (six endpoint columns, no carrier) with stable IDs."""
    keys = {f"__k{i}": F.col(c) for i, c in enumerate(ENDPOINT_COLUMNS)}
    s = stored.select(*ROUTE_COLUMNS).withColumns({"__src": F.lit(0), **keys})
    n = (
        (sightings if names_cleaned else clean_sightings(sightings))
        .withColumns(_order_columns(carriers))
        .select(*ENDPOINT_COLUMNS, *_SIGHTING_ORDER)
        .withColumns({"__src": F.lit(1), "ARL_id": F.lit(None).cast("string")})
    )
    cand = s.unionByName(n, allowMissingColumns=True)
    order = [F.col(c).asc_nulls_first() for c in ["__src", *keys, *_SIGHTING_ORDER]]
    first = keep_first(cand, ENDPOINT_COLUMNS, order).na.drop("any", subset=ENDPOINT_COLUMNS)
    out = assign_missing_ids(first, "ARL_id", prefix, order, _stored_start(stored, "ARL_id"), width)
    return out.select(*ROUTE_COLUMNS)


def assign_ids(polls: DataFrame, carriers=CARRIERS, width: int = 3, prefix: str = "FLT_") -> DataFrame:
    """Every distinct sighted link (the null link included) numbered in crawl order."""
    first = keep_first(polls, ["link"], sighting_order(carriers))
    ordered = first.withColumns(_order_columns(carriers))
    order = [F.col(c).asc_nulls_first() for c in _SIGHTING_ORDER] + [F.col("link").asc_nulls_first()]
    numbered = number_rows(ordered, order, start=1, out="__num")
    return numbered.select("link", format_id(prefix, F.col("__num"), width).alias("flight_id"))


def drop_incomplete(polls: DataFrame) -> DataFrame:
    """Sightings with no null in a business column; '' is not null."""
    return polls.na.drop("any", subset=SIGHTING_BUSINESS_COLUMNS)


def recovered_flights(master: DataFrame, sightings: DataFrame, carriers=CARRIERS, width: int = 3, prefix: str = "FLT_") -> DataFrame:
    """Flights that are sighted but missing from ``master``, since their first
    sighting lacks a value, completed from their other sightings.

    Each column takes its first value that is not null, in sighting order. A
    flight for which a column stays null is left out. New IDs follow the
    master's largest one in the order of first sightings.
    """
    lost = sightings.join(master.select("link"), "link", "left_anti").where(F.col("link").isNotNull())
    seen = F.struct(*_SIGHTING_ORDER)
    values = [c for c in FLIGHT_MASTER_COLUMNS if c not in ("flight_id", "link")]
    whole = (
        clean_sightings(lost)
        .withColumns(_order_columns(carriers))
        .groupBy("link")
        .agg(*(F.min_by(c, F.when(F.col(c).isNotNull(), seen)).alias(c) for c in values), F.min(seen).alias("__seen"))
        .dropna(subset=values)
        .withColumn("flight_id", F.lit(None).cast("string"))
    )
    order = [F.col("__seen").asc(), F.col("link").asc()]
    return assign_missing_ids(whole, "flight_id", prefix, order, _stored_start(master, "flight_id"), width).select(*FLIGHT_MASTER_COLUMNS)
