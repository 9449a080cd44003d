"""IDs are consecutive and stable; the daily replay equals running the daily job per day."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tarmac.functions.ids import format_id, id_number
from tarmac.operators import master as M
from tarmac.schemas import FLIGHT_MASTER_COLUMNS, POLL_ROW_SCHEMA


def test_format_and_parse_ids(spark):
    df = spark.createDataFrame([("APT001",), ("APT007",), ("",), (None,), ("X",), ("APT999",)], "i string")
    got = [r[0] for r in df.select(id_number("i")).collect()]
    assert got == [1, 7, None, None, None, 999]
    nums = spark.createDataFrame([(1,), (999,), (1000,)], "n long")
    assert [r[0] for r in nums.select(format_id("FLT_", F.col("n"))).collect()] == ["FLT_001", "FLT_999", "FLT_1000"]
    assert nums.select(format_id("X", F.col("n"), 4)).first()[0] == "X0001"


def _poll(day, corp, qd_h, link, row_pos=0, flight_type="A321", dep="Taipei Int'l"):
    return (
        dt.datetime(2025, 9, day, qd_h, 0, 0), "EVA1", flight_type, dep, "TSA", "RCSS",
        "Naha", "OKA", "ROAH", link, corp, dt.date(2025, 9, day), 0, row_pos, 0,
    )


def _stored(spark, rows):
    return spark.createDataFrame(rows, "flight_id string, flight_no string, corp string, flight_type string, "
                                 "departure_airport string, departure_airport_code_1 string, departure_airport_code_2 string, "
                                 "arrival_airport string, arrival_airport_code_1 string, arrival_airport_code_2 string, "
                                 "link string, query_date timestamp_ntz")


def _polls(spark):
    rows = [
        _poll(1, "CAL", 5, "L1"),
        _poll(1, "EVA", 6, "L2", flight_type=None),  # incomplete first row of L2 on day 1
        _poll(1, "EVA", 7, "L2"),
        _poll(1, "EVA", 8, "L3"),
        _poll(2, "EVA", 5, "L2"),  # complete on day 2: enters then
        _poll(2, "EVA", 6, "L4"),
        _poll(2, "EVA", 7, "S1"),  # already stored
        _poll(2, "EVA", 8, None),
        _poll(3, "TTW", 5, "L5"),
        _poll(3, "EVA", 6, "L6"),
    ]
    return spark.createDataFrame(rows, POLL_ROW_SCHEMA)


STORED = [
    ("FLT_007", "EVA0", "EVA", "A321", "Taipei", "TSA", "RCSS", "Naha", "OKA", "ROAH", "S1", dt.datetime(2025, 8, 1)),
    ("FLT_002", "EVA0", "EVA", "A321", "Taipei", "TSA", "RCSS", "Naha", "OKA", "ROAH", "S2", dt.datetime(2025, 8, 1)),
]


def _as_dict(df):
    return {r.link: tuple(r) for r in df.collect()}


def test_single_run_keeps_ids_and_drops_incomplete_first_rows(spark):
    out = _as_dict(M.flights_master(_stored(spark, STORED), _polls(spark)))
    assert out["S1"][0] == "FLT_007" and out["S2"][0] == "FLT_002"
    assert "L2" not in out  # its first row is incomplete
    # New flights after FLT_007, in crawl order: day 1 EVA L3, day 1 CAL L1, day 2 L4, day 3 EVA L6, TTW L5.
    assert [out[k][0] for k in ["L3", "L1", "L4", "L6", "L5"]] == ["FLT_008", "FLT_009", "FLT_010", "FLT_011", "FLT_012"]
    assert out["L1"][4] == "Taipei"  # names are cleaned


def test_daily_replay_equals_running_each_day(spark):
    stored = _stored(spark, STORED)
    polls = _polls(spark)
    master = stored
    for day in sorted(r.dt for r in polls.select("dt").distinct().collect()):
        day_master = M.flights_master(master, polls.filter(F.col("dt") == F.lit(day)))
        master = spark.createDataFrame(day_master.collect(), master.schema)
    replay, entries = M.master_daily_replay(stored, polls)
    assert _as_dict(replay.select(*FLIGHT_MASTER_COLUMNS)) == _as_dict(master.select(*FLIGHT_MASTER_COLUMNS))
    assert _as_dict(replay)["L2"][0] is not None  # entered from day 2
    assert {r.link: r.entry_dt.day for r in entries.collect()}["L2"] == 2


def test_rerun_adds_nothing(spark):
    stored = _stored(spark, STORED)
    polls = _polls(spark)
    once = M.flights_master(stored, polls)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = M.flights_master(once, polls)
    assert _as_dict(twice) == _as_dict(once)


def test_airport_dim_orders_departures_before_arrivals(spark):
    rows = [
        (dt.datetime(2025, 9, 1, 5), "EVA1", "A321", "A", "AAA", "AAAA", "B", "BBB", "BBBB", "L1", "EVA", dt.date(2025, 9, 1), 0, 0, 0),
        (dt.datetime(2025, 9, 1, 6), "EVA2", "A321", "C", "CCC", "CCCC", "A", "AAA", "AAAA", "L2", "EVA", dt.date(2025, 9, 1), 0, 0, 0),
    ]
    polls = spark.createDataFrame(rows, POLL_ROW_SCHEMA)
    stored = spark.createDataFrame([("Z", "ZZZ", "ZZZZ", "APT005"), ("Y", "YYY", "YYYY", "")], "airport string, code_1 string, code_2 string, APT_id string")
    out = {r.airport: r.APT_id for r in M.airport_dim(stored, polls).collect()}
    # Stored blank first (stored rows sort by name: Y before Z), then A, C (departures), then B.
    assert out == {"Z": "APT005", "Y": "APT006", "A": "APT007", "C": "APT008", "B": "APT009"}


def test_route_dim_is_directed(spark):
    rows = [
        (dt.datetime(2025, 9, 1, h), "EVA1", "A321", a, a * 3, a * 4, b, b * 3, b * 4, f"L{h}", "EVA", dt.date(2025, 9, 1), 0, 0, 0)
        for h, (a, b) in enumerate([("A", "B"), ("B", "A"), ("A", "B")])
    ]
    polls = spark.createDataFrame(rows, POLL_ROW_SCHEMA)
    stored = spark.createDataFrame([], "departure_airport string, departure_airport_code_1 string, departure_airport_code_2 string, "
                                   "arrival_airport string, arrival_airport_code_1 string, arrival_airport_code_2 string, ARL_id string")
    out = sorted((r.departure_airport, r.ARL_id) for r in M.route_dim(stored, polls).collect())
    assert out == [("A", "ARL001"), ("B", "ARL002")]
