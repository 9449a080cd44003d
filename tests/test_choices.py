"""Delay breakdown, past risk, connections and recovered flights. Small inputs are made up for the tests."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from tarmac.operators import choices
from tarmac.operators.details import drop_unfinished
from tarmac.plans import delays, details, times
from tarmac.plans.common import output_store
from tarmac.schemas import DETAIL_COLUMNS
from tests.conftest import data_dir

TIMES = [c for pair in choices.MILESTONES.values() for c in pair]


def test_breakdown_by_number_carrier_and_overall(spark):
    rows = [
        ("a", "EVA", "EVA1", "08:00", "08:10", "08:20", "08:35", "10:00", "10:05", "10:10", "10:20"),
        ("a", "EVA", "EVA1", "08:00", "08:10", "08:20", "08:35", "10:00", "10:05", "10:10", "10:20"),
        ("b", "EVA", "EVA2", "23:50", "00:20", "23:59", "00:29", "02:00", "02:30", "02:10", "02:40"),
        ("c", "CAL", "CAL1", None, "08:10", "08:20", "08:35", "10:00", "10:05", "10:10", "10:20"),
    ]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["link", "corp", "flight_no", *TIMES]))
    assert {tuple(r) for r in choices.delay_breakdown(frame).collect()} == {
        ("EVA", "EVA1", 1, 10.0, 5.0, -10.0, 5.0, 10.0),
        ("EVA", "EVA2", 1, 30.0, 0.0, 0.0, 0.0, 30.0),
        ("EVA", None, 2, 20.0, 2.5, -5.0, 2.5, 20.0),
        (None, None, 2, 20.0, 2.5, -5.0, 2.5, 20.0),
    }
    assert choices.delay_breakdown(frame.limit(0)).count() == 0


def test_past_risk_knows_only_flights_two_days_back(spark):
    day = date(2025, 10, 1)
    rows = [
        ("a", "EVA", "EVA1", day, 20, True),
        ("b", "EVA", "EVA2", day, 0, False),
        ("c", "EVA", "EVA1", day + timedelta(1), 30, True),
        ("d", "EVA", "EVA1", day + timedelta(2), None, None),
        ("e", "EVA", "EVA1", day + timedelta(3), 0, False),
        ("f", "CAL", "CAL1", day + timedelta(3), 0, False),
    ]
    frame = spark.createDataFrame(rows, "link string, corp string, flight_no string, dt date, arrival_delay_min int, delayed boolean")
    found = {r.link: (r.basis, r.past_flights, r.risk) for r in choices.past_delay_risk(frame, min_flights=2).collect()}
    assert found == {
        "a": (None, 0, None), "b": (None, 0, None), "c": (None, 0, None),
        "d": ("carrier", 2, 0.5), "e": ("flight", 2, 1.0), "f": (None, 0, None),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_past_risk_counted_flight_by_flight(spark, scale):
    root = data_dir(scale)
    flights = delays.D.flight_delays(spark.read.parquet(f"{root}/flight_details.parquet"), keep=("dt",)).collect()
    expected = {}
    for f in flights:
        before = [g for g in flights if g.corp == f.corp and g.arrival_delay_min is not None and (f.dt - g.dt).days >= 2]
        own = [g for g in before if g.flight_no == f.flight_no]
        basis, known = ("flight", own) if len(own) >= 3 else ("carrier", before) if len(before) >= 3 else (None, [])
        risk = sum(g.delayed for g in known) / len(known) if known else None
        expected[f.link] = (basis, len(known), risk, f.delayed)
    found = {r.link: (r.basis, r.past_flights, r.risk, r.delayed) for r in delays.past_delay_risk(spark, root).collect()}
    assert found == expected


def test_connections_on_the_edges_of_the_layover(spark):
    rows = [
        ("KIX", "TPE", 0, 1000, 0, 10),
        ("TPE", "SIN", 1060, 0, 0, 0),  # planned 60 minutes, really 50: missed
        ("TPE", "SIN", 1240, 0, 0, 0),
        ("TPE", "SIN", 1241, 0, 0, 0),
        ("TPE", "SIN", 1059, 0, 30, 0),
        ("TPE", "KIX", 1100, 0, 0, 0),  # back to where the journey began
    ]
    frame = spark.createDataFrame(rows, "origin string, destination string, leaves long, lands long, leaves_late int, lands_late int")
    assert [tuple(r) for r in choices.connection_risk(frame).collect()] == [("KIX", "TPE", "SIN", 2, 1, 0.5)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_connections_counted_pair_by_pair(spark, scale):
    root = data_dir(scale)
    finished = drop_unfinished(spark.read.parquet(f"{root}/flight_details.parquet"))
    late = {r.link: r for r in delays.D.flight_delays(finished).collect()}
    leaving, journeys = defaultdict(list), defaultdict(lambda: [0, 0])
    flights = []
    for r in times.flights_utc(spark, root).collect():
        d = late[r.link]
        f = (r.departure_airport_code, r.arrival_airport_code, r.departure_time_estimate_utc, r.arrive_time_estimate_utc, d.departure_delay_min, d.arrival_delay_min)
        if None not in f:
            flights.append(f)
            leaving[f[0]].append(f)
    for a in flights:
        for b in leaving[a[1]]:
            layover = (b[2] - a[3]).total_seconds() / 60
            if 60 <= layover <= 240 and b[1] != a[0]:
                journeys[a[0], a[1], b[1]][0] += 1
                journeys[a[0], a[1], b[1]][1] += layover + b[4] - a[5] < 60
    found = {tuple(r[:3]): [r.connections, r.missed] for r in delays.connection_risk(spark, root).collect()}
    assert found == dict(journeys)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unlisted_flights_are_recovered_once(spark, scale):
    root = data_dir(scale)
    store = output_store(spark, root, "recovery-test")
    before = store.read("flight_details").count()
    listed = {r.link for name in ("poll_rows", "flight_details") for r in store.read(name).select("link").collect()}
    added = details.recover_unlisted(store)
    assert added.columns == DETAIL_COLUMNS
    pages = {}
    joined = details.detail_summary_extract(spark, root).join(details.detail_times_extract(spark, root), ["link", "fetched_at"])
    for r in joined.orderBy("fetched_at").collect():
        if r.link not in listed:
            pages.setdefault(r.link, r)
    expected = {
        k: r.flight_no for k, r in pages.items()
        if r.landing_time_actual is not None and r.arrival_date is not None and r.flight_no[:3] in ("EVA", "CAL", "SJX", "TTW")
    }
    assert {r.link: r.flight_no for r in added.collect()} == expected
    assert store.read("flight_details").count() == before + len(expected)
    assert details.recover_unlisted(store).count() == 0
