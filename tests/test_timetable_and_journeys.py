"""Timetable periods, disruptions, journeys, delay quantiles, airport aliases, page
layouts and zone offsets against plain Python over the stored tables. Small inputs
are made up for the tests."""

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tarmac.functions.html_tree import parse_html
from tarmac.operators import groups, journeys, timetable
from tarmac.operators.details import drop_unfinished
from tarmac.plans import delays, details, times
from tarmac.plans.common import output_store
from tests.conftest import data_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.1", "odd"])


def flights_of(spark, root, finished=False):
    """One dict per link with its delays and the detail columns of the same row."""
    table = spark.read.parquet(f"{root}/flight_details.parquet")
    table = drop_unfinished(table) if finished else table
    more = ("dt", "flight_type", "departure_time_estimate", "departure_timezone", "departure_date")
    return [r.asDict() for r in delays.D.flight_delays(table, keep=more).collect()]


@SCALES
def test_schedule_periods_cover_every_day_once(spark, scale):
    root = data_dir(scale)
    flown = defaultdict(dict)
    for f in sorted(flights_of(spark, root), key=lambda f: f["link"], reverse=True):
        flown[f["corp"], f["flight_no"]][f["dt"]] = tuple(f[c] for c in timetable.SCHEDULE)
    expected = set()
    for number, days in flown.items():
        periods = [[d for d, _ in run] for _, run in groupby(sorted(days.items(), key=lambda x: x[0]), key=lambda x: x[1])]
        for k, run in enumerate(periods):
            until = periods[k + 1][0] - timedelta(1) if k + 1 < len(periods) else None
            expected.add((*number, run[0], until, *days[run[0]], len(run)))
    history = delays.schedule_history(spark, root)
    assert {tuple(r) for r in history.collect()} == expected and history.count() == len(expected)

    (corp, no), days = max(flown.items(), key=lambda x: (len(x[1]), x[0]))
    asked = [(corp, no, d) for d in days] + [(corp, no, min(days) - timedelta(1)), (corp, "none", min(days))]
    found = timetable.schedules_on(history, spark.createDataFrame(asked, "corp string, flight_no string, day date")).collect()
    assert {tuple(r) for r in found} == {(corp, no, d, *s) for d, s in days.items()} | {(*a, None, None, None, None) for a in asked[-2:]}
    assert len(found) == len(asked)


def planned(spark, root):
    utc = {r.link: r for r in times.flights_utc(spark, root).collect()}
    return [f | {"out": utc[f["link"]].departure_time_estimate_utc, "in": utc[f["link"]].arrive_time_estimate_utc} for f in flights_of(spark, root, finished=True)]


@SCALES
def test_disruptions_hour_by_hour(spark, scale):
    root = data_dir(scale)
    hours = defaultdict(lambda: [0, 0])
    for f in planned(spark, root):
        for code, at, late in ((f["departure_airport_code"], f["out"], f["departure_delay_min"]), (f["arrival_airport_code"], f["in"], f["arrival_delay_min"])):
            if None not in (code, at, late):
                count = hours[code, at.replace(minute=0)]
                count[0] += 1
                count[1] += late >= 15
    expected, hour = [], timedelta(hours=1)
    for (code, at), (n, late) in sorted(hours.items()):
        if late >= 2 and 2 * late >= n:
            if expected and expected[-1][0] == code and expected[-1][2] == at:
                expected[-1] = (code, expected[-1][1], at + hour, expected[-1][3] + n, expected[-1][4] + late)
            else:
                expected.append((code, at, at + hour, n, late))
    assert sorted(map(tuple, delays.disruption_episodes(spark, root).collect())) == expected


@SCALES
def test_journeys_by_trying_them_all(spark, scale):
    root = data_dir(scale)
    rates = {(r.corp, r.flight_no): r.delay_rate for r in delays.delay_rate_by_flight(spark, root).collect()}
    flights = [f for f in planned(spark, root) if (f["corp"], f["flight_no"]) in rates and None not in (f["departure_airport_code"], f["arrival_airport_code"], f["out"], f["in"])]
    leaving, best = defaultdict(list), {}
    for f in flights:
        leaving[f["departure_airport_code"]].append(f)

    def go(path, seen):
        on_time = 1.0
        for f in path:
            on_time *= 1 - rates[f["corp"], f["flight_no"]]
        links = [f["link"] for f in path]
        key = (path[0]["dt"], seen[0], seen[-1])
        rank = (round(1 - on_time, 9), path[-1]["in"], len(path), links, path[0]["out"])
        best[key] = min(best.get(key, rank), rank)
        for f in leaving[seen[-1]] if len(path) < 3 else []:
            if f["arrival_airport_code"] not in seen and 60 <= (f["out"] - path[-1]["in"]).total_seconds() / 60 <= 240:
                go([*path, f], [*seen, f["arrival_airport_code"]])

    for f in flights:
        if f["departure_airport_code"] != f["arrival_airport_code"]:
            go([f], [f["departure_airport_code"], f["arrival_airport_code"]])
    found = {tuple(r)[:3]: (round(r.risk, 9), r.arrive_time_utc, r.flights, r.links, r.departure_time_utc) for r in delays.journey_search(spark, root).collect()}
    assert found == best


def test_a_three_flight_journey(spark):
    t0, minutes = datetime(2025, 10, 1), lambda m: datetime(2025, 10, 1) + timedelta(minutes=m)
    rows = [
        ("a", "1", "KIX", "TPE", t0, minutes(100)), ("b", "2", "TPE", "HKG", minutes(160), minutes(200)), ("c", "3", "HKG", "SIN", minutes(440), minutes(500)),
        ("d", "9", "KIX", "SIN", t0, minutes(90)), ("e", "1", "HKG", "KIX", minutes(260), minutes(300)), ("f", "1", "TPE", "SIN", minutes(159), minutes(300)),
    ]
    frame = spark.createDataFrame(rows, "link string, flight_no string, departure_airport_code string, arrival_airport_code string, takes_off timestamp_ntz, touches_down timestamp_ntz")
    rates = spark.createDataFrame([("EVA", "1", 0.0), ("EVA", "2", 0.1), ("EVA", "3", 0.2), ("EVA", "9", 0.5)], "corp string, flight_no string, delay_rate double")
    found = journeys.journey_search(frame.withColumns({"corp": F.lit("EVA"), "dt": F.lit(date(2025, 10, 1))}), rates).where("departure_airport_code = 'KIX' and arrival_airport_code = 'SIN'").collect()
    assert [(r.links, r.arrive_time_utc, round(r.risk, 9)) for r in found] == [(["a", "b", "c"], minutes(500), 0.28)]


@SCALES
def test_quantiles_of_any_period(spark, scale):
    root = data_dir(scale)
    flights = [f for f in flights_of(spark, root) if f["arrival_delay_min"] is not None]
    path = f"{output_store(spark, root, 'quantiles').root}/daily"
    table = spark.read.parquet(f"{root}/flight_details.parquet")
    delays.summarize_days(table, path)
    delays.summarize_days(table.where("dt = '2025-09-10'"), path)  # a day that runs again changes nothing
    for low, high in ((date(2025, 9, 1), date(2025, 9, 30)), (date(2025, 9, 10), date(2025, 9, 12)), (date(2030, 1, 1), date(2030, 1, 2))):
        by_corp = defaultdict(list)
        for f in flights:
            if low <= f["dt"] <= high:
                by_corp[f["corp"]].append(f["arrival_delay_min"])
                by_corp[None].append(f["arrival_delay_min"])
        found = delays.period_quantiles(spark, path, low, high).collect()
        assert {r.corp: r.flights for r in found} == {c: len(d) for c, d in by_corp.items()} and len(found) == len(by_corp)
        for r in found:
            known = by_corp[r.corp]
            for value, q in ((r.p50_min, 0.5), (r.p90_min, 0.9), (r.p99_min, 0.99)):
                assert value in known
                assert sum(d < value for d in known) / len(known) <= q + 0.01 and sum(d <= value for d in known) / len(known) >= q - 0.01


def plain_aliases(rows):
    def name(text):
        return "".join(c for c in unicodedata.normalize("NFD", text) if c.isalnum()).casefold()

    lead = {r[3]: r[3] for r in rows}

    def top(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for a in rows:
        for b in rows:
            codes = [{c for c in r[1:3] if c} for r in (a, b)]
            agree = name(a[0]) and name(a[0]) == name(b[0]) and not {len(c) for c in codes[0]} & {len(c) for c in codes[1]}
            if codes[0] & codes[1] or agree:
                x, y = sorted((top(a[3]), top(b[3])), key=lambda i: int(i[3:]))
                lead[y] = x
    size = Counter(map(top, lead))
    return {(*r, top(r[3]), size[top(r[3])]) for r in rows}


def test_airport_aliases_pair_by_pair(spark):
    rows = [("Zürich", "ZRH", "LSZH"), ("ZURICH ", "", ""), ("Zurich", "ZZZ", ""), ("Other", "LSZH", "XXX"), ("", "", ""), ("", "", ""), ("??", "", ""), ("Springfield", "SGF", ""), ("Springfield", "SPI", ""), ("springfield", "", "KSPI")]
    rows += [(f"Chain {k}", f"C{k:02d}", f"C{k + 1:02d}") for k in range(40)]
    rows = [(*r, f"APT{(k * 37) % 101:03d}") for k, r in enumerate(rows)]
    frame = spark.createDataFrame(rows, "airport string, code_1 string, code_2 string, APT_id string")
    assert {tuple(r) for r in groups.airport_aliases(frame).collect()} == plain_aliases(rows)
    assert groups.airport_aliases(frame.limit(0)).count() == 0


def test_page_layouts_page_by_page(spark):
    root = data_dir("sf0.01")
    fields = details.SUMMARY_COLUMNS + details.TIME_OUTPUT_COLUMNS
    values = {(r.link, r.fetched_at): r for r in details.detail_summary_extract(spark, root).join(details.detail_times_extract(spark, root), ["link", "fetched_at"]).collect()}
    expected = {}
    for page in spark.read.parquet(f"{root}/detail_pages.parquet").collect():
        layout = " ".join(sorted({c for e in parse_html(page.html).iter() for c in e.classes()}))
        row = values.get((page.link, page.fetched_at))
        for field in fields:
            count = expected.setdefault((layout, field), [0, 0, page.fetched_at, page.fetched_at])
            count[0] += 1
            count[1] += row is None or not (row[field] or "").strip()
            count[2:] = min(count[2], page.fetched_at), max(count[3], page.fetched_at)
    assert {tuple(r)[:2]: list(r)[2:] for r in details.page_layouts(spark, root).collect()} == expected


@SCALES
def test_zone_offsets_flight_by_flight(spark, scale):
    root = data_dir(scale)
    seen = defaultdict(Counter)
    for f in flights_of(spark, root):
        utc = re.search("/history/([0-9]{8})/([0-9]{4})Z/", f["link"] or "")
        local = re.match("([0-9]+)年 ([0-9]+)月 ([0-9]+)日", f["departure_date"] or "")
        if utc and local and f["departure_time_estimate"]:
            try:
                local = datetime(*map(int, local.groups()), *map(int, f["departure_time_estimate"].split(":")))
                minutes = (local - datetime.strptime("".join(utc.groups()), "%Y%m%d%H%M")).total_seconds() / 60
            except ValueError:
                continue
            offset = 15 * round(minutes / 15)
            if -720 <= offset <= 840:
                seen[f["departure_airport_code"], f["departure_timezone"]][offset] += 1
    expected = set()
    for pair in times.timezone_lookup(spark, root).collect():
        counts = seen[pair.airport_code, pair.zone]
        most = min(counts, key=lambda o: (-counts[o], o), default=None)
        expected.add((*pair, most, counts.total(), counts[most]))
    assert {tuple(r) for r in times.zone_inference(spark, root).collect()} == expected
    assert any(known is None and offset is not None for _, _, known, offset, _, _ in expected)
