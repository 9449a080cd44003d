"""Opening hours against written-out values, and place flattening against a plain-Python statement of its rules."""

import datetime as dt
import html
import json
import os
import re

from pyspark.sql import functions as F

from tarmac.functions import hours as H
from tarmac.operators import places as P
from tests.conftest import data_dir

# Made-up saved opening-hours values, including unusable ones, and their weekly hours.
SAVED_HOURS = {
    None: 0.0, "": 0.0, "0": 0.0, "NaN": 0.0, "None": 0.0, "null": 0.0, "40": 0.0, "-3": 0.0, "[]": 0.0, "[None]": 0.0,
    "['星期一: 09:00–24:00']": 0.0,
    "['星期一: 11:00–14:00, 17:00–21:00', '星期二: 休息', '星期三: 24 小時營業', '星期四: 22:00–02:00']": 35.0,
    '["星期一: 09:00 - 17:30"]': 8.5,
    "['星期一:\\xa009:00 - 17:30']": 0.0,
    "['星期一: 09:00\\xa0- 17:30']": 8.5,
    "['星期一: 09:00-09:00', None]": 0.0,
    "['no colon here']": 0.0,
    "not a list": 0.0,
}


def test_saved_hours_in_all_forms(spark):
    df = spark.createDataFrame([(v,) for v in SAVED_HOURS], "op_time string")
    assert {r.op_time: r.h for r in df.select("op_time", H.normalize_hours("op_time").alias("h")).collect()} == SAVED_HOURS


def test_range_and_weekly_hours(spark):
    ranges = {
        "09:00–17:30": 8.5, "22:00 - 02:00": 4.0, "09:00-09:00": 0.0, "9:00-10:00": 1.0,
        "24:00-02:00": None, "a-b": None, "09:00-10:00-11:00": None, "": None,
    }
    df = spark.createDataFrame([(p,) for p in ranges], "p string")
    assert {r.p: r.h for r in df.select("p", H.range_hours("p").alias("h")).collect()} == ranges
    weeks = [
        ([], 0.0), (["星期一: 休息"], 0.0), (["星期一 休息"], None),
        (["星期一: 09:00-10:00, 24:00-01:00"], None), (["星期二: 10:00 - 12:00, 13:00 - 14:30"], 3.5),
    ]
    df = spark.createDataFrame([(i, entries) for i, (entries, _) in enumerate(weeks)], "i int, e array<string>")
    assert {r.i: r.h for r in df.select("i", H.weekly_hours("e").alias("h")).collect()} == {i: h for i, (_, h) in enumerate(weeks)}


def py_flatten(rows):
    best = {}
    for pid, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("result"), dict):
            continue
        if pid not in best or body < best[pid][0]:
            best[pid] = (body, doc["result"])
    out = {}
    for pid, (_, r) in best.items():
        addr = r.get("formatted_address")
        if addr is None or addr == "":
            adr = r.get("adr_address")
            addr = None if adr is None else html.unescape(re.sub(r"<[^>]*>", "", adr))
        phone = r.get("formatted_phone_number")
        times = [x.get("time") for x in (r.get("reviews") or []) if x.get("time") is not None]
        loc = (r.get("geometry") or {}).get("location") or {}
        out[pid] = (
            r.get("name"), pid, r.get("business_status"), addr,
            None if phone is None else phone.replace(" ", ""),
            (r.get("opening_hours") or {}).get("weekday_text"),
            r.get("rating"), r.get("user_ratings_total"), loc.get("lng"), loc.get("lat"), r.get("url"),
            dt.datetime.fromtimestamp(max(times), dt.UTC).date() if times else None,
        )
    return out


def test_place_flatten_matches_python(spark):
    responses = spark.read.parquet(os.path.join(data_dir("odd"), "place_responses.parquet"))
    expected = py_flatten([(r.place_id, r.body) for r in responses.collect()])
    got = {r.place_id: tuple(r) for r in P.place_flatten(responses).collect()}
    assert set(got) == set(expected)
    for pid in expected:
        g = tuple(list(x) if isinstance(x, list) else x for x in got[pid])
        assert g == expected[pid], pid


def test_place_enrich_keeps_requested_names(spark):
    responses = spark.read.parquet(os.path.join(data_dir("odd"), "place_responses.parquet"))
    places = P.place_flatten(responses)
    known = places.select("place_id").first()[0]
    req = spark.createDataFrame(
        [(" 老街 1", None), ("A", ""), ("B", "nan"), ("C", "no-such-id"), ("D", known), ("D", known)],
        "ori_name string, place_id string",
    )
    rows = P.place_enrich(req, places).collect()
    assert len(rows) == 6
    by = {(r.ori_name, r.place_id): r for r in rows}
    assert by[(" 老街 1", None)].name == " 老街 1"
    assert by[("A", None)].name == "A" and by[("B", None)].address is None
    assert by[("C", "no-such-id")].name == "C" and by[("C", "no-such-id")].rating is None
    assert by[("D", known)].name == places.filter(F.col("place_id") == known).first().name


def test_hours_saved_as_numbers_and_lists(spark):
    df = spark.createDataFrame([(40.5, 3, ["星期一: 09:00-10:00"], "0"), (-1.0, None, [], "['星期一: 09:00-10:00']"), (float("nan"), 0, ["x"], None)], "d double, i int, a array<string>, t string")
    found = df.select(*(H.normalized_hours(df, c).alias(c) for c in df.columns)).collect()
    assert [tuple(r) for r in found] == [(40.5, 3.0, 1.0, 0.0), (0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 0.0)]


def test_records_by_position(spark):
    df = spark.createDataFrame([(1, [["a", "b", "c"], ["d"], []]), (2, None), (3, [])], "batch int, records array<array<string>>")
    assert [tuple(r) for r in P.positional_records(df, "records", ["x", "y"]).collect()] == [(1, "a", "b"), (1, "d", None), (1, None, None)]
