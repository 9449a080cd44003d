"""Detail pages rendered from known fields extract back to those fields."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators import details as X
from tests import pages as P

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)
F1 = dt.datetime(2025, 10, 7, 9, 0)

GATED = [
    P.time_block(None, "08:00&nbsp;CST", actual_div="08:10&nbsp;CST\n"),
    P.time_block("08:25&nbsp;CST", "08:10&nbsp;CST"),
    P.time_block("12:20&nbsp;JST (+1)", "12:05&nbsp;JST"),
    P.time_block(None, "12:15&nbsp;JST", actual_div_span="12:35&nbsp;JST"),
]
PLAIN = [P.time_block("08:25&nbsp;CST", "08:10&nbsp;CST"), P.time_block("12:20&nbsp;JST", "12:05&nbsp;JST")]


def _frame(spark, pages):
    return spark.createDataFrame([(link, F1, h) for link, h in pages], PAGE_SCHEMA)


def test_gated_page(spark):
    df = X.parse_detail_pages(_frame(spark, [("a", P.detail_page(blocks=GATED))]))
    r = X.detail_rows(df.filter("ready")).collect()[0]
    assert r.flight_no == "EVA198"
    assert r.flight_type == "Boeing 787-10"
    assert r.flight_company == "EVA Air"
    assert r.fly_distance == "2183 km"
    assert (r.departure_airport_code, r.departure_city, r.arrival_airport_code, r.arrival_city) == ("TPE", "Taipei", "NRT", "Tokyo")
    assert r.departure_date == "2025年 10月 05日 (星期日) "
    assert (r.leave_gate_estimate, r.leave_gate_actual) == ("08:00", "08:10")
    assert (r.departure_time_estimate, r.departure_time_actual, r.departure_timezone) == ("08:10", "08:25", "CST")
    assert (r.landing_time_estimate, r.landing_time_actual, r.arrive_timezone) == ("12:05", "12:20", "JST")
    assert (r.arrive_gate_estimate, r.arrive_gate_actual) == ("12:15", "12:35")


def test_plain_page_with_navigate_word_has_no_gate_times(spark):
    page = P.detail_page(gate_line=None, blocks=PLAIN, extra="<div>navigate home</div>")
    df = X.parse_detail_pages(_frame(spark, [("b", page)]))
    flag = df.select("gate_exist").first()[0]
    assert flag == 1  # substring match, as the site's gate test does
    r = X.detail_rows(df).collect()[0]
    assert (r.departure_time_estimate, r.departure_time_actual) == ("08:10", "08:25")
    assert (r.landing_time_estimate, r.landing_time_actual) == ("12:05", "12:20")
    assert r.leave_gate_estimate is None and r.arrive_gate_actual is None


def test_gate_word_outside_div_does_not_count(spark):
    page = P.detail_page(gate_line=None, blocks=PLAIN).replace("<body>", "<body><span>Gate B2</span>")
    df = X.parse_detail_pages(_frame(spark, [("c", page)]))
    assert df.select("gate_exist").first()[0] == 0


def test_last_distance_label_wins_and_missing_fields_are_null(spark):
    page = P.detail_page(blocks=GATED, distances=("-- km", "1,234 km"), arr_day=None)
    df = X.parse_detail_pages(_frame(spark, [("d", page)]))
    r = X.detail_rows(df).collect()[0]
    assert r.fly_distance == "1234 km"
    assert r.arrival_date is None
    none = X.detail_rows(X.parse_detail_pages(_frame(spark, [("e", P.detail_page(blocks=GATED, distances=()))]))).first()
    assert none.fly_distance is None


def test_page_still_loading_is_not_ready(spark):
    page = P.detail_page(blocks=[], dep_day=None)
    df = X.parse_detail_pages(_frame(spark, [("f", page)]))
    assert df.select("ready").first()[0] is False


def test_split_time_zone_expressions(spark):
    from tarmac.functions.text import split_time_zone

    df = spark.createDataFrame(
        [("00:20 JST (+1)",), ("00:20",), (None,), ("", ), ("08:10 CST\n",), ("a  b",)], "t string"
    )
    c, z = split_time_zone("t")
    got = [tuple(r) for r in df.select("t", c, z).collect()]
    assert got == [
        ("00:20 JST (+1)", "00:20", "JST"),
        ("00:20", None, None),
        (None, None, None),
        ("", None, None),
        ("08:10 CST\n", "08:10", "CST"),
        ("a  b", None, None),
    ]
    assert df.filter(F.col("t").isNull()).count() == 1
