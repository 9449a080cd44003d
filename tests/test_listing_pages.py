"""Listing pages rendered from known rows extract back to those rows."""

import datetime as dt

from pyspark.sql import types as T

from tarmac.operators import listing as L
from tests import pages as P

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("corp", T.StringType()),
        T.StructField("query_date", T.TimestampNTZType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)
Q1 = dt.datetime(2025, 10, 5, 8, 0, 3)
Q2 = dt.datetime(2025, 10, 5, 9, 0, 4)
Q3 = dt.datetime(2025, 10, 5, 10, 0, 5)


def _pages(spark):
    r1 = P.listing_row("EVA12", "/live/flight/EVA12/history/20251005", "B77W", "Taiwan Taoyuan Int'l", "(TPE / RCTP)", "Los Angeles Intl", "(KLAX)")
    r2 = P.listing_row("EVA14", "/live/flight/EVA14/x", "", "Kansai Int'l", "(KIX / RJBB)", "Taoyuan", "(A/B/C)")
    r3 = P.listing_row("EVA16", "/live/flight/EVA16/x", "A321", "Narita", "(NRT / RJAA)", "Taoyuan", "(TPE / RCTP)", anchor=False)
    r4 = P.listing_row("EVA18", "/live/flight/EVA18/x", "A333", "Naha", "(OKA / ROAH)", "Taoyuan", "(TPE / RCTP)")
    rows = [
        # crawl 1: pages 0 and 20 valid, 40 empty, 60 has rows but comes after the empty page
        ("EVA", Q1, 0, P.listing_page([r1, r2])),
        ("EVA", Q1, 20, P.listing_page([r3])),
        ("EVA", Q1, 20, P.listing_page([r3])),  # stored twice
        ("EVA", Q1, 40, P.empty_page()),
        ("EVA", Q1, 60, P.listing_page([r4])),
        # crawl 2: empty from the start
        ("EVA", Q2, 0, P.empty_page()),
        ("EVA", Q2, 20, P.listing_page([r4])),
        # crawl 3: no closing empty page
        ("CAL", Q3, 0, P.listing_page([r4])),
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_valid_pages_cut_at_first_empty_page(spark):
    got = {(r.corp, r.query_date, r.page_offset) for r in L.listing_pages_valid(_pages(spark)).collect()}
    assert got == {("EVA", Q1, 0), ("EVA", Q1, 20), ("CAL", Q3, 0)}
    assert L.listing_pages_valid(_pages(spark)).count() == 3


def test_rows_extract_to_known_values(spark):
    good, bad = L.listing_rows_extract(_pages(spark), base_url="https://site.example")
    rows = {(r.corp, r.query_date, r.page_offset, r.row_pos): r for r in good.collect()}
    assert set(rows) == {("EVA", Q1, 0, 0), ("EVA", Q1, 0, 1), ("CAL", Q3, 0, 0)}
    a = rows[("EVA", Q1, 0, 0)]
    assert a.flight_no == "EVA12" and a.flight_type == "B77W"
    assert a.departure_airport == "Taiwan Taoyuan Int'l"
    assert (a.departure_airport_code_1, a.departure_airport_code_2) == ("TPE", "RCTP")
    assert (a.arrival_airport_code_1, a.arrival_airport_code_2) == ("KLAX", "KLAX")
    assert a.link == "https://site.example/live/flight/EVA12/history/20251005"
    b = rows[("EVA", Q1, 0, 1)]
    assert b.flight_type is None  # empty aircraft cell
    assert b.departure_airport == "Kansai Int'l"  # entities decoded, untrimmed
    assert (b.arrival_airport_code_1, b.arrival_airport_code_2) == (None, None)  # two slashes
    rejects = bad.collect()
    assert [(r.page_offset, r.row_pos, r.flight_no, r.link) for r in rejects] == [(20, 0, None, None)]


def test_code_texts_cover_all_pages(spark):
    texts = {r.code_text for r in L.code_texts(_pages(spark)).collect()}
    assert "(OKA / ROAH)" in texts and "(A/B/C)" in texts and "(KLAX)" in texts


def test_read_listing_page_ignores_script_and_other_tables():
    page = P.listing_page([]).replace("<body>", "<body><table class=\"other\"><tr><td>x</td></tr></table>")
    empty, rows = L.read_listing_page(page)
    assert not empty and rows == []
    assert L.read_listing_page(P.empty_page()) == (True, [])
