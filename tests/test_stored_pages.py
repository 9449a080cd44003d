"""The stored pages extract to what an independent reading of their layout gives."""

import html
import os
import re
from collections import Counter

import pytest

from tarmac.operators import details as X
from tarmac.operators import listing as L
from tests.conftest import data_dir

EMPTY = "<i>Sorry. No matching flights found; try again later.</i>"
BASE = "https://flights.example.net"


def _text(fragment):
    return html.unescape(re.sub(r"<[^>]+>", "", fragment))


def regex_listing_rows(pages):
    """Rows of valid pages read with regular expressions over the page layout."""
    pages = {(c, q, o): h for c, q, o, h in pages}
    crawls = {}
    for (c, q, o), h in pages.items():
        crawls.setdefault((c, q), []).append((o, h))
    good, bad = Counter(), Counter()
    for (c, q), ps in crawls.items():
        for o, h in sorted(ps):
            body = re.sub(r"<script>.*?</script>", "", h, flags=re.S)
            if EMPTY in body:
                break
            m = re.search(r'<table class="prettyTable fullWidth">(.*?)</table>', body, flags=re.S)
            if not m:
                continue
            for pos, tr in enumerate(re.findall(r"<tr[^>]*>(.*?)</tr>", m.group(1), flags=re.S)[2:]):
                tds = re.findall(r"<td[^>]*>(.*?)</td>", tr, flags=re.S)
                a = re.match(r'<span><a href="([^"]*)">(.*?)</a></span>', tds[0])
                t = re.match(r"<span><a[^>]*>(.*?)</a></span>", tds[1])
                ep = [[_text(x) for x in re.findall(r'<span dir="ltr">(.*?)</span>', td)] for td in tds[2:4]]

                def codes(text):
                    t2 = text.replace("(", "").replace(")", "")
                    parts = t2.split("/")
                    if len(parts) == 1:
                        return t2, t2
                    if len(parts) == 2:
                        return parts[0].strip(), parts[1].strip()
                    return None, None

                d1, d2 = codes(ep[0][1])
                a1, a2 = codes(ep[1][1])
                ftype = _text(t.group(1)) if t else None
                row = (c, q, o, pos, _text(a.group(2)) if a else None, ftype or None, ep[0][0], d1, d2, ep[1][0], a1, a2,
                       BASE + html.unescape(a.group(1)) if a else None)
                (good if a else bad)[row] += 1
    return good, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_rows_of_stored_pages(spark, scale):
    pages = spark.read.parquet(os.path.join(data_dir(scale), "listing_pages.parquet"))
    exp_good, exp_bad = regex_listing_rows([tuple(r) for r in pages.collect()])
    good, bad = L.listing_rows_extract(pages)
    assert Counter(tuple(r) for r in good.collect()) == exp_good
    assert sum(exp_bad.values()) == bad.count()


def regex_detail(h):
    body = re.sub(r"<script>.*?</script>", "", h, flags=re.S)
    ready = 'class="flightPageSummaryDepartureDay"' in body
    ident = re.search(r'<div class="flightPageIdent"><h1>(.*?)</h1>', body, flags=re.S)
    dep = re.search(r'<span class="flightPageSummaryDepartureDay">(.*?)</span>', body, flags=re.S)
    arr = re.search(r'<span class="flightPageSummaryArrivalDay">(.*?)</span>', body, flags=re.S)
    dist = re.findall(r'<div class="flightPageDataLabel">距離</div><div class="flightPageData"><span>(.*?)</span>', body, flags=re.S)
    distance = None
    if dist:
        distance = _text(dist[-1]).replace(",", "").replace("\t", "").replace("\n", "").strip()
    return (
        ready,
        _text(ident.group(1)).strip() if ident else None,
        _text(dep.group(1)) if dep else None,
        _text(arr.group(1)) if arr else None,
        distance,
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_detail_fields_of_stored_pages(spark, scale):
    pages = spark.read.parquet(os.path.join(data_dir(scale), "detail_pages.parquet"))
    expected = {(r.link, r.fetched_at): regex_detail(r.html) for r in pages.collect()}
    parsed = X.parse_detail_pages(pages)
    rows = parsed.withColumns(X.summary_columns()).select(
        "link", "fetched_at", "ready", "flight_no", "departure_date", "arrival_date", "fly_distance"
    )
    got = {(r.link, r.fetched_at): (r.ready, r.flight_no, r.departure_date, r.arrival_date, r.fly_distance) for r in rows.collect()}
    assert got == expected
