"""The stream of due links against a count over the whole tables. Small polls and pages are made up for the test."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest

from tarmac.operators.details import parse_detail_pages
from tarmac.plans.sightings import due_link_stream
from tarmac.schemas import POLL_ROW_SCHEMA
from tarmac.streaming.due_links import PAGE_SCHEMA, read_due_links, start_due_links
from tests.conftest import data_dir

T0 = datetime(2025, 9, 1)
READY, LOADING = '<span class="flightPageSummaryDepartureDay">x</span>', "<p>loading</p>"


def plain_due_links(polls, pages):
    first = {}
    for link, seen in polls:
        if link is not None:
            first[link] = min(seen, first.get(link, seen))
    now = max(seen for _, seen in polls)
    served = {link for link, fetched, ready in pages if ready and link in first and fetched <= first[link] + timedelta(hours=48)}
    return {(link, seen, seen + timedelta(hours=48)) for link, seen in first.items() if link not in served and seen + timedelta(hours=48) <= now}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_polls_and_pages(spark, scale):
    root = data_dir(scale)
    polls = [tuple(r) for r in spark.read.parquet(f"{root}/poll_rows.parquet").select("link", "query_date").collect()]
    pages = [tuple(r) for r in parse_detail_pages(spark.read.parquet(f"{root}/detail_pages.parquet")).select("link", "fetched_at", "ready").collect()]
    found = [tuple(r) for r in due_link_stream(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_due_links(polls, pages)


def test_batches_and_restarts_change_nothing(spark):
    hours = timedelta(hours=1)
    polls = [("stuck", T0 + k * hours) for k in range(0, 120, 3)]
    polls += [("served", T0), ("late page", T0), ("early page", T0 + 5 * hours), ("loading", T0 + 6 * hours), (None, T0)]
    polls += [("on the edge", T0 + 69 * hours), ("too new", T0 + 70 * hours), ("same time", T0 + 6 * hours), ("other file", T0 + 6 * hours)]
    pages = [("served", T0 + 48 * hours, READY), ("late page", T0 + 48 * hours + timedelta(seconds=1), READY), ("early page", T0, READY), ("loading", T0 + 7 * hours, LOADING), ("never listed", T0, READY)]
    polls.sort(key=lambda p: (p[1], p[0] or ""))
    work = tempfile.mkdtemp(prefix="due-links-")
    empty = dict.fromkeys(POLL_ROW_SCHEMA.fieldNames())
    size = 7

    def put(kind, number, rows, schema):
        path = f"{work}/{kind}/part-{number:03d}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(f"{path}/{name}", (1_700_000_000 + number,) * 2)

    def run():
        query = start_due_links(spark, f"{work}/polls/*", f"{work}/pages/*", f"{work}/out", f"{work}/checkpoint", max_files_per_trigger=2)
        query.awaitTermination()
        return {tuple(r) for r in read_due_links(spark, f"{work}/out").collect()}

    given_out = []
    for number, at in enumerate(range(0, len(polls), size)):
        part = polls[at : at + size]
        last = at + size >= len(polls)
        before = T0 - hours if at == 0 else polls[at - 1][1]
        new = [p for p in pages if (p[1] > before) and (last or p[1] <= part[-1][1])]
        if new:
            put("pages", number, new, PAGE_SCHEMA)
        elif number == 0:
            put("pages", number, [("nothing", T0, LOADING)], PAGE_SCHEMA)
        put("polls", number, [tuple({**empty, "link": link, "query_date": seen}.values()) for link, seen in part], POLL_ROW_SCHEMA)
        if number % 2 or last:
            given_out.append(run())
    assert all(a <= b for a, b in zip(given_out, given_out[1:])) and len(given_out[1]) < len(given_out[-1])
    assert given_out[-1] == plain_due_links(polls, [(link, at, html == READY) for link, at, html in pages]) == run()
    assert spark.read.parquet(f"{work}/out").count() == len(given_out[-1])
