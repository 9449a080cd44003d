"""Tasks that read pages hold few of them at a time."""

import datetime
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import functions as F

from tarmac.operators import details, listing
from tarmac.operators.details import parse_detail_pages
from tarmac.operators.listing import parse_listing_pages
from tarmac.plans.details import merge_details
from tarmac.plans.listing import accumulate_listings, extract_sightings
from tarmac.schemas import DETAIL_COLUMNS, POLL_ROW_SCHEMA
from tarmac.sources.store import TableStore

# Pages made up for the test.
N = 100
TIME = datetime.datetime(2025, 9, 1)


def reading_task(parse, columns: dict, **options) -> list[pa.RecordBatch]:
    """What the task behind `parse` returns for one batch of rows."""
    batch = pa.RecordBatch.from_pydict(columns)
    pages = SimpleNamespace(mapInArrow=lambda run, schema: list(run(iter([batch]))))
    return parse(SimpleNamespace(select=lambda *names: pages), **options)


def test_listing_pages_are_read_a_few_at_a_time():
    html = [f"<i>page {k}</i>" for k in range(N)]
    page = {"corp": ["EVA"] * N, "query_date": [TIME] * N, "page_offset": pa.array(range(N), pa.int32()), "html": html}
    out = reading_task(parse_listing_pages, page, keep_html=True)
    assert max(b.num_rows for b in out) < N / 4
    assert [h for b in out for h in b.column("html").to_pylist()] == html
    assert [k for b in out for k in b.column("page_offset").to_pylist()] == list(range(N))


def test_detail_pages_are_read_a_few_at_a_time():
    page = {"link": [f"/flight/{k}" for k in range(N)], "fetched_at": [TIME] * N, "html": [f"<div>{'Gate' * (k % 2)}</div>" for k in range(N)]}
    out = reading_task(parse_detail_pages, page)
    assert max(b.num_rows for b in out) < N / 4
    assert [g for b in out for g in b.column("gate_exist").to_pylist()] == [k % 2 for k in range(N)]


def small_batches_only(module):
    """The module's page reader, failing where Spark hands it more than 4 MB at once."""
    few_pages = module.few_pages

    def checked(batches):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise ValueError(f"{batch.nbytes} bytes at once")
            yield from few_pages(iter([batch]))

    return checked


def long_listing_pages(spark):
    """600 pages of 20 kB in one partition, each with one row that has no link."""
    page = F.concat(F.lit("<table class='prettyTable fullWidth'><tr></tr><tr></tr><tr><td></td></tr></table>"), F.repeat(F.lit(" "), 20_000))
    return spark.range(0, 600, 1, 1).select(
        F.lit("EVA").alias("corp"), F.lit(TIME).cast("timestamp_ntz").alias("query_date"), F.col("id").cast("int").alias("page_offset"), page.alias("html")
    )


def test_stored_listing_pages_come_in_small_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "few_pages", small_batches_only(listing))
    store = TableStore(spark, str(tmp_path))
    assert extract_sightings(store, long_listing_pages(spark)).count() == 0
    assert store.read("listing_rejects").count() == 600


def test_accumulated_listing_pages_come_in_small_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "few_pages", small_batches_only(listing))
    store = TableStore(spark, str(tmp_path))
    poll = {"corp": "EVA", "dt": TIME.date(), "query_date": TIME, "link": "/flight/1", "page_offset": 0, "row_pos": 0}
    polls = spark.createDataFrame([tuple(poll.get(c) for c in POLL_ROW_SCHEMA.names)], POLL_ROW_SCHEMA)
    assert accumulate_listings(spark, f"{tmp_path}/slices", polls, long_listing_pages(spark), store).count() == 1
    assert store.read("listing_rejects").count() == 600


def test_merged_detail_pages_come_in_small_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(details, "few_pages", small_batches_only(details))
    store = TableStore(spark, str(tmp_path))
    links = spark.range(0, 600, 1, 1).select(F.concat(F.lit("/flight/"), "id").alias("link"), F.lit(TIME).cast("timestamp_ntz").alias("fetched_at"))
    store.replace("detail_pages", links.withColumn("html", F.repeat(F.lit(" "), 20_000)))
    store.replace("flight_details", spark.createDataFrame([], ", ".join(f"{c} {'date' if c == 'dt' else 'string'}" for c in DETAIL_COLUMNS)))
    polls = links.select("link", F.lit(TIME).cast("date").alias("dt"), F.lit("EVA").alias("corp"), F.col("fetched_at").alias("query_date"), F.lit(0).alias("page_offset"), F.lit(0).alias("row_pos"))
    assert merge_details(store, polls=polls).count() == 0
    assert store.read("detail_rejects").count() == 600
