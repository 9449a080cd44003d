"""Whole jobs: reruns change nothing and combined runs equal the single jobs."""

import tempfile

from pyspark.sql import functions as F

from tarmac.plans import details as details_jobs
from tarmac.plans import runs
from tarmac.schemas import DETAIL_COLUMNS
from tarmac.sources.store import TableStore
from tests.conftest import data_dir


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_daily_run_rerun_changes_nothing(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="daily-"), base=data_dir("odd"))
    first = {r.table_name: r.rows for r in runs.run_daily(store).collect()}
    snap = {n: _bag(store.read(n)) for n in ["stored_flights", "stored_airports", "stored_routes", "flight_details", "flight_details_utc"]}
    second = {r.table_name: r.rows for r in runs.run_daily(store).collect()}
    assert first == second
    assert set(first) == {"slices", "flights", "airports", "routes", "details", "details_utc", "carrier_report"}
    for n, rows in snap.items():
        assert _bag(store.read(n)) == rows, n


def test_details_merge_skips_stored_links_and_is_stable(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="details-"), base=data_dir("odd"))
    stored = store.read("flight_details")
    merged = details_jobs.merge_details(store).select(*DETAIL_COLUMNS)
    assert merged.select("link").distinct().count() == merged.count()
    assert stored.join(merged, "link", "left_anti").count() == 0
    again = details_jobs.merge_details(store).select(*DETAIL_COLUMNS)
    assert _bag(again) == _bag(merged)
    new = merged.join(stored.select("link").distinct(), "link", "left_anti")
    assert new.filter(F.col("landing_time_actual").isNull() | F.col("arrival_date").isNull()).count() == 0
