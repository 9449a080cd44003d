"""Rules on small inputs with results written out by hand. All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.functions.clocks import clock_minutes, wrapped_delay
from tarmac.functions.dates import crawl_time, truncated
from tarmac.functions.hours import normalize_hours
from tarmac.operators import sync
from tarmac.operators.utc import local_to_utc, numeric_zone_offset
from tarmac.plans import listing, sightings
from tarmac.sources import slices as S
from tests.conftest import data_dir


def one(spark, column):
    return spark.range(1).select(column.alias("c")).first().c


@pytest.mark.parametrize(
    ("estimate", "actual", "minutes"),
    [("23:50", "00:20", 30), ("00:10", "23:55", -15), ("08:10", "08:10", 0), ("10:00", "04:00", -360), ("10:00", "03:59", 1079), ("08:10\n", "08:20", None), ("24:00", "08:20", None)],
)
def test_delay(spark, estimate, actual, minutes):
    assert one(spark, wrapped_delay(clock_minutes(F.lit(estimate)), clock_minutes(F.lit(actual)))) == minutes


@pytest.mark.parametrize(("zone", "minutes"), [("+07", 420), ("-0930", -570), ("+07\n", None), ("CST", None)])
def test_numeric_zone(spark, zone, minutes):
    assert one(spark, numeric_zone_offset(F.lit(zone))) == minutes


def test_local_to_utc(spark):
    found = one(spark, local_to_utc(F.lit("2025年 10月 05日 (星期日)"), F.lit("07:30"), F.lit(480)))
    assert str(found) == "2025-10-04 23:30:00"


@pytest.mark.parametrize(
    ("text", "hours"),
    [
        ("['星期一: 09:00–10:00']", 1.0), ("['星期一: 09:00–10:00'] junk", 0.0), ("['星期一: 09:00–10:00',]", 1.0),
        ("['星期一:\t09:00–10:00']", 0.0), ("['星期一: 09:00–10:00\t']", 1.0), ("['星期一: 休息', None]", 0.0), ("[]", 0.0), ("['a' 'b']", 0.0),
    ],
)
def test_saved_hours(spark, text, hours):
    assert one(spark, normalize_hours(F.lit(text))) == hours


def test_naive_times_ignore_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        time = F.expr("timestamp_ntz'2025-10-05 02:15:30.75'")
        assert str(one(spark, crawl_time(time))) == "2025-10-05 02:15:30"
        assert str(one(spark, truncated(time, "hour"))) == "2025-10-05 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_due_and_pending_links(spark):
    rows = [("a", "2025-10-30 00:00:00", 0), ("a", "2025-10-29 00:00:00", 0), ("b", "2025-10-30 00:00:01", 0), ("c", "2025-10-01 00:00:00", 1), ("d", "2025-10-01 00:00:00", 0), (None, "2025-10-01 00:00:00", 0)]
    polls = spark.createDataFrame(rows, "link string, q string, sync int").selectExpr(
        "link", "cast(q as timestamp_ntz) query_date", "sync", "'EVA' corp", "date'2025-10-01' dt", "0 page_offset", "0 row_pos"
    )
    details = spark.createDataFrame([("d",), (None,)], "link string")
    as_of = F.lit("2025-11-01 00:00:00").cast("timestamp_ntz")
    assert [(r.link, r.due_rows, str(r.query_date)) for r in sync.pending_links(polls, details, as_of).collect()] == [("a", 2, "2025-10-29 00:00:00")]


def sighting_slices(spark, links, day="2025-10-01"):
    rows = spark.createDataFrame([(link,) for link in links], "link string")
    values = {f.name: F.lit(None).cast(f.dataType) for f in S.SLICE_SCHEMA if f.name not in ("link", "dt", "corp")}
    return rows.withColumns({**values, "dt": F.lit(day).cast("date"), "corp": F.lit("EVA")})


def test_interrupted_publish_is_finished_by_the_next_run(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "slices")
    S.write_slices(sighting_slices(spark, "ab").unionByName(sighting_slices(spark, "x", "2025-10-02")), path)
    merged = sighting_slices(spark, "abc")

    def broken(spark, staged, path):
        raise OSError("made-up failure")

    with monkeypatch.context() as m:
        m.setattr(S, "_publish", broken)
        with pytest.raises(OSError, match="made-up"):
            S.rewrite_slices(spark, merged, merged, path)
    for _ in range(2):
        S.publish_leftovers(spark, path)
        assert sorted(r.link for r in S.read_slices(spark, path).collect()) == ["a", "b", "c", "x"]


def test_only_touched_days_are_read(spark, tmp_path, capsys):
    path = str(tmp_path / "slices")
    S.write_slices(sighting_slices(spark, "ab"), path)
    S.days_of(S.read_slices(spark, path), sighting_slices(spark, "z")).explain()
    assert "PartitionFilters: [isnotnull(dt" in capsys.readouterr().out


def test_empty_slices_folder_does_not_hide_stored_polls(spark, monkeypatch):
    root = data_dir("sf0.001")
    expected = listing.listing_accumulate(spark, root).count()
    make = listing.output_store

    def with_empty_folder(*args):
        store = make(*args)
        os.makedirs(f"{store.root.removeprefix('file:')}/slices")
        return store

    monkeypatch.setattr(listing, "output_store", with_empty_folder)
    assert listing.listing_accumulate(spark, root).count() == expected


def test_stream_reads_a_folder_of_parts(spark, tmp_path):
    root = data_dir("sf0.001")
    spark.read.parquet(f"{root}/poll_rows.parquet").repartition(3).write.parquet(str(tmp_path / "poll_rows.parquet"))
    found, expected = (listing.daily_slice_counts(spark, r).collect() for r in (str(tmp_path), root))
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected))


def test_only_slices_with_changed_flags_are_rewritten(spark, tmp_path):
    root, path = data_dir("sf0.01"), str(tmp_path / "slices")
    polls, details = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("poll_rows", "flight_details"))
    files = lambda: {str(f) for f in (tmp_path / "slices").glob("*/*/*.parquet")}
    bag = lambda df: sorted(map(repr, df.select(*polls.columns).collect()))
    late = details.where("dt = '2025-10-10'")
    sightings.sync_slices(spark, path, polls, details.where("dt != '2025-10-10'"))
    before = files()
    found = bag(sightings.sync_slices(spark, path, polls, details))
    assert found == bag(sightings.mark_synced(spark, root))
    rewritten = before - files()
    open_rows = polls.where("sync = 0").join(late, "link", "left_semi").join(details.where("dt != '2025-10-10'"), "link", "left_anti")
    assert 0 < len(rewritten) < len(before)
    assert {tuple(f.split("/")[-3:-1]) for f in rewritten} == {(f"dt={r.dt}", f"corp={r.corp}") for r in open_rows.collect()}
    now = files()
    sightings.sync_slices(spark, path, polls, details)
    assert files() == now
