"""The detail fetch's work list as a stream.

Polls and detail pages are read as two streams and meet per link in keyed state. A
link's timer runs until 48 hours after its first sighting. When it goes off, the
link is given out, unless a ready page of it was fetched by then.

Time is the crawl time of the polls: the watermark follows separate clock rows
without a link. The sightings themselves carry no event time, so none counts as late
and is lost when a batch ends in the middle of a crawl.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tarmac.operators.details import parse_detail_pages
from tarmac.operators.sync import DUE_AFTER_HOURS
from tarmac.schemas import POLL_ROW_SCHEMA

PAGE_SCHEMA = "link string, fetched_at timestamp_ntz, html string"
DUE_SCHEMA = "link string, first_seen timestamp_ntz, due_at timestamp_ntz"
_WAIT = DUE_AFTER_HOURS * 3_600_000_000  # microseconds, as all times here
_NEVER = np.iinfo(np.int64).max


def _micros(times: pd.Series) -> pd.Series:
    return times.to_numpy("datetime64[us]").astype(np.int64)


def _sightings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each link's first crawl time in a batch of polls, and one clock row with the last one."""
    for polls in frames:
        if len(polls):
            times = pd.DataFrame({"link": polls["link"], "seen": _micros(polls["query_date"])})
            first = times.groupby("link", as_index=False)["seen"].min()
            clock = pd.DataFrame({"link": [None], "seen": [None], "clock": [times["seen"].max()]}, dtype=object)
            yield pd.concat([first.astype(object), clock])[["link", "seen", "clock"]].astype({"seen": "Int64", "clock": "Int64"})


def _first_fetches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in frames:
        times = pd.DataFrame({"link": pages["link"], "fetched": _micros(pages["fetched_at"])})
        yield times.groupby("link", as_index=False)["fetched"].min()


def _follow_link(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """State: first crawl time, first ready page's time, and whether the link has been decided on."""
    if key[0] is None:
        return
    seen, fetched, decided = state.get if state.exists else (_NEVER, _NEVER, False)
    if decided:
        return
    if not state.hasTimedOut:
        for frame in frames:
            seen = min([seen, *frame["seen"].dropna()])
            fetched = min([fetched, *frame["fetched"].dropna()])
    due = seen + _WAIT if seen != _NEVER else _NEVER
    decided = seen != _NEVER and (fetched <= due or due <= state.getCurrentWatermarkMs() * 1000)
    state.update((int(seen), int(fetched), bool(decided)))
    if not decided and seen != _NEVER:
        # A timer goes off once the watermark has passed it; the link is due when the watermark reaches it.
        state.setTimeoutTimestamp(due // 1000 - 1)
    if decided and fetched > due:
        yield pd.DataFrame({"link": [key[0]], "first_seen": [np.datetime64(int(seen), "us")], "due_at": [np.datetime64(int(due), "us")]})


def due_links(polls: DataFrame, pages: DataFrame) -> DataFrame:
    """Each link once, 48 hours after its first sighting, unless its details have arrived.

    ``polls`` (link, query_date) and ``pages`` (link, fetched_at, html) are streams;
    polls come in crawl order, and a page before the polls of its fetch time. Links are
    reduced to one row per batch of rows before they are shuffled, so a link that every
    listing shows costs little. A link's state is kept for good, because a link that is
    still listed must not come out again.
    """
    seen = polls.select("link", "query_date").mapInPandas(_sightings, "link string, seen long, clock long")
    ready = parse_detail_pages(pages).where("ready").select("link", "fetched_at").mapInPandas(_first_fetches, "link string, fetched long")
    # Polls stand first: Spark asks the first source for new files first, so it never sees a poll without the pages that came before.
    both = seen.unionByName(ready, allowMissingColumns=True).withColumn("clock", F.timestamp_micros("clock")).withWatermark("clock", "0 seconds")
    return both.groupBy("link").applyInPandasWithState(
        _follow_link, DUE_SCHEMA, "seen long, fetched long, decided boolean", "append", GroupStateTimeout.EventTimeTimeout
    )


def start_due_links(
    spark: SparkSession,
    polls_path: str,
    pages_path: str,
    out_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write due links as Parquet under ``out_path``; a restart goes on from ``checkpoint_path``.

    ``max_files_per_trigger`` limits the poll files of a batch. Pages are always taken
    up to the newest, since a link must not come out before its page is looked at.
    """
    reader = spark.readStream.schema(POLL_ROW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    due = due_links(reader.parquet(polls_path), spark.readStream.schema(PAGE_SCHEMA).parquet(pages_path))
    writer = due.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint_path).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_due_links(spark: SparkSession, out_path: str) -> DataFrame:
    """The links given out so far."""
    return spark.read.schema(DUE_SCHEMA).parquet(out_path)
