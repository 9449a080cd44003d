"""Merging polls into daily slices: the first sighting per (dt, corp, link)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.dedup import keep_first
from tarmac.schemas import SLICE_COLUMNS

SLICE_KEY = ["dt", "corp", "link"]
_POLL_ORDER = ["query_date", "page_offset", "row_pos"]


def first_per_slice_key(rows: DataFrame) -> DataFrame:
    """First row per (dt, corp, link) by crawl time, page and row; a null
    link is one key per slice."""
    return keep_first(rows, SLICE_KEY, [F.col(c).asc_nulls_first() for c in _POLL_ORDER])


def merge_into_slices(stored: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged slices, new entries), both with the crawl position columns:
    stored rows win per key, then the first
    new row of each key no stored row has.

    Each side is reduced to one row per key first (a partial top-1 before the
    shuffle), then the new keys are found with a null-safe anti-join.
    """
    s = first_per_slice_key(stored.select(*SLICE_COLUMNS, *_POLL_ORDER[1:]))
    n = first_per_slice_key(new.select(*SLICE_COLUMNS, *_POLL_ORDER[1:]))
    sk = s.select(*SLICE_KEY)
    cond = reduce(lambda a, b: a & b, [n[k].eqNullSafe(sk[k]) for k in SLICE_KEY])
    entries = n.join(sk, cond, "left_anti")
    merged = s.unionByName(entries)
    return merged, entries
