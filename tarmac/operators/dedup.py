"""Keep-first deduplication and the insert-only merge.

"First" is always defined by an explicit total order, because Spark rows have
no inherent order. All operators group with null keys equal to each other, the
way a null link forms one key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order_by``; null keys are equal.

    Planned as a ``row_number() = 1`` window, which Spark splits into a partial
    group limit before the shuffle and a final one after it. A hot key (one
    link holding a tenth of all rows) therefore ships at most one row per map
    task instead of all its rows to one reducer.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order_by)
    return (
        df.withColumn("__rn", F.row_number().over(w))
        .filter(F.col("__rn") == 1)
        .drop("__rn")
    )


def any_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row per key. The choice is deterministic: the least row in
    column order, so reruns over the same input pick the same row."""
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    return keep_first(df, keys, rest)


def merge_keep_existing(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    incoming_order: Sequence[Column],
) -> DataFrame:
    """Insert-only merge: every stored row stays, and each key that no stored
    row has enters once, as its first incoming row.

    The incoming side is deduplicated first (a partial top-1 per key before
    the shuffle), then anti-joined null-safely against the stored keys, so a
    large stored table is only scanned for its keys and never re-sorted.
    """
    first_new = keep_first(incoming, keys, incoming_order)
    stored_keys = stored.select(*keys).distinct()
    cond = reduce(
        lambda a, b: a & b,
        [first_new[k].eqNullSafe(stored_keys[k]) for k in keys],
    )
    new_rows = first_new.join(stored_keys, cond, "left_anti")
    return stored.unionByName(new_rows.select(*stored.columns), allowMissingColumns=False)
