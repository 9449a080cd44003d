"""Prefixed sequential IDs such as FLT_001, APT007 and ARL1000."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null or ''."""
    x = _c(c)
    return x.isNull() | (x == F.lit(""))


def id_number(c: Column | str) -> Column:
    """The number formed by the first run of digits; null without digits or
    for blank IDs. Leading zeros do not matter: 'APT007' gives 7."""
    x = _c(c)
    digits = F.regexp_extract(x, r"([0-9]+)", 1)
    return F.when(~is_blank(x), digits.try_cast("long"))


def next_id_start(c: Column | str) -> Column:
    """Aggregate: one above the largest ID number, or 1 when there is none."""
    return (F.coalesce(F.max(id_number(c)), F.lit(0)) + F.lit(1)).cast("bigint")


def format_id(prefix: str, number: Column, width: int = 3) -> Column:
    """prefix + number zero-padded to at least ``width`` digits; wider
    numbers print in full (FLT_1000)."""
    if width < 1:
        raise ValueError("width must be at least 1")
    return F.when(number.isNotNull(), F.format_string(f"%s%0{width}d", F.lit(prefix), number))
