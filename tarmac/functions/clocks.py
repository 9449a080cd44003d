"""Clock texts ('HH:MM') and delays computed from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit 24-hour clock from 00:00 to 23:59.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9])\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_minutes(clock: Column | str) -> Column:
    """Minutes after midnight of a valid 'HH:MM' text, else null."""
    c = _c(clock)
    ok = c.rlike(CLOCK_PATTERN)
    hh = F.regexp_extract(c, CLOCK_PATTERN, 1).cast("int")
    mm = F.regexp_extract(c, CLOCK_PATTERN, 2).cast("int")
    return F.when(ok, hh * 60 + mm)


def wrapped_delay(estimate_min: Column, actual_min: Column) -> Column:
    """actual - estimate wrapped into [-360, 1080) minutes.

    Estimate and actual carry no date of their own, so a delay across midnight
    is recovered by assuming flights are at most 6 hours early or 18 late.
    """
    return (F.pmod(actual_min - estimate_min + F.lit(360), F.lit(1440)) - F.lit(360)).cast("int")
