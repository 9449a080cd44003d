"""Dates in the site's Chinese form and crawl times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.text import collapse_spaces, strip

# '<year>年 <month>月 <day>日' after cutting the weekday and collapsing spaces.
CHINESE_DATE_PATTERN = r"^([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_chinese_date(c: Column | str) -> Column:
    """'2025年 10月 05日 (星期日)' -> DATE 2025-10-05; impossible dates give null.

    The weekday in parentheses is ignored, even when it is wrong.
    """
    t = collapse_spaces(strip(F.substring_index(_c(c), "(", 1)))
    y = F.regexp_extract(t, CHINESE_DATE_PATTERN, 1)
    m = F.regexp_extract(t, CHINESE_DATE_PATTERN, 2)
    d = F.regexp_extract(t, CHINESE_DATE_PATTERN, 3)
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(t.rlike(CHINESE_DATE_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def crawl_time(c: Column | str) -> Column:
    """A crawl timestamp kept to whole seconds, as a naive timestamp."""
    return truncated(c, "second")


def truncated(c: Column | str, unit: str) -> Column:
    """A naive time cut to its 'second' or 'hour', whatever the session's time zone."""
    t = _c(c).cast("timestamp_ntz")
    fine = unit == "second"
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.day(t), F.hour(t), F.minute(t) if fine else F.lit(0), (F.second(t) if fine else F.lit(0)).cast("decimal(16,6)")
    )
