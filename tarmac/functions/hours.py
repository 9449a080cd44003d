"""Opening hours: time ranges, weekday texts and saved opening-hours values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.text import strip

# Day specs that are not ranges: closed, and open around the clock.
CLOSED = "休息"
OPEN_24H = "24 小時營業"
# Saved values that mean "no opening hours".
NULL_WORDS = ("nan", "na", "null", "none")

# A clock H:MM or HH:MM from 00:00 to 23:59.
RANGE_CLOCK = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\z"

# A bracketed list of quoted strings and nothing else.
_QUOTED = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
TEXT_LIST = rf"(?s)^\s*\[\s*(?:{_QUOTED}\s*(?:,\s*{_QUOTED}\s*)*+,?\s*)?\]\s*\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _range_clock_minutes(c: Column) -> Column:
    return F.when(
        c.rlike(RANGE_CLOCK),
        F.regexp_extract(c, RANGE_CLOCK, 1).cast("int") * 60 + F.regexp_extract(c, RANGE_CLOCK, 2).cast("int"),
    )


def range_hours(c: Column | str) -> Column:
    """Hours in 'HH:MM - HH:MM' (hyphen or en dash), wrapping past midnight;
    equal ends give 0; anything else, '24:00' included, gives null."""
    parts = F.split(F.translate(_c(c), "–", "-"), "-", -1)
    two = F.size(parts) == 2
    start = _range_clock_minutes(strip(F.get(parts, 0)))
    end = _range_clock_minutes(strip(F.get(parts, 1)))
    return F.when(two, F.pmod(end - start, F.lit(1440)) / F.lit(60.0))


def day_spec(entry: Column) -> Column:
    """The stripped part of a weekday text after its first ': ', or null."""
    pos = F.instr(entry, ": ")
    return F.when(pos > 0, strip(F.substr(entry, pos + F.lit(2))))


def range_pieces(spec: Column) -> Column:
    """The stripped comma-separated pieces of a day spec."""
    return F.transform(F.split(spec, ",", -1), lambda p: strip(p))


def entry_hours(entry: Column) -> Column:
    """Hours of one weekday text: closed 0, around the clock 24, otherwise the
    sum of its ranges; null without ': ' or with an unreadable range."""
    spec = day_spec(entry)
    ranges = F.aggregate(
        F.transform(range_pieces(spec), lambda p: range_hours(p)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return (
        F.when(spec.isNull(), F.lit(None).cast("double"))
        .when(spec == F.lit(CLOSED), F.lit(0.0))
        .when(spec == F.lit(OPEN_24H), F.lit(24.0))
        .otherwise(ranges)
    )


def weekly_hours(entries: Column | str) -> Column:
    """Sum of the entries' hours; null when any entry is; 0 for an empty list."""
    return F.aggregate(F.transform(_c(entries), entry_hours), F.lit(0.0), lambda acc, x: acc + x)


def list_hours(entries: Column | str) -> Column:
    """Weekly hours of a list that must be fully readable, else 0."""
    e = _c(entries)
    return F.coalesce(weekly_hours(e), F.lit(0.0))


def read_text_list(c: Column | str) -> Column:
    """A saved list literal such as "['星期一: 休息', ...]" (single or double
    quotes, backslash escapes like \\xa0) as array<string>; null when the
    text as a whole is not a list of strings. A comma after the last one is allowed."""
    x = _c(c)
    t = F.regexp_replace(x, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    t = F.regexp_replace(t, r",\s*\]\s*\z", "]")
    parsed = F.from_json(t, "array<string>", {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"})
    return F.when(x.rlike(TEXT_LIST), parsed)


def normalize_hours(c: Column | str) -> Column:
    """Weekly hours of a saved opening-hours text, 0 for anything unusable."""
    x = _c(c)
    blank = x.isNull() | x.isin("", "0") | F.lower(x).isin(*NULL_WORDS)
    entries = read_text_list(x)
    return (
        F.when(blank, F.lit(0.0))
        .when(entries.isNull() | (F.size(entries) == 0), F.lit(0.0))
        .otherwise(list_hours(entries))
    )


def hours_of_number(c: Column | str) -> Column:
    """Weekly hours saved as a number; 0 for null, NaN and negative ones."""
    x = _c(c).cast("double")
    return F.when(x.isNotNull() & ~F.isnan(x) & (x > 0), x).otherwise(F.lit(0.0))


def normalized_hours(df: DataFrame, column: str) -> Column:
    """Weekly hours of a column of saved opening hours, which may hold texts, lists of weekday texts, or numbers."""
    kind = df.schema[column].dataType
    if isinstance(kind, T.ArrayType):
        return list_hours(column)
    return hours_of_number(column) if isinstance(kind, T.NumericType) else normalize_hours(column)
