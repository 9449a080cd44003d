"""Text cleaning of listing and detail fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space (which
# includes the no-break space) plus the ASCII separators U+001C to U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove white space, no-break spaces included, from both ends."""
    return F.regexp_replace(_c(c), _OUTER_WS, "")


def collapse_spaces(c: Column | str) -> Column:
    """Turn every inner run of white space into one space."""
    return F.regexp_replace(_c(c), rf"(?U){_WS}+", " ")


def clean_airport_name(c: Column | str) -> Column:
    """Delete every "Int'l", then every "Intl" (case-sensitive, anywhere), then
    strip the ends. Inner white space, doubled spaces included, stays."""
    x = F.replace(_c(c), F.lit("Int'l"), F.lit(""))
    x = F.replace(x, F.lit("Intl"), F.lit(""))
    return strip(x)


def split_airport_codes(c: Column | str) -> tuple[Column, Column]:
    """'(TPE / RCTP)' -> ('TPE', 'RCTP'); '(KLAX)' -> ('KLAX', 'KLAX').

    Parentheses are removed. One '/' gives the two stripped parts; no '/'
    gives the remaining text twice, unstripped; two or more give two nulls.
    """
    t = F.translate(_c(c), "()", "")
    parts = F.split(t, "/", -1)
    n = F.size(parts)
    code_1 = F.when(n == 1, t).when(n == 2, strip(F.get(parts, 0)))
    code_2 = F.when(n == 1, t).when(n == 2, strip(F.get(parts, 1)))
    return code_1, code_2


def absolute_link(href: Column | str, base_url: str) -> Column:
    """Prefix the site origin to a relative link; null stays null."""
    return F.concat(F.lit(base_url), _c(href))


def scrub_time_text(c: Column | str) -> Column:
    """No-break spaces become spaces, newlines and tabs go, the text is cut at
    the first '(' and stripped: '12:35 JST (+1)' -> '12:35 JST'."""
    x = F.translate(_c(c), "\u00a0", " ")
    x = F.translate(x, "\n\t", "")
    return strip(F.substring_index(x, "(", 1))


def split_time_zone(c: Column | str) -> tuple[Column, Column]:
    """Clock and zone of a time text, or two nulls unless it has exactly two
    parts separated by single spaces."""
    parts = F.split(scrub_time_text(c), " ", -1)
    two = F.size(parts) == 2
    return F.when(two, F.get(parts, 0)), F.when(two, F.get(parts, 1))
