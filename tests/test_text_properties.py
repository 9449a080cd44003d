"""Text functions agree with plain-Python statements of their rules on generated strings."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.functions.dates import parse_chinese_date
from tarmac.functions.text import clean_airport_name, split_airport_codes, split_time_zone

PIECES = ["Int'l", "Intl", "Int", "'l", " ", "\u00a0", "\t", "(", ")", "/", " / ", "TPE", "RCTP", "a", "年", "月", "日",
          "2025", "10", "5", "13", "40", ":", "08", "JST", "(+1)", "\n"]
texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=50, max_size=120)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_strip(s):
    return s.strip()


def py_clean(s):
    return s.replace("Int'l", "").replace("Intl", "").strip()


def py_codes(s):
    t = s.replace("(", "").replace(")", "")
    parts = t.split("/")
    if len(parts) == 1:
        return t, t
    if len(parts) == 2:
        return parts[0].strip(), parts[1].strip()
    return None, None


def py_time(s):
    t = s.replace("\u00a0", " ").replace("\n", "").replace("\t", "")
    t = t.split("(", 1)[0].strip()
    parts = t.split(" ")
    return (parts[0], parts[1]) if len(parts) == 2 else (None, None)


def py_date(s):
    import datetime as dt

    t = re.sub(r"\s+", " ", s.split("(", 1)[0].strip())
    m = re.fullmatch(r"([0-9]{4})年 ([0-9]{1,2})月 ([0-9]{1,2})日", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


@SETTINGS
@given(values=texts)
def test_text_functions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    c1, c2 = split_airport_codes("t")
    clock, zone = split_time_zone("t")
    rows = df.select("t", clean_airport_name("t"), c1, c2, clock, zone).collect()
    for t, clean, a, b, ck, zn in rows:
        assert clean == py_clean(t), t
        assert (a, b) == py_codes(t), t
        assert (ck, zn) == py_time(t), t


dates = st.builds(
    lambda y, m, d, sp, wd: f"{y}年{sp}{m}月{sp}{d}日 ({wd})",
    st.sampled_from(["2025", "2024", "202", "20255"]),
    st.sampled_from(["1", "01", "10", "12", "13", "2", "02"]),
    st.sampled_from(["1", "05", "28", "29", "30", "31", "40"]),
    st.sampled_from([" ", "  ", "\u00a0", ""]),
    st.sampled_from(["星期日", "星期一"]),
)


@SETTINGS
@given(values=st.lists(dates, min_size=30, max_size=80))
def test_chinese_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    for t, d in df.select("t", parse_chinese_date("t")).collect():
        assert d == py_date(t), t
