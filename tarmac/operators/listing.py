"""Listing pages -> sightings.

Stored listing pages are parsed once, in an Arrow-batched map over the page
table; the parser emits the page's empty flag and the raw text of each data
row. Everything else (cutting crawls at their first empty page, code
splitting, links, dedup) is native Spark.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.dates import crawl_time
from tarmac.functions.html_tree import few_pages, parse_html, text_of
from tarmac.functions.text import absolute_link, split_airport_codes
from tarmac.schemas import DEFAULT_BASE_URL

# The sentence an empty listing page shows in an <i> element.
EMPTY_PAGE_TEXT = "Sorry. No matching flights found; try again later."
LISTING_TABLE_CLASS = "prettyTable fullWidth"
# The first two rows of the listing table are headers.
HEADER_ROWS = 2

CRAWL = ["corp", "query_date"]
PAGE_KEY = ["corp", "query_date", "page_offset"]

ROW_STRUCT = T.StructType(
    [
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("has_link", T.BooleanType()),
        T.StructField("flight_no", T.StringType()),
        T.StructField("href", T.StringType()),
        T.StructField("flight_type", T.StringType()),
        T.StructField("dep_name", T.StringType()),
        T.StructField("dep_codes", T.StringType()),
        T.StructField("arr_name", T.StringType()),
        T.StructField("arr_codes", T.StringType()),
    ]
)
_ROW_ARROW = pa.struct(
    [
        ("row_pos", pa.int32()),
        ("has_link", pa.bool_()),
        ("flight_no", pa.string()),
        ("href", pa.string()),
        ("flight_type", pa.string()),
        ("dep_name", pa.string()),
        ("dep_codes", pa.string()),
        ("arr_name", pa.string()),
        ("arr_codes", pa.string()),
    ]
)


def _first_a_in_first_span(td):
    if td is None:
        return None
    span = td.find("span")
    return None if span is None else span.find("a")


def _endpoint(td):
    if td is None:
        return None, None
    spans = td.find_all("span", dir="ltr")
    name = text_of(spans[0]) if spans else None
    codes = text_of(spans[1]) if len(spans) > 1 else None
    return name, codes


def read_listing_page(html: str | None) -> tuple[bool, list[dict]]:
    """(is_empty, data rows) of one listing page."""
    doc = parse_html(html)
    empty = any(i.text() == EMPTY_PAGE_TEXT for i in doc.find_all("i"))
    table = None
    for t in doc.find_all("table"):
        if " ".join(t.classes()) == LISTING_TABLE_CLASS:
            table = t
            break
    rows = []
    if table is not None:
        for pos, tr in enumerate(table.find_all("tr")[HEADER_ROWS:]):
            tds = tr.find_all("td")
            tds = tds + [None] * (4 - len(tds))
            a = _first_a_in_first_span(tds[0])
            href = None if a is None else a.attrs.get("href")
            ft = _first_a_in_first_span(tds[1])
            dep_name, dep_codes = _endpoint(tds[2])
            arr_name, arr_codes = _endpoint(tds[3])
            rows.append(
                {
                    "row_pos": pos,
                    "has_link": href is not None,
                    "flight_no": text_of(a),
                    "href": href,
                    "flight_type": text_of(ft),
                    "dep_name": dep_name,
                    "dep_codes": dep_codes,
                    "arr_name": arr_name,
                    "arr_codes": arr_codes,
                }
            )
    return empty, rows


def parse_listing_pages(pages: DataFrame, keep_html: bool = False) -> DataFrame:
    """One row per stored page: its key, ``is_empty`` and its data ``rows``.

    The html column is projected away before the Python step unless
    ``keep_html`` asks to carry it through.
    """
    cols = [*PAGE_KEY, "html"]
    out_fields = [
        T.StructField("corp", T.StringType()),
        T.StructField("query_date", T.TimestampNTZType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("is_empty", T.BooleanType()),
        T.StructField("rows", T.ArrayType(ROW_STRUCT)),
    ]
    if keep_html:
        out_fields.append(T.StructField("html", T.StringType()))
    schema = T.StructType(out_fields)

    def run(batches):
        for b in few_pages(batches):
            flags, rows = [], []
            for h in b.column("html").to_pylist():
                e, r = read_listing_page(h)
                flags.append(e)
                rows.append(r)
            arrays = [
                b.column("corp"),
                b.column("query_date"),
                b.column("page_offset"),
                pa.array(flags, pa.bool_()),
                pa.array(rows, pa.list_(_ROW_ARROW)),
            ]
            names = ["corp", "query_date", "page_offset", "is_empty", "rows"]
            if keep_html:
                arrays.append(b.column("html"))
                names.append("html")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return pages.select(*cols).mapInArrow(run, schema)


def cut_at_first_empty(parsed: DataFrame) -> DataFrame:
    """Pages of each crawl before its first empty page, each page key once.

    The cut is a min over the crawl's pages (a crawl has a few dozen pages);
    the per-page dedup reuses the crawl partitioning, so this is one shuffle.
    """
    w = Window.partitionBy(*CRAWL)
    cut = F.min(F.when(F.col("is_empty"), F.col("page_offset"))).over(w)
    kept = parsed.withColumn("__cut", cut).filter(
        F.col("__cut").isNull() | (F.col("page_offset") < F.col("__cut"))
    )
    return kept.dropDuplicates(PAGE_KEY).drop("__cut")


def listing_pages_valid(pages: DataFrame) -> DataFrame:
    """Each crawl's stored pages before its first empty page, html unchanged."""
    return cut_at_first_empty(parse_listing_pages(pages, keep_html=True)).select(*PAGE_KEY, "html")


def listing_rows(valid_parsed: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Explode parsed pages into rows with codes split and links made absolute.

    Keeps ``has_link`` so callers can route linkless rows to rejects.
    """
    r = valid_parsed.select(*PAGE_KEY, F.inline("rows"))
    d1, d2 = split_airport_codes("dep_codes")
    a1, a2 = split_airport_codes("arr_codes")
    return r.select(
        "corp",
        "query_date",
        "page_offset",
        "row_pos",
        "flight_no",
        F.when(F.col("flight_type") != F.lit(""), F.col("flight_type")).alias("flight_type"),
        F.col("dep_name").alias("departure_airport"),
        d1.alias("departure_airport_code_1"),
        d2.alias("departure_airport_code_2"),
        F.col("arr_name").alias("arrival_airport"),
        a1.alias("arrival_airport_code_1"),
        a2.alias("arrival_airport_code_2"),
        absolute_link("href", base_url).alias("link"),
        "has_link",
    )


LISTING_ROW_COLUMNS = [
    "corp",
    "query_date",
    "page_offset",
    "row_pos",
    "flight_no",
    "flight_type",
    "departure_airport",
    "departure_airport_code_1",
    "departure_airport_code_2",
    "arrival_airport",
    "arrival_airport_code_1",
    "arrival_airport_code_2",
    "link",
]


def listing_rows_extract(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> tuple[DataFrame, DataFrame]:
    """(sightings, rejects) from the valid pages; rejects are rows with no link."""
    rows = listing_rows(cut_at_first_empty(parse_listing_pages(pages)), base_url)
    good = rows.filter(F.col("has_link")).select(*LISTING_ROW_COLUMNS)
    bad = rows.filter(~F.col("has_link")).drop("has_link")
    return good, bad


def code_texts(pages: DataFrame) -> DataFrame:
    """Every raw code text of the listing rows of all pages, one row per distinct text."""
    parsed = parse_listing_pages(pages)
    r = parsed.select(F.inline("rows"))
    texts = r.select(F.explode(F.array("dep_codes", "arr_codes")).alias("code_text"))
    return texts.filter(F.col("code_text").isNotNull()).distinct()


def with_crawl_day(rows: DataFrame) -> DataFrame:
    """dt = the date of the crawl time, kept to whole seconds."""
    return rows.withColumn("query_date", crawl_time("query_date")).withColumn(
        "dt", F.to_date("query_date")
    )
