"""Detail pages -> flight detail rows, and the detail work list.

A detail page is parsed once in an Arrow-batched map that returns the raw
texts at the known positions (identity, label rows, summary, time blocks).
Cleaning, the gate layout choice and clock/zone splitting are native
expressions over those texts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.html_tree import Element, few_pages, parse_html, text_of
from tarmac.functions.text import split_time_zone, strip
from tarmac.schemas import DETAIL_FIELDS

# Class token of the departure day: present once the page finished rendering.
READY_CLASS = "flightPageSummaryDepartureDay"
# Words that mark a gate line (Traditional and Simplified Chinese, English).
GATE_WORDS = ("閘口", "停机位", "Gate", "gate")
# The label of the distance data row.
DISTANCE_LABEL = "距離"

PAGE_KEY = ["link", "fetched_at"]

_BLOCK = T.StructType(
    [
        T.StructField("spans", T.ArrayType(T.StringType())),
        T.StructField("actual_div", T.StringType()),
        T.StructField("actual_div_span", T.StringType()),
    ]
)
_BLOCK_ARROW = pa.struct(
    [("spans", pa.list_(pa.string())), ("actual_div", pa.string()), ("actual_div_span", pa.string())]
)

RAW_FIELDS = [
    ("ready", T.BooleanType(), pa.bool_()),
    ("gate_exist", T.IntegerType(), pa.int32()),
    ("flight_no_raw", T.StringType(), pa.string()),
    ("type_raw", T.StringType(), pa.string()),
    ("company_raw", T.StringType(), pa.string()),
    ("distance_raw", T.StringType(), pa.string()),
    ("dep_code_raw", T.StringType(), pa.string()),
    ("dep_city_raw", T.StringType(), pa.string()),
    ("arr_code_raw", T.StringType(), pa.string()),
    ("arr_city_raw", T.StringType(), pa.string()),
    ("departure_date", T.StringType(), pa.string()),
    ("arrival_date", T.StringType(), pa.string()),
    ("blocks", T.ArrayType(_BLOCK), pa.list_(_BLOCK_ARROW)),
]


def _first_text(parent, tag, cls):
    if parent is None:
        return None
    return text_of(parent.find(tag, cls=cls))


def page_layout(doc: Element) -> str:
    """The distinct class names of a page's elements, in code point order."""
    return " ".join(sorted({name for element in doc.iter() for name in element.classes()}))


def read_detail_page(html: str | None, with_layout: bool = False) -> dict:
    """Raw texts of one detail page at the positions the site uses."""
    doc = parse_html(html)
    ready = doc.find(cls=READY_CLASS) is not None
    gate = int(any(any(w in d.text() for w in GATE_WORDS) for d in doc.find_all("div") if d.ancestor("div") is None))
    ident = doc.find("div", cls="flightPageIdent")
    rows = doc.find_all("div", cls="flightPageDataRow")

    def row_value(n):
        if len(rows) <= n:
            return None
        return _first_text(rows[n], "div", "flightPageData")

    distance = None
    labels = [
        lab
        for lab in doc.find_all("div", cls="flightPageDataLabel")
        if lab.text().strip() == DISTANCE_LABEL
    ]
    if labels:
        holder = labels[-1].ancestor("div", "flightPageDataRow")
        if holder is not None:
            distance = text_of(holder.find("span"))
    origin = doc.find("div", cls="flightPageSummaryOrigin")
    dest = doc.find("div", cls="flightPageSummaryDestination")
    blocks = []
    for b in doc.find_all("div", cls="flightPageDataTimesChild"):
        act = b.find("div", cls="flightPageDataActualTimeText")
        blocks.append(
            {
                "spans": [s.text() for s in b.find_all("span")],
                "actual_div": text_of(act),
                "actual_div_span": None if act is None else text_of(act.find("span")),
            }
        )
    return {
        "ready": ready,
        "gate_exist": gate,
        "flight_no_raw": None if ident is None else text_of(ident.find("h1")),
        "type_raw": row_value(0),
        "company_raw": row_value(2),
        "distance_raw": distance,
        "dep_code_raw": _first_text(origin, "span", "displayFlexElementContainer"),
        "dep_city_raw": _first_text(origin, "span", "flightPageSummaryCity"),
        "arr_code_raw": _first_text(dest, "span", "displayFlexElementContainer"),
        "arr_city_raw": _first_text(dest, "span", "destinationCity"),
        "departure_date": _first_text(doc, "span", "flightPageSummaryDepartureDay"),
        "arrival_date": _first_text(doc, "span", "flightPageSummaryArrivalDay"),
        "blocks": blocks,
        "layout": page_layout(doc) if with_layout else None,
    }


def parse_detail_pages(pages: DataFrame, with_layout: bool = False) -> DataFrame:
    """One row per stored page: its key, the raw texts of :func:`read_detail_page`, and its layout if wanted."""
    fields = RAW_FIELDS + [("layout", T.StringType(), pa.string())] * with_layout
    schema = T.StructType(
        [T.StructField("link", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType())]
        + [T.StructField(n, t) for n, t, _ in fields]
    )

    def run(batches):
        for b in few_pages(batches):
            parsed = [read_detail_page(h, with_layout) for h in b.column("html").to_pylist()]
            arrays = [b.column("link"), b.column("fetched_at")]
            for name, _, at in fields:
                arrays.append(pa.array([p[name] for p in parsed], at))
            yield pa.RecordBatch.from_arrays(arrays, names=schema.fieldNames())

    return pages.select("link", "fetched_at", "html").mapInArrow(run, schema)


def layout_fields(parsed: DataFrame, fields: list[str]) -> DataFrame:
    """Per page layout and field: its pages, those that give nothing for the field, and
    the first and last time it was fetched.

    ``parsed`` has layouts. Null and white space are nothing; a page that is not ready
    gives nothing at all. All fields are counted in one aggregation per layout and
    become rows afterwards.
    """
    pages = detail_times(parsed).withColumns(summary_columns())
    empty = [F.count_if(~F.col("ready") | F.col(c).isNull() | (strip(c) == "")).alias(c) for c in fields]
    layouts = pages.groupBy("layout").agg(
        F.count(F.lit(1)).alias("pages"), F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"), *empty
    )
    return layouts.unpivot(["layout", "pages", "first_fetched_at", "last_fetched_at"], fields, "field", "empty_pages").select(
        "layout", "field", "pages", "empty_pages", "first_fetched_at", "last_fetched_at"
    )


def _nbsp_to_space(c: Column) -> Column:
    return F.translate(c, "\u00a0", " ")


def summary_columns() -> dict[str, Column]:
    """Identity, aircraft, company, distance, airports, cities and dates."""
    company_first_line = F.substring_index(strip("company_raw"), "\n", 1)
    return {
        "flight_no": strip("flight_no_raw"),
        "flight_type": strip(_nbsp_to_space(F.col("type_raw"))),
        "flight_company": strip(company_first_line),
        "fly_distance": strip(F.translate(F.col("distance_raw"), ",\t\n", "")),
        "departure_airport_code": strip("dep_code_raw"),
        "departure_city": strip("dep_city_raw"),
        "arrival_airport_code": strip("arr_code_raw"),
        "arrival_city": strip("arr_city_raw"),
        "departure_date": F.col("departure_date"),
        "arrival_date": F.col("arrival_date"),
    }


def time_texts() -> dict[str, Column]:
    """Raw estimate and actual texts of the four milestones.

    Pages with a gate line and at least four time blocks use blocks 0-3 for
    leave gate, take-off, landing and arrive gate; others use blocks 0 and 1
    for take-off and landing and have no gate times.
    """
    gated = (F.col("gate_exist") == 1) & (F.size("blocks") >= 4)

    def block(i_gated, i_plain):
        return F.when(gated, F.get(F.col("blocks"), i_gated)).otherwise(
            F.get(F.col("blocks"), i_plain) if i_plain is not None else F.lit(None)
        )

    leave = F.when(gated, F.get(F.col("blocks"), 0))
    take_off = block(1, 0)
    landing = block(2, 1)
    arrive = F.when(gated, F.get(F.col("blocks"), 3))
    return {
        "leave_gate_estimate": F.get(leave["spans"], 0),
        "leave_gate_actual": leave["actual_div"],
        "departure_time_estimate": F.get(take_off["spans"], 1),
        "departure_time_actual": F.get(take_off["spans"], 0),
        "landing_time_estimate": F.get(landing["spans"], 1),
        "landing_time_actual": F.get(landing["spans"], 0),
        "arrive_gate_estimate": F.get(arrive["spans"], 1),
        "arrive_gate_actual": arrive["actual_div_span"],
    }


TIME_COLUMNS = [
    "leave_gate_estimate",
    "leave_gate_actual",
    "departure_time_estimate",
    "departure_time_actual",
    "landing_time_estimate",
    "landing_time_actual",
    "arrive_gate_estimate",
    "arrive_gate_actual",
]


def detail_times(parsed: DataFrame) -> DataFrame:
    """Clock of each of the eight times plus the take-off and landing zones."""
    raw = parsed.withColumns(time_texts())
    out = {c: split_time_zone(c)[0] for c in TIME_COLUMNS}
    out["departure_timezone"] = split_time_zone("departure_time_actual")[1]
    out["arrive_timezone"] = split_time_zone("landing_time_actual")[1]
    return raw.withColumns(out)


def detail_rows(parsed_ready: DataFrame) -> DataFrame:
    """The 21 detail fields of parsed, ready pages (plus ``fetched_at``)."""
    t = detail_times(parsed_ready).withColumns(summary_columns())
    return t.select(*DETAIL_FIELDS, "fetched_at")


def raw_time_texts(parsed_ready: DataFrame) -> DataFrame:
    """Every raw estimate/actual text of ready pages, one row per distinct text."""
    raw = parsed_ready.withColumns(time_texts())
    return (
        raw.select(F.explode(F.array(*TIME_COLUMNS)).alias("time_text"))
        .filter(F.col("time_text").isNotNull())
        .distinct()
    )


def drop_unfinished(details: DataFrame) -> DataFrame:
    """Rows of flights that landed and have an arrival date; '' is not null."""
    return details.filter(F.col("landing_time_actual").isNotNull() & F.col("arrival_date").isNotNull())
