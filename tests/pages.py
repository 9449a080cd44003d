"""Renders listing and detail pages from known field values (made up for the tests)."""

from __future__ import annotations

import html

EMPTY = "<i>Sorry. No matching flights found; try again later.</i>"


def esc(s: str) -> str:
    return html.escape(s, quote=True).replace("'", "&#39;")


def listing_row(flight_no, href, ftype, dep, dep_codes, arr, arr_codes, anchor=True):
    ident = f'<span><a href="{esc(href)}">{esc(flight_no)}</a></span>' if anchor else f"<span>{esc(flight_no)}</span>"
    typ = f'<span><a href="/live/aircraft/{esc(ftype)}">{esc(ftype)}</a></span>' if ftype else "<span></span>"
    return (
        f'<tr class="smallrow1"><td>{ident}</td><td>{typ}</td>'
        f'<td><span dir="ltr">{esc(dep)}</span> <span dir="ltr">{esc(dep_codes)}</span></td>'
        f'<td><span dir="ltr">{esc(arr)}</span> <span dir="ltr">{esc(arr_codes)}</span></td><td>12:00</td></tr>'
    )


def listing_page(rows: list[str]) -> str:
    return (
        '<html><head><script>window.__STATE__="<table>not a table</table>"</script></head><body>'
        '<table class="prettyTable fullWidth"><tr><th colspan="5">flights</th></tr>'
        "<tr><th>Ident</th><th>Type</th><th>Origin</th><th>Destination</th><th>Departure</th></tr>"
        + "".join(rows)
        + "</table></body></html>"
    )


def empty_page() -> str:
    return f"<html><body><div class=\"nav\">x</div><p>{EMPTY}</p></body></html>"


def time_block(actual, estimate, actual_div=None, actual_div_span=None):
    inner = ""
    if actual_div is not None:
        inner = f'<div class="flightPageDataActualTimeText">{actual_div}</div>'
    elif actual_div_span is not None:
        inner = f'<div class="flightPageDataActualTimeText"><span>{actual_div_span}</span></div>'
    spans = "".join(f"<span>{s}</span>" for s in (actual, estimate) if s is not None)
    return f'<div class="flightPageDataTimesChild">{inner}{spans}</div>'


def detail_page(
    ident="EVA198",
    dep=("TPE", "Taipei"),
    arr=("NRT", "Tokyo"),
    dep_day="2025年 10月 05日 (星期日) ",
    arr_day="2025年 10月 05日 (星期日)",
    gate_line="閘口 C5",
    blocks=None,
    ftype="Boeing&nbsp;787-10",
    company="EVA Air\nall flights",
    distances=("\t2,183 km\n",),
    extra="",
):
    parts = [f'<div class="flightPageIdent"><h1> {ident} </h1></div>']
    parts.append(
        f'<div class="flightPageSummaryOrigin"><span class="displayFlexElementContainer">{dep[0]}</span>'
        f'<span class="flightPageSummaryCity">{dep[1]}</span></div>'
    )
    parts.append(
        f'<div class="flightPageSummaryDestination"><span class="displayFlexElementContainer">{arr[0]}</span>'
        f'<span class="destinationCity">{arr[1]}</span></div>'
    )
    if dep_day is not None:
        parts.append(f'<span class="flightPageSummaryDepartureDay">{dep_day}</span>')
    if arr_day is not None:
        parts.append(f'<span class="flightPageSummaryArrivalDay">{arr_day}</span>')
    if gate_line:
        parts.append(f"<div>{gate_line}</div>")
    parts.extend(blocks or [])
    parts.append(
        f'<div class="flightPageDataRow"><div class="flightPageDataLabel">機型</div><div class="flightPageData">{ftype}</div></div>'
    )
    parts.append(
        '<div class="flightPageDataRow"><div class="flightPageDataLabel">註冊號</div><div class="flightPageData">B-00000</div></div>'
    )
    parts.append(
        f'<div class="flightPageDataRow"><div class="flightPageDataLabel">航空公司</div><div class="flightPageData">{company}</div></div>'
    )
    for d in distances:
        parts.append(
            '<div class="flightPageDataRow"><div class="flightPageDataLabel">距離</div>'
            f'<div class="flightPageData"><span>{d}</span></div></div>'
        )
    return "<html><head><script>var x=1;</script></head><body>" + "".join(parts) + extra + "</body></html>"
