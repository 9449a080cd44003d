"""Importing collected CSV files. The files are made up for the test."""

import tempfile
from datetime import date, datetime

from tarmac.plans.history import import_history
from tarmac.schemas import DETAIL_FIELDS
from tarmac.sources.slices import read_slices
from tarmac.sources.store import TableStore

PLAIN = "query_date,flight_no,flight_type,departure_airport,departure_airport_code_1,departure_airport_code_2,arrival_airport,arrival_airport_code_1,arrival_airport_code_2,link"
FILES = {
    "20251005_EVA_FlightList.csv": f'{PLAIN}\n2025-10-05 08:00:01,EVA1,,"Taoyuan, ""Int\'l""", TPE,RCTP,"Two\nlines",KIX,RJBB,/a\n2025-10-05 08:00:01,007,A321,"",TPE,RCTP,Kansai ,KIX,RJBB,/b\n',
    # Other order and letter case, a byte order mark, a missing column (flight_type) and two more than needed
    "20250901_CAL_FlightList.csv": "﻿link,Flight_No,query_date,corp,flight_id,departure_airport,departure_airport_code_1,departure_airport_code_2,arrival_airport,arrival_airport_code_1,arrival_airport_code_2\n/c,CAL9,2025-09-01 00:00:00,XXX,,D,D1,D2,A,A1,A2\n",
    "20250902_CAL_FlightList.csv": PLAIN + "\n",
    "20250901_CAL_FlightsTable.csv": ",".join([*DETAIL_FIELDS[1:], "flight_NO"]) + "\n" + ",".join([*(f"v{i}" for i in range(1, len(DETAIL_FIELDS))), "CAL9"]) + "\n",
    "20251305_EVA_FlightList.csv": f"{PLAIN}\n2025-10-05 08:00:01,no such month,,,,,,,,/x\n",
    "notes.csv": "a,b\n1,2\n",
}


def test_files_with_different_headers(spark):
    work = tempfile.mkdtemp(prefix="history-")
    csv = tempfile.mkdtemp(prefix="history-csv-")
    for name, text in FILES.items():
        with open(f"{csv}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    store = TableStore(spark, f"{work}/store")
    expected = {
        (date(2025, 10, 5), "EVA", datetime(2025, 10, 5, 8, 0, 1), "EVA1", None, "Taoyuan, \"Int'l\"", " TPE", "RCTP", "Two\nlines", "KIX", "RJBB", "/a"),
        (date(2025, 10, 5), "EVA", datetime(2025, 10, 5, 8, 0, 1), "007", "A321", None, "TPE", "RCTP", "Kansai ", "KIX", "RJBB", "/b"),
        (date(2025, 9, 1), "CAL", datetime(2025, 9, 1), "CAL9", None, "D", "D1", "D2", "A", "A1", "A2", "/c"),
    }
    stored = []
    for _ in range(2):  # the second import changes nothing
        found = [tuple(r) for r in import_history(store, csv, f"{work}/slices").collect()]
        assert len(found) == 3 and set(found) == expected
        slices = sorted((r.dt, r.corp, r.link) for r in read_slices(spark, f"{work}/slices").collect())
        details = [tuple(r) for r in store.read("flight_details").collect()]
        stored.append((slices, details))
        assert {(r["name"], r.line is not None) for r in store.read("history_set_aside").collect()} == {("20251305_EVA_FlightList.csv", True), ("notes.csv", True)}
    assert stored[0] == stored[1] and len(stored[0][0]) == 3
    assert stored[0][1] == [("CAL9", *(f"v{i}" for i in range(1, len(DETAIL_FIELDS))), date(2025, 9, 1), "CAL")]
