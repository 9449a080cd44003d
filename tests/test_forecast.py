"""Forecasts of late arrivals, on flights made up for the tests."""

import datetime as dt
import random

import pytest

from tarmac.operators.delays import DELAY_INPUT_COLUMNS
from tarmac.operators.forecast import PLAN_COLUMNS
from tarmac.plans.delays import delay_forecast, learn_forecast, stored_forecast
from tests.conftest import data_dir

COLUMNS = [*DELAY_INPUT_COLUMNS, *(c for c in PLAN_COLUMNS if c not in DELAY_INPUT_COLUMNS)]
SCHEMA = ", ".join(f"{c} {'date' if c == 'dt' else 'string'}" for c in COLUMNS)


def flights(n, chance, first_day, seed):
    """Flights of 40 days; `chance` gives the chance of a late arrival by carrier and planned hour."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        corp, hour = rng.choice(["EVA", "CAL"]), rng.randrange(6, 22)
        late = rng.random() < chance(corp, hour)
        row = {
            "link": f"{seed}-{i}", "corp": corp, "flight_no": f"{corp}{rng.randrange(40)}", "departure_airport_code": "TPE",
            "arrival_airport_code": rng.choice(["NRT", "KIX", None]), "departure_time_estimate": f"{hour:02}:10", "arrive_gate_estimate": "12:00",
            "arrive_gate_actual": "12:40" if late else "12:03", "dt": first_day + dt.timedelta(rng.randrange(40)),
        }
        rows.append(tuple(row.get(c) for c in COLUMNS))
    return rows


def squared_error(rows, share=None):
    return sum(((r.late_chance if share is None else share) - r.delayed) ** 2 for r in rows) / len(rows)


@pytest.mark.parametrize("depends", [True, False])
def test_stored_forecasts_beat_the_plain_share_where_lateness_has_causes(spark, tmp_path, depends):
    chance = (lambda corp, hour: (0.1 if corp == "EVA" else 0.4) + (0.4 if hour > 17 else 0)) if depends else (lambda corp, hour: 0.3)
    learn_forecast(spark.createDataFrame(flights(1500, chance, dt.date(2025, 8, 1), 1), SCHEMA), f"{tmp_path}/model")
    rows = stored_forecast(spark.createDataFrame(flights(1500, chance, dt.date(2025, 10, 1), 2), SCHEMA), f"{tmp_path}/model").collect()
    assert all(0 <= r.late_chance <= 1 for r in rows)
    share = sum(r.delayed for r in rows) / len(rows)
    assert squared_error(rows) < squared_error(rows, share) * (0.9 if depends else 1.05)


@pytest.mark.parametrize("always", [0, 1])
def test_only_one_outcome_is_known(spark, tmp_path, always):
    table = spark.createDataFrame(flights(30, lambda corp, hour: always, dt.date(2025, 8, 1), 3), SCHEMA)
    learn_forecast(table, f"{tmp_path}/model")
    assert {r.late_chance for r in stored_forecast(table, f"{tmp_path}/model").collect()} == {float(always)}


def test_forecast_of_stored_flights(spark):
    rows = delay_forecast(spark, data_dir("sf0.01")).collect()
    assert rows and len({r.link for r in rows}) == len(rows) and min(r.dt for r in rows) >= dt.date(2025, 10, 15)
    assert {r.late_chance for r in delay_forecast(spark, data_dir("sf0.01"), "2025-09-01").collect()} == {None}
