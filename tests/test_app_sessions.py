"""Sessions of app use against plain SQL and hand-made days."""

import datetime as dt

import pytest

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from tests.conftest import sf_dir
from vitalake.operators.app_sessions import app_sessions
from vitalake.plans import reference_sql as R
from vitalake.plans import reports

T = dt.datetime


def sessions(spark, rows):
    events = spark.createDataFrame(rows, "id_cliente string, timestamp timestamp_ntz, tipo_evento string")
    got = app_sessions(events, dt.timedelta(minutes=30)).orderBy("id_cliente", "inicio")
    return [tuple(r) for r in got.collect()]


def test_sessions_of_the_app_events(spark):
    got = rows_of_spark(reports.app_sessions(spark, sf_dir("sf0.01")))
    assert got
    assert_same(got, rows_of_duck(duck(sf_dir("sf0.01")), R.APP_SESSIONS_30MIN))


def test_a_session_goes_on_past_midnight_for_days(spark):
    start = T(2025, 1, 1, 23, 0)
    rows = [("7", start + dt.timedelta(minutes=30 * k), "CLICK") for k in range(100)]
    rows += [("7", rows[-1][1] + dt.timedelta(minutes=30, microseconds=1), "ERROR")]
    assert sessions(spark, rows) == [(7, start, rows[99][1], 100, 0, 0, False), (7, rows[100][1], rows[100][1], 1, 1, 0, True)]


def test_purchases_after_errors_repeats_and_odd_rows(spark):
    at = T(2025, 1, 1, 12, 0)
    later, far = at + dt.timedelta(minutes=5), at + dt.timedelta(hours=3)
    rows = [("1", at, "ERROR"), ("1", at, "ERROR"), ("1", at, "COMPRA"), ("1", later, None), ("1", far, "COMPRA"),
            ("1", far + dt.timedelta(minutes=1), "ERROR"), (None, at, "ERROR"), ("", at, "ERROR"),
            ("99999999999999999999", at, "ERROR"), ("1", None, "ERROR"), ("2", at, "error")]
    assert sessions(spark, rows) == [(1, at, later, 3, 1, 1, False), (1, far, far + dt.timedelta(minutes=1), 2, 1, 1, True),
                                     (2, at, at, 1, 0, 0, False)]


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_no_events_no_sessions(spark, rows):
    assert sessions(spark, rows) == []


def test_events_are_dealt_out_before_equal_ones_are_dropped(spark):
    events = spark.createDataFrame([], "id_cliente string, timestamp timestamp_ntz, tipo_evento string")
    plan = app_sessions(events, dt.timedelta(minutes=30))._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if "Exchange" in line or "Aggregate" in line]
    assert "Exchange" in steps[-1], plan
