"""Each reporting job against its reference SQL, on the sf0.01 tables."""

import datetime as dt
import functools
import os

import pytest

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from tests.conftest import sf_dir
from vitalake.plans import cleaning_jobs as cj
from vitalake.plans import reference_sql as R
from vitalake.plans import reports as rp
from vitalake.plans import warehouse_jobs as wj

SF = sf_dir("sf0.01")

AS_OF = dt.datetime(2025, 4, 30)
LOADED_AT = dt.datetime(2025, 5, 1)
RUN_DATE = dt.date(2025, 2, 14)
YEAR = {"start": dt.date(2024, 11, 1), "end": dt.date(2025, 5, 30)}


def given(job, **values):
    """The job with fixed parameters, under its own name."""
    return functools.update_wrapper(functools.partial(job, **values), job)


READ_ONLY = [
    (rp.channel_counts, R.CHANNEL_COUNTS),
    (rp.kpi_summary, R.VISIT_KPI_SUMMARY),
    (given(rp.daily_kpis, as_of=AS_OF.date()), R.TRAILING_WEEK_KPIS),
    (given(rp.recurring_clients, as_of=AS_OF), R.RECURRING_CLIENTS_30D),
    (rp.duplicate_keys, R.REPEATED_VISIT_IDS),
    (rp.same_day_events, R.SAME_DAY_PAIRS),
    (rp.same_day_event_counts, R.SAME_DAY_PAIR_COUNTS),
    (rp.event_type_daily, R.EVENT_TYPE_DAILY),
    (rp.procedure_billing, R.PROCEDURE_BILLING),
    (rp.diagnosis_counts, R.DIAGNOSIS_COUNTS),
    (rp.client_visit_profile, R.CLIENT_VISIT_PROFILE),
    (rp.site_kpis, R.SITE_KPIS),
    (rp.monthly_channel_kpis, R.MONTHLY_CHANNEL_KPIS),
    (rp.late_arrivals, R.LATE_ARRIVALS),
    (rp.recurrence_sliding, R.SLIDING_RECURRENCE_30D),
    (rp.doctor_daily_visits, R.DOCTOR_DAILY_VISITS),
    (rp.client_event_activity, R.CLIENT_EVENT_ACTIVITY),
    (rp.status_daily_mix, R.STATUS_DAILY_MIX),
    (rp.validated_visits, R.VISIT_STATUS_CHECK),
    (rp.orphan_visits, R.VISITS_WITHOUT_CLIENT),
    (rp.orphan_events, R.EVENTS_WITHOUT_CLIENT),
    (rp.visit_document_mismatch, R.DOCUMENT_MISMATCH),
    (rp.orphan_visit_repair, R.CLIENTS_PROPOSED_BY_DOCUMENT),
    (rp.billing_outliers, R.VISITS_BILLED_TENFOLD),
    (rp.visit_cohorts, R.CLIENT_RETURN_COHORTS),
    (rp.error_next_channel, R.CHANNEL_AFTER_ERROR_7D),
    (cj.critical_errors, R.REJECTED_DETAILS),
    (cj.quality_error_rate, R.DETAIL_ERROR_RATE),
    (given(wj.daily_total, run_date=RUN_DATE), R.DAY_TOTAL_2025_02_14),
    (wj.kpi_drift, R.KPI_DRIFT),
]

WRITING = [
    (cj.clean_visits, R.CLEANED_VISITS),
    (cj.clean_events, R.CLEANED_EVENTS),
    (wj.load_staging, R.STAGING_ROWS),
    (given(wj.load_fact, loaded_at=LOADED_AT), R.FACT_ROWS),
    (given(wj.kpi_upsert, run_date=RUN_DATE), R.KPIS_AFTER_UPSERT_2025_02_14),
    (given(wj.daily_load, run_date=RUN_DATE, loaded_at=LOADED_AT), R.KPIS_AFTER_UPSERT_2025_02_14),
    (given(wj.kpi_backfill, **YEAR), R.KPIS_AFTER_BACKFILL),
    (given(wj.fact_upsert_visits, cut="2025-03-01"), R.MERGED_VISITS_CUT_2025_03_01),
]


@pytest.fixture(scope="module")
def con():
    return duck(SF)


@pytest.mark.parametrize("job,sql", READ_ONLY, ids=[j.__name__ for j, _ in READ_ONLY])
def test_report_matches_reference_sql(spark, con, job, sql):
    assert_same(rows_of_spark(job(spark, SF)), rows_of_duck(con, sql))


@pytest.mark.parametrize("job,sql", WRITING, ids=[j.__name__ for j, _ in WRITING])
def test_written_table_matches_reference_sql(spark, con, out_dir, job, sql):
    assert_same(rows_of_spark(job(spark, SF, out_dir)), rows_of_duck(con, sql))


def test_rerunning_the_daily_load_changes_nothing(spark, con, out_dir):
    first = rows_of_spark(wj.daily_load(spark, SF, out_dir, RUN_DATE, LOADED_AT))
    second = rows_of_spark(wj.daily_load(spark, SF, out_dir, RUN_DATE, LOADED_AT))
    fact = rows_of_spark(spark.read.parquet(out_dir + "/fact_atenciones"))
    assert first == second
    wj.daily_load(spark, SF, out_dir, RUN_DATE, LOADED_AT)
    assert rows_of_spark(spark.read.parquet(out_dir + "/fact_atenciones")) == fact


def test_backfill_resumes_after_a_stop(spark, con, out_dir):
    # A first run over part of the range stands for a run stopped part-way.
    wj.kpi_backfill(spark, SF, out_dir, start=dt.date(2024, 11, 1), end=dt.date(2025, 1, 15))
    resumed = rows_of_spark(wj.kpi_backfill(spark, SF, out_dir, **YEAR))
    assert_same(resumed, rows_of_duck(con, R.KPIS_AFTER_BACKFILL))


def test_merging_the_same_batch_twice_changes_nothing(spark, out_dir):
    once = rows_of_spark(wj.fact_upsert_visits(spark, SF, out_dir, cut="2025-03-01"))
    assert rows_of_spark(wj.fact_upsert_visits(spark, SF, out_dir, cut="2025-03-01")) == once


def test_half_written_tables_are_written_again(spark, con, out_dir):
    # Folders without Spark's completion mark stand for writes that were stopped.
    for name in ("kpi_diario", "fact_atenciones", "trabajo/hechos_cargados"):
        os.makedirs(f"{out_dir}/{name}")
    assert_same(rows_of_spark(wj.kpi_backfill(spark, SF, out_dir, **YEAR)), rows_of_duck(con, R.KPIS_AFTER_BACKFILL))


@pytest.mark.parametrize("zone", ["America/Bogota", "Asia/Kolkata"])
def test_times_do_not_depend_on_the_session_time_zone(spark, con, out_dir, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same(rows_of_spark(rp.recurring_clients(spark, SF, AS_OF)), rows_of_duck(con, R.RECURRING_CLIENTS_30D))
        assert {r.etled_at for r in wj.load_fact(spark, SF, out_dir, LOADED_AT).select("etled_at").distinct().collect()} == {LOADED_AT}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
