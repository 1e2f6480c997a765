"""Streaming jobs: final results equal the batch results, across many
micro-batches, late versions and a restart."""

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from tests.conftest import sf_dir
from vitalake.plans import reference_sql as R
from vitalake.streaming import events as se
from vitalake.streaming import late_kpis
from vitalake.streaming import visits as sv

SF = sf_dir("sf0.01")


def split_table(src: str, dest_dir: str, name: str, parts: int, first: int = 0, last=None):
    """Write the table as ``parts`` files of consecutive rows (arrival order)."""
    import os
    table = pq.read_table(f"{src}/{name}.parquet")
    os.makedirs(dest_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(first, parts if last is None else last):
        piece = table.slice(i * step, step)
        path = f"{dest_dir}/part-{i:04d}.parquet"
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    base = tmp_path_factory.mktemp("landing")
    root = str(base)
    split_table(SF, f"{root}/atenciones.parquet", "atenciones", 6)
    split_table(SF, f"{root}/eventos_app.parquet", "eventos_app", 5)
    return root


@pytest.fixture(scope="module")
def con():
    return duck(SF)


def test_stream_dedup_over_many_batches(spark, con, landing, out_dir):
    got = sv.stream_dedup_visits(spark, landing, out_dir, max_files=1)
    assert_same(rows_of_spark(got), rows_of_duck(con, R.CLEANED_VISITS))


def test_stream_kpis_and_counters(spark, con, landing, out_dir):
    kpis = sv.stream_daily_kpis(spark, landing, out_dir, max_files=2)
    assert_same(rows_of_spark(kpis), rows_of_duck(con, R.STREAMED_DAILY_KPIS))
    counters = sv.stream_quality_counters(spark, landing, out_dir)
    assert_same(rows_of_spark(counters), rows_of_duck(con, R.STREAM_QUALITY_COUNTERS))


def test_stream_resumes_after_a_stop(spark, con, tmp_path):
    root = str(tmp_path / "arrivals")
    out = str(tmp_path / "out")
    split_table(SF, f"{root}/atenciones.parquet", "atenciones", 6, last=3)
    sv.stream_daily_kpis(spark, root, out, max_files=1)
    split_table(SF, f"{root}/atenciones.parquet", "atenciones", 6, first=3)
    kpis = sv.stream_daily_kpis(spark, root, out, max_files=1)
    assert_same(rows_of_spark(kpis), rows_of_duck(con, R.STREAMED_DAILY_KPIS))
    counters = sv.stream_quality_counters(spark, root, out)
    assert_same(rows_of_spark(counters), rows_of_duck(con, R.STREAM_QUALITY_COUNTERS))


def test_stream_events_and_windows(spark, con, landing, out_dir):
    cleaned = se.stream_clean_events(spark, landing, out_dir, max_files=1)
    assert_same(rows_of_spark(cleaned), rows_of_duck(con, R.CLEANED_EVENTS))
    windows = se.stream_event_type_windows(spark, landing, out_dir + "w", max_files=1)
    assert_same(rows_of_spark(windows), rows_of_duck(con, R.HOURLY_EVENT_WINDOWS))


def test_stream_same_day_pairs(spark, con, landing, out_dir):
    got = sv.stream_same_day_events(spark, landing, out_dir, max_files=2)
    assert_same(rows_of_spark(got), rows_of_duck(con, R.SAME_DAY_PAIRS))


def test_days_changed_after_close_whatever_the_order_of_files(spark, con, tmp_path):
    want = rows_of_duck(con, R.KPI_DAYS_CHANGED_AFTER_CLOSE)
    assert want
    assert_same(rows_of_spark(late_kpis.stream_late_kpi_days(spark, SF, str(tmp_path / "whole"))), want)
    root, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    split_table(SF, f"{root}/entregas_atencion.parquet", "entregas_atencion", 4, first=2)
    late_kpis.stream_late_kpi_days(spark, root, out, max_files=1)
    split_table(SF, f"{root}/entregas_atencion.parquet", "entregas_atencion", 4, last=2)
    assert_same(rows_of_spark(late_kpis.stream_late_kpi_days(spark, root, out, max_files=1)), want)
