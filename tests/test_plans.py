"""Physical-plan shape of the jobs that matter most at scale."""

import datetime as dt

from tests.conftest import sf_dir
from vitalake.operators import analytics
from vitalake.plans import warehouse_jobs
from vitalake.plans.layout import LazyInputs
from vitalake.sources import warehouse as wh

SF = sf_dir("sf0.001")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_week_prunes_fact_partitions(spark, out_dir):
    warehouse_jobs.load_fact(spark, SF, out_dir)
    fact = wh.read_fact(spark, out_dir + "/fact_atenciones")
    plan = plan_of(analytics.daily_kpis(fact, dt.date(2025, 4, 30)))
    assert "PartitionFilters: [isnotnull(fecha_proceso" in plan


def test_same_day_join_is_an_equi_join(spark):
    lazy = LazyInputs(spark, SF)
    plan = plan_of(analytics.same_day_events(lazy.fact(), lazy.events(), dt.date(2025, 1, 1)))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_event_counts_aggregate_before_the_join(spark):
    lazy = LazyInputs(spark, SF)
    plan = plan_of(analytics.same_day_event_counts(lazy.fact(), lazy.events(), dt.date(2025, 1, 1)))
    assert "HashAggregate" in plan and "NestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(analytics.channel_counts(LazyInputs(spark, SF).visits()))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "json_detalle" not in scan and "sede" not in scan
