"""Daily load: staging, fact, the day's total and the KPI upsert.

Every step overwrites what it owns (the whole staging table, the fact days
it carries, the KPI days it computes), so any step can be rerun and a run
stopped part-way can simply be started again.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators import analytics, cleaning
from vitalake.plans.cleaning_jobs import run_cleaning
from vitalake.plans.layout import LazyInputs, Outputs, Sources, prepare, utc_now
from vitalake.sources import tables
from vitalake.sources import warehouse as wh
from vitalake.sources.visit_store import VisitStore


def stage(spark: SparkSession, clean_visits: DataFrame, out: Outputs) -> DataFrame:
    wh.write_staging(wh.staging_rows(clean_visits), out.staging)
    return wh.read_staging(spark, out.staging)


def promote(spark: SparkSession, staging: DataFrame, out: Outputs,
            loaded_at: dt.datetime) -> DataFrame:
    """Replace the fact table's days that ``staging`` has; returns the rows of this load."""
    wh.write_fact(wh.fact_rows(staging, loaded_at), out.fact)
    days = staging.select(F.col("fecha_proceso").alias("_dia")).distinct()
    fact = wh.read_fact(spark, out.fact)
    return fact.join(days, F.col("fecha_proceso").eqNullSafe(F.col("_dia")), "left_semi")


def upsert_day(spark: SparkSession, fact: DataFrame, out: Outputs, run_date: dt.date) -> None:
    """Replace or add the KPI row of ``run_date``; with no fact rows, change nothing."""
    wh.write_kpi_days(analytics.daily_total(fact, run_date), out.kpis)


def seed_kpis(spark: SparkSession, src: Sources, out: Outputs) -> None:
    wh.seed_kpi_table(spark, tables.read_kpis(spark, src.path("kpi_diario")), out.kpis)


def load_staging(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean visits and replace the typed staging table, partitioned by processing day."""
    out = prepare(spark, "load_staging", out_dir)
    return stage(spark, LazyInputs(spark, source_dir).visits(), out)


def load_fact(spark: SparkSession, source_dir: str, out_dir: str | None = None,
              loaded_at: dt.datetime | None = None) -> DataFrame:
    """Stage cleaned visits and promote them into the fact table with ``etled_at``.

    Only the processing days present in the load are replaced.
    """
    out = prepare(spark, "load_fact", out_dir)
    staging = stage(spark, LazyInputs(spark, source_dir).visits(), out)
    return promote(spark, staging, out, loaded_at or utc_now())


def daily_total(spark: SparkSession, source_dir: str,
                run_date: dt.date | None = None) -> DataFrame:
    """Billed total of one processing day (today by default) from the fact rows."""
    return analytics.daily_total(LazyInputs(spark, source_dir).fact(), run_date or utc_now().date())


def kpi_upsert(spark: SparkSession, source_dir: str, out_dir: str | None = None,
               run_date: dt.date | None = None) -> DataFrame:
    """Upsert one run date's billed total into the KPI table, in place."""
    out = prepare(spark, "kpi_upsert", out_dir)
    lazy = LazyInputs(spark, source_dir)
    seed_kpis(spark, lazy.src, out)
    upsert_day(spark, lazy.fact(), out, run_date or utc_now().date())
    return wh.read_kpi_table(spark, out.kpis)


def daily_load(spark: SparkSession, source_dir: str, out_dir: str | None = None,
               run_date: dt.date | None = None,
               loaded_at: dt.datetime | None = None) -> DataFrame:
    """Clean, stage, promote, total and upsert one run date; return the KPI table."""
    out = prepare(spark, "daily_load", out_dir)
    run = run_cleaning(spark, source_dir, out)
    staging = stage(spark, run.visits, out)
    fact = promote(spark, staging, out, loaded_at or utc_now())
    seed_kpis(spark, Sources(source_dir), out)
    upsert_day(spark, fact, out, run_date or utc_now().date())
    return wh.read_kpi_table(spark, out.kpis)


def _finished_dates(spark: SparkSession, out: Outputs) -> set[dt.date]:
    if not wh.table_exists(spark, out.progress):
        return set()
    rows = spark.read.json(out.progress).select("fecha").distinct().collect()
    return {dt.date.fromisoformat(r["fecha"]) for r in rows}


def _record_finished(spark: SparkSession, out: Outputs, dates: list[dt.date]) -> None:
    records = [json.dumps({"fecha": d.isoformat()}) for d in dates]
    spark.createDataFrame([(r,) for r in records], "value string") \
        .coalesce(1).write.mode("append").text(out.progress)


def kpi_backfill(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                 *, start: dt.date, end: dt.date, loaded_at: dt.datetime | None = None,
                 dates_per_commit: int = 62) -> DataFrame:
    """Run the daily upsert for every date of [start, end], resumable.

    Dates are taken in order in groups of ``dates_per_commit``; each group is
    one aggregation over the fact partitions of its dates and one dynamic
    overwrite of their KPI partitions, and then its dates are recorded as
    finished.  A restart skips recorded dates; rerunning a date rewrites the
    same value, so the result does not depend on where a run stopped.
    """
    out = prepare(spark, "kpi_backfill", out_dir)
    src = Sources(source_dir)
    # Written after the fact table: without it, a load was stopped half-way.
    loaded = out.scratch("hechos_cargados")
    if not wh.table_exists(spark, f"{loaded}/_SUCCESS"):
        run = run_cleaning(spark, source_dir, out)
        promote(spark, stage(spark, run.visits, out), out, loaded_at or utc_now())
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(loaded)
    fact = wh.read_fact(spark, out.fact)
    seed_kpis(spark, src, out)
    done = _finished_dates(spark, out)
    todo = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    todo = [d for d in todo if d not in done]
    for i in range(0, len(todo), dates_per_commit):
        group = todo[i:i + dates_per_commit]
        totals = analytics.daily_totals_between(fact, group[0], group[-1]) \
            .where(F.col("fecha").isin(group))
        wh.write_kpi_days(totals, out.kpis)
        _record_finished(spark, out, group)
    return wh.read_kpi_table(spark, out.kpis)


def kpi_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates where the stored KPI differs from the total recomputed from fact rows."""
    lazy = LazyInputs(spark, source_dir)
    return analytics.kpi_drift(lazy.fact(), lazy.kpis())


def fact_upsert_visits(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                       *, cut: str) -> DataFrame:
    """Store cleaned visits processed before ``cut``, then merge the later rows
    into the table by visit id, keeping each visit's latest version."""
    out = prepare(spark, "fact_upsert_visits", out_dir)
    raw = LazyInputs(spark, source_dir).raw_visits()
    before = F.coalesce(F.col("fecha_proceso") < F.lit(cut), F.lit(False))
    store = VisitStore(spark, out.visits_merged)
    for batch, rows in enumerate((raw.where(before), raw.where(~before))):
        store.add(cleaning.annotate_visits(rows), batch)
    return cleaning.data_columns(store.latest())
