"""Where a job finds its inputs and puts its outputs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitalake.operators import cleaning
from vitalake.session import apply_job_settings, new_output_dir
from vitalake.sources import tables
from vitalake.sources import warehouse as wh


def utc_now() -> dt.datetime:
    """The present moment as wall time in UTC, the time zone of all stored times."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class Sources:
    """Raw tables stored as ``<base>/<name>.parquet``."""
    base: str

    def path(self, name: str) -> str:
        return tables.table_path(self.base, name)


@dataclass(frozen=True)
class Outputs:
    """Tables a job writes, all under one folder."""
    root: str

    @property
    def visits(self) -> str:
        return f"{self.root}/atenciones_limpias"

    @property
    def clients(self) -> str:
        return f"{self.root}/clientes_limpios"

    @property
    def events(self) -> str:
        return f"{self.root}/eventos_app_limpios"

    @property
    def audit(self) -> str:
        return f"{self.root}/auditoria_limpieza"

    @property
    def report(self) -> str:
        return f"{self.root}/reporte_calidad"

    @property
    def staging(self) -> str:
        return f"{self.root}/stg_atenciones"

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_atenciones"

    @property
    def kpis(self) -> str:
        return f"{self.root}/kpi_diario"

    @property
    def progress(self) -> str:
        return f"{self.root}/progreso_backfill"

    @property
    def visits_merged(self) -> str:
        return f"{self.root}/atenciones_consolidadas"

    @property
    def kb_index(self) -> str:
        return f"{self.root}/indice_kb"

    @property
    def word_vectors(self) -> str:
        return f"{self.root}/vectores_aprendidos"

    def scratch(self, name: str) -> str:
        return f"{self.root}/trabajo/{name}"


def prepare(spark: SparkSession, job: str, out_dir: str | None) -> Outputs:
    apply_job_settings(spark)
    return Outputs(out_dir or new_output_dir(spark, job))


class LazyInputs:
    """Cleaned views computed on the fly from the raw tables (nothing written).

    Reporting queries read these; Spark prunes the columns each query does
    not need, down to the Parquet scan.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 loaded_at: dt.datetime | None = None):
        apply_job_settings(spark)
        self.spark = spark
        self.src = Sources(source_dir)
        self.loaded_at = loaded_at or utc_now()

    def raw_visits(self) -> DataFrame:
        return tables.read_visits(self.spark, self.src.path("atenciones"))

    def raw_clients(self) -> DataFrame:
        return tables.read_clients(self.spark, self.src.path("clientes"))

    def raw_events(self) -> DataFrame:
        return tables.read_events(self.spark, self.src.path("eventos_app"))

    def visits_annotated(self) -> DataFrame:
        return cleaning.annotate_visits(self.raw_visits())

    def visits(self) -> DataFrame:
        return cleaning.data_columns(self.visits_annotated())

    def clients_annotated(self) -> DataFrame:
        return cleaning.annotate_clients(self.raw_clients())

    def clients(self) -> DataFrame:
        return cleaning.data_columns(self.clients_annotated())

    def events_annotated(self) -> DataFrame:
        return cleaning.annotate_events(self.raw_events())

    def events(self) -> DataFrame:
        return cleaning.data_columns(self.events_annotated())

    def staging(self) -> DataFrame:
        return wh.staging_rows(self.visits())

    def fact(self) -> DataFrame:
        return wh.fact_rows(self.staging(), self.loaded_at)

    def kpis(self) -> DataFrame:
        return tables.read_kpis(self.spark, self.src.path("kpi_diario"))
