"""Cleaning runs: cleaned tables, the audit table and the quality report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators import cleaning, quality
from vitalake.plans.layout import LazyInputs, Outputs, prepare

REPORT_CAP = 500


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _stored(ann: DataFrame, name: str, out: Outputs) -> DataFrame:
    """Write an annotated table once and read it back.

    The cleaned table, the audit rows and the counters are projections of it,
    so cleaning runs once.
    """
    _write(ann, out.scratch(name))
    return ann.sparkSession.read.parquet(out.scratch(name))


def _annotated_visits(lazy: LazyInputs, out: Outputs) -> DataFrame:
    rejected = cleaning.is_rejected(F.col("diagnostico"))
    return _stored(lazy.visits_annotated().withColumn("json_detalle", F.when(rejected, F.col("json_detalle"))),
                   "atenciones_anotadas", out)


def _annotated_clients(lazy: LazyInputs, out: Outputs) -> DataFrame:
    return _stored(lazy.clients_annotated(), "clientes_anotados", out)


def _annotated_events(lazy: LazyInputs, out: Outputs) -> DataFrame:
    return _stored(lazy.events_annotated(), "eventos_anotados", out)


def _publish(ann: DataFrame, table: str, audit: DataFrame, entity: str, out: Outputs) -> DataFrame:
    """Replace a cleaned table and its entity's part of the audit; returns the table."""
    _write(cleaning.data_columns(ann), table)
    _write(_audit_storage(audit).drop("entity"), f"{out.audit}/entity={entity}")
    return ann.sparkSession.read.parquet(table)


@dataclass
class CleaningRun:
    """Handles to the tables one cleaning run wrote."""
    raw_visits: DataFrame
    visits_annotated: DataFrame
    visits: DataFrame
    clients: DataFrame
    events: DataFrame
    audit_ordered: DataFrame
    out: Outputs

    def audit(self) -> DataFrame:
        return self.audit_ordered.select(*quality.AUDIT_COLUMNS)


def _audit_storage(audit_ordered: DataFrame) -> DataFrame:
    return audit_ordered.select(*quality.AUDIT_COLUMNS,
                                F.col("_entity_rank").alias("orden_entidad"),
                                F.col("_order_id").alias("orden_id"),
                                F.col("_src_file").alias("archivo_origen"),
                                F.col("_src_row").alias("fila_origen"))


def _audit_from_storage(stored: DataFrame) -> DataFrame:
    return stored.select(*quality.AUDIT_COLUMNS,
                         F.col("orden_entidad").alias("_entity_rank"),
                         F.col("orden_id").alias("_order_id"),
                         F.col("archivo_origen").alias("_src_file"),
                         F.col("fila_origen").alias("_src_row"))


def run_cleaning(spark: SparkSession, source_dir: str, out: Outputs,
                 write_report: bool = True) -> CleaningRun:
    """Clean visits, clients and events; write the cleaned tables, the full
    audit table and the JSON quality report."""
    lazy = LazyInputs(spark, source_dir)
    visits_ann = _annotated_visits(lazy, out)
    clients_ann = _annotated_clients(lazy, out)
    events_ann = _annotated_events(lazy, out)
    visits = _publish(visits_ann, out.visits, quality.visit_audit(visits_ann), "atenciones", out)
    clients = _publish(clients_ann, out.clients, quality.client_audit(clients_ann), "clientes", out)
    events = _publish(events_ann, out.events, quality.event_audit(events_ann), "eventos", out)
    audit_ordered = _audit_from_storage(spark.read.parquet(out.audit))
    run = CleaningRun(
        raw_visits=lazy.raw_visits(),
        visits_annotated=visits_ann,
        visits=visits,
        clients=clients,
        events=events,
        audit_ordered=audit_ordered,
        out=out,
    )
    if write_report:
        doc = quality.report_document(
            run.raw_visits, visits_ann, run.audit(),
            quality.audit_samples(audit_ordered, REPORT_CAP),
            quality.critical_errors(visits_ann), REPORT_CAP)
        doc.coalesce(1).write.mode("overwrite").json(out.report)
    return run


def quality_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean all three tables in one run and return the run's four counters."""
    out = prepare(spark, "quality_report", out_dir)
    run_cleaning(spark, source_dir, out)
    return spark.read.json(out.report).select(
        *[F.col(f"summary.{c}").cast("bigint").alias(c)
          for c in ("critical_errors", "cleanups_document", "cleanups_city", "duplicates_removed")])


def clean_visits(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicate and normalise raw visits; write the cleaned table and its audit."""
    out = prepare(spark, "clean_visits", out_dir)
    ann = _annotated_visits(LazyInputs(spark, source_dir), out)
    return _publish(ann, out.visits, quality.visit_audit(ann), "atenciones", out)


def clean_clients(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise the client register (no deduplication); write it and its audit."""
    out = prepare(spark, "clean_clients", out_dir)
    ann = _annotated_clients(LazyInputs(spark, source_dir), out)
    return _publish(ann, out.clients, quality.client_audit(ann), "clientes", out)


def clean_events(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise app events (no deduplication); write them and their audit."""
    out = prepare(spark, "clean_events", out_dir)
    ann = _annotated_events(LazyInputs(spark, source_dir), out)
    return _publish(ann, out.events, quality.event_audit(ann), "eventos", out)


def cleanup_audit(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the cleaning and return the corrections of the audit table it wrote."""
    out = prepare(spark, "cleanup_audit", out_dir)
    return quality.corrections(run_cleaning(spark, source_dir, out, write_report=False).audit())


def audit_samples(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                  cap: int = REPORT_CAP) -> DataFrame:
    """The first ``cap`` audit entries per kind in processing order."""
    out = prepare(spark, "audit_samples", out_dir)
    run = run_cleaning(spark, source_dir, out, write_report=False)
    return quality.audit_samples(run.audit_ordered, cap)


def critical_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every surviving visit whose JSON detail was rejected."""
    return quality.critical_errors(LazyInputs(spark, source_dir).visits_annotated())


def quality_error_rate(spark: SparkSession, source_dir: str,
                       critical=("id_atencion", "id_cliente", "fecha_atencion",
                                 "valor_facturado")) -> DataFrame:
    """Share of cleaned visits with a rejected detail or a null critical field."""
    return quality.quality_error_rate(LazyInputs(spark, source_dir).visits(), critical)
