"""Data-quality accounting derived from the annotated frames.

Counters are aggregates over tables, never side effects of cleaning, so a
retried task cannot count twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.cleaning import is_rejected, nan_to_null

AUDIT_COLUMNS = ("kind", "entity", "record_id", "original", "cleaned")
CLEANUP_KINDS = ("document", "city")
_ORDER = ("_entity_rank", "_order_id", "_src_file", "_src_row")


def _audit_part(df: DataFrame, kind: str, entity: str, rank: int, record_id: Column,
                original: str, cleaned: str, order_id: Column) -> DataFrame:
    changed = F.col(original).isNotNull() & (F.col(original) != F.col(cleaned))
    return df.where(changed).select(
        F.lit(kind).alias("kind"), F.lit(entity).alias("entity"),
        record_id.cast("string").alias("record_id"),
        F.col(original).alias("original"), F.col(cleaned).alias("cleaned"),
        F.lit(rank).alias("_entity_rank"), order_id.cast("bigint").alias("_order_id"),
        F.col("_src_file"), F.col("_src_row"),
    )


def visit_audit(ann: DataFrame) -> DataFrame:
    """Changed documents and rejected details of annotated visits.

    A rejected detail has its raw text as ``original`` and the reason as ``cleaned``.
    """
    documents = _audit_part(ann, "document", "atenciones", 0, F.col("id_atencion"),
                            "_documento_raw", "documento_cliente", F.col("id_atencion"))
    rejected = _audit_part(ann.where(is_rejected(F.col("diagnostico"))), "detail", "atenciones", 0,
                           F.col("id_atencion"), "json_detalle", "diagnostico", F.col("id_atencion"))
    return documents.unionByName(rejected)


def client_audit(ann: DataFrame) -> DataFrame:
    """Changed documents and cities of annotated clients."""
    parts = [_audit_part(ann, kind, "clientes", 1, F.col("id_cliente"), raw, cleaned, F.lit(None))
             for kind, raw, cleaned in (("document", "_documento_raw", "documento"), ("city", "_ciudad_raw", "ciudad"))]
    return parts[0].unionByName(parts[1])


def event_audit(ann: DataFrame) -> DataFrame:
    """Changed client ids of annotated events; without that column there is nothing to report."""
    if "_id_cliente_raw" not in ann.columns:
        ann = ann.withColumns({"id_cliente": F.lit(None).cast("string"), "_id_cliente_raw": F.lit(None).cast("string")})
    record = F.coalesce(F.col("id_evento"), F.lit("N/A")) if "id_evento" in ann.columns else F.lit("N/A")
    return _audit_part(ann, "document", "eventos", 2, record, "_id_cliente_raw", "id_cliente", F.lit(None))


def audit_with_order(visits_ann: DataFrame, clients_ann: DataFrame, events_ann: DataFrame) -> DataFrame:
    """Everything that cleaning changed or rejected, with the columns that give
    processing order: visits by id, then clients and events in file order."""
    return (visit_audit(visits_ann).unionByName(client_audit(clients_ann))
            .unionByName(event_audit(events_ann)))


def corrections(audit: DataFrame) -> DataFrame:
    """The audit rows that tell of a changed value, not of a rejection."""
    return audit.where(F.col("kind").isin(*CLEANUP_KINDS))


def cleanup_audit(visits_ann: DataFrame, clients_ann: DataFrame, events_ann: DataFrame) -> DataFrame:
    """One row per changed value (kind, entity, record_id, original, cleaned)."""
    return corrections(audit_with_order(visits_ann, clients_ann, events_ann)).select(*AUDIT_COLUMNS)


def audit_samples(audit_ordered: DataFrame, cap: int = 500) -> DataFrame:
    """The first ``cap`` audit entries per kind in processing order, numbered from 1.

    The per-kind ``row_number() <= cap`` filter becomes a partial
    WindowGroupLimit, so each map task ships at most ``cap`` rows per kind.
    """
    w = Window.partitionBy("kind").orderBy(
        F.col("_entity_rank"), F.col("_order_id").asc_nulls_last(),
        F.col("_src_file"), F.col("_src_row"))
    return (corrections(audit_ordered).withColumn("seq", F.row_number().over(w))
            .where(F.col("seq") <= cap)
            .select("kind", "seq", "entity", "record_id", "original", "cleaned"))


def critical_errors(visits_ann: DataFrame) -> DataFrame:
    """Every surviving visit whose JSON detail was rejected, with the reason; uncapped."""
    return (visits_ann.where(is_rejected(F.col("diagnostico")))
            .select("id_atencion", F.col("diagnostico").alias("reason"), "json_detalle"))


def _counter_rows(raw_visits: DataFrame, visits_ann: DataFrame, audit: DataFrame) -> DataFrame:
    """Narrow per-row contributions to the four counters: raw rows count +1
    and surviving rows -1 toward ``duplicates_removed``."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    raw = raw_visits.select(one.alias("dup"), zero.alias("crit"), zero.alias("doc"),
                            zero.alias("city"))
    kept = visits_ann.select((-one).alias("dup"),
                             F.when(is_rejected(F.col("diagnostico")), one).otherwise(zero).alias("crit"),
                             zero.alias("doc"), zero.alias("city"))
    aud = audit.select(zero.alias("dup"), zero.alias("crit"),
                       F.when(F.col("kind") == "document", one).otherwise(zero).alias("doc"),
                       F.when(F.col("kind") == "city", one).otherwise(zero).alias("city"))
    return raw.unionByName(kept).unionByName(aud)


def _counter_aggs() -> list[Column]:
    zero = F.lit(0).cast("bigint")
    return [
        F.coalesce(F.sum("crit"), zero).alias("critical_errors"),
        F.coalesce(F.sum("doc"), zero).alias("cleanups_document"),
        F.coalesce(F.sum("city"), zero).alias("cleanups_city"),
        F.coalesce(F.sum("dup"), zero).alias("duplicates_removed"),
    ]


def quality_counters(raw_visits: DataFrame, visits_ann: DataFrame, audit: DataFrame) -> DataFrame:
    """The four counters of a cleaning run, as one row (one global aggregate)."""
    return _counter_rows(raw_visits, visits_ann, audit).agg(*_counter_aggs())


def report_document(raw_visits: DataFrame, visits_ann: DataFrame, audit: DataFrame,
                    samples: DataFrame, errors: DataFrame, cap: int = 500) -> DataFrame:
    """One row ``{summary, details}`` for the JSON quality report.

    Detail lists hold at most ``cap`` messages each; the counters stay exact
    and the audit table keeps every entry.  Counters and messages come from
    one union and one global aggregate.
    """
    msg = F.format_string("%s %s: '%s' -> '%s'", F.col("entity"),
                          F.coalesce(F.col("record_id"), F.lit("(sin id)")),
                          F.col("original"), F.col("cleaned"))
    sample_msgs = samples.select("kind", "seq", msg.alias("m"))
    w = Window.orderBy(F.col("id_atencion").asc_nulls_last())
    err_msgs = (errors.withColumn("seq", F.row_number().over(w)).where(F.col("seq") <= cap)
                .select(F.lit("critical").alias("kind"), "seq",
                        F.format_string("atenciones %s: detalle rechazado (%s)",
                                        F.coalesce(F.col("id_atencion").cast("string"),
                                                   F.lit("(sin id)")),
                                        F.col("reason")).alias("m")))
    zero = F.lit(0).cast("bigint")
    messages = sample_msgs.unionByName(err_msgs).select(
        zero.alias("dup"), zero.alias("crit"), zero.alias("doc"), zero.alias("city"),
        "kind", "seq", "m")
    counters = _counter_rows(raw_visits, visits_ann, audit).select(
        "*", F.lit(None).cast("string").alias("kind"), F.lit(None).cast("int").alias("seq"),
        F.lit(None).cast("string").alias("m"))
    entry = F.when(F.col("m").isNotNull(), F.struct("kind", "seq", "m"))
    agg = counters.unionByName(messages).agg(*_counter_aggs(),
                                             F.collect_list(entry).alias("_all"))

    def listed(kind: str) -> Column:
        picked = F.filter(F.col("_all"), lambda x: x["kind"] == kind)
        return F.transform(F.array_sort(picked), lambda x: x["m"])

    return agg.select(
        F.struct("critical_errors", "cleanups_document", "cleanups_city",
                 "duplicates_removed").alias("summary"),
        F.struct(listed("critical").alias("critical_errors"),
                 listed("document").alias("cleanups_document"),
                 listed("city").alias("cleanups_city")).alias("details"),
    )


def quality_error_rate(clean_visits: DataFrame, critical: Sequence[str]) -> DataFrame:
    """Share of cleaned visits with a rejected detail or a null critical field."""
    nulls = [nan_to_null(F.col(c)).isNull() if dict(clean_visits.dtypes)[c] == "double"
             else F.col(c).isNull() for c in critical]
    bad = is_rejected(F.col("diagnostico"))
    for n in nulls:
        bad = bad | n
    return clean_visits.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(bad, F.lit(False))).alias("bad"),
    ).select("total", "bad",
             F.when(F.col("total") > 0, F.col("bad") / F.col("total")).cast("double").alias("rate"))
