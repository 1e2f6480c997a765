"""Streaming jobs over raw visits.

One ``foreachBatch`` processor keeps two things up to date: a ``VisitStore``
with the latest version of every visit, and a log of changes with one part per
batch.  A change counts +1 for a visit version that now wins and -1 for one it
replaced, per processing day, channel and status; KPIs and quality counters are
sums over the log.  A batch writes its own parts only, so a replay after a
failure neither counts a row twice nor loses one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField,
                               StructType)

from vitalake.operators import analytics, cleaning
from vitalake.operators.money import MONEY_DECIMAL
from vitalake.plans.layout import Outputs, Sources, prepare
from vitalake.sources import warehouse as wh
from vitalake.sources.visit_store import VisitStore
from vitalake.sources.warehouse import table_exists
from vitalake.streaming.events import start_clean_events
from vitalake.streaming.sources import read_visit_stream

DELTA_SCHEMA = StructType([
    StructField("tipo", StringType()),
    StructField("fecha_proceso", DateType()),
    StructField("canal_ingreso", StringType()),
    StructField("estado", StringType()),
    StructField("n_filas", LongType()),
    StructField("n_ids", LongType()),
    StructField("n_valores", LongType()),
    StructField("suma", DecimalType(38, 6)),
    StructField("duplicados", LongType()),
    StructField("criticos", LongType()),
    StructField("documentos", LongType()),
    StructField("lote", LongType()),
])

KPI_KEYS = ("fecha_proceso", "canal_ingreso", "estado")
SUMS = ("n_filas", "n_ids", "n_valores", "suma", "duplicados", "criticos", "documentos")


class VisitStreamTables:
    def __init__(self, spark: SparkSession, out: Outputs):
        self.store = VisitStore(spark, out.scratch("visitas"))
        self.deltas = out.scratch("deltas_visitas")


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    """Signed KPI and counter contributions of annotated visit versions."""
    s = F.lit(sign).cast("bigint")
    crit = F.when(cleaning.is_rejected(F.col("diagnostico")), s).otherwise(F.lit(0).cast("bigint"))
    doc = F.when(F.col("_documento_raw").isNotNull()
                 & (F.col("_documento_raw") != F.col("documento_cliente")), s) \
        .otherwise(F.lit(0).cast("bigint"))
    return rows.select(
        F.lit("kpi").alias("tipo"),
        F.coalesce(F.col("fecha_proceso").cast("date"),
                   F.to_date("fecha_atencion")).alias("fecha_proceso"),
        "canal_ingreso", "estado",
        s.alias("n_filas"),
        F.when(F.col("id_atencion").isNotNull(), s).otherwise(F.lit(0).cast("bigint")).alias("n_ids"),
        F.when(F.col("valor_facturado").isNotNull(), s).otherwise(F.lit(0).cast("bigint")).alias("n_valores"),
        (F.col("valor_facturado").cast(MONEY_DECIMAL) * F.lit(sign)).cast(MONEY_DECIMAL).alias("suma"),
        (-s).alias("duplicados"), crit.alias("criticos"), doc.alias("documentos"),
    )


def _changed(tables: VisitStreamTables, arrived: DataFrame, batch_id: int) -> DataFrame:
    """Signed contributions of the visits that a batch adds or replaces."""
    ids = arrived.select(F.col("id_atencion").alias("_id"))
    before = tables.store.latest(before=batch_id)
    if before is None:
        return _contributions(arrived, 1)
    old = before.join(ids, before["id_atencion"].eqNullSafe(ids["_id"]), "left_semi").withColumn("_side", F.lit(0))
    both = old.unionByName(arrived.withColumn("_side", F.lit(1)))
    now = cleaning.latest_per_key(both, "id_atencion", "fecha_atencion", ("_side",))
    return _contributions(now, 1).unionByName(_contributions(old, -1))


def _merge_batch(tables: VisitStreamTables):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"{tables.deltas}/lote={batch_id}"
        # Once its changes are logged, a replayed batch only has its merge left.
        if not table_exists(spark, f"{part}/_SUCCESS"):
            arrived = tables.store.add(cleaning.annotate_visits(batch), batch_id)
            rows = batch.agg(F.count("*").alias("duplicados")).withColumn("tipo", F.lit("filas"))
            sums = (_changed(tables, arrived, batch_id).groupBy("tipo", *KPI_KEYS)
                    .agg(*[F.sum(c).alias(c) for c in SUMS]))
            delta = sums.unionByName(rows, allowMissingColumns=True)
            delta.select(*[F.col(f.name).cast(f.dataType) for f in DELTA_SCHEMA.fields if f.name != "lote"]) \
                .coalesce(1).write.mode("overwrite").parquet(part)
        tables.store.merge_if_due(batch_id)
    return process


def run_visit_stream(spark: SparkSession, source_dir: str, out: Outputs,
                     max_files: int | None = None) -> VisitStreamTables:
    tables = VisitStreamTables(spark, out)
    stream = read_visit_stream(spark, Sources(source_dir).path("atenciones"), max_files)
    q = (stream.writeStream.option("checkpointLocation", out.scratch("checkpoints/visitas"))
         .foreachBatch(_merge_batch(tables)).trigger(availableNow=True).start())
    q.awaitTermination()
    return tables


def latest_visits(tables: VisitStreamTables) -> DataFrame:
    return cleaning.data_columns(tables.store.latest())


def stream_dedup_visits(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Keep the latest version of each visit while raw rows stream in."""
    out = prepare(spark, "stream_dedup_visits", out_dir)
    return latest_visits(run_visit_stream(spark, source_dir, out, max_files=max_files))


def stream_daily_kpis(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Visit count and billed total per (processing day, channel, status),
    counting only each visit's latest version."""
    out = prepare(spark, "stream_daily_kpis", out_dir)
    tables = run_visit_stream(spark, source_dir, out, max_files=max_files)
    log = spark.read.schema(DELTA_SCHEMA).parquet(tables.deltas).where(F.col("tipo") == "kpi")
    k = log.groupBy(*KPI_KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
    return (k.where(F.col("n_filas") > 0)
            .select(*KPI_KEYS, F.col("n_ids").cast("bigint").alias("total_atenciones"),
                    F.when(F.col("n_valores") > 0, F.col("suma")).cast("double").alias("total_facturado")))


def stream_quality_counters(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Running duplicates removed, rejected details and changed identifiers."""
    out = prepare(spark, "stream_quality_counters", out_dir)
    tables = run_visit_stream(spark, source_dir, out, max_files=max_files)
    log = spark.read.schema(DELTA_SCHEMA).parquet(tables.deltas)
    zero = F.lit(0).cast("bigint")
    return log.agg(F.coalesce(F.sum("duplicados"), zero).cast("bigint").alias("duplicados"),
                   F.coalesce(F.sum("criticos"), zero).cast("bigint").alias("criticos"),
                   F.coalesce(F.sum("documentos"), zero).cast("bigint").alias("documentos"))


PAIR_DAY = "dia"


def _day_marks(visits: DataFrame, events: DataFrame) -> DataFrame:
    """One value per day that changes whenever its visits or events do."""
    mark = lambda *c: F.sum(F.xxhash64(*c).cast("decimal(38,0)"))
    seen = visits.groupBy(F.to_date("fecha_atencion").alias(PAIR_DAY)).agg(
        mark("id_atencion", "id_cliente", "fecha_atencion", "fecha_proceso").alias("visitas"))
    # Event files are written once, so their names tell whether a day has new events.
    files = events.select(F.col("fecha_proceso").alias(PAIR_DAY), "_metadata.file_path").distinct()
    return (seen.join(files.groupBy(PAIR_DAY).agg(mark("file_path").alias("eventos")), PAIR_DAY)
            .select(PAIR_DAY, F.concat_ws("/", F.col("visitas").cast("string"), F.col("eventos").cast("string")).alias("marca")))


def stream_same_day_events(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           since: dt.date = dt.date(2025, 1, 1), max_files: int | None = None) -> DataFrame:
    """Pairs of latest visit versions and app events of the same client and day.

    Both streams maintain their tables; the pairs are stored by day.  Only days
    whose visits or events changed since the last run are joined and replaced,
    so a superseded version leaves no pair behind and late rows still pair.
    """
    out = prepare(spark, "stream_same_day_events", out_dir)
    tables = run_visit_stream(spark, source_dir, out, max_files=max_files)
    start_clean_events(spark, Sources(source_dir).path("eventos_app"), out, max_files).awaitTermination()
    visits, events = wh.staging_rows(latest_visits(tables)), spark.read.parquet(out.events)
    pairs, marks = out.scratch("pares"), out.scratch("pares_marcas")
    now = _day_marks(visits, events)
    changed = now
    if table_exists(spark, f"{marks}/_SUCCESS"):
        changed = now.join(spark.read.parquet(marks), [PAIR_DAY, "marca"], "left_anti")
    days = [r[0] for r in changed.select(PAIR_DAY).collect()]  # calendar days: few
    found = analytics.same_day_events(visits.where(F.to_date("fecha_atencion").isin(days)),
                                      events.where(F.col("fecha_proceso").isin(days)), since)
    kept = [F.col(c) for c in found.columns]
    # A row without a client keeps the partition of a day that has lost all its pairs.
    empty = spark.createDataFrame([(d,) for d in days], f"{PAIR_DAY} date").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in found.schema], PAIR_DAY)
    (found.select(*kept, F.to_date("fecha_atencion").alias(PAIR_DAY)).unionByName(empty)
     .repartition(PAIR_DAY, "id_cliente").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PAIR_DAY).parquet(pairs))
    # Marks come last: a run that stops before them joins its days again.
    now.write.mode("overwrite").parquet(marks)
    return spark.read.schema(found.schema).parquet(pairs).where("id_cliente is not null").select(*found.columns)
