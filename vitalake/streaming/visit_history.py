"""Every version of each visit and the time it was in force.

Deliveries stream in, possibly out of order, and are appended, cleaned, to a
stored log.  Which of them were current, and until when, follows from a visit's
deliveries in the order of their arrival, so batches of any size give the same
history, and a visit with many deliveries is sorted like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.operators import cleaning
from vitalake.plans.layout import Sources, prepare
from vitalake.streaming.sources import read_delivery_stream

DELIVERY = ("id_atencion bigint, id_entrega bigint, vigente_desde timestamp_ntz, fecha_atencion timestamp_ntz, "
            "fecha_proceso date, valor_facturado double, estado string, canal_ingreso string")


def _deliveries(raw: DataFrame) -> DataFrame:
    """Deliveries with cleaned values."""
    visited = cleaning.parse_timestamp_strict(F.col("fecha_atencion"), "fecha_atencion")
    day = F.coalesce(F.col("fecha_proceso").try_cast("date"), F.to_date(visited))
    return raw.select("id_atencion", "id_entrega", F.col("recibido").alias("vigente_desde"), visited.alias("fecha_atencion"),
                      day.alias("fecha_proceso"), cleaning.nan_to_null(F.col("valor_facturado")).alias("valor_facturado"),
                      cleaning.normalize_status(F.col("estado")).alias("estado"), "canal_ingreso")


def visit_history(deliveries: DataFrame) -> DataFrame:
    """One row per delivery that was current at some moment, with its period.

    A delivery becomes current if its visit time is later than all that were
    received before; a null time is earlier than any other.  Of deliveries
    received together only the latest counts, on equal times the smaller id.
    """
    arrival = (Window.partitionBy("id_atencion")
               .orderBy("vigente_desde", F.desc_nulls_last("fecha_atencion"), "id_entrega"))
    before = F.max("fecha_atencion").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    current = ((F.row_number().over(arrival) == 1) | (F.col("fecha_atencion") > before)
               | (before.isNull() & F.col("fecha_atencion").isNotNull()))
    versions = deliveries.withColumn("_vigente", current).where("_vigente")
    return versions.select("id_atencion", "id_entrega", "vigente_desde", F.lead("vigente_desde").over(arrival).alias("vigente_hasta"),
                           "fecha_atencion", "fecha_proceso", "valor_facturado", "estado", "canal_ingreso")


def stream_visit_history(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Read new deliveries and return every visit's versions with their periods.

    The current version is the delivery with the latest visit time received so
    far; on equal times the first received stays.  A restart resumes from the
    checkpoint in ``out_dir``.
    """
    out = prepare(spark, "stream_visit_history", out_dir)
    log = out.scratch("entregas_limpias")
    deliveries = _deliveries(read_delivery_stream(spark, Sources(source_dir).path("entregas_atencion"), max_files))
    (deliveries.writeStream.format("parquet").outputMode("append")
     .option("checkpointLocation", out.scratch("checkpoints/entregas_limpias"))
     .trigger(availableNow=True).start(log).awaitTermination())
    return visit_history(spark.read.schema(DELIVERY).parquet(log))
