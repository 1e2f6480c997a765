"""Days whose KPIs changed after the day had closed.

Visits arrive as deliveries with a time of receipt.  A delivery that becomes its
visit's latest version adds one visit to its day's KPIs and takes away the
version it replaces, both at its time of receipt.  These changes are logged per
batch, so the KPIs as they stood at any midnight are sums over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.operators import cleaning
from vitalake.operators.money import MONEY_DECIMAL
from vitalake.plans.layout import Sources, prepare
from vitalake.sources.warehouse import table_exists
from vitalake.streaming.sources import read_delivery_stream

GROUP = ("fecha_proceso", "canal_ingreso", "estado")
SUMS = ("visitas", "valores", "suma")
TOLERANCE = 0.005


def _cleaned(deliveries: DataFrame) -> DataFrame:
    visited = cleaning.parse_timestamp_strict(F.col("fecha_atencion"), "fecha_atencion")
    return deliveries.select(
        "id_atencion", "id_entrega", "recibido", visited.alias("fecha_atencion"),
        F.coalesce(F.col("fecha_proceso").try_cast("date"), F.to_date(visited)).alias("fecha_proceso"),
        "canal_ingreso", cleaning.normalize_status(F.col("estado")).alias("estado"),
        cleaning.nan_to_null(F.col("valor_facturado")).cast(MONEY_DECIMAL).alias("valor"))


def kpi_changes(deliveries: DataFrame) -> DataFrame:
    """KPI changes per day of receipt and KPI row, from whole histories of visits.

    A delivery wins if its visit time is later than all received before it.
    """
    history = Window.partitionBy("id_atencion").orderBy("recibido", "id_entrega")
    latest = F.max("fecha_atencion").over(history.rowsBetween(Window.unboundedPreceding, -1))
    wins = (F.row_number().over(history) == 1) | F.coalesce(
        F.col("fecha_atencion").isNotNull() & (latest.isNull() | (F.col("fecha_atencion") > latest)), F.lit(False))
    version = F.struct(*GROUP, "valor")
    won = (deliveries.withColumn("_wins", wins).where("_wins")
           .select(F.to_date("recibido").alias("recibido"), version.alias("now"), F.lag(version).over(history).alias("before")))
    change = F.explode(F.array(F.struct(F.lit(1).alias("n"), F.col("now").alias("v")),
                               F.struct(F.lit(-1).alias("n"), F.col("before").alias("v"))))
    return (won.select("recibido", change.alias("c")).where("c.v is not null").select("recibido", "c.n", "c.v.*")
            .groupBy("recibido", *GROUP)
            .agg(F.sum("n").alias("visitas"), F.sum(F.when(F.col("valor").isNotNull(), F.col("n")).otherwise(0)).alias("valores"),
                 F.coalesce(F.sum((F.col("valor") * F.col("n")).cast(MONEY_DECIMAL)), F.lit(0)).cast(MONEY_DECIMAL).alias("suma")))


def _log_changes(deliveries: str, log: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"{log}/lote={batch_id}"
        if table_exists(spark, f"{part}/_SUCCESS"):
            return
        _cleaned(batch).write.mode("overwrite").parquet(f"{deliveries}/lote={batch_id}")
        stored = spark.read.parquet(deliveries)
        arrived = stored.where(F.col("lote") == batch_id).select("id_atencion").distinct()
        touched = stored.where(F.col("lote") <= batch_id).join(arrived, "id_atencion", "left_semi")
        # Replacing the old histories' changes keeps the log right even if files come out of order.
        undone = kpi_changes(touched.where(F.col("lote") < batch_id))
        undone = undone.select("recibido", *GROUP, *[(-F.col(c)).cast(undone.schema[c].dataType).alias(c) for c in SUMS])
        (kpi_changes(touched).unionByName(undone).groupBy("recibido", *GROUP)
         .agg(*[F.sum(c).cast(undone.schema[c].dataType).alias(c) for c in SUMS])
         .where(" or ".join(f"{c} <> 0" for c in SUMS)).write.mode("overwrite").parquet(part))
    return process


def changed_days(log: DataFrame) -> DataFrame:
    """Days with a KPI row that differs between the day's close and now.

    A day closes at the midnight that ends it.  Returns the number of such rows
    and the whole day's visits and billed total, then and now.
    """
    in_time = F.col("recibido") <= F.col("fecha_proceso")
    rows = log.where(F.col("fecha_proceso").isNotNull()).groupBy(*GROUP).agg(
        *[F.coalesce(F.sum(F.when(in_time, F.col(c))), F.lit(0)).alias(f"{c}_cierre") for c in SUMS],
        *[F.sum(c).alias(f"{c}_final") for c in SUMS])
    differs = ((F.col("visitas_cierre") != F.col("visitas_final"))
               | ((F.col("valores_cierre") > 0) != (F.col("valores_final") > 0))
               | (F.abs(F.col("suma_cierre") - F.col("suma_final")) > TOLERANCE))

    def billed(when: str):
        return F.when(F.sum(f"valores_{when}") > 0, F.sum(f"suma_{when}")).cast("double").alias(f"facturado_{when}")

    return (rows.groupBy("fecha_proceso")
            .agg(F.count_if(differs).alias("grupos"), F.sum("visitas_cierre").cast("bigint").alias("atenciones_cierre"),
                 F.sum("visitas_final").cast("bigint").alias("atenciones_final"), billed("cierre"), billed("final"))
            .where("grupos > 0"))


def stream_late_kpi_days(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Read new deliveries, log their KPI changes, and list the days that need a rerun."""
    out = prepare(spark, "stream_late_kpi_days", out_dir)
    log = out.scratch("cambios_kpi")
    stream = read_delivery_stream(spark, Sources(source_dir).path("entregas_atencion"), max_files)
    (stream.writeStream.option("checkpointLocation", out.scratch("checkpoints/entregas"))
     .foreachBatch(_log_changes(out.scratch("entregas"), log)).trigger(availableNow=True).start().awaitTermination())
    return changed_days(spark.read.parquet(log))
