"""Streaming jobs over app events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from vitalake.operators import cleaning
from vitalake.plans.layout import Outputs, Sources, prepare
from vitalake.streaming.sources import read_event_stream

WINDOW_SCHEMA = StructType([
    StructField("inicio", TimestampNTZType()),
    StructField("tipo_evento", StringType()),
    StructField("eventos", LongType()),
])


def start_clean_events(spark: SparkSession, path: str, out: Outputs, max_files: int | None = None):
    """Clean events as files arrive and append them to the cleaned table.

    The file sink and the checkpoint together give exactly-once appends: a
    restart resumes after the last committed batch and readers of the table
    only see committed files.
    """
    cleaned = cleaning.clean_events(read_event_stream(spark, path, max_files))
    return (cleaned.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", out.scratch("checkpoints/eventos"))
            .partitionBy("fecha_proceso").trigger(availableNow=True).start(out.events))


def stream_clean_events(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    out = prepare(spark, "stream_clean_events", out_dir)
    start_clean_events(spark, Sources(source_dir).path("eventos_app"), out, max_files).awaitTermination()
    cols = ["id_evento", "id_cliente", "timestamp", "tipo_evento", "contexto", "fecha_proceso"]
    return spark.read.parquet(out.events).select(*cols)


def _log_windows(path: str):
    def log(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")
        (batch.where(F.col("timestamp").isNotNull()).groupBy(hour.alias("inicio"), "tipo_evento")
         .agg(F.count("*").alias("eventos")).write.mode("overwrite").parquet(f"{path}/lote={batch_id}"))
    return log


def stream_event_type_windows(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Hourly event counts per type by event time, kept up to date as late events arrive.

    Each batch logs its own counts, and a window is the sum over the log.  No
    watermark is needed: an event counts in its window however late it comes,
    and a replayed batch overwrites its own counts.
    """
    out = prepare(spark, "stream_event_type_windows", out_dir)
    events = cleaning.clean_events(read_event_stream(spark, Sources(source_dir).path("eventos_app"), max_files))
    table = out.scratch("ventanas_evento")
    q = (events.select("timestamp", "tipo_evento").writeStream
         .option("checkpointLocation", out.scratch("checkpoints/ventanas"))
         .foreachBatch(_log_windows(table)).trigger(availableNow=True).start())
    q.awaitTermination()
    return (spark.read.schema(WINDOW_SCHEMA).parquet(table).groupBy("inicio", "tipo_evento")
            .agg(F.sum("eventos").cast("bigint").alias("eventos")))
