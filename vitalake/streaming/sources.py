"""Stream readers for the raw tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from vitalake.sources.tables import EVENT_SCHEMA, VISIT_TYPES
from vitalake.sources.warehouse import table_exists

_TYPES = {"bigint": LongType(), "string": StringType(), "double": DoubleType()}
VISIT_SCHEMA = StructType([StructField(k, _TYPES[v]) for k, v in VISIT_TYPES.items()]
                          + [StructField("sede", StringType())])

DELIVERY_SCHEMA = StructType([
    StructField("id_entrega", LongType()),
    StructField("recibido", TimestampNTZType()),
    StructField("id_atencion", LongType()),
    StructField("fecha_atencion", StringType()),
    StructField("fecha_proceso", StringType()),
    StructField("valor_facturado", DoubleType()),
    StructField("estado", StringType()),
    StructField("canal_ingreso", StringType()),
])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """The file source lists folders or glob patterns; a table stored as one
    file is read through a pattern that matches just that file."""
    if _is_dir(spark, path) or not table_exists(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def with_arrival_order(df: DataFrame) -> DataFrame:
    """File order for a stream: files by modification time, then name, then row."""
    key = F.format_string("%020d|%s", F.unix_millis(F.col("_metadata.file_modification_time")),
                          F.col("_metadata.file_path"))
    return df.select("*", key.alias("_src_file"), F.col("_metadata.row_index").alias("_src_row"))


def read_visit_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(VISIT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return with_arrival_order(reader.parquet(stream_path(spark, path)))


def read_event_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return with_arrival_order(reader.parquet(stream_path(spark, path)))


def read_delivery_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path))
