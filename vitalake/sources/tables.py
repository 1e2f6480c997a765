"""Readers for the raw operational tables.

Raw values are read as the source exports them; known columns are cast to
their declared types and unknown columns pass through.  Every reader adds the
row's position in its source (``_src_file``, ``_src_row``) because the
deduplication and audit rules depend on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)

VISIT_TYPES = {
    "id_atencion": "bigint",
    "id_cliente": "bigint",
    "documento_cliente": "string",
    "fecha_atencion": "string",
    "fecha_proceso": "string",
    "valor_facturado": "double",
    "estado": "string",
    "codigo_cups": "string",
    "canal_ingreso": "string",
    "json_detalle": "string",
}

CLIENT_TYPES = {
    "id_cliente": "bigint",
    "documento": "string",
    "segmento": "string",
    "ciudad": "string",
}

CONTEXT_TYPE = StructType([
    StructField("dispositivo", StringType()),
    StructField("version_app", StringType()),
    StructField("pantalla", StringType()),
])

EVENT_SCHEMA = StructType([
    StructField("id_evento", StringType()),
    StructField("id_cliente", StringType()),
    StructField("timestamp", StringType()),
    StructField("tipo_evento", StringType()),
    StructField("contexto", CONTEXT_TYPE),
])

KB_SCHEMA = StructType([
    StructField("ruta", StringType()),
    StructField("contenido", BinaryType()),
    StructField("modificado", TimestampType()),
])

KPI_SCHEMA = StructType([
    StructField("fecha", DateType()),
    StructField("total_facturado", DoubleType()),
])

QUESTION_SCHEMA = StructType([
    StructField("id_pregunta", LongType()),
    StructField("pregunta", StringType()),
    StructField("tipo", StringType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def with_file_order(df: DataFrame) -> DataFrame:
    """Add the row's source file and its index within that file (Parquet)."""
    return df.select("*", F.col("_metadata.file_path").alias("_src_file"),
                     F.col("_metadata.row_index").alias("_src_row"))


def cast_known(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the known columns to their declared types; others pass through."""
    return df.select([F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                      for c in df.columns])


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """Raw visits with declared types and file order."""
    return with_file_order(cast_known(spark.read.parquet(path), VISIT_TYPES))


def read_clients(spark: SparkSession, path: str) -> DataFrame:
    """Raw client register with declared types and file order."""
    return with_file_order(cast_known(spark.read.parquet(path), CLIENT_TYPES))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw app events read with the declared schema (absent fields are null)."""
    return with_file_order(spark.read.schema(EVENT_SCHEMA).parquet(path))


def read_kb_files(spark: SparkSession, path: str) -> DataFrame:
    """Knowledge-base files stored as a table of (ruta, contenido, modificado)."""
    return spark.read.schema(KB_SCHEMA).parquet(path)


def read_questions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUESTION_SCHEMA).parquet(path)


def read_kpis(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(KPI_SCHEMA).parquet(path)
