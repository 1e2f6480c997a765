"""Warehouse tables on Parquet: staging, fact and the daily KPI table.

All three are partitioned by day.  Staging is replaced whole on each load;
the fact and KPI tables use dynamic partition overwrite, so a load replaces
exactly the days it carries and leaves every other day untouched.  That
makes each load idempotent: running it twice equals running it once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from vitalake.operators.cleaning import parse_timestamp_strict, zone_free

STAGING_SCHEMA = StructType([
    StructField("id_atencion", LongType()),
    StructField("id_cliente", LongType()),
    StructField("documento_cliente", StringType()),
    StructField("fecha_atencion", TimestampNTZType()),
    StructField("fecha_proceso", DateType()),
    StructField("valor_facturado", DoubleType()),
    StructField("estado", StringType()),
    StructField("codigo_cups", StringType()),
    StructField("canal_ingreso", StringType()),
    StructField("diagnostico", StringType()),
    StructField("medico", StringType()),
])

FACT_SCHEMA = StructType(STAGING_SCHEMA.fields + [StructField("etled_at", TimestampNTZType())])

KPI_SCHEMA = StructType([
    StructField("fecha", DateType()),
    StructField("total_facturado", DoubleType()),
])

STAGING_SORT = ("id_cliente", "documento_cliente")
FACT_SORT = ("id_cliente", "codigo_cups")


def parse_date_strict(c, name: str):
    parsed = c.try_cast("date")
    return (F.when(c.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit(f"unparseable {name}: "), c)))
            .otherwise(parsed))


def staging_rows(clean_visits: DataFrame) -> DataFrame:
    """The eleven typed staging columns of cleaned visits.

    ``fecha_proceso`` is the raw processing date when present, else the
    calendar date of the visit; null if both are null.
    """
    raw_day = (parse_date_strict(F.col("fecha_proceso").cast("string"), "fecha_proceso")
               if "fecha_proceso" in clean_visits.columns else F.lit(None).cast("date"))
    day = F.coalesce(raw_day, F.to_date(F.col("fecha_atencion")))
    cols = []
    for field in STAGING_SCHEMA.fields:
        if field.name == "fecha_proceso":
            cols.append(day.alias("fecha_proceso"))
        elif field.name == "fecha_atencion":
            cols.append(F.col("fecha_atencion").cast("timestamp_ntz").alias("fecha_atencion"))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return clean_visits.select(*cols)


def fact_rows(staging: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Staging rows plus the load timestamp ``etled_at``."""
    return staging.withColumn("etled_at", zone_free(loaded_at))


def _day_sorted(df: DataFrame, day: str, keys: tuple[str, ...], tie: str) -> DataFrame:
    # Range partitioning on (day, keys, tie) spreads even one huge
    # (day, client) run over several tasks, and each task writes sorted
    # files for only a few days.
    order = [day, *keys, tie]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_staging(staging: DataFrame, path: str) -> None:
    """Replace the whole staging table, partitioned by day, sorted by client and document."""
    (_day_sorted(staging, "fecha_proceso", STAGING_SORT, "id_atencion")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("fecha_proceso").parquet(path))


def write_fact(fact: DataFrame, path: str) -> None:
    """Replace the fact table's day partitions present in ``fact``; other days stay."""
    (_day_sorted(fact, "fecha_proceso", FACT_SORT, "id_atencion")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("fecha_proceso").parquet(path))


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STAGING_SCHEMA).parquet(path).select(*STAGING_SCHEMA.fieldNames())


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_SCHEMA.fieldNames())


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_kpi_days(kpis: DataFrame, path: str) -> None:
    """Upsert KPI rows: each row's day partition is replaced, other days stay."""
    (kpis.select("fecha", "total_facturado").repartition("fecha")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("fecha").parquet(path))


def read_kpi_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(KPI_SCHEMA).parquet(path).select("fecha", "total_facturado")


def seed_kpi_table(spark: SparkSession, initial: DataFrame, path: str) -> None:
    """Create the KPI table from ``initial`` unless it is complete.

    Spark marks a written table as its last step, so a seeding that was
    stopped leaves a folder without the mark and is done again.
    """
    if not table_exists(spark, f"{path}/_SUCCESS"):
        (initial.select("fecha", "total_facturado").repartition("fecha").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("fecha").parquet(path))


__all__ = [
    "STAGING_SCHEMA", "FACT_SCHEMA", "KPI_SCHEMA", "staging_rows", "fact_rows",
    "write_staging", "write_fact", "read_staging", "read_fact", "write_kpi_days",
    "read_kpi_table", "seed_kpi_table", "table_exists", "parse_timestamp_strict",
]
