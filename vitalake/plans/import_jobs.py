"""Import of the operational systems' raw exports.

Visits and clients come as CSV, app events as JSON arrays.  Each import writes a
raw table that the cleaning jobs read, in the order of the export, because
deduplication and audit go by that order.  A malformed file stops the import.

A record may span lines, so a file can't be split: one task reads it.  Have
large exports written as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.plans.layout import prepare
from vitalake.sources.tables import CLIENT_TYPES, EVENT_SCHEMA, VISIT_TYPES, cast_known, table_path

# Texts by which the exporting systems mark a missing value.
MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
           "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

_PLACE = ("_file", "_block", "_row")


def _with_place(df: DataFrame) -> DataFrame:
    """Add where each record stands in the export."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_row"))


def read_csv_export(spark: SparkSession, path: str, types: dict[str, str], multi_line: bool = True) -> DataFrame:
    """A CSV export with a header, typed by ``types``; other columns stay text.

    Doubled quotes stand for one.  White space, leading zeros and letter case
    are kept.  Without ``multi_line``, files are split among tasks, which is
    right only if no value holds a line break.
    """
    text = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
            .option("mode", "FAILFAST").csv(path))
    known = [F.when(~F.col(f"`{c}`").isin(*MISSING), F.col(f"`{c}`")).alias(c) for c in text.columns]
    return cast_known(_with_place(text).select(*known, *_PLACE), types)


def read_event_export(spark: SparkSession, path: str) -> DataFrame:
    """App events from files that each hold one JSON array of objects.

    Client ids may be numbers or text and are returned as text, digit for digit.
    """
    return _with_place(spark.read.schema(EVENT_SCHEMA).option("multiLine", True).option("mode", "FAILFAST").json(path))


def _store(export: DataFrame, path: str) -> DataFrame:
    """Write an export as a raw table whose files follow the order of the export."""
    export.orderBy(*_PLACE).drop(*_PLACE).write.mode("overwrite").parquet(path)
    return export.sparkSession.read.parquet(path)


def import_visits(spark: SparkSession, visits_csv: str, clients_csv: str, out_dir: str | None = None) -> DataFrame:
    """Import visits and the client register; returns the raw visits."""
    root = prepare(spark, "import_visits", out_dir).root
    _store(read_csv_export(spark, clients_csv, CLIENT_TYPES), table_path(root, "clientes"))
    return _store(read_csv_export(spark, visits_csv, VISIT_TYPES), table_path(root, "atenciones"))


def import_events(spark: SparkSession, events_json: str, out_dir: str | None = None) -> DataFrame:
    """Import app events; returns the raw events."""
    root = prepare(spark, "import_events", out_dir).root
    # Otherwise Spark goes back to the file for every number that is read as text.
    setting = "spark.sql.json.enableExactStringParsing"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        return _store(read_event_export(spark, events_json), table_path(root, "eventos_app"))
    finally:
        spark.conf.set(setting, before)
