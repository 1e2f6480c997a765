"""Cleaning of visits, clients and app events.

Each entity is first *annotated*: one frame that holds the cleaned columns
next to the raw values that cleaning changed.  The cleaned table and the
audit rows are both projections of it, so they can never disagree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions.jsondetail import (ERROR_JSON, ERROR_VALIDATION, detail_field,
                                           detail_kinds, detail_status, wrap_detail)
from vitalake.functions.text import canonical_city, digits_only, ustrip

UNKNOWN_STATUS = "DESCONOCIDO"
UNKNOWN_CITY = "Desconocido"
ORDER_COLS = ("_src_file", "_src_row")


def parse_timestamp_strict(c: Column, name: str) -> Column:
    """Parse text as a timestamp without zone; an unparseable value fails the job."""
    parsed = c.try_cast("timestamp_ntz")
    return (F.when(c.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(F.lit(f"unparseable {name}: "), c)))
            .otherwise(parsed))


def zone_free(moment: dt.datetime) -> Column:
    """A wall time as a literal that no session time zone can shift."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def normalize_status(c: Column, unknown: str = UNKNOWN_STATUS) -> Column:
    """Upper-case and strip; null becomes ``unknown`` (blank-only gives '')."""
    return F.coalesce(ustrip(F.upper(c)), F.lit(unknown))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def latest_per_key(df: DataFrame, key: str, ts: str,
                   order_cols: tuple[str, ...] = ORDER_COLS) -> DataFrame:
    """Keep one row per ``key``: the latest ``ts``; null times lose; ties go to
    the row first in file order.  Null keys form one group.

    Filtering on ``row_number() == 1`` lets Spark insert a partial
    WindowGroupLimit before the shuffle, so even a key holding a large share
    of the rows reaches the final sort as one row per map task.
    """
    w = Window.partitionBy(key).orderBy(F.col(ts).desc_nulls_last(),
                                        *[F.col(c).asc() for c in order_cols])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def annotate_visits(raw: DataFrame) -> DataFrame:
    """Deduplicate raw visits and normalise what is left, so removed rows add
    nothing to the other counters.

    Only the JSON detail is read before: the shuffle then carries its two
    fields instead of the text, and a filter on them can't repeat the parsing.  Returns the cleaned visit columns (every raw
    column except ``json_detalle``, then ``diagnostico`` and ``medico``) plus
    ``_documento_raw``, ``json_detalle``, ``_detail_status`` and file order.
    """
    df = raw.withColumn("fecha_atencion",
                        parse_timestamp_strict(F.col("fecha_atencion"), "fecha_atencion"))
    df = df.withColumn("_detail", wrap_detail(F.col("json_detalle")))
    df = df.withColumn("_kinds", detail_kinds(F.col("_detail")))
    df = df.withColumn("_detail_status", detail_status(F.col("json_detalle"), F.col("_kinds")))
    fields = {name: detail_field(F.col("_detail"), F.col("_detail_status"), name) for name in ("diagnostico", "medico")}
    df = latest_per_key(df.withColumns(fields).drop("_detail", "_kinds"), "id_atencion", "fecha_atencion")
    passthrough = [c for c in raw.columns if c not in ("json_detalle",) and not c.startswith("_")]
    cleaned = {
        "documento_cliente": digits_only(F.col("documento_cliente")),
        "estado": normalize_status(F.col("estado")),
        "valor_facturado": nan_to_null(F.col("valor_facturado")),
    }
    cols = [cleaned[c].alias(c) if c in cleaned else F.col(c) for c in passthrough]
    return df.select(
        *cols,
        "diagnostico",
        "medico",
        F.col("documento_cliente").alias("_documento_raw"),
        F.col("json_detalle"),
        F.col("_detail_status"),
        *ORDER_COLS,
    )


def annotate_clients(raw: DataFrame) -> DataFrame:
    """Digits-only document, upper-cased segment, canonical city; no deduplication."""
    cleaned = {
        "documento": digits_only(F.col("documento")),
        "segmento": F.upper(F.col("segmento")),
        "ciudad": canonical_city(F.col("ciudad"), UNKNOWN_CITY),
    }
    data_cols = [c for c in raw.columns if not c.startswith("_")]
    return raw.select(
        *[cleaned[c].alias(c) if c in cleaned else F.col(c) for c in data_cols],
        F.col("documento").alias("_documento_raw"),
        F.col("ciudad").alias("_ciudad_raw"),
        *ORDER_COLS,
    )


def annotate_events(raw: DataFrame) -> DataFrame:
    """Digits-only client id, parsed event time and its date; no deduplication.

    Each rule applies only when its column exists.
    """
    data_cols = [c for c in raw.columns if not c.startswith("_")]
    cols = []
    for c in data_cols:
        if c == "id_cliente":
            cols.append(digits_only(F.col(c)).alias(c))
        elif c == "timestamp":
            cols.append(parse_timestamp_strict(F.col(c), "timestamp").alias(c))
        else:
            cols.append(F.col(c))
    if "timestamp" in data_cols:
        cols.append(F.to_date(parse_timestamp_strict(F.col("timestamp"), "timestamp"))
                    .alias("fecha_proceso"))
    extra = [F.col("id_cliente").alias("_id_cliente_raw")] if "id_cliente" in data_cols else []
    return raw.select(*cols, *extra, *ORDER_COLS)


def data_columns(df: DataFrame) -> DataFrame:
    """Drop the annotation columns, leaving the cleaned table."""
    return df.select([c for c in df.columns if not c.startswith("_") and c != "json_detalle"])


def clean_visits(raw: DataFrame) -> DataFrame:
    return data_columns(annotate_visits(raw))


def clean_clients(raw: DataFrame) -> DataFrame:
    return data_columns(annotate_clients(raw))


def clean_events(raw: DataFrame) -> DataFrame:
    return data_columns(annotate_events(raw))


def is_rejected(c: Column) -> Column:
    """True when a flattened detail field holds one of the error sentinels."""
    return c.isin(ERROR_JSON, ERROR_VALIDATION)
