"""Sessions of app use: events of one client without a long pause between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("eventos", "errores", "compras")


def _joined(parts: DataFrame, within: tuple[str, ...], gap: dt.timedelta) -> DataFrame:
    """Join parts of sessions that follow each other after at most ``gap``."""
    in_time = Window.partitionBy(*within).orderBy("inicio")
    pause: Column = F.col("inicio") > F.lag("fin").over(in_time) + F.lit(gap)
    numbered = (parts.withColumn("_nueva", F.coalesce(pause, F.lit(False)).cast("int"))
                .withColumn("_sesion", F.sum("_nueva").over(in_time)))
    return numbered.groupBy(*within, "_sesion").agg(
        F.min("inicio").alias("inicio"), F.max("fin").alias("fin"), *[F.sum(c).alias(c) for c in COUNTS],
        F.max("ultimo_error").alias("ultimo_error"), F.max("ultima_compra").alias("ultima_compra"))


def app_sessions(events: DataFrame, gap: dt.timedelta) -> DataFrame:
    """One row per session of cleaned events: its span, its events, errors and purchases.

    A pause longer than ``gap`` starts a new session; midnight doesn't end one.
    ``interrumpida`` tells that no purchase came at or after the last error.
    Equal rows count once.  Events without a time or a numeric client id are
    left out.

    Sessions are first built within each client's day.  Only a day's first and
    last one can go on in another day, so no task sees all events of a client.
    """
    # Dealt by client and day once, every later step within a day finds its rows together, and no
    # task gathers the different events of a whole file part before they are dealt out.
    moments = (events.where(F.col("timestamp").isNotNull())
               .withColumn("id_cliente", F.col("id_cliente").try_cast("bigint")).where("id_cliente is not null")
               .withColumn("_dia", F.to_date("timestamp")).repartition("id_cliente", "_dia").distinct())
    error, purchase = F.col("tipo_evento") == "ERROR", F.col("tipo_evento") == "COMPRA"
    moments = (moments.groupBy("id_cliente", "_dia", F.col("timestamp").alias("inicio"))
               .agg(F.count(F.lit(1)).alias("eventos"), F.count_if(error).alias("errores"),
                    F.count_if(purchase).alias("compras"))
               .select("id_cliente", "_dia", "inicio", F.col("inicio").alias("fin"), *COUNTS,
                       F.when(F.col("errores") > 0, F.col("inicio")).alias("ultimo_error"),
                       F.when(F.col("compras") > 0, F.col("inicio")).alias("ultima_compra")))
    by_day = _joined(moments, ("id_cliente", "_dia"), gap)
    day = Window.partitionBy("id_cliente", "_dia")
    at_edge = (F.col("_sesion") == 0) | (F.col("_sesion") == F.max("_sesion").over(day))
    by_day = by_day.withColumn("_borde", at_edge).drop("_sesion")
    # Sessions inside a day are complete; as a group of their own they stay as they are.
    edges = _joined(by_day.where("_borde"), ("id_cliente",), gap)
    whole = by_day.where("not _borde").unionByName(edges, allowMissingColumns=True)
    bought_after = F.coalesce(F.col("ultima_compra") >= F.col("ultimo_error"), F.lit(False))
    return whole.select("id_cliente", "inicio", "fin", *COUNTS,
                        (F.col("ultimo_error").isNotNull() & ~bought_after).alias("interrumpida"))
