"""Misspelled city names and what they should be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.cleaning import UNKNOWN_CITY


def _variants(names: DataFrame, name: str) -> DataFrame:
    """Add ``_v``: the name, and the name without each of its characters.

    Two names that one inserted, deleted or replaced character sets apart have
    a variant in common.
    """
    places = F.sequence(F.lit(1), F.length(name))
    without = F.transform(places, lambda k: F.concat(F.substring(F.col(name), F.lit(1), k - 1),
                                                     F.substring(F.col(name), k + 1, F.length(name))))
    return names.withColumn("_v", F.explode(F.array_distinct(F.concat(F.array(F.col(name)), without))))


def spelling_proposals(clients: DataFrame, share: float = 0.01) -> DataFrame:
    """One row per rare city name of cleaned clients: ``ciudad``, ``clientes``, ``candidatas``, ``propuesta``.

    A name is rare if less than ``share`` of the rows with a city have it.
    ``candidatas`` counts the frequent names one character away; if there is
    exactly one, it is proposed.  Case doesn't matter.  Rows without a city
    are left out.
    """
    names = (clients.select(F.lower("ciudad").alias("ciudad"))
             .where((F.col("ciudad") != UNKNOWN_CITY.lower()) & (F.col("ciudad") != ""))
             .groupBy("ciudad").agg(F.count("*").alias("clientes")))
    rows = names.agg(F.sum("clientes").alias("_todas"))
    judged = names.join(F.broadcast(rows)).withColumn("_frecuente", F.col("clientes") >= share * F.col("_todas"))
    rare = judged.where(~F.col("_frecuente")).select("ciudad", "clientes")
    frequent = judged.where("_frecuente").select(F.col("ciudad").alias("_buena"))
    near = (_variants(rare.select("ciudad"), "ciudad").join(_variants(frequent, "_buena"), "_v")
            .where(F.levenshtein("ciudad", "_buena") == 1).select("ciudad", "_buena").distinct()
            .groupBy("ciudad").agg(F.count("*").alias("candidatas"), F.min("_buena").alias("_buena")))
    return rare.join(near, "ciudad", "left").select(
        "ciudad", "clientes", F.coalesce("candidatas", F.lit(0)).alias("candidatas"),
        F.when(F.col("candidatas") == 1, F.col("_buena")).alias("propuesta"))
