"""Ranked word search over chunks, and its fusion with other ranked lists."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions import worker
from vitalake.operators.knn import DEFAULT_BLOCK_ROWS, dealt_parts, in_parts, merged

# How fast repeats of a word stop counting, and how much a chunk's length matters.
SATURATION, LENGTH_SHARE = 1.2, 0.75
RANK_OFFSET = 60
DECIMALS = 6


def mean_words(chunks: DataFrame) -> float:
    """How many words a chunk has on average."""
    return chunks.agg(F.avg(F.size("palabras"))).first()[0] or 0.0


def weighted_words(questions: DataFrame, chunks: DataFrame) -> DataFrame:
    """``id_pregunta`` and its distinct words that some chunk has: ``palabras``, with their weights ``pesos``.

    Both tables have ``palabras``, the words of a text.  Rare words weigh more.
    """
    n = chunks.count()
    found_in = (chunks.select(F.explode(F.array_distinct("palabras")).alias("palabra"))
                .groupBy("palabra").agg(F.count("*").alias("d")))
    weight = F.log(1 + (F.lit(n) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    asked = questions.select("id_pregunta", F.explode(F.array_distinct("palabras")).alias("palabra"))
    words = (asked.join(found_in, "palabra").groupBy("id_pregunta")
             .agg(F.array_sort(F.collect_list(F.struct("palabra", weight.alias("peso")))).alias("_w")))
    return words.select("id_pregunta", F.col("_w.palabra").alias("palabras"), F.col("_w.peso").alias("pesos"))


def word_scores(pairs: DataFrame, asked: DataFrame, chunks: DataFrame, mean: float) -> DataFrame:
    """``pairs`` of ``id_pregunta`` and ``chunk_id`` with ``lexico``, what the question's words give the chunk."""
    damped = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.size("palabras") / F.lit(mean))

    def value(word):
        times = F.size(F.filter("palabras", lambda w: w == word["palabras"]))
        return word["pesos"] * (SATURATION + 1) * times / (times + damped)

    total = F.aggregate(F.coalesce("_w", F.array()), F.lit(0.0), lambda sum_, word: sum_ + value(word))
    words = asked.select("id_pregunta", F.arrays_zip("palabras", "pesos").alias("_w"))
    return (pairs.join(words, "id_pregunta", "left").join(chunks, "chunk_id")
            .withColumn("lexico", F.round(total, DECIMALS)).drop("_w", "palabras"))


def ranked_by_words(asked: DataFrame, chunks: DataFrame, k: int, mean: float, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``id_pregunta``, ``chunk_id``, ``puesto`` of the ``k`` chunks with the highest word score above 0.

    ``asked`` comes from ``weighted_words``.  A task holds a block of questions
    while its share of the chunks streams by, so no list of all chunks that
    share a word with a question is made.  Ties go by ``chunk_id``.
    """
    n = asked.count()
    everywhere = {"_dim": F.lit(0), "_cell": F.lit(0)}
    q = asked.withColumnRenamed("id_pregunta", "_id").withColumns(everywhere)
    c = chunks.select(F.col("chunk_id").alias("_id"), "palabras").withColumns(everywhere)
    asking = [(0, 0, -(-n // block_rows), chunks.count())] if n else []

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return worker.search_parts(batches, lambda part: worker.BestWorded(part, k, mean, SATURATION, LENGTH_SHARE, DECIMALS))

    kind = q.schema["_id"].dataType.simpleString()
    local = in_parts(q, c, *dealt_parts(q, asking, {(0, 0): [0]})).mapInArrow(best, f"qid {kind}, cid string, dist double")
    return merged(local, k).select(F.col("qid").alias("id_pregunta"), F.col("cid").alias("chunk_id"), F.col("rank").alias("puesto"))


def fused_ranks(first: DataFrame, second: DataFrame, k: int) -> DataFrame:
    """The ``k`` chunks of each question whose places in two ranked lists are best together.

    A place adds ``1 / (60 + puesto)`` to ``puntaje``; ties go by ``chunk_id``.
    """
    score = F.round(F.sum(1 / (RANK_OFFSET + F.col("puesto"))), DECIMALS)
    order = Window.partitionBy("id_pregunta").orderBy(F.desc("puntaje"), "chunk_id")
    return (first.unionByName(second).groupBy("id_pregunta", "chunk_id").agg(score.alias("puntaje"))
            .withColumn("rango", F.row_number().over(order)).where(F.col("rango") <= k))
