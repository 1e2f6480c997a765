"""Word sequences that occur more often than their parts suggest."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm import phrase_graph
from vitalake.llm.storage import saved

# Text whose edges one task finishes, and text read to find very common pairs.
BUCKET_BYTES = 8 << 20
SAMPLE_BYTES = 64 << 20
HOT_SHARE = 1 / 5000


def _hot_pairs(texts: DataFrame, size: int) -> np.ndarray:
    """Hashes of word pairs that make up over ``HOT_SHARE`` of a sample.

    They only decide how work is dealt, so the result doesn't depend on them;
    there are at most ``1 / HOT_SHARE``.
    """
    sample = texts.sample(min(1.0, SAMPLE_BYTES / max(size, 1)), seed=1).select("text")
    counts = saved(sample.mapInArrow(phrase_graph.common_pairs, "pair bigint, n bigint")
                   .groupBy("pair").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") > max(total * HOT_SHARE, 1)).select("pair").collect()
    return np.array([r.pair for r in rows], np.int64).view(np.uint64)


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``n_words``, ``phrase``, ``n`` of all phrases of up to four
    words that occur ``least`` times; the number of all words stands under
    ``n_words`` 0.

    Phrases lie within pieces of text between punctuation marks or line ends.
    A-Z are lower-cased.  A null ``lang`` reads as ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    hot, n_buckets = _hot_pairs(texts, size), size // BUCKET_BYTES + 1
    edges = texts.mapInArrow(lambda batches: phrase_graph.edge_batches(batches, n_buckets, hot), phrase_graph.EDGES)
    counted = edges.groupBy("lang", "kind", "bucket").applyInArrow(
        lambda table: phrase_graph.count_phrases(table, least, hot), phrase_graph.PHRASES)
    return saved(counted.groupBy("lang", "n_words", "phrase").agg(F.sum("n").alias("n"))
                 .where((F.col("n") >= least) | (F.col("n_words") == 0)))


def _run(words: Column, start: int, length: int) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def _wide(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, scale: int = 2_000_000,
                 absorbed_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of every language, by how firmly their words belong together.

    A phrase of two to four words that occurs ``a`` times is cut in two where
    that lowers ``score = scale * a / (l + r)`` most, ``l`` and ``r`` being the
    counts of the two parts; equal scores go to the shorter first part.  A
    phrase is left out if one longer phrase accounts for ``absorbed_percent``
    of it.  Ties in ``score`` go by ``a``, then by the bytes of the phrase.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language), ``score``.  Null texts read as empty; an empty
    table gives no rows.
    """
    counts = phrase_counts(docs, least)
    phrases = counts.where("n_words > 1").select("lang", "n_words", "phrase", F.col("n").alias("a"),
                                                 F.split("phrase", " ").alias("words"))

    spans = [(size, start, length) for size in range(3, phrase_graph.LONGEST + 1)
             for length in range(2, size) for start in range(size - length + 1)]
    inner = F.array_compact(F.array(*[
        F.when(F.col("n_words") == size, _run(F.col("words"), start, length)) for size, start, length in spans]))
    absorbed = (phrases.where("n_words > 2").select("lang", "a", F.explode(inner).alias("phrase"))
                .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    free = phrases.join(absorbed, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (100 * _wide("within") < absorbed_percent * _wide("a")))

    parts = F.array_compact(F.array(*[
        F.when(F.col("n_words") > k, F.struct(F.lit(k).alias("k"), F.lit(side).alias("side"), part.alias("part")))
        for k in range(1, phrase_graph.LONGEST)
        for side, part in (("l", _run(F.col("words"), 0, k)), ("r", _run(F.col("words"), k, phrase_graph.LONGEST)))]))
    cuts = free.select("lang", "phrase", "a", F.explode(parts).alias("p")).select(
        "lang", "phrase", "a", "p.k", "p.side", "p.part")
    known = counts.where("n_words > 0").select("lang", F.col("phrase").alias("part"), "n")
    split = cuts.join(known, ["lang", "part"]).groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("side") == "l", F.col("n"))).alias("l"),
        F.max(F.when(F.col("side") == "r", F.col("n"))).alias("r"))
    score = F.expr(f"cast({scale} as decimal(10,0)) * cast(a as decimal(20,0))"
                   " div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    lowest = (split.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("n_words = 0").select("lang", "n")
    return ranked.join(F.broadcast(words), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
