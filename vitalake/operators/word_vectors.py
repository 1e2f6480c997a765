"""Word vectors learned from the texts that are to be searched.

Every text is a row with one number per word: its count times the word's
weight, scaled to unit length.  The vectors are the leading directions of that
matrix, found by block Krylov iteration: tasks multiply their own rows with the
current directions, the products are added up by blocks of words, and only the
sums (words by dimensions) reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions import worker
from vitalake.session import ensure_checkpoint_dir

MAX_WORDS = 200_000
SPARE_DIRECTIONS = 16
MAX_PASSES = 30
# Blocks of directions that the driver keeps before it goes on with the best of them.
MAX_BLOCKS = 3
# A pass that adds less than this share of the captured length is the last one.
ENOUGH = 2e-4
BLOCK_WORDS = 4096


def word_weights(words: DataFrame) -> DataFrame:
    """``termino``, ``peso`` = ln((1+n)/(1+d))+1 for d of n rows of ``palabras`` (lists of words)."""
    n = words.count()
    counts = (words.select(F.explode(F.array_distinct("palabras")).alias("termino"))
              .groupBy("termino").agg(F.count("*").alias("d")))
    return counts.select("termino", (F.log(F.lit(1.0 + n) / (1 + F.col("d"))) + 1).alias("peso"))


def _unit_rows(words: DataFrame, places: DataFrame) -> DataFrame:
    """``lugares``, ``valores``: places and values of the numbers that aren't zero, for every text with words."""
    counted = (words.withColumn("fila", F.monotonically_increasing_id()).select("fila", F.explode("palabras").alias("termino"))
               .groupBy("fila", "termino").agg(F.count("*").alias("veces")).join(F.broadcast(places), "termino")
               .select("fila", F.struct("lugar", (F.col("veces") * F.col("peso")).alias("valor")).alias("p")))
    rows = counted.groupBy("fila").agg(F.array_sort(F.collect_list("p")).alias("p"))
    length = F.sqrt(F.aggregate("p", F.lit(0.0), lambda total, x: total + x.valor * x.valor))
    return rows.withColumn("largo", length).select(
        F.col("p.lugar").alias("lugares"), F.transform("p", lambda x: x.valor / F.col("largo")).alias("valores"))


def _multiplied(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    """The matrix of texts, transposed, times itself, times ``basis``."""
    n_words, width = basis.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_words, width))
        for batch in batches:
            worker.add_products(batch.column(0), batch.column(1), basis, total)
        starts = [b for b in range(0, n_words, BLOCK_WORDS) if total[b:b + BLOCK_WORDS].any()]
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int32()), pa.array(
            [total[b:b + BLOCK_WORDS].tobytes() for b in starts], pa.binary())], names=["bloque", "suma"])

    def added(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py()) for part in table.column("suma"))
        # Half the bytes for the driver; single precision is far finer than the last pass needs.
        return pa.table({"bloque": table.column("bloque")[:1], "suma": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    kind = "bloque int, suma binary"
    result = np.zeros(basis.shape)
    for row in rows.mapInArrow(partial, kind).groupBy("bloque").applyInArrow(added, kind).collect():
        result[row.bloque:row.bloque + BLOCK_WORDS] = np.frombuffer(row.suma, np.float32).reshape(-1, width)
    return result


def _new_directions(product: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Orthonormal columns for what ``product`` has outside of ``space``, as many as there is room for."""
    fresh = product[:, :len(space) - space.shape[1]]
    for _ in range(2):  # Rounding leaves a rest of the space the first time.
        fresh = np.linalg.qr(fresh - space @ (space.T @ fresh))[0]
    return fresh


def leading_directions(rows: DataFrame, n_words: int, dim: int) -> np.ndarray:
    """Orthonormal columns that keep nearly all squared length that ``dim`` columns can keep.

    Earlier passes stay in the space that is searched, so few passes are needed,
    and each sends one product to the driver.
    """
    width = min(n_words, dim + SPARE_DIRECTIONS)
    newest = np.linalg.qr(np.random.default_rng(7).standard_normal((n_words, width)))[0]
    space = products = np.empty((n_words, 0))
    kept = 0.0
    for _ in range(MAX_PASSES):
        product = _multiplied(rows, newest)
        space, products = np.hstack([space, newest]), np.hstack([products, product])
        # Within the present space, the best directions are those of a small symmetric matrix.
        sizes, turn = np.linalg.eigh(space.T @ products)
        best = np.argsort(-sizes)
        directions, now = space @ turn[:, best[:dim]], sizes[best[:dim]].sum()
        if now - kept <= ENOUGH * now or space.shape[1] == n_words:
            break
        kept, newest = now, _new_directions(product, space)
        if space.shape[1] >= MAX_BLOCKS * width:
            space, products = space @ turn[:, best[:width]], products @ turn[:, best[:width]]
    return directions


def train_word_vectors(words: DataFrame, dim: int = 64, max_words: int = MAX_WORDS) -> DataFrame:
    """``termino``, ``peso``, ``vector`` of every word in ``words``, whose column
    ``palabras`` has the words of one text per row.

    A text's own vector is the sum of ``peso * vector`` over its words, scaled
    to unit length.  With fewer words than ``dim``, vectors have one number per
    word.  Every task holds the model, so more than ``max_words`` words are
    refused.  Null and empty lists count as texts without words.
    """
    spark = words.sparkSession
    ensure_checkpoint_dir(spark)
    words = words.select(F.coalesce("palabras", F.array().cast("array<string>")).alias("palabras")).checkpoint()
    vocabulary = word_weights(words).orderBy("termino").limit(max_words + 1).collect()
    schema = "termino string, peso double, vector array<float>"
    if len(vocabulary) > max_words:
        raise ValueError(f"more than {max_words} words")
    if not vocabulary:
        return spark.createDataFrame([], schema)
    places = spark.createDataFrame([(r.termino, r.peso, k) for k, r in enumerate(vocabulary)],
                                   "termino string, peso double, lugar int")
    vectors = leading_directions(_unit_rows(words, places).checkpoint(), len(vocabulary), dim)
    return spark.createDataFrame([(r.termino, r.peso, v) for r, v in zip(vocabulary, vectors.tolist())], schema)


def for_search(model: DataFrame) -> DataFrame:
    """``termino``, ``vector`` with the weights multiplied in, as ``WordVectorEncoder`` takes them."""
    return model.select("termino", F.transform("vector", lambda x: x * F.col("peso")).alias("vector"))
