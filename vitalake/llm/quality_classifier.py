"""A quality score learned from labelled documents.

Random Fourier features turn a few statistics of a document into a linear
approximation of a Gaussian kernel machine.  Its ridge weights solve normal
equations that each partition sums for its own rows; isotonic calibration on
labelled rows kept apart turns the ridge value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm import textkit
from vitalake.llm.storage import saved
from vitalake.llm.text_statistics import chunk_statistics

N_FEATURES = 256
RIDGE = 1e-2
SEED = 7
SCORE_STEPS = 2_000

STATISTICS = ("words", "word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "digits",
              "punctuation", "marks_in_row", "long_words", "doubled_words")

_kind = np.zeros((4, 256), bool)
_kind[0, 65:91] = True
_kind[1, 48:58] = True
_kind[2, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``STATISTICS`` of each row of a chunk; all within a small fixed range."""
    counts = chunk_statistics(data, offsets)
    total = lambda marks: np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[offsets])
    capitals, digits, marks = (_kind[k][data] for k in range(3))
    pairs = marks & np.concatenate((marks[1:], [False]))
    starts, ends, first = textkit.split_words(data, offsets)
    long = np.diff(np.concatenate(([0], np.cumsum(ends - starts > 20)))[first])
    hashes = textkit.range_hashes(data, starts, ends)
    doubled = np.diff(np.concatenate(([0], np.cumsum(np.concatenate(([False], hashes[1:] == hashes[:-1]))[:len(hashes)])))[first])
    words, letters = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    lines = total(data == 10) + 1
    return np.stack([np.log1p(counts["n_words"]) / 5, np.minimum(counts["word_chars"] / words, 40) / 10,
                     counts["n_symbols"] / letters, counts["n_dup_lines"] / lines, counts["n_repeat_words"] / words,
                     total(capitals) / letters, total(digits) / letters, total(marks) / letters,
                     total(pairs) / letters, long / words, doubled / words], axis=1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_shares(data, offsets) for _, _, data, offsets in textkit.chunks(batch.column(1))]
        table = np.concatenate([np.zeros((0, len(STATISTICS))), *rows])
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in table.T]], names=["id", *STATISTICS])


@dataclass
class Model:
    """Standardisation, random directions, ridge weights and the calibration curve."""
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        # Held within a few deviations, so that no document lies beyond the reach of the kernel.
        near = np.clip((statistics - self.mean) / self.scale, -3, 3)
        waves = np.cos(near @ self.directions + self.phases)
        return np.concatenate((waves * np.sqrt(2 / N_FEATURES), np.ones((len(statistics), 1))), axis=1)

    def ridge(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(statistics), self.raw, self.calibrated)


def _matrix(batch: pa.RecordBatch, skip: int) -> np.ndarray:
    return np.stack([c.to_numpy() for c in batch.columns[skip:]], axis=1) if batch.num_rows else np.zeros((0, len(STATISTICS)))


def _equations(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Sums of feature products of one partition, one row per matrix row."""
    total = np.zeros((N_FEATURES + 2, N_FEATURES + 2))
    for batch in batches:
        rows = np.concatenate((model.features(_matrix(batch, 1)), batch.column(0).to_numpy()[:, None]), axis=1)
        total += rows.T @ rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total.tolist())],
                                     names=["line", "sums"])


def monotone(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Isotonic regression: the non-decreasing values nearest to ``y``, for ascending ``x``."""
    blocks: list[list[float]] = []
    for value, w in zip(y.tolist(), weight.tolist()):
        blocks.append([value, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, w, n = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + value * w) / (last[1] + w)
            last[1] += w
            last[2] += n
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def fit(examples: DataFrame) -> Model:
    """Fit on ``label`` (0 or 1), ``calibrate`` (boolean) and ``STATISTICS``.

    With labels of one kind only, or none, every score is their share (0.5 if
    there are none).  Without labels to calibrate by, the ridge value is the score.
    """
    train = examples.where("not calibrate")
    moments = train.agg(*[f(c) for c in STATISTICS for f in (F.avg, F.stddev_pop)]).first()
    moments = np.array([x or 0.0 for x in moments]).reshape(-1, 2)
    random = np.random.default_rng(SEED)
    width = np.sqrt(len(STATISTICS))
    model = Model(moments[:, 0], np.maximum(moments[:, 1], 1e-3), random.normal(size=(len(STATISTICS), N_FEATURES)) / width,
                  random.uniform(0, 2 * np.pi, N_FEATURES), np.zeros(N_FEATURES + 1), np.zeros(2), np.full(2, 0.5))
    n = N_FEATURES + 2
    sums = (train.select(F.col("label").cast("double"), *STATISTICS)
            .mapInArrow(lambda batches: _equations(batches, model), "line int, sums array<double>")
            .groupBy("line").agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(n)]).alias("sums")).collect())
    total = np.zeros((n, n))
    for row in sums:
        total[row.line] = row.sums
    rows = total[n - 2, n - 2]
    model.weights = np.linalg.solve(total[:-1, :-1] + RIDGE * np.eye(n - 1) * max(1.0, rows / 1000), total[:-1, -1])

    apart = examples.where("calibrate").select(F.col("label").cast("double"), *STATISTICS).mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([b.column(0), pa.array(model.ridge(_matrix(b, 1)))],
                                                    names=["label", "raw"]) for b in batches), "label double, raw double")
    # Rounded raw values: a few thousand steps at most, whatever the number of labels.
    steps = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), F.col("raw"))) * SCORE_STEPS) / SCORE_STEPS
    curve = (apart.groupBy(steps.alias("raw")).agg(F.avg("label").alias("share"), F.count("*").alias("n"))
             .orderBy("raw").toPandas())
    if len(curve):
        model.raw = curve["raw"].to_numpy()
        fitted = monotone(model.raw, curve["share"].to_numpy(), curve["n"].to_numpy())
        # The ridge value keeps documents in order where the curve is flat.
        model.calibrated = 0.999 * fitted + 0.001 * np.clip(model.raw, 0, 1)
    elif rows:
        share = total[n - 2, n - 1] / rows
        model.raw = np.array([0.0, 1.0])
        model.calibrated = model.raw if 0 < share < 1 else np.full(2, share)
    return model


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.clip(model.score(_matrix(batch, 1)), 0.0, 1.0))],
                                         names=["id", "score"])


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every document.

    ``labels`` holds the ids to learn from with a label of 0 or 1; a quarter of
    them, chosen by a hash of the id, calibrates.  Null labels and ids teach
    nothing.  A null or empty text is scored like any other, as a text without
    words.  Texts are read once; everything after works on their statistics.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    described = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _describe, f"id {kind}, " + ", ".join(f"{c} double" for c in STATISTICS)))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label in (0, 1)")
    apart: Column = F.pmod(F.xxhash64("id", F.lit("calibrate")), F.lit(4)) == 0
    examples = described.join(known, "id").select("label", apart.alias("calibrate"), *STATISTICS)
    model = fit(examples)
    return described.mapInArrow(lambda batches: _score(batches, model), f"id {kind}, score double").withColumnRenamed("id", id_col)
