"""Rules that decide which documents are worth training on.

After a few counting rules, the verdict compares two multinomials over hashed
byte trigrams: one of documents known to be good, one of the whole corpus.  The
mean log-likelihood ratio of a document's trigrams is near zero for ordinary
text and clearly negative for text made of patterns that good documents lack.
One fixed threshold decides every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm import textkit
from vitalake.llm.frames import packed_row, row_schema
from vitalake.llm.text_statistics import text_statistics

BUCKET_BITS = 16
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_RATIO = -0.3
# Weight of the corpus within the target model, in trigrams: how often a
# pattern may be missing from the good documents before that counts.
PRIOR = 1 << 16

RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio", "kept")


def _trigram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram at each byte, and whether it lies within one row."""
    wide = np.concatenate((data, np.zeros(2, np.uint8))).astype(np.uint32)
    code = wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))
    inside = np.ones(len(data) + 2, bool)
    for back in (1, 2):
        inside[np.maximum(offsets[1:] - back, 0)] = False
    return code * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS), inside[:len(data)]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    corpus, target = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        trusted = batch.column(0).to_numpy(zero_copy_only=False)
        for row, end, data, offsets in textkit.chunks(batch.column(1)):
            buckets, inside = _trigram_buckets(data, offsets)
            corpus += np.bincount(buckets[inside], minlength=len(corpus))
            inside &= np.repeat(trusted[row:end], np.diff(offsets))
            target += np.bincount(buckets[inside], minlength=len(corpus))
    seen = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(corpus[seen]), pa.array(target[seen])],
                                     names=["bucket", "corpus", "target"])


def ratio_table(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log-likelihood ratio of each bucket, from all documents and all trusted ones.

    Without trusted documents every ratio is zero.
    """
    good = (trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct()
            .withColumn("trusted", F.lit(True)))
    # Hashing the ids spares sorting the texts.
    flagged = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
               .join(good.hint("shuffle_hash"), "id", "left")
               .select(F.coalesce("trusted", F.lit(False)).alias("trusted"), "text"))
    # One row per bucket, whatever the size of the corpus.
    found = (flagged.mapInArrow(_counts, "bucket int, corpus bigint, target bigint")
             .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas())
    corpus, target = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    corpus[found["bucket"]], target[found["bucket"]] = found["corpus"], found["target"]
    share = (corpus + 0.5) / (corpus + 0.5).sum()
    return np.log((target + PRIOR * share) / (target.sum() + PRIOR) / share).astype(np.float32)


def _judge(batches: Iterator[pa.RecordBatch], ratios: np.ndarray, min_ratio: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        counts = text_statistics(texts)
        means = [np.zeros(0)]
        for _, _, data, offsets in textkit.chunks(texts):
            buckets, inside = _trigram_buckets(data, offsets)
            total = np.concatenate(([0.0], np.cumsum(np.where(inside, ratios[buckets], 0), dtype=np.float64)))
            means.append(np.diff(total[offsets]) / np.maximum(1, np.diff(offsets) - 2))
        # Rounded, so that the verdict does not hang on the order of additions.
        ratio = np.round(np.concatenate(means), 6)
        failed = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c) for c in counts.values()], pa.array(failed), pa.array(ratio),
             pa.array(~failed & (ratio >= min_ratio))], names=["row", *counts, "base_failed", "ratio", "kept"])


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_ratio: float = MIN_RATIO, keep_text: bool = False) -> DataFrame:
    """Every document with its counts, ``base_failed``, ``ratio`` and ``kept``.

    ``trusted`` lists ids of good documents.  The text column comes through
    only with ``keep_text``; input columns named like a result are replaced.
    Null and empty texts have no words and fail.
    """
    ratios = ratio_table(docs, trusted, id_col, text_col)
    rows = docs.select(packed_row(docs, RESULTS if keep_text else (*RESULTS, text_col)), F.col(text_col).alias("text"))
    schema = row_schema(rows, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                              "n_repeat_words bigint, base_failed boolean, ratio double, kept boolean")
    return rows.mapInArrow(lambda batches: _judge(batches, ratios, min_ratio), schema).select("row.*", *RESULTS)
