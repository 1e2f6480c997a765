"""Language of whole texts, in two steps.

The family of the language is decided first, then the language within it, each
time by votes of linear support vector machines that separate two classes.
Closely related languages are thus only compared with each other.  Features
are the shares of hashed byte n-grams in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm import textkit

BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
# Texts whose counters are held at a time.
ROWS = 256
# Texts to learn from, per language.
TEXTS_PER_LANGUAGE = 300
UNDETERMINED = "und"

# Families of related languages (ISO 639-1); any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}


def ngram_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the bucket shares of a chunk's texts, one text a row."""
    n_rows = len(offsets) - 1
    low = textkit.lower_ascii(data)
    # White space of any kind counts as one blank; so do the ends of a text.
    low[textkit.IS_SPACE[data]] = 32
    rows = np.repeat(np.arange(n_rows, dtype=np.int32) << BUCKET_BITS, np.diff(offsets))
    after = np.concatenate((low, np.full(2, 32, np.uint8)))
    last = offsets[1:][np.diff(offsets) > 0] - 1
    second, third = after[1:-1].copy(), after[2:].copy()
    second[last] = 32
    third[last] = 32
    third[np.maximum(last - 1, 0)] = 32
    counts = np.zeros(n_rows * BUCKETS, np.int64)
    for at in range(0, len(low), textkit.CHUNK_BYTES):
        part = slice(at, at + textkit.CHUNK_BYTES)
        pair = low[part] | (second[part].astype(np.uint32) << np.uint32(8))
        for code in (pair, pair | (third[part].astype(np.uint32) << np.uint32(16))):
            bucket = code * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
            counts += np.bincount(rows[part] + bucket, minlength=len(counts))
    table = counts.reshape(n_rows, BUCKETS).astype(np.float32)
    return np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1))


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any alphabet."""
    plain = (data | 32) - 97 < 26
    found = np.diff(np.concatenate(([0], np.cumsum(plain)))[offsets]) > 0
    for row in np.flatnonzero(~found):
        found[row] = any(map(str.isalpha, data[offsets[row]:offsets[row + 1]].tobytes().decode("utf-8", "ignore")))
    return found


def separate(positive: np.ndarray, negative: np.ndarray, penalty: float = 1e-3, passes: int = 200) -> np.ndarray:
    """Weights (the last one a constant) of a linear support vector machine with
    squared hinge loss, both classes weighing the same."""
    x = np.concatenate((positive, negative)).astype(np.float64)
    x = np.concatenate((x, np.ones((len(x), 1))), axis=1)
    y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    share = np.repeat([0.5 / len(positive), 0.5 / len(negative)], [len(positive), len(negative)])
    weights, ahead, step = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0.2
    for k in range(passes):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        gradient = penalty * ahead - 2 * ((slack * share * y) @ x)
        new = ahead - step * gradient
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights


@dataclass
class Vote:
    """One-versus-one machines over some classes."""
    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @classmethod
    def fit(cls, shares: np.ndarray, names: np.ndarray) -> Vote:
        classes = sorted(set(names.tolist()))
        pairs = list(combinations(range(len(classes)), 2))
        weights = [separate(shares[names == classes[a]], shares[names == classes[b]]) for a, b in pairs]
        return cls(classes, pairs, np.array(weights).reshape(len(pairs), shares.shape[1] + 1))

    def decide(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with most votes, and how clear its closest win was (0.5 to 1)."""
        if not self.pairs:
            return np.zeros(len(shares), np.int64), np.ones(len(shares))
        margins = shares @ self.weights[:, :-1].T.astype(np.float32) + self.weights[:, -1]
        wins = 1 / (1 + np.exp(-4 * np.clip(margins, -8, 8)))
        votes, least = np.zeros((len(shares), len(self.classes))), np.ones((len(shares), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            for one, win in ((a, wins[:, k]), (b, 1 - wins[:, k])):
                votes[:, one] += (win > 0.5) + 1e-3 * win
                least[:, one] = np.minimum(least[:, one], win)
        best = votes.argmax(axis=1)
        return best, least[np.arange(len(shares)), best]


@dataclass
class Hierarchy:
    families: Vote
    within: list[Vote]

    @classmethod
    def fit(cls, shares: np.ndarray, languages: np.ndarray) -> Hierarchy:
        family = np.array([FAMILY_OF.get(x, x) for x in languages.tolist()], object)
        families = Vote.fit(shares, family)
        return cls(families, [Vote.fit(shares[family == f], languages[family == f]) for f in families.classes])

    def predict(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.decide(shares)
        names = np.empty(len(shares), object)
        for k, vote in enumerate(self.within):
            own = np.flatnonzero(family == k)
            if len(own):
                best, clear = vote.decide(shares[own])
                names[own] = np.array(vote.classes, object)[best]
                score[own] *= clear
        return names, score


def _shares_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in textkit.chunks(batch.column(1), most_rows=ROWS):
            table = ngram_shares(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.array([t.astype("<f2").tobytes() for t in table], pa.binary())],
                names=["lang", "shares"])


def fit(examples: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> Hierarchy | None:
    """Learn from ``id``, ``lang`` and ``text``; null languages and texts teach nothing.

    At most ``per_language`` texts of each language are used, chosen by a hash
    of their id.  None if nothing is left.
    """
    named = examples.where("lang is not null and text is not null and id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    # Ids first: the texts of all the others never leave their task.
    few = named.select("lang", "id").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    chosen = named.join(F.broadcast(few.select("id").distinct()), "id").select("lang", "text")
    found = chosen.mapInArrow(_shares_of, "lang string, shares binary").toPandas()
    if found.empty:
        return None
    shares = np.frombuffer(b"".join(found["shares"]), "<f2").reshape(len(found), BUCKETS).astype(np.float32)
    return Hierarchy.fit(shares, found["lang"].to_numpy(object))


def _predict(batches: Iterator[pa.RecordBatch], model: Hierarchy | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, scores = [], []
        for _, _, data, offsets in textkit.chunks(batch.column(1), most_rows=ROWS):
            known = has_letter(data, offsets)
            found, score = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
            if model is not None and known.any():
                language, clear = model.predict(ngram_shares(data, offsets))
                found[known], score[known] = language[known], clear[known]
            names += found.tolist()
            scores.append(score)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()),
                                          pa.array(np.concatenate([np.zeros(0), *scores]))], names=["id", "lang_pred", "score"])


def detect_languages(docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    ``examples`` has texts with known languages.  A text without a letter, a
    null one, and every text if there are no examples, are ``und`` with score 0.
    """
    model = fit(examples.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _predict(batches, model), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
