"""Finding benchmark items inside training documents.

Every document is read in windows as long as an item.  A window's SimHash is
looked up in tables over blocks of the items' fingerprints: cut into eight
blocks, two fingerprints within ``MAX_BITS`` bits differ by at most
``MAX_BITS // 8`` bits in one block, so a lookup per block misses none of them.
The weighted similarity of the five-word shingles then decides exactly.
Windows without any shingle of any item have similarity zero and are skipped.
"""

from __future__ import annotations

import bisect
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm import textkit
from vitalake.llm.simhash import bit_majorities

SHINGLE = 5
MIN_SIMILARITY = 0.8
MAX_BITS = 23
BLOCKS = 8
# Shingles of windows that are fingerprinted at a time.
WINDOW_SHINGLES = 1 << 18
# Windows whose similarity to an item is remembered.
KNOWN_WINDOWS = 4096
# Items compared in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 5_000

FOUND = "id bigint, item_id bigint, start_word int, n_words int, bit_distance int, similarity double"


class BlockTables:
    """For each block and value, the fingerprints that may lie within ``MAX_BITS``."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        blocks = prints.astype("<u8").view(np.uint8).reshape(-1, BLOCKS)
        apart = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None, None] ^ blocks[None])
        self.near = np.packbits(apart <= MAX_BITS // BLOCKS, axis=1)  # value, item bits, block

    def pairs(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, fingerprint and bit distance of all pairs within the radius."""
        blocks = queries.astype("<u8").view(np.uint8).reshape(-1, BLOCKS)
        maybe = reduce(np.bitwise_or, (self.near[blocks[:, k], :, k] for k in range(BLOCKS)))
        query, item = np.nonzero(np.unpackbits(maybe, axis=1, count=len(self.prints)))
        bits = np.bitwise_count(queries[query] ^ self.prints[item])
        close = bits <= MAX_BITS
        return query[close], item[close], bits[close]


@dataclass
class SizedItems:
    """The items of one length in words."""
    n_words: int
    ids: list[int]
    shingles: list[Counter]
    tables: BlockTables


def _shingle_size(n_words: int) -> int:
    return min(SHINGLE, n_words)


def prepared(items: list[tuple[int, str]]) -> list[SizedItems]:
    """Items by length; those without words cannot be found and are left out."""
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    _, _, first, words = _word_hashes(pa.array([text for _, text in items], pa.string()))
    for (name, _), a, b in zip(items, first, first[1:]):
        if b > a:
            by_size.setdefault(int(b - a), []).append((name, textkit.ngram_hashes(words[a:b], _shingle_size(b - a))))
    out = []
    for size, found in sorted(by_size.items()):
        ends = np.cumsum([0, *(len(s) for _, s in found)])
        prints = bit_majorities(np.concatenate([s for _, s in found]), ends)
        out.append(SizedItems(size, [i for i, _ in found], [Counter(s.tolist()) for _, s in found], BlockTables(prints)))
    return out


def _word_hashes(texts: pa.Array):
    raw, at = textkit.text_buffer(texts)
    starts, ends, first = textkit.split_words(raw[at[0]:at[-1]], at - at[0])
    return starts, ends, first, textkit.range_hashes(raw[at[0]:at[-1]], starts, ends)


def _similarity(a: Counter, b: Counter) -> float:
    common = sum((a & b).values())
    return common / (a.total() + b.total() - common)


def _windows_with_hits(hits: np.ndarray, low: int, high: int, width: int, shingles: int) -> np.ndarray:
    """Starts between ``low`` and ``high`` whose window holds one of ``hits``."""
    marks = np.zeros(high - low + 1, np.int32)
    np.add.at(marks, np.clip(hits - shingles + 1, low, high) - low, 1)
    np.add.at(marks, np.clip(hits + 1, low, high) - low, -1)
    return low + np.flatnonzero(np.cumsum(marks[:-1]) > 0)


def _in_document(words: np.ndarray, hits: dict[int, np.ndarray], sizes: list[SizedItems]) -> Iterator[tuple]:
    """Best windows of one document, given where it has shingles of items, by shingle size."""
    grams = {k: textkit.ngram_hashes(words, k) for k in hits}
    for group in sizes:
        k = _shingle_size(group.n_words)
        # A document shorter than the item is one window.
        width = min(group.n_words, len(words))
        if width < k or k not in hits:
            continue
        n = width - k + 1
        starts = _windows_with_hits(hits[k], 0, len(words) - width + 1, width, n)
        if not len(starts):
            continue
        best: dict[int, array] = {}
        known: dict[tuple[int, bytes], float] = {}
        step = max(1, WINDOW_SHINGLES // n)
        for at in range(0, len(starts), step):
            some = starts[at:at + step]
            each = (some[:, None] + np.arange(n)).ravel()
            prints = bit_majorities(grams[k][each], np.arange(len(some) + 1) * n)
            for query, item, bits in zip(*(x.tolist() for x in group.tables.pairs(prints))):
                start = int(some[query])
                window = grams[k][start:start + n]
                # A text that repeats itself has the same few windows over and over.
                key = item, window.tobytes()
                if key not in known:
                    if len(known) >= KNOWN_WINDOWS:
                        known.clear()
                    known[key] = _similarity(Counter(window.tolist()), group.shingles[item])
                alike = known[key]
                if alike >= MIN_SIMILARITY:
                    best.setdefault(item, array("d")).extend((start, alike, bits))
        for item, values in best.items():
            found = np.frombuffer(values).reshape(-1, 3)
            order = np.lexsort((found[:, 0], found[:, 2], -found[:, 1]))
            # The most similar window stands for those that overlap it.  Around the
            # seam of two repetitions others match too, and overlap one of them.
            taken: list[int] = []
            for row in order:
                start, alike, bits = int(found[row, 0]), float(found[row, 1]), int(found[row, 2])
                at = bisect.bisect_left(taken, start)
                if all(abs(start - other) >= width for other in taken[max(0, at - 1):at + 1]):
                    taken.insert(at, start)
                    yield group.ids[item], start, width, bits, alike


def _search(batches: Iterator[pa.RecordBatch], sizes: list[SizedItems]) -> Iterator[pa.RecordBatch]:
    wanted: dict[int, np.ndarray] = {}
    for group in sizes:
        k = _shingle_size(group.n_words)
        own = np.fromiter({s for c in group.shingles for s in c}, np.uint64)
        wanted[k] = np.union1d(wanted.get(k, np.zeros(0, np.uint64)), own)
    sieves = {}
    for k, shingles in wanted.items():
        sieves[k] = np.zeros(1 << 20, bool)
        sieves[k][shingles >> np.uint64(44)] = True
    for batch in batches:
        ids, out = batch.column(0), []
        for row, _, data, offsets in textkit.chunks(batch.column(1)):
            starts, ends, first = textkit.split_words(data, offsets)
            words = textkit.range_hashes(data, starts, ends)
            hits: dict[int, dict[int, np.ndarray]] = {}
            for k, shingles in wanted.items():
                at, rows = textkit.windows(first, k)
                grams = textkit.ngram_hashes(words, k)[at]
                maybe = np.flatnonzero(sieves[k][grams >> np.uint64(44)])
                spot = np.minimum(np.searchsorted(shingles, grams[maybe]), len(shingles) - 1)
                maybe = maybe[shingles[spot] == grams[maybe]]
                for r in np.unique(rows[maybe]).tolist():
                    hits.setdefault(r, {})[k] = at[maybe[rows[maybe] == r]] - first[r]
            for r, found in hits.items():
                own = ids[row + r].as_py()
                out += [(own, *x) for x in _in_document(words[first[r]:first[r + 1]], found, sizes)]
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32(),
                                                           pa.int32(), pa.float64()))],
                names=["id", "item_id", "start_word", "n_words", "bit_distance", "similarity"])


def benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every passage of a document that repeats a benchmark item: ``id_col``,
    ``item_id``, ``start_word``, ``n_words``, ``bit_distance``, ``similarity``.

    Texts are compared in lower case, word by word.  Null and empty texts and
    items match nothing; repeated items are all reported; passages in rows with
    a null id are reported with that null.  The items are compared in passes
    of bounded size, each over all documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.lower(text_col).alias("text"))
    own = items.select(F.col(item_id_col).cast("long").alias("id"), F.lower(item_text_col).alias("text"))
    passes = own.count() // ITEMS_PER_PASS + 1
    found = []
    for k in range(passes):
        part = own.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k)
        sizes = prepared([(r.id, r.text) for r in part.collect()])
        found.append(texts.mapInArrow(lambda batches, sizes=sizes: _search(batches, sizes), FOUND))
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id_col)
