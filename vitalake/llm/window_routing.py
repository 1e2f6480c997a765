"""Finding windows that repeat across documents without comparing all documents.

A *window* is a run of ``window`` consecutive symbols (bytes or words) of one
document.  Each window is sent to the bin of its *anchor*: of the eight-symbol
grams inside it, the one that a fixed hash ranks first.  Equal windows have
equal anchors, so they meet in one bin.  Neighbouring windows mostly share an
anchor and travel together as one *segment*, about 70 symbols long.

Text crosses the shuffle once per task and content: if a task holds a segment
twice, only the copy from the smallest document travels, since the windows of
the others are known to repeat.  The same rule then applies within a bin.
What is left of a bin is compared by a matcher that the caller supplies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm import textkit
from vitalake.llm.textkit import mixed

GRAM = 8
SCAN_STEP = 1 << 18
# Segment text is about 3.3 times the corpus; a bin of this size needs some
# hundred megabytes in a task.
BIN_BYTES = 16 << 20
_ORDER = np.uint64(0xA24BAED4963EE407)
_STEP = np.uint64(0xD1342543DE82EF95)

RANGES = np.dtype([("start", "<i4"), ("count", "<i4")])


@dataclass
class Symbols:
    """A stream of symbols: rows start at ``first``; symbol ``i`` spans bytes
    ``starts[i]`` to ``ends[i]``; ``grams[i]`` identifies symbols i to i + 7."""
    grams: np.ndarray
    first: np.ndarray
    starts: np.ndarray | None
    ends: np.ndarray | None

    def cut(self, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.starts is None:
            return begin, begin + length
        return self.starts[begin], self.ends[begin + length - 1]


def byte_symbols(data: np.ndarray, offsets: np.ndarray) -> Symbols:
    size = max(0, len(data) - GRAM + 1)
    grams = np.ndarray((size,), "<u8", data.tobytes(), strides=(1,)) if size else np.zeros(0, np.uint64)
    return Symbols(grams, offsets, None, None)


def word_symbols(data: np.ndarray, offsets: np.ndarray) -> Symbols:
    starts, ends, first = textkit.split_words(data, offsets)
    words = textkit.range_hashes(data, starts, ends)
    return Symbols(textkit.ngram_hashes(words, GRAM), first, starts, ends)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(stream: Symbols, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window start, number of starts and anchor position of each segment."""
    total = int(stream.first[-1])
    found = [(np.zeros(0, np.int64),) * 3]
    for at in range(0, total - window + 1, SCAN_STEP):
        grams = stream.grams[at:at + SCAN_STEP + window - GRAM]
        n = len(grams) + GRAM - window
        if n <= 0:
            break
        # A start has room if no later row begins inside its window.
        low, high = np.searchsorted(stream.first, [at, at + n + window - 1], side="right")
        marks = np.zeros(n + 1, np.int64)
        edges = stream.first[low:high] - at
        np.add.at(marks, np.clip(edges - window + 1, 0, n), 1)
        np.add.at(marks, np.clip(edges, 0, n), -1)
        starts = np.flatnonzero(np.cumsum(marks[:n]) == 0)
        if not len(starts):
            continue
        key = grams * _ORDER
        key = (key ^ (key >> np.uint64(31))) * _ORDER
        key = (key & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_sliding_minimum(key, window - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)[starts]
        cuts = np.concatenate(([0], np.flatnonzero((np.diff(anchor) != 0) | (np.diff(starts) != 1)) + 1))
        found.append((starts[cuts] + at, np.diff(np.concatenate((cuts, [len(starts)]))), anchor[cuts] + at))
    return tuple(np.concatenate(part) for part in zip(*found))


def content_hashes(grams: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of the ``length`` symbols from ``begin`` on, at least eight."""
    out = length.astype(np.uint64)
    for k in range(int(-(-length.max() // GRAM)) if len(length) else 0):
        out = out * _STEP + grams[begin + np.minimum(GRAM * k, length - GRAM)]
        out ^= out >> np.uint64(32)
    return mixed(out)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together, their group starts, and each item's group."""
    order = np.argsort(keys)
    new = np.concatenate(([True], np.diff(keys[order].view(np.int64)) != 0)) if len(keys) else np.zeros(0, bool)
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), group


def least_and_most(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per item, the smallest and the largest id among items with its key."""
    if not len(keys):
        return ids, ids
    order, begin, group = grouped(keys)
    return np.minimum.reduceat(ids[order], begin)[group], np.maximum.reduceat(ids[order], begin)[group]


# One segment as it travels: whether it begins another document than the one
# before, position of its first window, number of windows, offset of the
# anchor, bytes of text beyond one for each window.
_FIELDS = ("<u1", "<i4", "<u1", "<u1", "<u4")


def _planes(column: np.ndarray, kind: str) -> bytes:
    """A column by byte plane; planes of similar bytes compress well."""
    return np.ascontiguousarray(column.astype(kind)).view(np.uint8).reshape(len(column), -1).T.tobytes()


def _packed(rows: np.ndarray, ids: np.ndarray, versions: np.ndarray, start: np.ndarray, count: np.ndarray,
            offset: np.ndarray, size: np.ndarray, text: bytes) -> bytes:
    """Segments in the order of their rows, with each document named once."""
    new = np.concatenate(([True], np.diff(rows) != 0))
    parts = [np.array([len(rows), new.sum()], "<i8").tobytes(), _planes(ids[new], "<i8"), _planes(versions[new], "<i8"),
             *map(_planes, (new, start, count, offset, size - count), _FIELDS), text]
    return zstandard.ZstdCompressor(level=3).compress(b"".join(parts))


def _unpacked(blob: bytes) -> tuple[list[np.ndarray], bytes]:
    """Ids, versions, starts, counts, anchor offsets and text sizes, and the text."""
    data = zstandard.ZstdDecompressor().decompress(blob)
    size, documents = np.frombuffer(data, "<i8", 2).tolist()
    at, columns = 16, []
    for n, kind in ((documents, "<i8"), (documents, "<i8"), *((size, k) for k in _FIELDS)):
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n)
        columns.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += n * width
    ids, versions, new, start, count, offset, extra = columns
    document = np.cumsum(new, dtype=np.int64) - 1
    return [ids[document], versions[document], start, count, offset, extra.astype(np.int64) + count], data[at:]


def _by_document(ids: np.ndarray, versions: np.ndarray, start: np.ndarray,
                 count: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Window ranges, joined where they touch, as one value per document."""
    order = np.lexsort((start, versions, ids))
    ids, versions, start, count = ids[order], versions[order], start[order], count[order]
    other = np.concatenate(([True], (np.diff(ids) != 0) | (np.diff(versions) != 0))) if len(ids) else np.zeros(0, bool)
    new = other.copy()
    new[1:] |= start[1:] != start[:-1] + count[:-1]
    heads = np.flatnonzero(new)
    ranges = np.empty(len(heads), RANGES)
    ranges["start"] = start[heads]
    ranges["count"] = np.add.reduceat(count.astype(np.int64), heads) if len(heads) else 0
    owner = np.flatnonzero(other[heads])
    cuts = [*owner.tolist(), len(heads)]
    return ids[heads[owner]], versions[heads[owner]], [ranges[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def _route(batches: Iterator[pa.RecordBatch], symbols: Callable, window: int, n_bins: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, versions = (batch.column(k).to_numpy() for k in (0, 1))
        raw, at = textkit.text_buffer(batch.column(2))
        parts = []
        for row, _, data, offsets in textkit.chunks(batch.column(2)):
            stream = symbols(data, offsets)
            begin, count, anchor = segments(stream, window)
            if not len(begin):
                continue
            rows = np.searchsorted(stream.first, begin, side="right") - 1
            low, high = stream.cut(begin, count + window - 1)
            columns = (rows + row, begin - stream.first[rows], count, anchor - begin, low + at[row], high - low,
                       content_hashes(stream.grams, begin, count + window - 1),
                       mixed(stream.grams[anchor]) % np.uint64(n_bins))
            parts.append([c.astype(t) for c, t in zip(columns, ("i4", "i4", "u1", "u1", "i8", "i4", "u8", "i4"))])
        if not parts:
            continue
        rows, start, count, offset, low, size, content, bins = (np.concatenate(p) for p in zip(*parts))
        del parts
        own = ids[rows]
        known = own > least_and_most(content, own)[0]
        del content
        _, _, ranges = found = _by_document(own[known], versions[rows[known]], start[known], count[known])
        if ranges:
            yield _routed(found[0] % n_bins, found[0], found[1], ranges)
        sent = np.flatnonzero(~known)
        sent = sent[np.argsort(bins[sent], kind="stable")]
        names, cuts = np.unique(bins[sent], return_index=True)
        text, blobs = memoryview(raw), []
        for a, b in zip(cuts, [*cuts[1:], len(sent)]):
            one = sent[a:b]
            pieces = b"".join([text[x:x + y] for x, y in zip(low[one].tolist(), size[one].tolist())])
            blobs.append(_packed(rows[one], own[one], versions[rows[one]], start[one], count[one], offset[one],
                                 size[one], pieces))
        if blobs:
            yield _routed(names.astype(np.int64), None, None, blobs)


def _routed(bins, ids, versions, payload) -> pa.RecordBatch:
    none = pa.nulls(len(payload), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(bins.astype(np.int32)), none if ids is None else pa.array(ids),
         none if versions is None else pa.array(versions), pa.array(payload, pa.binary())],
        names=["bin", "id", "version", "payload"])


def _resolve(table: pa.Table, symbols: Callable, window: int, match: Callable) -> pa.Table:
    """Ranges of repeated windows of one bin, by document."""
    ready = table.filter(table["id"].is_valid())
    out = [(ready["id"].to_numpy(), ready["version"].to_numpy(), ready["payload"].to_pylist())]
    blobs = table.filter(table["id"].is_null())["payload"].to_pylist()
    if blobs:
        parts = [_unpacked(b) for b in blobs]
        ids, versions, start, count, offset, size = (np.concatenate(c) for c in zip(*(p[0] for p in parts)))
        start, count, offset = start.astype(np.int64), count.astype(np.int64), offset.astype(np.int64)
        data = np.frombuffer(b"".join(p[1] for p in parts), np.uint8)
        del parts
        stream = symbols(data, np.concatenate(([0], np.cumsum(size))))
        begin, length = stream.first[:-1], count + window - 1
        content = content_hashes(stream.grams, begin, length)
        order, heads, group = grouped(content)
        least = np.minimum.reduceat(ids[order], heads)
        known = ids > least[group]
        # One segment stands for all of the same content and document.
        stand = np.full(len(heads), -1)
        stand[group[~known]] = np.flatnonzero(~known)
        refers, asks = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
        # Equal windows share at least this many symbols on one side of the anchor.
        side = (window - GRAM + 1) // 2
        anchor = begin + offset
        for ok, shift in ((offset[stand] >= side, -side), ((length - offset)[stand] >= GRAM + side, 0)):
            some = stand[ok]
            keys = content_hashes(stream.grams, anchor[some] + shift, np.full(len(some), GRAM + side))
            low, high = least_and_most(keys, ids[some])
            refers[some] |= ids[some] < high
            asks[some] |= ids[some] > low
        hits = match(stream, data, begin, length, ids, np.flatnonzero(refers), np.flatnonzero(asks))
        # hits: segment, offset of the first repeated window in it, number of windows
        pieces = [(np.flatnonzero(known), np.zeros(known.sum(), np.int64), count[known])]
        if len(hits[0]):
            # Further copies within the same document take over the result.
            twins = np.flatnonzero(~known)
            twins = twins[np.argsort(stand[group[twins]], kind="stable")]
            of = stand[group[twins]]
            low, high = np.searchsorted(of, hits[0]), np.searchsorted(of, hits[0], side="right")
            n = high - low
            pick = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            pieces.append((twins[pick], np.repeat(hits[1], n), np.repeat(hits[2], n)))
        seg, shift, n = (np.concatenate(p) for p in zip(*pieces))
        out.append(_by_document(ids[seg], versions[seg], start[seg] + shift, n))
    return pa.table({"id": np.concatenate([o[0] for o in out]).astype(np.int64),
                     "version": np.concatenate([o[1] for o in out]).astype(np.int64),
                     "ranges": pa.array([r for o in out for r in o[2]], pa.binary())})


def repeated_windows(texts: DataFrame, symbols: Callable, window: int, match: Callable) -> DataFrame:
    """``id``, ``version``, ``ranges`` (list of packed ``RANGES``) of every document
    that holds a window which also occurs in a document with a smaller id.

    ``texts`` has ``id`` (long, not null), ``version`` (long) and ``text``.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_bins = int(3.3 * size) // BIN_BYTES + 1
    routed = texts.select("id", "version", "text").mapInArrow(
        lambda batches: _route(batches, symbols, window, n_bins),
        "bin int, id bigint, version bigint, payload binary")
    return (routed.groupBy("bin")
            .applyInArrow(lambda table: _resolve(table, symbols, window, match),
                          "id bigint, version bigint, ranges binary")
            .groupBy("id", "version").agg(F.collect_list("ranges").alias("ranges")))


def text_versions(texts: DataFrame) -> DataFrame:
    """Add ``version``, which tells rows of the same id apart by their text.

    It is zero throughout if no id repeats, and then costs nothing to carry.
    """
    repeated = texts.where("id is not null").groupBy("id").count().where("count > 1")
    return texts.withColumn("version", F.lit(0).cast("long") if repeated.isEmpty() else F.xxhash64("text"))


def covered(ranges: list[list[bytes] | None], first: np.ndarray, window: int) -> np.ndarray:
    """Marks every symbol of a batch that one of its rows' windows covers."""
    marks = np.zeros(int(first[-1]) + 1, np.int32)
    for row, packed in enumerate(ranges):
        if packed:
            found = np.frombuffer(b"".join(packed), RANGES)
            np.add.at(marks, first[row] + found["start"], 1)
            np.add.at(marks, first[row] + found["start"] + found["count"] + window - 1, -1)
    return np.cumsum(marks[:-1]) > 0
