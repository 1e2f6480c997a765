"""Counts of short phrases from a weighted graph of overlapping word runs.

An edge is a run of ``LONGEST`` words; it leads from its first words to its
last.  Only edges are gathered.  How often a shorter run occurs is the sum of
the edges that leave it, plus the pieces of text that end with it, which are
recorded as shorter edges.  Edges with the same beginning travel as a tree
whose unbranched paths are stored in one piece.

Runs inside Spark tasks: ``edge_batches`` reads texts, ``count_phrases``
finishes one bucket of edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalake.llm import textkit

LONGEST = 4
EDGES = "lang string, kind int, bucket bigint, words binary, shape binary, weight binary"
PHRASES = "lang string, n_words int, phrase string, n bigint"
# Bytes of text whose edges are gathered before they leave a task.
TEXT_BYTES = 1 << 21
PAIRS, WORDS = 0, 1

ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP = ENDS_PIECE.copy()
_GAP[[0x20, 0x09]] = True


class Runs:
    """The words of some texts, each with the number of words left in its piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = textkit.lower_ascii(data)
        # One blank for every gap, so that the common splitter sees the same words.
        plain = np.where(_GAP[data], np.uint8(0x20), data)
        starts, ends, first = textkit.split_words(plain, offsets)
        self.text, self.at = textkit.joined_words(plain, starts, ends)
        self.hashes = textkit.range_hashes(plain, starts, ends)
        last = np.zeros(len(starts), bool)
        if len(starts):
            pieces = np.concatenate(([0], np.cumsum(ENDS_PIECE[data])))
            last[:-1] = pieces[starts[1:]] != pieces[ends[:-1]]
            last[first[1:][first[1:] > 0] - 1] = True
        stops = np.flatnonzero(last)
        self.left = stops[np.searchsorted(stops, np.arange(len(starts)))] - np.arange(len(starts)) + 1

    def hash_at(self, k: int, where: np.ndarray) -> np.ndarray:
        """Hash of the word ``k`` places on, zero beyond the end of the piece."""
        inside = self.left[where] > k
        return np.where(inside, self.hashes[np.where(inside, where + k, 0)], np.uint64(0))


def pair_hashes(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return textkit.mixed(textkit.mixed(one) + two)


def common_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``pair``, ``n`` of every pair of neighbouring words, by run of texts."""
    for batch in batches:
        for _, _, data, offsets in textkit.chunks(batch.column(0), TEXT_BYTES):
            runs = Runs(data, offsets)
            at = np.flatnonzero(runs.left > 1)
            pairs, n = np.unique(pair_hashes(runs.hashes[at], runs.hashes[at + 1]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], names=["pair", "n"])


def _binary(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _packed(lang: str, kind: int, runs: Runs, at: np.ndarray, route: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Edges that start at the words ``at``, counted and packed by bucket of ``route``."""
    longest = LONGEST if kind == PAIRS else 1
    third, fourth = (runs.hash_at(k, at) if kind == PAIRS else np.zeros(len(at), np.uint64) for k in (2, 3))
    order = np.lexsort((fourth, third, route)) if kind == PAIRS else np.argsort(route, kind="stable")
    at, route, third, fourth = at[order], route[order], third[order], fourth[order]
    same = [np.concatenate(([False], v[1:] == v[:-1])) for v in (route, third, fourth)]
    new = np.flatnonzero(~(same[0] & same[1] & same[2]))
    weight = np.diff(np.append(new, len(at))).astype(np.int32)
    # Words that an edge has in common with the one before it are left out.
    shared = np.where(same[0], np.where(same[1], 3, 2), 0)[new]
    at, size = at[new], np.minimum(runs.left[at[new]], longest)
    begin, end = runs.at[at + shared], runs.at[at + size]
    cuts = np.concatenate(([0], np.cumsum(end - begin)))
    text = np.frombuffer(runs.text, np.uint8)[np.repeat(begin - cuts[:-1], end - begin) + np.arange(cuts[-1])]
    bucket = (route[new] >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    edge = np.append(np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))), len(new))
    rows = len(edge) - 1
    return pa.RecordBatch.from_arrays([
        pa.array([lang] * rows, pa.string()), pa.array(np.full(rows, kind, np.int32)),
        pa.array(bucket[edge[:-1]].astype(np.int64)), _binary(text, cuts[edge]),
        _binary((shared * 8 + size).astype(np.uint8), edge), _binary(weight.view(np.uint8), edge * 4),
    ], names=["lang", "kind", "bucket", "words", "shape", "weight"])


def edge_batches(batches: Iterator[pa.RecordBatch], n_buckets: int, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Edges of the texts in columns ``lang``, ``text``, packed by bucket.

    Edges with the same first two words share a bucket; those of the pairs in
    ``hot`` are dealt by their first three.
    """
    for batch in batches:
        langs = batch.column(0)
        for lang in pc.unique(langs).to_pylist():
            texts = batch.column(1).filter(pc.equal(langs, lang))
            for _, _, data, offsets in textkit.chunks(texts, TEXT_BYTES):
                runs = Runs(data, offsets)
                if not len(runs.hashes):
                    continue
                yield _packed(lang, WORDS, runs, np.arange(len(runs.hashes)), textkit.mixed(runs.hashes), n_buckets)
                at = np.flatnonzero(runs.left > 1)
                if len(at):
                    pair = pair_hashes(runs.hashes[at], runs.hashes[at + 1])
                    route = np.where(np.isin(pair, hot), pair_hashes(pair, runs.hash_at(2, at)), pair)
                    yield _packed(lang, PAIRS, runs, at, route, n_buckets)


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text of all words, their starts; per edge the numbers of its words, its length and weight."""
    words, shape, weight = (textkit.text_buffer(table.column(c)) for c in ("words", "shape", "weight"))
    text = words[0][words[1][0]:words[1][-1]]
    shape = shape[0][shape[1][0]:shape[1][-1]].astype(np.int64)
    weight = np.frombuffer(weight[0][weight[1][0]:weight[1][-1]].tobytes(), np.int32).astype(np.int64)
    shared, size = shape // 8, shape % 8
    base = np.cumsum(size - shared) - (size - shared)
    order, number = np.arange(len(shape)), np.zeros((LONGEST, len(shape)), np.int64)
    for k in range(LONGEST):
        source = np.maximum.accumulate(np.where(shared <= k, order, 0))
        number[k] = base[source] + k - shared[source]
    return text, np.concatenate(([0], np.flatnonzero(text == 32) + 1)), number, size, weight


def count_phrases(table: pa.Table, least: int, hot: np.ndarray) -> pa.Table:
    """All phrases of one bucket that occur ``least`` times, and parts of the
    counts of ``hot`` pairs; for single words also the number of all of them,
    as a phrase without words."""
    lang, kind = table.column("lang")[0].as_py(), table.column("kind")[0].as_py()
    text, starts, number, size, weight = _unpacked(table)
    hashes = textkit.range_hashes(text, starts[:-1], starts[1:] - 1)
    found: list[tuple[int, str, int]] = [(0, "", int(weight.sum()))] if kind == WORDS else []
    key = hashes[number[0]]
    for n in range(1, LONGEST + 1):
        live = np.flatnonzero(size >= n)
        if n > 1:
            key = pair_hashes(key[live] if len(live) < len(key) else key, hashes[number[n - 1][live]])
            number, size, weight = number[:, live], size[live], weight[live]
        if not len(key) or n == 1 and kind == PAIRS:
            continue
        order = np.argsort(key)
        cuts = np.flatnonzero(np.concatenate(([True], key[order][1:] != key[order][:-1])))
        flow = np.add.reduceat(weight[order], cuts)
        one = order[cuts]
        keep = (flow >= least) | (np.isin(key[one], hot) if n == 2 else False)
        for edge, total in zip(one[keep].tolist(), flow[keep].tolist()):
            parts = [text[starts[w]:starts[w + 1] - 1].tobytes() for w in number[:n, edge]]
            found.append((n, b" ".join(parts).decode(), total))
    return pa.table({
        "lang": pa.array([lang] * len(found), pa.string()), "n_words": pa.array([f[0] for f in found], pa.int32()),
        "phrase": pa.array([f[1] for f in found], pa.string()), "n": pa.array([f[2] for f in found], pa.int64())})
