"""Removal of byte passages that repeat across documents.

A byte goes if a run of ``window`` bytes that covers it also starts in a
document with a smaller id.  Windows are judged on the input, and matches
never cross documents.  Candidate passages meet in bins (``window_routing``);
each bin indexes those that a later document may share in a run-length
Burrows-Wheeler index and streams those that an earlier document may share
through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm import textkit
from vitalake.llm.frames import packed_row, row_schema
from vitalake.llm.run_index import RunIndex
from vitalake.llm.window_routing import byte_symbols, covered, repeated_windows, text_versions

RESULTS = ("kept", "n_bytes", "n_removed", "n_spans")


def _match(window: int):
    def match(stream, data, begin, length, ids, refers, asks):
        """Repeated windows of segments ``asks``, found in segments ``refers``."""
        none = np.zeros(0, np.int64)
        if not len(refers) or not len(asks):
            return none, none, none
        size = length[refers] + 1
        at = np.cumsum(size) - size
        symbols = np.zeros(size.sum(), np.uint16)
        source = np.repeat(begin[refers] - at, size) + np.arange(len(symbols))
        text = np.ones(len(symbols), bool)
        text[at + size - 1] = False
        symbols[text] = data[source[text]].astype(np.uint16) + 1
        index = RunIndex(symbols, np.repeat(ids[refers], size), window)
        query = data.astype(np.uint16) + 1
        found = []
        for live, place, matched, least in index.stream(query, begin[asks], length[asks]):
            hit = (matched >= window) & (least < ids[asks[live]])
            found.append((asks[live[hit]], place[hit] - begin[asks[live[hit]]]))
        segment, shift = (np.concatenate(p) for p in zip(*found))
        return segment, shift, np.ones(len(segment), np.int64)
    return match


def whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Spare characters of which only some bytes would go."""
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(heads) or heads[0] != 0:
        heads = np.concatenate(([0], heads))
    all_gone = np.logical_and.reduceat(gone, heads)
    return np.repeat(all_gone, np.diff(np.concatenate((heads, [len(data)]))))


def _strip(batches: Iterator[pa.RecordBatch], window: int, characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        ranges, texts = columns["ranges"].to_pylist(), columns["text"]
        kept, removed, spans, sizes = [], [], [], []
        for row, end, data, offsets in textkit.chunks(texts):
            gone = covered(ranges[row:end], offsets, window)
            if characters and len(data):
                gone = whole_characters(data, gone)
            # A run of removed bytes starts where the byte before stays or the row begins.
            before = np.concatenate(([False], gone[:-1])) if len(gone) else gone
            begins = gone & ~before
            inner = offsets[:-1][offsets[:-1] < len(gone)]
            begins[inner] = gone[inner]
            lost, runs = (np.concatenate(([0], np.cumsum(x)))[offsets] for x in (gone, begins))
            left = data[~gone].tobytes()
            cuts = (offsets - lost).tolist()
            kept += [left[a:b] for a, b in zip(cuts, cuts[1:])]
            removed.append(np.diff(lost))
            spans.append(np.diff(runs))
            sizes.append(np.diff(offsets))
        numbers = [pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64())
                   for x in (sizes, removed, spans)]
        yield pa.RecordBatch.from_arrays([columns["row"], pa.array(kept, pa.binary()), *numbers],
                                         names=["row", *RESULTS])


def strip_repeated_bytes(docs: DataFrame, window: int = 50, characters: bool = False,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with ``kept`` (remaining bytes), ``n_bytes``, ``n_removed``, ``n_spans``.

    All input columns but the text come through; a column named like a result
    column is replaced.  Null text reads as empty.  A row with a null id is
    left as it is and makes no other row lose text; rows with the same id do
    not affect each other.  With ``characters``, bytes of a character go only
    together, so that ``kept`` stays valid UTF-8.
    """
    rows = text_versions(docs.select(packed_row(docs, (*RESULTS, text_col)), F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).alias("text")))
    found = repeated_windows(rows.where("id is not null").select("id", "version", "text"),
                             byte_symbols, window, _match(window))
    joined = rows.join(found, ["id", "version"], "left").select("row", "text", "ranges")
    return joined.mapInArrow(
        lambda batches: _strip(batches, window, characters),
        row_schema(joined, "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")).select("row.*", *RESULTS)
