"""Removal of word passages that repeat across documents.

A word goes if a run of ``window`` words that covers it also starts in a
document with a smaller id.  Windows are judged on the input.  Candidate
passages meet in bins (``window_routing``), each a shard of bounded size.  A
suffix automaton is built over the shard's reference passages, those that a
later document may share, and the other passages are streamed through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm import textkit
from vitalake.llm.frames import packed_row, row_schema
from vitalake.llm.window_routing import covered, repeated_windows, text_versions, word_symbols

RESULTS = ("kept", "n_words", "n_removed")


class SuffixAutomaton:
    """Every run of words of the passages added so far, and the first document to have it.

    Passages must be added in the order of their documents: a state then keeps
    the smallest document of all places where its runs end.
    """

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.owner = [-1], [0], [-1]

    def _state(self, moves: dict[int, int], link: int, length: int, owner: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(owner)
        return len(self.next) - 1

    def _redirect(self, state: int, word: int, length: int) -> int:
        """The target of ``word`` from ``state``, split if it also stands for longer runs."""
        target = self.next[state][word]
        if self.length[target] == length:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], length, self.owner[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int], document: int) -> None:
        last = 0
        for word in words:
            length = self.length[last] + 1
            if word in self.next[last]:
                last = self._redirect(last, word, length)
                continue
            new, state = self._state({}, 0, length, document), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._redirect(state, word, self.length[state] + 1)
            last = new

    def repeated(self, words: list[int], document: int, window: int) -> list[int]:
        """Starts of the windows that a smaller document holds."""
        moves, link, lengths, owner = self.next, self.link, self.length, self.owner
        state, matched, found = 0, 0, []
        for at, word in enumerate(words):
            while state and word not in moves[state]:
                state = link[state]
                matched = lengths[state]
            if word in moves[state]:
                state = moves[state][word]
                matched += 1
            if matched >= window:
                while lengths[link[state]] >= window:
                    state = link[state]
                matched = window
                if owner[state] < document:
                    found.append(at - window + 1)
        return found


def _match(window: int):
    def match(stream, data, begin, length, ids, refers, asks):
        """Repeated windows of segments ``asks``, found in segments ``refers``."""
        words = textkit.range_hashes(data, stream.starts, stream.ends).view(np.int64)
        shard = SuffixAutomaton()
        for one in refers[np.argsort(ids[refers], kind="stable")].tolist():
            shard.add(words[begin[one]:begin[one] + length[one]].tolist(), int(ids[one]))
        segment, shift = [], []
        for one in asks.tolist():
            found = shard.repeated(words[begin[one]:begin[one] + length[one]].tolist(), int(ids[one]), window)
            segment += [one] * len(found)
            shift += found
        return np.array(segment, np.int64), np.array(shift, np.int64), np.ones(len(shift), np.int64)
    return match


def _strip(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        ranges = columns["ranges"].to_pylist()
        kept, words, removed = [], [], []
        for row, end, data, offsets in textkit.chunks(columns["text"]):
            starts, ends, first = textkit.split_words(data, offsets)
            gone = covered(ranges[row:end], first, window)
            lost = np.concatenate(([0], np.cumsum(gone)))[first]
            joined, at = textkit.joined_words(data, starts[~gone], ends[~gone])
            cuts = at[first - lost].tolist()
            kept += [joined[a:max(a, b - 1)] for a, b in zip(cuts, cuts[1:])]
            words.append(np.diff(first))
            removed.append(np.diff(lost))
        numbers = [pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64()) for x in (words, removed)]
        yield pa.RecordBatch.from_arrays([columns["row"], pa.array(kept, pa.binary()).cast(pa.string()), *numbers],
                                         names=["row", *RESULTS])


def strip_repeated_words(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Every document with ``kept`` (remaining words, joined by one blank), ``n_words``, ``n_removed``.

    All input columns but the text come through; a column named like a result
    column is replaced.  Null text has no words.  A row with a null id is left
    as it is and makes no other row lose words; rows with the same id do not
    affect each other.
    """
    rows = text_versions(docs.select(packed_row(docs, (*RESULTS, text_col)), F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).alias("text")))
    found = repeated_windows(rows.where("id is not null").select("id", "version", "text"),
                             word_symbols, window, _match(window))
    joined = rows.join(found, ["id", "version"], "left").select("row", "text", "ranges")
    return joined.mapInArrow(lambda batches: _strip(batches, window),
                             row_schema(joined, "kept string, n_words bigint, n_removed bigint")).select("row.*", *RESULTS)
