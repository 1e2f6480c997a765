"""A run-length compressed Burrows-Wheeler index that streams matching statistics.

Repetitive text has long runs of equal symbols in its Burrows-Wheeler
transform, so the index keeps one entry per run: its first row, its symbol,
how often the symbol occurred before, and the text positions of the run's
first and last row.  Queries are read from right to left.  When a symbol does
not extend the present match, the match moves to the nearest run end that has
the symbol, above or below, whichever shares more text with it.
"""

from __future__ import annotations

import numpy as np

SYMBOL_BITS = 9
PER_KEY = 7


def suffix_order(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``depth`` symbols or more, and the
    places in that order where the first ``depth`` symbols change."""
    n = len(symbols)
    padded = np.concatenate((symbols.astype(np.int64), np.zeros(PER_KEY, np.int64)))
    key = np.zeros(n, np.int64)
    for k in range(PER_KEY):
        key = (key << SYMBOL_BITS) | padded[k:k + n]
    known, rank = PER_KEY, None
    while True:
        order = np.argsort(key)
        new = np.concatenate(([True], np.diff(key[order]) != 0))
        if known >= depth or new.all():
            break
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        key = (rank << 32) | _shifted(rank, known)
        known *= 2
    if known > depth and rank is not None:
        # The last key covers more than ``depth`` symbols; two overlapping
        # halves cover them exactly.
        half = (rank << 32) | _shifted(rank, depth - known // 2)
        new = np.concatenate(([True], np.diff(half[order]) != 0))
    return order, np.flatnonzero(new)


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(values)
    out[:max(0, len(values) - by)] = values[by:]
    return out


class RunIndex:
    """Index over passages, each belonging to a document.

    ``symbols`` holds the passages, every one followed by a zero; ``owner``
    gives the document of each position.  Matches are followed up to
    ``window`` symbols.
    """

    def __init__(self, symbols: np.ndarray, owner: np.ndarray, window: int):
        self.symbols, self.window = symbols.astype(np.int64), window
        order, self.classes = suffix_order(symbols, window)
        last = self.symbols[order - 1]
        start = np.flatnonzero(np.concatenate(([True], np.diff(last) != 0)))
        size = np.diff(np.concatenate((start, [len(last)])))
        char = last[start]
        # Runs sorted by symbol, then by row: one search finds the run of a
        # symbol at or before any row.
        by_char = np.argsort(char, kind="stable")
        self.key = (char[by_char] << 40) | start[by_char]
        self.run_start, self.run_size = start[by_char], size[by_char]
        self.run_char = char[by_char]
        self.first_at = order[self.run_start]
        self.last_at = order[self.run_start + self.run_size - 1]
        # Rows that start with a smaller symbol, plus earlier rows ending in
        # this one: where the run's first row goes when the symbol is put in front.
        self.target = np.cumsum(self.run_size) - self.run_size
        # Rows that agree on a whole window form one class; it keeps the
        # smallest document in which that window occurs.
        self.least = np.minimum.reduceat(owner[order], self.classes)

    def _shared(self, at: np.ndarray, text: np.ndarray, place: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of what the index at ``at`` and ``text`` at ``place`` have in common, up to ``most``."""
        out = np.zeros(len(at), np.int64)
        going = np.flatnonzero(most > 0)
        while len(going):
            x = at[going] + out[going]
            # The last symbol is a separator, so a match ends before the text does.
            going = going[self.symbols[x] == text[place[going] + out[going]]]
            out[going] += 1
            going = going[out[going] < most[going]]
        return out

    def stream(self, text: np.ndarray, begin: np.ndarray, length: np.ndarray):
        """Matching statistics of many passages at once, from their last symbol to the first.

        Yields, step by step, the passages still being read, the position each
        has reached, its match length (at most ``window``), and the smallest
        document that has the matched window (valid for a full window only).
        """
        row, matched = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
        last_run = len(self.key) - 1
        for step in range(int(length.max()) if len(length) else 0):
            live = np.flatnonzero(length > step)
            place = begin[live] + length[live] - 1 - step
            char = text[place].astype(np.int64)
            r, m = row[live], matched[live]
            run = np.searchsorted(self.key, (char << 40) | r, side="right") - 1
            above = (run >= 0) & (self.run_char[run] == char)
            within = above & (r < self.run_start[run] + self.run_size[run])
            new_row = np.where(within, self.target[run] + r - self.run_start[run], 0)
            m = np.where(within, m + 1, 0)
            odd = np.flatnonzero(~within)
            if len(odd):
                up, down = run[odd], np.minimum(run[odd] + 1, last_run)
                has_up, has_down = above[odd], (run[odd] < last_run) & (self.run_char[down] == char[odd])
                most, after = matched[live[odd]], place[odd] + 1
                share_up = self._shared(self.last_at[up], text, after, np.where(has_up, most, 0))
                share_down = self._shared(self.first_at[down], text, after, np.where(has_down, most, 0))
                take_up = has_up & (~has_down | (share_up >= share_down))
                new_row[odd] = np.where(take_up, self.target[up] + self.run_size[up] - 1,
                                        np.where(has_down, self.target[down], 0))
                m[odd] = np.where(has_up | has_down, np.maximum(share_up, share_down) + 1, 0)
            m = np.minimum(m, self.window)
            row[live], matched[live] = new_row, m
            yield live, place, m, self.least[np.searchsorted(self.classes, new_row, side="right") - 1]
