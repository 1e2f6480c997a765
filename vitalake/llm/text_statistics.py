"""Counts over whole documents: words, symbols, repeated lines and repeated word runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from vitalake.llm import textkit

SYMBOLS = b"#*$%&|<>"

_is_symbol = np.zeros(256, bool)
_is_symbol[list(SYMBOLS)] = True


def _count(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marked items per row."""
    return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[offsets])


def _again(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks items whose hash occurs twice or more in their row, and those that are not its first one."""
    keys = textkit.mixed(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = np.diff(keys[order].view(np.int64)) == 0
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated, later


def chunk_statistics(data: np.ndarray, offsets: np.ndarray, run: int = 3) -> dict[str, np.ndarray]:
    """Per row of a chunk:

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``,
    characters of ``SYMBOLS``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in ``run``-word windows that the
    text has twice or more.
    """
    starts, ends, first = textkit.split_words(data, offsets)
    words = textkit.range_hashes(data, starts, ends)
    out = {"n_words": np.diff(first),
           "word_chars": _count(((data & 0xC0) != 0x80) & ~textkit.IS_SPACE[data], offsets),
           "n_symbols": _count(_is_symbol[data], offsets)}

    # Lines: cut after every line feed and at the row ends.
    cuts = np.unique(np.concatenate((offsets, np.flatnonzero(data == 10) + 1)))
    low, high = cuts[:-1], cuts[1:].copy()
    high[data[high - 1] == 10] -= 1
    full = np.searchsorted(starts, high) > np.searchsorted(starts, low)
    low, high = low[full], high[full]
    rows = np.searchsorted(offsets, low, side="right") - 1
    _, later = _again(rows, textkit.range_hashes(data, low, high))
    out["n_dup_lines"] = np.bincount(rows[later], minlength=len(offsets) - 1)

    at, rows = textkit.windows(first, run)
    repeated, _ = _again(rows, textkit.ngram_hashes(words, run)[at])
    marks = np.zeros(len(words) + 1, np.int32)
    np.add.at(marks, at[repeated], 1)
    np.add.at(marks, at[repeated] + run, -1)
    out["n_repeat_words"] = _count(np.cumsum(marks[:-1]) > 0, first)
    return out


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``chunk_statistics`` for a whole column; null reads as empty."""
    parts = [chunk_statistics(data, offsets) for _, _, data, offsets in textkit.chunks(column)]
    names = parts[0] if parts else chunk_statistics(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    return {k: np.concatenate([p[k] for p in parts]).astype(np.int64) if parts else np.zeros(0, np.int64)
            for k in names}
