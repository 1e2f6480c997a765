"""Array views of Arrow text columns: chunks, words, hashes and windows.

Runs inside Spark tasks.  Texts stay in Arrow's byte buffer; words, n-grams
and windows are index arrays over it, so a task holds one chunk of text and a
few arrays of its length, however many rows its partition has.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Arrays of eight bytes a letter over one chunk should fit the processor's cache.
CHUNK_BYTES = 1 << 18

# White space between words: blank and the control characters 9 to 13.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95


def as_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null reads as empty."""
    column = as_array(column)
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()
    column = column.cast(wide)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, at


def chunks(column: pa.Array, limit: int = CHUNK_BYTES,
           most_rows: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of whole rows of about ``limit`` bytes and at most ``most_rows`` rows.

    Yields first row, end row, the bytes of those rows and their offsets.  A
    longer text is a chunk of its own.
    """
    raw, at = text_buffer(column)
    row, rows = 0, len(at) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        end = min(end, row + most_rows)
        yield row, end, raw[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of the words and, per row, the index of its first word."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = IS_SPACE[data]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    starts = ~gap[1:-1] & gap[:-2]
    ends = ~gap[1:-1] & gap[2:]
    starts[inner] = ~gap[1:-1][inner]
    ends[inner - 1] = ~gap[1:-1][inner - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return first, last, np.searchsorted(first, offsets)


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The given words, each followed by one blank, and where each begins."""
    at = np.concatenate(([0], np.cumsum(ends - starts + 1)))
    marks = np.zeros(len(data) + 1, np.int8)
    marks[starts] += 1
    marks[ends] -= 1
    out = np.full(at[-1], 32, np.uint8)
    letters = np.ones(at[-1], bool)
    letters[at[1:] - 1] = False
    out[letters] = data[np.cumsum(marks[:-1]).astype(bool)]
    return out.tobytes(), at


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(_ODD)
    values ^= values >> np.uint64(29)
    values = values * np.uint64(_BASE)
    return values ^ (values >> np.uint64(32))


@functools.cache
def _letters() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < size:
        room = max(size, CHUNK_BYTES + (1 << 16))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(room, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal contents hash alike in any chunk.

    The ranges are words in the order of the text.  They are taken in blocks,
    so the tables stay small also for a very long text.
    """
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = int(starts[at])
        end = max(at + 1, int(np.searchsorted(starts, base + CHUNK_BYTES)))
        part = data[base:int(ends[end - 1])]
        up, down = _power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_letters()[part] * up[:len(part)], out=total[1:])
        out[at:end] = (total[ends[at:end] - base] - total[starts[at:end] - base]) * down[starts[at:end] - base]
        at = end
    return mixed(out)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive items, row ends not considered."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + words[k:k + size]
    return mixed(out)


def owners(first: np.ndarray) -> np.ndarray:
    """For each item, the row that it belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``n`` items that lie within one row, and their rows."""
    rows = owners(first)
    if len(rows) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = rows[:len(rows) - n + 1] == rows[n - 1:]
    at = np.flatnonzero(inside)
    return at, rows[at]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
