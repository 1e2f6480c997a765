"""MinHash signatures of word-shingle sets, computed over columns of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalake.llm import textkit

# Sets on the two sides of a block of comparisons.
ASKERS, ASKED = 256, 4096
# Hash functions, of which BAND in a row make up a band; bits kept of each minimum.
MINIMA, BAND, BITS = 128, 4, 2
# By how much an estimate of the similarity may fall short: over six standard deviations.
ESTIMATE_SLACK = 0.24
SIGNATURE = "n_shingles bigint, node bigint, bands array<bigint>, bits array<bigint>"
# Multipliers and offsets of the hash functions, from one fixed seed.
_PICK = np.random.default_rng(20240613)
_ODD = _PICK.integers(0, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _PICK.integers(0, 1 << 63, MINIMA, np.uint64)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the distinct shingles of whole texts, sorted within each row,
    and where each row begins; one item per run of rows.

    A-Z are lower-cased.  A text of fewer words is one shingle, one without
    words has none.
    """
    for _, _, data, offsets in textkit.chunks(column):
        data = textkit.lower_ascii(data)
        starts, ends, first = textkit.split_words(data, offsets)
        words = textkit.range_hashes(data, starts, ends)
        at, rows = textkit.windows(first, width)
        found = textkit.ngram_hashes(words, width)[at] if len(at) else np.zeros(0, np.uint64)
        size = np.diff(first)
        for row in np.flatnonzero((size > 0) & (size < width)):
            short = words[first[row]:first[row + 1]]
            found = np.append(found, textkit.ngram_hashes(short, len(short)) + np.uint64(len(short)))
            rows = np.append(rows, row)
        order = np.lexsort((found, rows))
        found, rows = found[order], rows[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
        yield found[new], np.searchsorted(rows[new], np.arange(len(size) + 1))


def minima(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over every row's set; rows by functions."""
    out = np.zeros((len(first) - 1, MINIMA), np.uint64)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        for k in range(MINIMA):
            out[full, k] = np.minimum.reduceat((hashes * _ODD[k] + _ADD[k]) >> np.uint64(16), first[full])
    return out


def set_names(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit value per row that is the same for equal sets."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(textkit.mixed(hashes), out=total[1:])
    return textkit.mixed(total[first[1:]] - total[first[:-1]]).view(np.int64)


def low_bits(values: np.ndarray) -> np.ndarray:
    """The two lowest bits of every minimum, packed: rows by four 64-bit words,
    first all lowest bits, then all second ones."""
    planes = [(values >> np.uint64(k)).astype(np.uint8) & 1 for k in range(BITS)]
    return np.concatenate([np.packbits(p, axis=1, bitorder="little").view("<i8") for p in planes], axis=1)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of minima; rows by bands."""
    out = np.zeros((len(values), MINIMA // BAND), np.uint64) + np.arange(1, MINIMA // BAND + 1, dtype=np.uint64)
    for k in range(BAND):
        out = textkit.mixed(out * np.uint64(3) + values[:, k::BAND])
    return out.view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, pa.array(values.ravel()))


def signature_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by ``SIGNATURE``."""
    for batch in batches:
        row = 0
        for hashes, first in shingle_sets(batch.column(batch.num_columns - 1), width):
            size = np.diff(first)
            values = minima(hashes, first)
            columns = [pa.array(size), pa.array(set_names(hashes, first)), _lists(band_keys(values)), _lists(low_bits(values))]
            kept = batch.slice(row, len(size)).columns[:-1]
            row += len(size)
            yield pa.RecordBatch.from_arrays([*kept, *columns], names=[
                *batch.schema.names[:-1], "n_shingles", "node", "bands", "bits"])


def set_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Replace the only column, a text, by its shingle set and the ``node`` of that set."""
    for batch in batches:
        for hashes, first in shingle_sets(batch.column(0), width):
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_names(hashes, first)),
                 pa.ListArray.from_arrays(first.astype(np.int32), pa.array(hashes.view(np.int64)))],
                names=["node", "shingles"])


def _rows(table: pa.Table, column: str) -> np.ndarray:
    """A column of lists of one length, as rows."""
    return textkit.as_array(table.column(column)).flatten().to_numpy().reshape(len(table), -1)


def _to_compare(asking: pa.Table, asked: pa.Table, percent: int) -> np.ndarray:
    """Which pairs of a block need a look at their full sets; askers by asked.

    Sets of one group need none, nor do those whose sizes or packed bits are too
    far apart.  Two sets may share several bands and may ask each other; they
    are compared in the first band only, and once.
    """
    node, root = ([t.column(c).to_numpy() for t in (asking, asked)] for c in ("node", "root"))
    outside = asked.column("outside").to_numpy()
    size = [t.column("n_shingles").to_numpy().astype(np.int64)[:, None] for t in (asking, asked)]
    wanted = (root[0][:, None] != root[1]) & (~outside | (node[0][:, None] < node[1]))
    wanted &= 100 * np.minimum(size[0], size[1].T) >= percent * np.maximum(size[0], size[1].T)

    bands = [_rows(t, "bands") for t in (asking, asked)]
    for k in range(int(np.argmax(bands[0][0] == asking.column("band")[0].as_py()))):
        wanted &= bands[0][:, None, k] != bands[1][:, k]

    bits, words = [_rows(t, "bits") for t in (asking, asked)], MINIMA // 64
    differ = np.zeros(wanted.shape, np.int16)
    for k in range(words):
        differ += np.bitwise_count(((bits[0][:, None, k] ^ bits[1][:, k])
                                    | (bits[0][:, None, k + words] ^ bits[1][:, k + words])).view(np.uint64))
    # Minima that differ still agree in their low bits by chance.
    most = MINIMA * (1 - 0.5 ** BITS) * (1 - (percent / 100 - ESTIMATE_SLACK))
    return wanted & (differ <= most)


def _sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all sets and where each set begins."""
    lists = textkit.as_array(table.column("shingles"))
    first = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
    return lists.flatten().to_numpy(zero_copy_only=False), first


def rows_to_compare(table: pa.Table, percent: int) -> pa.Table:
    """The rows of a block that are in a pair whose full sets must be looked at."""
    asking, asked = table.filter(table.column("asks")), table.filter(pc.invert(table.column("asks")))
    if not len(asking) or not len(asked):
        return table.slice(0, 0)
    wanted = _to_compare(asking, asked, percent)
    return pa.concat_tables([asking.filter(pa.array(wanted.any(axis=1))), asked.filter(pa.array(wanted.any(axis=0)))])


def links_in_block(table: pa.Table, percent: int) -> pa.Table:
    """``u``, ``v``: for every set that ``asks``, one similar set of each other group among the rest."""
    asking, asked = table.filter(table.column("asks")), table.filter(pc.invert(table.column("asks")))
    u, v = [], []
    if len(asking) and len(asked):
        wanted = _to_compare(asking, asked, percent)
        rows, columns = wanted.any(axis=1), wanted.any(axis=0)
        asking, asked, wanted = asking.filter(pa.array(rows)), asked.filter(pa.array(columns)), wanted[rows][:, columns]
    if len(asking) and len(asked):
        (own, first), (theirs, begin) = _sets(asking), _sets(asked)
        names, theirs = np.unique(theirs, return_inverse=True)
        at = np.minimum(np.searchsorted(names, own), len(names) - 1)
        known, held = names[at] == own, np.zeros(len(names), np.uint8)
        groups, nodes = asked.column("root").to_numpy(), asked.column("node").to_numpy()
        for row, node in enumerate(asking.column("node").to_pylist()):
            part = slice(first[row], first[row + 1])
            mine = at[part][known[part]]
            held[mine] = 1
            common = np.add.reduceat(held[theirs], begin[:-1], dtype=np.int64)
            held[mine] = 0
            union = np.diff(begin) + first[row + 1] - first[row] - common
            alike = np.flatnonzero(wanted[row] & (100 * common >= percent * union))
            found = nodes[alike[np.unique(groups[alike], return_index=True)[1]]].tolist()
            u += [node] * len(found)
            v += found
    return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})
