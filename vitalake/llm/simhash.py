"""SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from vitalake.llm import textkit

HASH_SEED = 42
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def bit_majorities(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, the 64-bit value whose bits are set in over half of its hashes.

    ``hashes`` are little-endian 64-bit values; row ``i`` owns those from
    ``first[i]`` to ``first[i + 1]``.  A row without hashes gets zero.
    """
    sizes = np.diff(first)
    out = np.zeros(len(sizes), np.uint64)
    rows = np.flatnonzero(sizes)
    if not len(rows):
        return out
    # Eight one-byte counters share a 64-bit lane, so partial sums cover at
    # most 255 hashes; the partial sums are then added up in wider counters.
    blocks = (sizes[rows] + 254) // 255
    begin = np.cumsum(blocks) - blocks
    cuts = np.repeat(first[rows] - begin * 255, blocks) + np.arange(blocks.sum()) * 255
    lanes = _LANES[hashes.astype("<u8").view(np.uint8)].reshape(-1, 8)
    partial = np.add.reduceat(lanes, cuts, axis=0).view(np.uint8).reshape(-1, 64)
    counts = np.add.reduceat(partial.astype(np.int64), begin, axis=0)
    majority = (2 * counts > sizes[rows][:, None]).astype(np.uint8)
    out[rows] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return out


def text_fingerprints(column: pa.Array, shingle_words: int) -> np.ndarray:
    """Fingerprints of whole texts: A-Z lower-cased, words joined by one blank.

    A text with fewer words than a shingle has its whole sequence as its only
    shingle; a text without words gets zero.
    """
    found: list[np.ndarray] = []
    digest = xxhash.xxh64_digest
    for _, _, data, offsets in textkit.chunks(column):
        starts, ends, first = textkit.split_words(data, offsets)
        joined, at = textkit.joined_words(textkit.lower_ascii(data), starts, ends)
        n_words = np.diff(first)
        n_shingles = np.where(n_words > 0, np.maximum(1, n_words - shingle_words + 1), 0)
        begin = np.concatenate(([0], np.cumsum(n_shingles)))
        word = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], n_shingles)
        last = np.minimum(word + shingle_words, np.repeat(first[1:], n_shingles))
        pieces = [digest(joined[a:b], HASH_SEED) for a, b in zip(at[word].tolist(), (at[last] - 1).tolist())]
        found.append(bit_majorities(np.frombuffer(b"".join(pieces), ">u8").astype("<u8"), begin))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by its fingerprint as a signed 64-bit value."""
    for batch in batches:
        values = text_fingerprints(batch.column(batch.num_columns - 1), shingle_words).view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values)],
                                         names=[*batch.schema.names[:-1], "fingerprint"])
