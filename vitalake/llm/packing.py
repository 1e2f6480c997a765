"""Packing documents into training sequences of fixed capacity.

Best fit: a piece goes to the open bin with the least room that still takes
it.  A bin never holds two documents of one duplicate cluster, and of each source
no more than its share of the corpus, so a sequence does not repeat itself and
mixes sources.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = 32_768
# Pieces per packing group.  Groups are packed independently; larger ones fill
# bins slightly better and take longer.
GROUP_PIECES = 8_000
PROBE = 64

# Longest letter of UTF-8, in bytes.
LETTER = 4

PACKED = "id bigint, digest bigint, piece int, start bigint, size bigint, bin_id string, position int"


class OpenBins:
    """Bins ordered by room left, each with a bitmap of the groups it holds.

    Every cluster with two or more pieces has a bit.  A source has one bit for
    each piece that a bin may take of it.
    """

    def __init__(self, capacity: int, n_flags: int):
        self.capacity = capacity
        self.held = np.zeros((64, -(-max(1, n_flags) // 64)), np.uint64)
        self.fill: list[int] = []
        self.rooms: list[int] = []  # ascending
        self.order: list[int] = []  # the bin of each room

    def place(self, size: int, flags: list[int]) -> tuple[int, int]:
        """Put a piece into the tightest compatible bin; returns the bin and the offset in it."""
        words = [f >> 6 for f in flags]
        bits = [np.uint64(1 << (f & 63)) for f in flags]
        at, found = bisect.bisect_left(self.rooms, size), -1
        while at < len(self.rooms) and found < 0:
            # Successors in order of room, a block at a time.
            block = np.array(self.order[at:at + PROBE])
            clash = np.zeros(len(block), bool)
            for word, bit in zip(words, bits):
                clash |= (self.held[block, word] & bit) != 0
            free = int(np.argmin(clash))
            if clash[free]:
                at += len(block)
            else:
                at, found = at + free, int(block[free])
        if found < 0:
            found = len(self.fill)
            self.fill.append(0)
            if found == len(self.held):
                self.held = np.concatenate((self.held, np.zeros_like(self.held)))
        else:
            del self.rooms[at], self.order[at]
        offset = self.fill[found]
        self.fill[found] = offset + size
        for word, bit in zip(words, bits):
            self.held[found, word] |= bit
        room = self.capacity - offset - size
        if room > 0:
            at = bisect.bisect_left(self.rooms, room)
            self.rooms.insert(at, room)
            self.order.insert(at, found)
        return found, offset


def pack_group(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Assign the pieces of one group to bins, largest first."""
    pieces = pieces.sort_values(["size", "id", "piece", "start"], ascending=[False, True, True, True],
                                kind="stable", ignore_index=True)
    source = pd.factorize(pieces["source"], use_na_sentinel=False)[0]
    # A source with many pieces gets several bits, dealt out in turn, so that
    # bins can fill up although it must appear in all of them.
    least_bins = max(1, -(-int(pieces["size"].sum()) // capacity))
    bits = -(-np.bincount(source) // least_bins)
    turn = pieces.groupby(source).cumcount().to_numpy()
    source = (np.cumsum(bits) - bits)[source] + turn % bits[source]
    cluster = pieces["cluster"].map(pieces["cluster"].value_counts())
    shared = (cluster > 1).to_numpy()
    flags = np.full(len(pieces), -1)
    flags[shared] = pd.factorize(pieces["cluster"][shared])[0] + source.max() + 1
    bins = OpenBins(capacity, int(max(flags.max(), source.max())) + 1)
    placed = [bins.place(size, [s] if f < 0 else [s, f])
              for size, s, f in zip(pieces["size"].tolist(), source.tolist(), flags.tolist())]
    pieces["bin"], pieces["offset"] = zip(*placed)
    pieces["position"] = pieces.groupby("bin")["offset"].rank(method="first").astype(int) - 1
    pieces["bin_id"] = pieces["bin_group"].astype(str) + "-" + pieces["bin"].astype(str)
    return pieces[["id", "digest", "piece", "start", "size", "bin_id", "position"]]


def _piece_starts(data: Column, total: Column, capacity: int) -> Column:
    """Where the pieces of a text begin: every ``capacity`` bytes, moved back to the start of a letter."""
    def next_start(starts: Column, _: Column) -> Column:
        cut = F.element_at(starts, -1) + capacity
        within = [F.hex(F.substring(data, (cut - back + 1).cast("int"), F.lit(1))).between("80", "BF")
                  for back in range(LETTER - 1)]
        back = F.when(~within[0], 0).when(~within[1], 1).when(~within[2], 2).otherwise(3)
        return F.when(cut < total, F.concat(starts, F.array(cut - back))).otherwise(starts)

    most = F.floor(total / (capacity - LETTER + 1)).cast("int")
    first = F.array(F.lit(0).cast("long"))
    return F.when(total <= capacity, first).otherwise(F.aggregate(F.sequence(F.lit(0), most), first, next_start))


def outline(id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            capacity: int = CAPACITY) -> Column:
    """What packing needs to know of a document: ``id``, ``source``, ``total``
    bytes, a ``digest`` of the text and the ``starts`` of its pieces."""
    if capacity < LETTER:
        raise ValueError(f"a sequence must hold {LETTER} bytes at least")
    text = F.coalesce(F.col(text_col), F.lit(""))
    total = F.octet_length(text).cast("long")
    # The bytes are taken once, not once a piece.
    starts = F.transform(F.array(text.cast("binary")), lambda data: _piece_starts(data, total, capacity))[0]
    return F.struct(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
                    total.alias("total"), F.xxhash64(text).alias("digest"), starts.alias("starts"))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", cluster: str | None = None) -> DataFrame:
    """Every piece of every document with its bin: ``id``, ``digest``, ``piece``,
    ``start``, ``size``, ``bin_id``, ``position``.

    Sizes are UTF-8 bytes.  A document longer than ``capacity`` is cut into
    pieces, always between letters; its full pieces fill bins of their own.
    ``digest`` tells the texts of a repeated id apart.  ``cluster`` names the
    column with the duplicate cluster; by default equal texts form one.  Null
    sources count as one source.  A null or empty text is a piece of size zero
    and takes a place like any other.  Only ids, sizes and hashes are shuffled.
    """
    outlines = docs.select(outline(id_col, text_col, source_col, capacity).alias("document"),
                           *([] if cluster is None else [F.col(cluster).alias("cluster")]))
    named = F.col("document.digest" if cluster is None else "cluster").alias("cluster")
    return pack_outlines(outlines.select("document.*", named), capacity)


def pack_outlines(outlines: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pack_documents`` for the fields of ``outline`` and a ``cluster`` of any type."""
    pieces = outlines.select(
        "id", "source", "total", "digest", F.xxhash64(F.col("cluster"), F.isnull("cluster")).alias("cluster"),
        "starts", F.posexplode("starts").alias("piece", "start"),
    ).withColumn("size", F.coalesce(F.get("starts", F.col("piece") + 1), "total") - F.col("start")).drop("starts")
    # A piece with less room beside it than a letter may need is full.
    is_full = F.col("size") > capacity - LETTER
    full = pieces.where(is_full).select(
        "id", "digest", "piece", "start", "size", F.format_string("full-%s-%s-%d", F.col("id"), F.col("digest"), "piece").alias("bin_id"),
        F.lit(0).alias("position"))
    rest = pieces.where(~is_full)
    n_groups = rest.count() // GROUP_PIECES + 1
    grouped = rest.withColumn("bin_group", F.pmod(F.xxhash64("id", "piece", "digest"), F.lit(n_groups)))
    packed = grouped.groupBy("bin_group").applyInPandas(lambda group: pack_group(group, capacity), PACKED)
    return full.unionByName(packed)


def piece_texts(packed: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``packed`` with the ``text`` of every piece, read from the documents that were packed.

    The texts of one ``bin_id`` in order of ``position`` are a training sequence.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = (docs.select(F.col(id_col).cast("long").alias("of_id"), F.xxhash64(text).alias("of_digest"),
                         text.cast("binary").alias("data")).dropDuplicates(["of_id", "of_digest"]))
    same = F.col(id_col).eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of_digest"))
    piece = F.substring("data", (F.col("start") + 1).cast("int"), F.col("size").cast("int")).cast("string")
    return packed.join(texts, same).select(*packed.columns, piece.alias("text"))
