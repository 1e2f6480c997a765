"""The tree of shared beginnings of many conversations.

Conversations that open with the same turns share a path from the root, so the
tree shows what a prompt cache or a packed training batch need not repeat.  It
is built by halving depths: every sequence is cut in the middle, the part above
the cut gets a name, and the part below is a sequence of its own under that
name.  All parts of one size are merged in one pass, short ones within a row
and long ones by joins, so no row holds a whole long conversation.  Totals go
back up over the same cuts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm import textkit
from vitalake.llm.storage import saved

# Turns that one row may hold.
BLOCK = 32

Read = Callable[[str], Column]
Merge = Callable[[Read, Read], dict[str, Column]]


def numbered_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``at`` (from 1), ``last``, ``name`` and ``size`` of every turn, and a row
    ``at`` 0 for the beginning of every conversation.

    ``name`` stands for role and text.  Only it and the text's size in bytes
    leave the scan.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("told"), "turn", F.unhex(F.md5(F.concat(F.md5(role), text))).alias("name"),
        F.octet_length(text).cast("long").alias("size"))
    begin = (conversations.where("conv_id is not null").select("conv_id").distinct()
             .select("conv_id", F.lit(0).alias("told"), F.unhex(F.md5(F.lit(""))).alias("name"),
                     F.lit(0).cast("long").alias("size")))
    whole = Window.partitionBy("conv_id")
    return told.unionByName(begin, allowMissingColumns=True).select(
        "conv_id", (F.row_number().over(whole.orderBy("told", "turn", "name")) - 1).cast("long").alias("at"),
        (F.count("*").over(whole) - 1).alias("last"), "name", "size")


def _halved_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name all beginnings of each part in the last column, half by half."""
    for batch in batches:
        parts = batch.column(batch.num_columns - 1)
        sizes = parts.value_lengths().to_numpy(zero_copy_only=False)
        first = np.concatenate(([0], np.cumsum(sizes)))
        names = np.frombuffer(b"".join(parts.flatten().to_pylist()), np.uint64).reshape(-1, 2).copy()
        k, span = np.arange(first[-1]) - np.repeat(first[:-1], sizes), 1
        while span < BLOCK:
            lower = np.flatnonzero(k % (2 * span) >= span)
            above = lower - k[lower] % span - 1
            # Each half of a name depends on both halves of the two merged.
            one, two = names[above], names[lower]
            names[lower] = textkit.mixed(textkit.mixed(one + np.roll(two, 1, axis=1) * np.uint64(3)) + two)
            span *= 2
        named = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(
            [n.tobytes() for n in names], pa.binary()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], named], names=batch.schema.names)


def _named_in_blocks(rows: DataFrame) -> DataFrame:
    parts = rows.groupBy("conv_id", "last", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "name", "size"))).alias("part"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    lists = parts.select("conv_id", "last", "block", F.col("part.size").alias("sizes"), F.col("part.name").alias("names"))
    named = lists.mapInArrow(
        _halved_names, f"conv_id {kind}, last bigint, block bigint, sizes array<bigint>, names array<binary>")
    return named.select("conv_id", "last", "block", "sizes", F.posexplode("names").alias("k", "name")).select(
        "conv_id", (F.col("block") * BLOCK + F.col("k")).alias("at"), "last", "name", F.get("sizes", F.col("k")).alias("size"))


def _by_halves(rows: DataFrame, below: bool, merge: Merge) -> DataFrame:
    """Merge the halves of all sequences, from parts of ``BLOCK`` turns up to whole ones.

    In parts of twice ``span`` turns, each row of one half is merged with the
    other half's row next to the cut: rows below the cut if ``below``, else
    those above.  A conversation leaves as soon as one part holds it.
    """
    rows, done, span = saved(rows), [], BLOCK
    while True:
        done.append(rows.where(F.col("last") < span))
        rows = rows.where(F.col("last") >= span)
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, done)
        part = F.floor(F.col("at") / (2 * span)) * (2 * span)
        taking = (F.col("at") - part >= span) == below
        given = merge(F.col, lambda c: F.col(f"there.{c}"))
        cut = rows.where(F.col("at") - part == (span - 1 if below else span)).select(
            "conv_id", part.alias("part"), F.struct(*[c for c in rows.columns if c != "conv_id"]).alias("there"))
        merged = rows.where(taking).withColumn("part", part).join(cut, ["conv_id", "part"], "left").select(
            *[F.when(F.col("there").isNotNull(), given[c]).otherwise(F.col(c)).alias(c) if c in given else c
              for c in rows.columns])
        rows = saved(rows.where(~taking).unionByName(merged))
        span *= 2


def name_beginnings(rows: DataFrame) -> DataFrame:
    """Let ``name`` stand for all turns up to and including the row's own."""
    return _by_halves(_named_in_blocks(rows), True, lambda here, there: {"name": F.unhex(F.md5(F.concat(there("name"), here("name"))))})


def sum_to_the_end(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add to each row's ``columns`` those of all later turns of its conversation."""
    later = Window.partitionBy("conv_id", F.floor(F.col("at") / BLOCK)).orderBy(F.desc("at"))
    sums = {c: F.sum(c).over(later) for c in columns}
    return _by_halves(rows.withColumns(sums), False, lambda here, there: {c: here(c) + there(c) for c in columns})


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the ids of each name, which come in order; one id is held at a time."""
    name, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([digest.hexdigest()])],
                                          names=["name", "ends_sha256"])

    for batch in batches:
        for now, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if now != name:
                if digest:
                    yield row()
                name, digest = now, hashlib.sha256(str(conv).encode())
            else:
                digest.update(f",{conv}".encode())
    if digest:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns go by ``turn``, null first; equal ones in a fixed order
    of their contents.  Null roles and texts read as empty.  A row without
    ``conv_id`` belongs to no conversation.  ``conversations`` may name more
    ``conv_id``, which have no turns.  Without conversations there are no rows.

    ``conv_id``        smallest conversation that begins so
    ``depth``          number of turns; the root has none
    ``parent_conv_id`` ``conv_id`` of the beginning one turn shorter
    ``n_convs``        conversations that begin so
    ``n_children``     beginnings one turn longer
    ``n_leaves``       beginnings at or below this one that nothing continues
    ``saved_tokens``   bytes of text, here and below, that sharing saves
    ``ends_sha256``    digest of the conversations that end here
    """
    known = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    rows = saved(name_beginnings(numbered_turns(turns, known)))
    # A beginning belongs to its smallest conversation; every row of the tree
    # is then also one row of one conversation.
    nodes = saved(rows.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.first("at").alias("at"), F.first("size").alias("size"),
        F.count("*").alias("n_convs")))
    above = rows.select("conv_id", (F.col("at") + 1).alias("at"), F.col("name").alias("parent"))
    placed = nodes.join(above, ["conv_id", "at"], "left")
    children = placed.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(
        F.count("*").alias("n_children"))
    placed = saved(placed.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    own = placed.select("conv_id", "at", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    begun = rows.drop("size").join(own, ["conv_id", "at"], "left").fillna(0, ["n_leaves", "saved_tokens"])
    totals = sum_to_the_end(begun, ["n_leaves", "saved_tokens"]).groupBy("name").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    ends = (rows.where("at = last").select("name", "conv_id").repartition("name")
            .sortWithinPartitions("name", "conv_id").mapInArrow(_list_digests, "name binary, ends_sha256 string"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (placed.join(totals, "name").join(ends, "name", "left").join(parents, "parent", "left")
            .select("conv_id", F.col("at").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
