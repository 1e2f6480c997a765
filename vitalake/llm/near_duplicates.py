"""Near-duplicate documents by SimHash with deletion-variant signatures.

Fingerprints that differ in at most ``max_bits`` bits are linked.  The 64 bits
are cut into ``max_bits // 2 + 1`` segments, so of two linked fingerprints at
least one segment differs by one bit or none.  Each segment is indexed as it
is and once per bit with that bit left out; an equality join on these variants
finds every such pair, and the full bit distance decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm import simhash
from vitalake.llm.components import connected_components
from vitalake.llm.storage import saved


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` (signed 64-bit) of every row; null text reads as empty."""
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: simhash.fingerprint_batches(batches, shingle_words),
        f"id {id_type}, fingerprint bigint")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """Shift and width of each segment."""
    n = max_bits // 2 + 1
    cuts = [64 * k // n for k in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _variants(values: DataFrame, max_bits: int, side: int) -> DataFrame:
    """Index rows ``tag``, ``value``: each whole segment, and each segment
    without one bit where that bit equals ``side``.

    Joining side 0 with side 1 finds segments that differ in exactly the bit
    left out, so equal segments meet once, in their whole form.
    """
    entries = []
    for k, (shift, width) in enumerate(_segments(max_bits)):
        part = F.shiftrightunsigned("fingerprint", shift)
        if width < 64:
            part = part.bitwiseAND(F.lit((1 << width) - 1))
        entries.append(F.struct(F.lit(k * 65).alias("tag"), part.alias("value")))
        for bit in range(width):
            mask = (1 << bit) - (1 << 64 if bit == 63 else 0)
            is_set = part.bitwiseAND(F.lit(mask)) != 0
            without = part.bitwiseAND(F.lit(~mask))
            entries.append(F.when(is_set if side else ~is_set,
                                  F.struct(F.lit(k * 65 + bit + 1).alias("tag"), without.alias("value"))))
    return (values.select("fingerprint", F.explode(F.array_compact(F.array(*entries))).alias("e"))
            .select("fingerprint", "e.tag", "e.value"))


def close_pairs(values: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``u``, ``v`` of distinct fingerprints within ``max_bits`` bits."""
    left = _variants(values, max_bits, 0).withColumnRenamed("fingerprint", "u")
    right = _variants(values, max_bits, 1).withColumnRenamed("fingerprint", "v")
    whole = F.col("tag") % 65 == 0
    return (left.join(right, ["tag", "value"])
            .where((F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits)
                   & (~whole | (F.col("u") < F.col("v"))))
            .select("u", "v"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id reachable over links.  Null and empty
    texts share fingerprint zero and are linked like others.  Rows with a null
    id keep their row; they never name a group that also has other ids.  Only
    distinct fingerprints enter the join, so copies cost one index entry
    however many there are.
    """
    prints = saved(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    roots = connected_components(close_pairs(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = saved(rooted.join(groups, "root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
