"""Near-duplicate documents by b-bit MinHash.

Texts become sets of word shingles.  Of each of 128 hash functions the smallest
value over the set is taken.  Sets that agree in a whole band of minima are
candidates; two low bits of every minimum, packed into 32 bytes, then estimate
how similar they are, and the full sets decide.  Two sets at the least
similarity share no band once in ten billion pairs.

Large families of copies are not compared pair by pair.  What nobody else has
in a set bounds every similarity it can reach, and links are looked for only
where they could still join two groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm import minhash
from vitalake.llm.components import connected_components
from vitalake.llm.storage import saved

BROADCAST_ROWS = 500_000
BLOCK = ("band", "asker", "asked")


def _estimate(a: str, b: str) -> Column:
    """Similarity of two sets from their packed bits.  Minima that differ still
    agree in their low bits by chance, which is taken off."""
    words = minhash.MINIMA // 64
    differ = F.lit(0)
    for k in range(words):
        first, second = (F.col(f"{a}.bits")[at].bitwiseXOR(F.col(f"{b}.bits")[at]) for at in (k, k + words))
        differ = differ + F.bit_count(first.bitwiseOR(second))
    chance = 0.5 ** minhash.BITS
    return (1 - differ / minhash.MINIMA - chance) / (1 - chance)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets can be similar: by what they have in common at most, and by estimate."""
    common = F.least(*[F.col(f"{x}.n_shingles") - F.col(f"{x}.own") for x in (a, b)])
    union = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles") - common
    return (100 * common >= percent * union) & (_estimate(a, b) >= percent / 100 - minhash.ESTIMATE_SLACK)


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node``, ``shingles`` of the ``wanted`` sets, read again from one text each."""
    keys = wanted.select("picked.text_key", F.col("picked.id").alias("picked_id"))
    keys = F.broadcast(keys) if wanted.count() <= BROADCAST_ROWS else keys
    texts = docs.join(keys, "text_key").where(F.col("id").eqNullSafe(F.col("picked_id"))).select("text")
    return texts.mapInArrow(lambda batches: minhash.set_batches(batches, width),
                            "node bigint, shingles array<bigint>").dropDuplicates(["node"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u``, ``v`` whose full sets are similar."""
    for side in ("u", "v"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    common = F.size(F.array_intersect("u_set", "v_set"))
    union = F.size("u_set") + F.size("v_set") - common
    return saved(pairs.where(100 * common >= percent * union).select("u", "v"))


def _links_across(apart: DataFrame, sets: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Links between different groups of one band.

    ``apart`` has every member of such a band.  Those outside the band's
    largest group are compared with all members, in blocks of bounded size.
    """
    askers = F.ceil(F.col("rest") / minhash.ASKERS).cast("int")
    asked = F.ceil(F.col("size") / minhash.ASKED).cast("int")
    own = F.pmod(F.xxhash64("node"), F.lit(1 << 31))

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    apart = apart.withColumn("outside", F.col("root") != F.col("main"))
    columns = ["band", "node", "root", "outside"]
    first = (apart.where("outside").select(*columns, F.lit(True).alias("asks"), asked.alias("n"),
                                                (own % askers).cast("int").alias("asker"))
             .select(*columns, "asks", "asker", every(F.col("n")).alias("asked")))
    second = (apart.select(*columns, F.lit(False).alias("asks"), askers.alias("n"), (own % asked).cast("int").alias("asked"))
              .select(*columns, "asks", every(F.col("n")).alias("asker"), "asked"))
    blocks = first.unionByName(second).join(signatures, "node")
    # Most bands repeat pairs of an earlier one.  Sets are sent only to blocks that still need them.
    kinds = {f.name: f.dataType.simpleString() for f in blocks.schema}
    needed = blocks.groupBy(*BLOCK).applyInArrow(
        lambda table: minhash.rows_to_compare(table, percent), ", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    return saved(needed.join(sets, "node").groupBy(*BLOCK).applyInArrow(
        lambda table: minhash.links_in_block(table, percent), "u bigint, v bigint").distinct())


def _links(distinct: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``u``, ``v`` that join every group of similar sets."""
    entries = distinct.select("node", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = saved(entries.join(shared, "band"))
    wanted = saved(distinct.join(members.select("node").distinct(), "node").drop("bands"))
    sets = saved(_full_sets(docs, wanted.select("picked"), width))

    only_here = (sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
                 .agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
                 .groupBy("node").agg(F.count("*").alias("own")))
    able = (wanted.join(only_here, "node", "left").withColumn("own", F.coalesce("own", F.lit(0)))
            .where(100 * (F.col("n_shingles") - F.col("own")) >= percent * F.col("n_shingles")))
    one = F.struct((F.col("own") / F.col("n_shingles")).alias("share"), "node", "n_shingles", "own", "bits")
    members = saved(members.join(able, "node").select("band", one.alias("a")))

    # The set with the least of its own is most like the rest of its band.
    centres = members.groupBy("band").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = (members.join(centres, "band").where(F.col("a.node") != F.col("b.node"))
             .where(_may_link("a", "b", percent)).groupBy(F.col("a.node").alias("u"))
             .agg(F.max(F.struct(_estimate("a", "b"), F.col("b.node").alias("v"))).alias("best")).select("u", "best.v"))
    near_centre = _linked(stars, sets, percent)

    roots = connected_components(near_centre)
    grouped = saved(members.join(roots, F.col("a.node") == F.col("node"), "left").select(
        "band", "a", F.coalesce("root", "a.node").alias("root")))
    largest = (grouped.groupBy("band", "root").agg(F.count("*").alias("n"))
               .groupBy("band").agg(F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("size"))
               .where("size > top.n")
               .select("band", F.col("top.root").alias("main"), (F.col("size") - F.col("top.n")).alias("rest"), "size"))
    apart = grouped.join(largest, "band").select("band", F.col("a.node").alias("node"), "root", "main", "rest", "size")
    return near_centre.unionByName(_links_across(apart, sets, distinct.select("node", "n_shingles", "bands", "bits"), percent))


def similar_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their sets of word shingles have at least
    ``percent`` percent in common; ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks the document that has it.  A text
    with fewer words than a shingle is one shingle.  Null texts and texts
    without words have none and are linked with nothing.  Rows with a null id
    keep their row and name a group only if it has no other id.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_key"),
                        F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    signed = saved(texts.mapInArrow(lambda batches: minhash.signature_batches(batches, shingle_words),
                                    f"id {id_type}, text_key bigint, {minhash.SIGNATURE}"))
    full = signed.where("n_shingles > 0")
    distinct = saved(full.groupBy("node").agg(
        F.min("id").alias("least"), F.min(F.struct("text_key", "id")).alias("picked"),
        *[F.first(c).alias(c) for c in ("n_shingles", "bands", "bits")]))
    roots = connected_components(_links(distinct.drop("least"), texts, shingle_words, percent))
    rooted = distinct.select("node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = saved(rooted.join(groups, "root").select("node", "component_id"))
    found = full.join(named, "node").select("id", "n_shingles", "component_id")
    empty = signed.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(empty).select(
        F.col("id").alias(id_col), "n_shingles", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
