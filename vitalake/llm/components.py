"""Connected components of a table of links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.storage import saved


def _towards_minimum(pairs: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_towards_minimum(both).where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` hold the larger node in ``u``."""
    joined = _towards_minimum(edges)
    down = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = joined.select("u", F.col("m").alias("v"))
    return down.unionByName(own).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``edges`` (``u``, ``v``).

    ``root`` is the smallest node of the component.  Alternates the two star
    steps until the links stop changing, which takes a number of passes
    logarithmic in the longest path; each pass is one aggregation and one
    join whose skewed keys Spark may split.  Self-links and repeated links are
    harmless; an empty table gives an empty result.
    """
    edges = saved(edges.where("u <> v")
                  .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = state
        edges = saved(_small_star(_large_star(edges)))
