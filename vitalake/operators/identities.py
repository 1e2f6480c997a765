"""Register rows that describe the same person.

Rows with the same document are compared by segment, city and registration
date.  How much each agreement counts is learned from the table by expectation
maximisation over the numbers of row pairs per pattern of agreements.  Those
numbers follow from group sizes, so no pair of rows is ever built, even where a
placeholder document stands on a large share of the register.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.operators import cleaning

FIELDS = ("segmento", "ciudad", "fecha_registro")
PATTERNS = [frozenset(c) for n in range(len(FIELDS) + 1) for c in combinations(FIELDS, n)]

# What is assumed before any pair is seen, and how many pairs that counts for.
EXPECTED_AGREEMENT, EXPECTED_PAIRS = 0.9, 10.0
ROUNDS = 200


def _agreement_keys(patterns: list[frozenset]) -> Column:
    """One key per pattern; rows share it if they agree in its fields.  ``_vale``: none of them is missing."""
    return F.array(*[
        F.struct(F.lit(k).alias("patron"),
                 *[(F.col(f) if f in p else F.lit(None).cast("string")).alias(f"_{f}") for f in FIELDS],
                 F.concat(F.lit(""), *[F.col(f) for f in sorted(p)]).isNotNull().alias("_vale"))
        for k, p in enumerate(patterns)])


KEY = ("_documento", "_k.patron", *[f"_k._{f}" for f in FIELDS])


NAMED = ("_d", *[f"_{f}" for f in FIELDS])


def _renamed() -> list[Column]:
    """A group's document and fields under the names that ``_same_values`` compares with."""
    return [F.col(c).alias(name) for c, name in zip(("_documento", *FIELDS), NAMED)]


def _same_values(document: Column) -> Column:
    same = document == F.col("_d")
    for field in FIELDS:
        same = same & F.col(field).eqNullSafe(F.col(f"_{field}"))
    return same


def chance_agreement(rows: DataFrame) -> dict[str, float]:
    """Per field, how likely two rows of the register agree by chance."""
    chances = {}
    for field in FIELDS:
        sizes = rows.groupBy(field).agg(F.count(F.lit(1)).cast("double").alias("n"))
        same = F.sum(F.when(F.col(field).isNotNull(), F.col("n") * F.col("n")))
        total = F.sum("n")
        chances[field] = sizes.agg(F.coalesce(same / (total * total), F.lit(0.0))).first()[0]
    return chances


def pattern_counts(shared: DataFrame) -> dict[int, list[int]]:
    """Row pairs with one document, per size class of the document and exact pattern of agreements.

    ``shared`` holds different rows (``_documento``, the fields), their number
    ``_n`` and the size class ``_clase``.
    """
    groups = (shared.withColumn("_k", F.explode(_agreement_keys(PATTERNS))).where("_k._vale")
              .groupBy("_clase", *KEY).agg(F.sum("_n").cast("decimal(19,0)").alias("n")))
    pairs = F.sum((F.col("n") * (F.col("n") - 1) / 2).cast("decimal(38,0)"))
    at_least: dict[int, list[int]] = {}
    for row in groups.groupBy("_clase", "patron").agg(pairs.alias("pares")).collect():
        at_least.setdefault(row["_clase"], [0] * len(PATTERNS))[row["patron"]] = int(row["pares"])
    # Pairs that agree in these fields and no other, by inclusion and exclusion.
    return {size: [sum((-1) ** len(q - p) * counts[j] for j, q in enumerate(PATTERNS) if p <= q) for p in PATTERNS]
            for size, counts in at_least.items()}


def match_probabilities(counts: dict[int, list[int]], chances: dict[str, float]) -> dict[int, np.ndarray]:
    """Per size class and pattern, how likely such a pair is one person.

    Each class has its own share of matches: the more rows have a document, the
    less it tells.  The other fields agree among matches at learned rates, and
    among other pairs by chance.
    """
    agrees = np.array([[f in p for f in FIELDS] for p in PATTERNS])
    u = np.clip([chances[f] for f in FIELDS], 1e-9, 0.99)
    other = np.where(agrees, u, 1 - u).prod(axis=1)
    n = np.array([counts[size] for size in counts], float).reshape(-1, len(PATTERNS))
    m, share = np.full(len(FIELDS), EXPECTED_AGREEMENT), np.full((len(n), 1), 0.5)
    for _ in range(ROUNDS):
        same = share * np.where(agrees, m, 1 - m).prod(axis=1)
        match = same / (same + (1 - share) * other)
        weight = n * match
        share = (weight.sum(axis=1, keepdims=True) + 0.5) / (n.sum(axis=1, keepdims=True) + 1)
        m = ((weight.sum(axis=0) @ agrees + EXPECTED_AGREEMENT * EXPECTED_PAIRS) / (weight.sum() + EXPECTED_PAIRS))
        m = np.clip(m, u, 1 - 1e-6)  # an agreement never speaks against a match
    return dict(zip(counts, match))


def link_rules(probabilities: dict[int, np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """(size class, pattern) for every smallest set of agreements that makes a match."""
    rules = []
    for size, likely in probabilities.items():
        enough = [k for k in range(len(PATTERNS)) if likely[k] >= threshold]
        rules += [(size, k) for k in enough if not any(PATTERNS[j] < PATTERNS[k] for j in enough)]
    return rules


def client_identities(raw: DataFrame, work: str, threshold: float = 0.5) -> DataFrame:
    """The register's rows as they are, plus ``persona``: equal for rows that describe one person.

    Values compare as cleaned.  A row without digits in its document is a
    person of its own.  Client ids take no part.  Missing segments, cities and
    dates never agree.  ``work`` is a folder for intermediate tables; passes
    repeat until no group grows, which takes as many as the longest chain of
    links within one document.
    """
    spark = raw.sparkSession
    columns = F.struct(*[c for c in raw.columns if not c.startswith("_")])
    rows = cleaning.annotate_clients(raw.withColumn("registro", columns)).select(
        "registro", F.xxhash64("_src_file", "_src_row").alias("_fila"),
        F.when(F.col("documento") != "", F.col("documento")).alias("_documento"), "segmento",
        F.when(~F.col("ciudad").isin("", cleaning.UNKNOWN_CITY), F.col("ciudad")).alias("ciudad"), "fecha_registro")
    known = (rows.where("_documento is not null").groupBy("_documento", *FIELDS)
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_fila").alias("persona")))
    sizes = (known.groupBy("_documento").agg(F.sum("_n").alias("_filas")).where("_filas > 1")
             .select("_documento", F.floor(F.log2("_filas")).cast("int").alias("_clase")))
    known.join(sizes, "_documento").write.parquet(f"{work}/pase=0")
    groups = spark.read.parquet(f"{work}/pase=0")

    rules = link_rules(match_probabilities(pattern_counts(groups), chance_agreement(rows)), threshold)
    # With documents of other classes, even equal rows are too likely to agree by chance.
    groups = groups.where(F.col("_clase").isin({size for size, _ in rules}))
    rule = F.array(*[F.struct(F.lit(size).alias("c"), F.lit(k).alias("k")) for size, k in rules])
    turn = 0
    while rules:
        keyed = (groups.withColumn("_k", F.explode(_agreement_keys(PATTERNS))).where("_k._vale")
                 .where(F.array_contains(rule, F.struct(F.col("_clase").alias("c"), F.col("_k.patron").alias("k"))))
                 .select(*_renamed(), F.struct("_documento", "_k").alias("_llave"), "persona"))
        least = keyed.groupBy("_llave").agg(F.min("persona").alias("_menor"))
        reached = keyed.join(least, "_llave").groupBy(*NAMED).agg(F.min("_menor").alias("_menor"))
        turn += 1
        # Rows without a link, not even to equal rows, drop out here.
        (groups.join(reached, _same_values(F.col("_documento")))
         .select("_documento", *FIELDS, "_clase", F.col("_menor").alias("persona"),
                 (F.col("_menor") < F.col("persona")).alias("_cambia"))
         .write.parquet(f"{work}/pase={turn}"))
        groups = spark.read.parquet(f"{work}/pase={turn}")
        if groups.where("_cambia").isEmpty():
            break

    found = groups.select(*_renamed(), "persona")
    # Rows without a document get a key that no group has, so they spread over all tasks.
    key = F.coalesce("_documento", F.concat(F.lit("-"), F.col("_fila").cast("string")))
    return (rows.join(found, _same_values(key), "left")
            .select("registro.*", F.coalesce("persona", "_fila").alias("persona")))
