"""Occurrences of many terms in many texts, found in one pass."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vitalake.functions import automaton
from vitalake.functions.text import fold_marks

MAX_TERMS = 200_000


def term_mentions(chunks: DataFrame, terms: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """``archivo``, ``chunk_no``, ``termino``, ``menciones`` for every term that starts somewhere in a chunk.

    Terms are looked for in the lower-cased, accent-free text, also inside
    words; places may overlap.  Null and empty terms have no mentions.  Every
    task holds the automaton of all terms, so more than ``max_terms`` are refused.
    """
    rows = terms.where("termino <> ''").select("termino").distinct().limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise ValueError(f"more than {max_terms} terms")
    machine = automaton.build(sorted(r.termino for r in rows))

    @pandas_udf("array<struct<termino:string,menciones:bigint>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda text: list(automaton.count(machine, text).items()))

    return (chunks.withColumn("_t", F.explode(found(fold_marks(F.lower("texto")))))
            .select("archivo", "chunk_no", "_t.termino", "_t.menciones"))
