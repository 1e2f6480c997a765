"""Carrying a table's own columns past an operator without name clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def packed_row(docs: DataFrame, without: tuple[str, ...]) -> Column:
    """All columns but ``without`` as one struct named ``row``."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in without]).alias("row")


def row_schema(rows: DataFrame, results: str) -> StructType:
    """The schema of ``row`` followed by the result columns, given as DDL."""
    return StructType([rows.schema["row"], *StructType.fromDDL(results).fields])
