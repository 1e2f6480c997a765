"""Order-independent money sums.

Amounts are doubles.  Summing them as decimals makes totals independent of
partitioning and row order; the result is cast back to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(38,6)"


def money_sum(c: Column) -> Column:
    """Sum of non-null amounts as double; null when there are none."""
    return F.sum(c.cast(MONEY_DECIMAL)).cast("double")


def money_mean(c: Column) -> Column:
    """Mean of non-null amounts; null when there are none."""
    return (F.sum(c.cast(MONEY_DECIMAL)) / F.count(c)).cast("double")
