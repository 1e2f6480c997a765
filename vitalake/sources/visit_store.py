"""A table of visits that takes batches and keeps every visit's latest version.

Each batch is written once, as a part of its own.  Every few parts are merged
with the base into a new base, in the folder that the base before last leaves
free; the present base stays whole until the new one is complete.  Readers take
the newest complete base and the parts after it.  Storage thus stays within a
small multiple of the table, tasks follow the size of the data, and a batch
that is replayed after a stop overwrites its own part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.cleaning import ORDER_COLS, latest_per_key
from vitalake.sources.warehouse import table_exists

PART, UPTO = "_parte", "_hasta"


class VisitStore:
    """Annotated visits under ``root``; batches are numbered from 0 in order of arrival."""

    def __init__(self, spark: SparkSession, root: str, merge_every: int = 8):
        self.spark, self.root, self.merge_every = spark, root, merge_every

    def _part_path(self, batch: int) -> str:
        return f"{self.root}/parte-{batch % (2 * self.merge_every)}"

    def _complete(self, path: str) -> DataFrame | None:
        return self.spark.read.parquet(path) if table_exists(self.spark, f"{path}/_SUCCESS") else None

    def _base(self) -> tuple[int, DataFrame | None, int]:
        """Last batch in the newest complete base, its rows, and its folder's number."""
        found = (-1, None, 1)
        for slot in (0, 1):
            table = self._complete(f"{self.root}/base-{slot}")
            last = table.agg(F.max(UPTO)).first()[0] if table is not None else None
            if last is not None and last > found[0]:
                found = (last, table.drop(UPTO), slot)
        return found

    def _versions(self, before: int | None = None) -> DataFrame | None:
        last, base, _ = self._base()
        tables = [] if base is None else [base]
        for k in range(2 * self.merge_every):
            part = self._complete(f"{self.root}/parte-{k}")
            if part is not None:
                wanted = F.col(PART) > last
                tables.append(part.where(wanted if before is None else wanted & (F.col(PART) < before)))
        return reduce(DataFrame.unionByName, tables) if tables else None

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The latest version of every visit, from all batches or those before ``before``.

        On equal times the earlier arrival stays.  None if nothing is stored.
        """
        versions = self._versions(before)
        if versions is None:
            return None
        return latest_per_key(versions, "id_atencion", "fecha_atencion", (PART, *ORDER_COLS)).drop(PART)

    def merged_upto(self) -> int:
        return self._base()[0]

    def add(self, visits: DataFrame, batch: int) -> DataFrame:
        """Store a batch of annotated visits; returns it as stored."""
        path = self._part_path(batch)
        visits.withColumn(PART, F.lit(batch).cast("long")).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).drop(PART)

    def merge_if_due(self, batch: int) -> None:
        """Merge all batches up to ``batch`` into a new base, every ``merge_every`` batches."""
        last, _, slot = self._base()
        if (batch + 1) % self.merge_every or last >= batch:
            return
        versions = latest_per_key(self._versions(), "id_atencion", "fecha_atencion", (PART, *ORDER_COLS))
        (versions.withColumn(UPTO, F.lit(batch).cast("long"))
         .write.mode("overwrite").parquet(f"{self.root}/base-{1 - slot}"))
