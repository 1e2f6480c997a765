"""Cutting lineage on storage that every executor reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitalake.session import ensure_checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later readers take the saved rows, also after the loss of an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
