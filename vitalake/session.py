"""Session settings and output locations shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  They are runtime SQL settings, so a job can
# apply them to a session it did not create.
JOB_SETTINGS = {
    # Last repeated key wins when parsing the visits' JSON detail.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Runtime re-planning: coalesce small shuffles, split skewed join keys and
    # turn a join into a broadcast only when the measured side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def apply_job_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs and checkpoints.

    Taken from ``spark.checkpoint.dir``, else the SQL warehouse folder; both
    name storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/vitalake/{job}-{uuid.uuid4().hex[:12]}"
