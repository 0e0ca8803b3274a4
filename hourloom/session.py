"""Session helpers: where jobs may write intermediate data.

Jobs that need a folder of their own (checkpoints, stand-in outputs) take it
under the shared folder the cluster names in ``spark.checkpoint.dir``; a
machine-local temporary folder would vanish with an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for "
            "their checkpoints and intermediate tables"
        )
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/hourloom-{name}-{uuid.uuid4().hex[:12]}"
