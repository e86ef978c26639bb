"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, stream checkpoints and sinks below
    it, so every executor sees them and they survive a lost executor.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by the cluster"
        )
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return os.path.join(shared_dir(spark), "motionframe", f"{label}-{uuid.uuid4().hex[:12]}")
