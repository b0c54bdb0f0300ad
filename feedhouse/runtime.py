"""Session-level helpers: where intermediate tables live, and run identifiers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_scratch(spark: SparkSession) -> str:
    """Return the shared folder named by the session for checkpoints and work tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session that
    leaves it unset gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared scratch space for one run of one job."""
    return f"{shared_scratch(spark)}/{label}-{uuid.uuid4().hex[:12]}"
