"""Session-level helpers shared by the jobs: scratch locations and time constants."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Time of the marketplace snapshot the catalogue and account views are taken at.
SNAPSHOT_AS_OF = datetime(2026, 11, 1, tzinfo=timezone.utc)
# End of the command log: bid resolution and settlement run up to this instant.
LOG_END_AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. A session that runs in one
    process may do without: it gets a temporary folder. On a cluster a folder of
    one machine would lose data, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="gavel-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's output tables."""
    return os.path.join(checkpoint_root(spark), "gavel-output", f"{name}-{uuid.uuid4().hex[:12]}")
