"""Where stored tables and checkpoints live.

Every job that stores a table or keeps streaming progress writes under the
shared folder the cluster names in ``spark.checkpoint.dir``, so executors on
any machine see the same files and a lost executor loses nothing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared storage folder: ``spark.checkpoint.dir`` of this session.

    A cluster must name it. A local-mode session (one machine) without one
    gets a fresh temporary folder as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarterdeck-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared storage root."""
    return f"{storage_root(spark)}/quarterdeck/{name}-{uuid.uuid4().hex[:12]}"


def new_database_name(name: str) -> str:
    """A database name unique to one run of job ``name``."""
    return f"qd_{name}_{uuid.uuid4().hex[:8]}"
