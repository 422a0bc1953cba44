"""Where jobs write their tables, checkpoints and commit logs.

Everything goes below the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor can read it, so lost executors can be
replaced and lineage can be cut with ``checkpoint()``). Only a local-mode session
without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set: name a folder every executor can reach"
                )
            root = tempfile.mkdtemp(prefix="marquee-")
            sc.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never share or reuse a folder."""
    return f"{shared_root(spark)}/marquee/{job}/{uuid.uuid4().hex}"
