"""Where a job run keeps the folders it writes.

Jobs write their layers, models and logs under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), one fresh sub-folder per run,
so reruns never collide and a lost executor only costs recomputing a stage
of a written layer. A local session without that setting gets a scratch
folder of its own; a cluster session must name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="delaylake-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder path for one run of ``job``."""
    return f"{work_root(spark)}/delaylake/{job}-{uuid.uuid4().hex[:12]}"
