"""Session helpers: the shared working folder used for saved models,
checkpoints and intermediate tables.

On a cluster the folder is ``spark.checkpoint.dir`` (a shared file system
path the cluster names).  Only on a local master with no such setting do we
create a private temporary folder, as tests do.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    return None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    master is local, a private temporary folder is created and registered as
    the checkpoint folder; on any other master an unset folder is an error,
    because a machine-local folder is not visible to executors.
    """
    found = _configured_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example an object-store or HDFS path) before running jobs"
        )
    local = tempfile.mkdtemp(prefix="basketlens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the job results of one data folder are kept.

    The path is the same on every run, so a job replaces what it wrote before
    and other jobs find saved models and tables again."""
    base = work_dir(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or base
    return os.path.join(base, "basketlens-outputs", hashlib.sha256(data_dir.encode()).hexdigest()[:16], name)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the working folder for one job's output."""
    base = work_dir(spark)
    return os.path.join(base, "basketlens", f"{name}-{uuid.uuid4().hex[:12]}")
