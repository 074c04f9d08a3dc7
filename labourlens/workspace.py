"""Shared folder for tables and checkpoints written by the jobs.

Jobs that write (staging tables, marts, snapshots, stream checkpoints) write
under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach.  Only in local mode, where every task runs in one
process, does the library fall back to a fresh temporary folder when the
setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, or a local one in local mode."""
    sc = spark.sparkContext
    configured = sc.getConf().get(_CONF_KEY, None) or spark.conf.get(_CONF_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set: point it at a folder that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="labourlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/labourlens/{job}/{uuid.uuid4().hex}"
