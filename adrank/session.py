"""Spark session settings and the shared working folder.

Jobs that persist intermediate or final tables write under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system such as HDFS
or an object store), never under a machine-local temporary folder. Only when
that setting is unset in a local session (tests, a laptop) does
:func:`shared_dir` create a folder of its own and register it as the
checkpoint folder; on a cluster an unset setting is an error.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every adrank job relies on: UTC day boundaries, adaptive execution
# (partition coalescing, skew-join splitting, runtime broadcast conversion).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "adrank", **conf: str) -> SparkSession:
    """Create (or reuse) a session with adrank's settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the cluster names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="adrank-checkpoints-")
    log.warning("spark.checkpoint.dir is unset; using %s (suitable for local runs only)", local)
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    return f"{shared_dir(spark)}/adrank/{name}-{uuid.uuid4().hex[:12]}"
