"""Session helpers: where durable state goes, and settings the operators rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Streaming checkpoints, lineage cuts and written tables go under it, so
    they survive the loss of any executor.  The setting is read from the
    session.  A local-mode session without it (a single machine, as in
    tests) gets a new temporary folder; on a cluster it must be set.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="hashflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def enable_reliable_checkpoints(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared checkpoint root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/lineage")
