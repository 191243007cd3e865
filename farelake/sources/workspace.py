"""Shared scratch space for jobs that write tables or checkpoints.

Jobs that must persist intermediate results (the lake, marts, manifests,
stream checkpoints, lineage cuts) write below the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``. On a cluster that setting must
name shared storage; only a local-mode session without it gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one in local mode."""
    root = spark.conf.get(_CONF_KEY, None)
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session has no local SparkContext
        sc = None
    if sc is None:
        if not root:
            raise RuntimeError(f"{_CONF_KEY} is not set; point it at shared storage")
        return root.rstrip("/")
    if not root:
        root = sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; point it at shared storage so that "
            "checkpoints and written tables survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="farelake-")
    spark.conf.set(_CONF_KEY, root)
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/farelake-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` to the shared checkpoint folder and drop its lineage.

    Used where a result is read more than once or feeds a write to a path it
    was read from; a lost executor then recomputes nothing upstream.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
