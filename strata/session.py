"""Session-level helpers: where jobs put intermediate tables.

Jobs that must cut a long lineage or need a scratch table write it under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only when the
session names no such folder on a single machine (a laptop or a test run) is a
local temporary folder chosen, and then it is registered as the context's
checkpoint folder so every later call agrees.  A cluster must name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, choosing one only if none is configured.

    ``spark.checkpoint.dir`` is a core setting that cannot change at runtime,
    so a folder chosen here is registered with ``SparkContext.setCheckpointDir``
    and later calls find it there.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job's working tables."""
    return f"{checkpoint_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"
