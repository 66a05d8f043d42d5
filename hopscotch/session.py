"""Where jobs keep the intermediate tables they write.

Iterative jobs cut their lineage by writing each round as a table. Those
tables must live in storage every executor can reach, so they go under the
folder the session names in ``spark.checkpoint.dir``. Callers on a cluster
configure that setting; it is never replaced here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured; a session in local mode without one
    gets a fresh temporary folder, since there every task runs on this machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="hopscotch-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to shared storage "
            "(or call sparkContext.setCheckpointDir) before running iterative jobs"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder name under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/hopscotch/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
