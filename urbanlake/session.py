"""Where jobs keep their working files.

Jobs that write intermediate or result tables put them under the shared folder the
cluster names in ``spark.checkpoint.dir``; each run takes a fresh sub-folder, so reruns
never collide and nothing outside that folder is touched.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared working folder of the session (``spark.checkpoint.dir``).

    When the setting is missing on a local master a private temporary folder is created
    and registered; on a cluster a missing setting is an error, because a machine-local
    folder is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="urbanlake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the shared root for one run of a job."""
    return f"{shared_root(spark)}/urbanlake/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared folder, cutting lineage so that later actions
    (and retries after a lost executor) read the saved rows instead of recomputing."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
