"""Session settings and the shared work folder.

Jobs that must cut lineage, keep streaming checkpoints or stage a rewrite use
a folder under the cluster's ``spark.checkpoint.dir``, which must be shared
storage on a cluster. Only a local-mode session without that setting gets a
fresh folder under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every time in this package is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without the setting, a new temporary folder is created
    and registered as the checkpoint directory. On a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="thermocline-")
    sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/thermocline/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    For a narrow intermediate that several branches of a plan read (decoded
    fields feeding a window and its block summary): the expensive input is
    processed once, lineage is cut, and lost executors re-read the files
    instead of recomputing. Runs eagerly.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
