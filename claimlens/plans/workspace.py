"""Shared working folders for materialised stages, stream checkpoints and stores.

Jobs that cut lineage or keep state write under the folder the cluster names
in ``spark.checkpoint.dir``, which must be shared storage visible to every
executor (HDFS, S3, ABFS, ...). Each run takes a fresh sub-folder, so nothing
is ever cleaned by deleting a path that came from a setting.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


class NoSharedFolderError(RuntimeError):
    """No shared working folder is configured for the session."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured. In local mode, where the driver's
    disk is the only disk, an unset folder is replaced by a new temporary one
    that is then used for the rest of the session.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise NoSharedFolderError(
                f"set {CHECKPOINT_DIR_CONF} to a folder on shared storage before running this job"
            )
        root = tempfile.mkdtemp(prefix="claimlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/claimlens/{job}/{uuid.uuid4().hex}"


def join_path(root: str, *parts: str) -> str:
    """Join path parts as text, keeping URI schemes such as ``s3a://`` intact."""
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out
