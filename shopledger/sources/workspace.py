"""Where jobs put intermediate tables, stream checkpoints and default outputs.

Everything goes under the cluster's shared checkpoint folder, the one named by
``spark.checkpoint.dir``, so that every executor can read what another wrote and
work survives the loss of an executor. Only a local-mode session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing.

    On a cluster the setting must exist; in local mode (tests, a laptop) an unset
    folder is replaced by a new temporary one, which is then also used by
    ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="shopledger-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialise(df):
    """Write ``df`` to the shared checkpoint folder and return a frame that reads it back.

    The lineage is cut, so later stages (and retries after a lost executor) read
    the files instead of recomputing. The input is persisted for the duration so
    the checkpoint does not compute it a second time, then released.
    """
    from pyspark import StorageLevel

    shared_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
