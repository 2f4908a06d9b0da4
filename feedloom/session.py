"""Session helpers: a shared work folder for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext on the client
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When it is unset and Spark runs in local mode (tests), a fresh local folder is made and
    registered. On a cluster an unset folder is an error: machine-local folders are not
    visible to every executor and do not survive losing one.
    """
    sc = _context(spark)
    if sc is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        return root.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0] if current.count("/") > 1 else current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="feedloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def task_slots(spark: SparkSession) -> int:
    """A partition count that keeps every task slot busy (shuffle partitions setting)."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
