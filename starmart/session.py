"""Session helpers: shared work folders and partition sizing.

Every job that cuts lineage or writes intermediate tables does so under the
folder named by ``spark.checkpoint.dir``: on a cluster that is shared storage
every executor can reach. The setting is read from the session; only a local
session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up when missing.

    A cluster session must name one; a local session without one gets a fresh
    folder under the system temporary directory.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} must name a shared folder on a cluster session"
            )
        root = tempfile.mkdtemp(prefix="starmart-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A fresh shared folder that is removed again when the block ends.

    Results read from it must be materialised before then.
    """
    folder = fresh_work_dir(spark, label)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    """Partition count used for explicit repartitions (follows the session)."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: dates of UTC timestamps must not shift."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
