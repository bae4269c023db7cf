"""Session settings and shared work locations.

Jobs receive a SparkSession from their caller.  They pin what their results
depend on (UTC session time, adaptive execution for skew and small-side joins)
and take scratch and output locations from the shared checkpoint folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on.  Adaptive execution turns sort-merge joins with a
# small measured side into broadcast joins, splits skewed join partitions, and
# coalesces tiny shuffle partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir``, or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh folder of its
    own; a cluster session must name a shared folder.  The context's checkpoint
    directory is set only when it has none, since each setting makes a new
    subfolder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if not root:
        root = current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; jobs need a shared folder for "
                "checkpoints and outputs on a cluster")
        root = tempfile.mkdtemp(prefix="payrail-")
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/payrail/{name}-{uuid.uuid4().hex[:12]}"
