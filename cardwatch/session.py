"""Session settings and the shared work folder used by jobs that write.

Jobs that keep state (stream checkpoints, channels, stores, saved models) write
under the folder the cluster names in `spark.checkpoint.dir`, which must be
shared storage on a cluster. Only a local session without one gets a private
folder of its own.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a local session; on a cluster the same keys come from the deployment.
LOCAL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cardwatch") -> SparkSession:
    """A local session with the settings the library expects."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in LOCAL_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (`spark.checkpoint.dir`).

    When none is set, a local session gets a fresh private folder; a cluster
    session fails, because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardwatch-"))
    return spark.sparkContext.getCheckpointDir()


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of `job` under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "cardwatch", job, uuid.uuid4().hex)
