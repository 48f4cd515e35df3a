"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "storetag") -> SparkSession:
    """Create a session tuned for these jobs: adaptive execution with skew-join splitting on."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and published tables beneath it and use it to cut
    lineage, so that a lost executor never forces a recompute from the raw scans.
    When the setting is absent and Spark runs in local mode, a fresh folder under
    the system temp directory is created and recorded in the session; on a cluster
    an absent setting is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="storetag-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path for one table written by one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"




def checkpointed(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read several times or must stay identical across reads;
    a lost executor then re-reads the checkpoint instead of recomputing the plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
