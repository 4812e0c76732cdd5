"""Session helpers: a local session for development and shared output folders.

Jobs never choose machine-local folders on a cluster: checkpoints and written
tables go below the folder the cluster names in ``spark.checkpoint.dir``.  Only
when that setting is absent (a laptop or a test) is a private temporary folder
created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "propensity") -> SparkSession:
    """A local session with AQE on, UTC time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from ``spark.checkpoint.dir``.

    A private temporary folder is used only by a local session that names none;
    on a cluster, executors could not share it, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="propensity-checkpoints-"))
    return sc.getCheckpointDir()


def table_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one written table of this run, below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex[:12]}"


def named_dir(spark: SparkSession, name: str) -> str:
    """The folder, below the checkpoint root, where a job leaves a table that is to be found by name."""
    return f"{checkpoint_root(spark).rstrip('/')}/results/{name}"
