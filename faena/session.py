"""Session settings the library relies on, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and enable adaptive execution.

    Timestamps in the export carry their own offsets; parsing them into UTC wall
    clock (TIMESTAMP_NTZ) and taking UTC dates is only right in a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set, a local session gets a fresh folder under the local
    temporary directory, and any other session an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError(
            f"The session on {master} has no checkpoint folder. Set spark.checkpoint.dir to a folder that all "
            "executors share; a local one would lose intermediate results."
        )
    local = tempfile.mkdtemp(prefix="faena-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/faena/{purpose}-{uuid.uuid4().hex[:12]}"
