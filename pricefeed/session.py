"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings whose values change results, not just speed:
# - all clocks are UTC, and UTC days are derived from timestamps;
# - a repeated JSON key keeps its later value, also inside nested values
#   and arrays (otherwise such a payload would not parse at all).
_SEMANTIC_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Shuffled bytes for one task. Parsing 64 MB of payloads, Spark's own choice, keeps a core busy
# for 20 seconds or so; with few such tasks, most cores wait for the last ones.
_TASK_SIZE, _TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that results depend on, and a task size unless the session has one; safe to call repeatedly."""
    for key, value in _SEMANTIC_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(_TASK_SIZE, None) is None:
        spark.conf.set(_TASK_SIZE, _TASK_BYTES)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables written by jobs and streaming checkpoints live below it, so they
    survive the loss of any executor. In local mode (one machine holds every
    executor) an unset folder defaults to a fresh temporary folder; on a
    cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="pricefeed-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/pricefeed/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
