"""Session settings the library relies on, and where jobs keep their files."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job needs: UTC wall-clock for minute and hour labels, adaptive
#: execution for runtime re-planning and skewed joins, and the RocksDB state store
#: for stateful streaming operators.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the library depends on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB so large keyed state spills to local disk."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != STATE_STORE_PROVIDER:
        spark.conf.set(key, STATE_STORE_PROVIDER)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh folder of its own, which is
    then set as the context's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="streamtables-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job under the shared folder; a new one per run unless ``fresh`` is False."""
    base = shared_dir(spark)
    suffix = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    path = f"{base}/{suffix}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stable_dir(spark: SparkSession, job: str, base: str) -> str:
    """A job folder that stays the same for the same input, so later runs continue from it."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, f"{job}/{tag}", fresh=False)


def ship_with_tasks(module_name: str) -> None:
    """Send a module's classes and functions to Python workers by value.

    Stateful processors and pandas functions defined in the library then run on
    executors even where the package is not installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
