"""Spark session settings and the shared working folder.

All jobs assume the session time zone is UTC: the tables store instants,
and JSON time text without a zone is read as UTC wall time.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "recruitflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job relies on.

    Adaptive execution stays on: it coalesces the many small shuffle
    partitions of low-cardinality aggregates and splits skewed join
    partitions (one candidate can own a large share of all rows).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        # No web UI: batch jobs and tests need no listening port.
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Checkpoints that cut lineage are removed once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Running metrics keep all-time state; RocksDB keeps it off-heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged tables and job outputs.

    It is the cluster's ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without
    either gets a fresh temporary folder, so nothing on a cluster ever lands
    on one machine's disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares")
    folder = tempfile.mkdtemp(prefix="recruitflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` under the shared work root and cut its lineage.

    Later reads of the result never recompute its inputs, and a lost
    executor does not lose it.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore them.

    A streaming query copies the session's settings when it starts, so
    settings applied around ``start()`` stay with that query only.  The
    session itself changes for the duration of the block, so queries
    started concurrently from other threads on the same session see them.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
