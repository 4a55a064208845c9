"""Exactly-once writes to stored tables and file-backed topics, without deleting.

Each write belongs to one batch.  An attempt at writing batch ``n`` goes to
a new folder ``batch_id=<n>/attempt=<id>``; Spark marks the folder with
``_SUCCESS`` once every task's output has been committed.  Before writing,
a batch that already has a committed attempt is skipped, so replaying a
batch (after a lost executor, a driver restart or a redelivered
micro-batch) adds nothing.  Readers take exactly one committed attempt per
batch, so a half-written attempt left by a crash is never read, and
nothing is ever overwritten or removed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
COMMITTED_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Outlets:
    """Where a job also sends each batch, beside its own folders.

    ``append`` gets the stored rows, for a database (``jdbc.append_jdbc``), and then
    ``publish`` gets the ``key``/``value`` records, for a live topic
    (``topics.write_topic``).  A batch replayed after a failure is sent again, so
    ``append`` must accept rows that it already has.
    """
    append: Callable[[DataFrame], None] | None = None
    publish: Callable[[DataFrame], None] | None = None

    def send(self, rows: DataFrame, records: DataFrame) -> None:
        if self.append:
            self.append(rows)
        if self.publish:
            self.publish(records)


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH_COLUMN}={int(batch_id)}")


def _file_system(spark: SparkSession, path: str) -> tuple[object, object]:
    """The Hadoop file system holding ``path``, and the path as a Hadoop path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def committed_attempts(spark: SparkSession, path: str, batch: str = "*") -> dict[int, str]:
    """The first committed attempt folder of every batch (or of ``batch``) under ``path``."""
    fs, _ = _file_system(spark, path)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(
        os.path.join(path, f"{BATCH_COLUMN}={batch}", f"{ATTEMPT_COLUMN}=*", COMMITTED_MARKER))
    statuses = fs.globStatus(pattern) or []
    chosen: dict[int, str] = {}
    for status in statuses:
        attempt = status.getPath().getParent()
        number = int(attempt.getParent().getName().split("=", 1)[1])
        folder = attempt.toString()
        if number not in chosen or folder < chosen[number]:
            chosen[number] = folder
    return chosen


def write_batch(df: DataFrame, path: str, batch_id: int,
                identity: Sequence[str] | None = None) -> str:
    """Write one batch of rows once; returns the committed attempt folder.

    If the batch was already committed, a replay writes nothing.  Rows that the
    committed batch does not hold, compared by ``identity`` (default: all columns),
    are no replay: the batch id was used twice, which raises a ``ValueError``.
    """
    done = committed_attempts(df.sparkSession, path, str(int(batch_id))).get(int(batch_id))
    if done is not None:
        columns = list(df.columns if identity is None else identity)
        held = df.sparkSession.read.schema(df.schema).parquet(done)
        if not df.select(*columns).subtract(held.select(*columns)).isEmpty():
            raise ValueError(f"batch {batch_id} of {path} already holds other rows")
        return done
    # A letter first keeps partition discovery from reading the id as a number.
    attempt = os.path.join(batch_folder(path, batch_id),
                           f"{ATTEMPT_COLUMN}=a{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(attempt)
    return attempt


def read_batches(spark: SparkSession, path: str, schema: StructType | str,
                 with_batch_id: bool = False) -> DataFrame:
    """Every committed batch of a folder written by ``write_batch``, one attempt each.

    ``schema`` is a ``StructType`` or a DDL string.  A folder with no
    committed batch reads as an empty frame.
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    attempts = committed_attempts(spark, path)
    if not attempts:
        empty = spark.createDataFrame([], schema)
        return empty.withColumn(BATCH_COLUMN, F.lit(None).cast("long")) if with_batch_id else empty
    df = (spark.read.schema(schema).option("basePath", path)
          .parquet(*[attempts[b] for b in sorted(attempts)]))
    columns = [F.col(f.name) for f in schema.fields]
    if with_batch_id:
        columns.append(F.col(BATCH_COLUMN).cast("long").alias(BATCH_COLUMN))
    return df.select(*columns)


def append_new(df: DataFrame, existing: DataFrame, key: str, path: str,
               batch_id: int) -> str:
    """Append the rows whose ``key`` is not stored yet, as batch ``batch_id``.

    This is the store's primary-key rule: a rerun or a redelivered row never
    adds a second row with the same key.
    """
    fresh = df.join(existing.select(key).distinct(), key, "left_anti")
    return write_batch(fresh, path, batch_id, [key])


def publish_records(records: DataFrame, topic_path: str, batch_id: int) -> str:
    """Publish ``key``/``value`` text records to a file-backed topic as one batch."""
    return write_batch(records.select("key", "value"), topic_path, batch_id, ["key"])


def compact_batches(spark: SparkSession, path: str, schema: StructType | str,
                    snapshot_path: str, files: int | None = None) -> int:
    """Copy every committed batch of ``path`` into one snapshot table; returns its last batch id.

    A long-running stream leaves one small folder per micro-batch.  The
    snapshot holds their rows (with ``batch_id``) in a few large files;
    ``read_compacted`` reads it together with the batches committed after
    it.  The batch folders are left as they are.
    """
    rows = read_batches(spark, path, schema, with_batch_id=True)
    last = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    if files:
        rows = rows.repartition(files)
    rows.write.mode("errorifexists").parquet(snapshot_path)
    return -1 if last is None else int(last)


def read_compacted(spark: SparkSession, snapshot_path: str, path: str,
                   schema: StructType | str, with_batch_id: bool = False) -> DataFrame:
    """A snapshot from ``compact_batches`` plus the batches committed after it."""
    snapshot = spark.read.parquet(snapshot_path)
    last = snapshot.agg(F.max(BATCH_COLUMN)).first()[0]
    later = read_batches(spark, path, schema, with_batch_id=True)
    if last is not None:
        later = later.where(F.col(BATCH_COLUMN) > last)
    both = snapshot.select(*later.columns).unionByName(later)
    return both if with_batch_id else both.drop(BATCH_COLUMN)
