"""Per-batch sinks: write once, skip replays, never read half-written attempts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recruitflow.sources.sinks import committed_attempts, read_batches, write_batch

SCHEMA = "key string, value string"


def test_replayed_batch_writes_nothing(spark, scratch_dir):
    rows = spark.createDataFrame([("a", "1"), ("b", "2")], SCHEMA)
    first = write_batch(rows, scratch_dir, 0)
    again = write_batch(rows, scratch_dir, 0)
    assert again.rsplit("/", 1)[-1] == first.rsplit("/", 1)[-1]
    assert sorted(r.key for r in read_batches(spark, scratch_dir, SCHEMA).collect()) == ["a", "b"]


def test_a_batch_id_used_for_other_rows_is_refused(spark, scratch_dir):
    write_batch(spark.createDataFrame([("a", "1")], SCHEMA), scratch_dir, 0)
    other = spark.createDataFrame([("a", "1"), ("c", "3")], SCHEMA)
    with pytest.raises(ValueError):
        write_batch(other, scratch_dir, 0)
    changed = spark.createDataFrame([("a", "2")], SCHEMA)
    write_batch(changed, scratch_dir, 0, ["key"])  # the same row by its key: a replay
    write_batch(other, scratch_dir, 1)
    assert read_batches(spark, scratch_dir, SCHEMA).count() == 3


def test_half_written_attempt_is_ignored(spark, scratch_dir):
    # A made-up attempt folder without a commit marker, as a crash leaves it.
    crashed = os.path.join(scratch_dir, "batch_id=0", "attempt=a0")
    os.makedirs(crashed)
    pq.write_table(pa.table({"key": ["junk"], "value": ["junk"]}),
                   os.path.join(crashed, "part-0.parquet"))
    assert committed_attempts(spark, scratch_dir) == {}
    assert read_batches(spark, scratch_dir, SCHEMA).count() == 0
    write_batch(spark.createDataFrame([("a", "1")], SCHEMA), scratch_dir, 0)
    write_batch(spark.createDataFrame([("b", "2")], SCHEMA), scratch_dir, 1)
    got = read_batches(spark, scratch_dir, SCHEMA, with_batch_id=True).collect()
    assert sorted((r.batch_id, r.key) for r in got) == [(0, "a"), (1, "b")]
    assert os.path.exists(os.path.join(crashed, "part-0.parquet"))


def test_compacted_snapshot_plus_later_batches(spark, scratch_dir):
    from recruitflow.sources.sinks import compact_batches, read_compacted
    topic = os.path.join(scratch_dir, "topic")
    for batch, key in enumerate(["a", "b", "c"]):
        write_batch(spark.createDataFrame([(key, str(batch))], SCHEMA), topic, batch)
    snapshot = os.path.join(scratch_dir, "snapshot")
    assert compact_batches(spark, topic, SCHEMA, snapshot, files=1) == 2
    write_batch(spark.createDataFrame([("d", "3")], SCHEMA), topic, 3)
    got = read_compacted(spark, snapshot, topic, SCHEMA, with_batch_id=True).collect()
    assert sorted((r.batch_id, r.key) for r in got) == [(0, "a"), (1, "b"), (2, "c"), (3, "d")]
