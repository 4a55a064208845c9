"""Running application metrics over the application topic.

Each metric is a streaming aggregate in update mode: Spark keeps one state
row per group (all-time, never evicted) and each micro-batch emits only the
groups it changed.  A one-minute watermark on ``submitted_at`` is declared,
but no group key holds event time, so it drops no late record and evicts no
state; records without a submission time count too.

Emitted rows go through ``foreachBatch``: they are stored in a changelog
table (one folder per micro-batch, written once, skipped on replay) and published as
JSON records keyed by group, NULL fields left out.  The checkpoint holds
the source offsets and the aggregate state, so a restart resumes where the
last committed micro-batch ended.  The latest changelog row of each group
equals the batch aggregate over everything read so far.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from recruitflow.operators import messages, metrics, reporting
from recruitflow.session import checkpoint, session_settings
from recruitflow.sources import sinks

# The watermark never evicts state here, so the empty micro-batch Spark
# would run after each one to apply it has nothing to do.
NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

WATERMARK_COLUMN = "submitted_at"
WATERMARK_DELAY = "1 minute"


@dataclass(frozen=True)
class Metric:
    """A running metric: its topic name, group keys, inputs and aggregate."""
    topic: str
    keys: list[str]
    fields: list[str]
    aggregate: Callable[[DataFrame], DataFrame]


METRICS: dict[str, Metric] = {
    "applications_per_position": Metric(
        "applications_per_position", metrics.POSITION_KEYS, metrics.POSITION_INPUTS,
        metrics.applications_per_position),
    "applications_per_score_range": Metric(
        "applications_per_score_range", ["score_range"], ["id", "score"],
        metrics.applications_per_score_range),
    "applications_per_experience_years": Metric(
        "applications_per_experience_years", ["experience_years_range"],
        ["id", "experience_years"], metrics.applications_per_experience_years),
}


@dataclass(frozen=True)
class MetricPaths:
    """Where one metric's checkpoint, changelog table and topic live."""
    root: str

    def of(self, metric: Metric) -> tuple[str, str, str]:
        base = os.path.join(self.root, metric.topic)
        return (os.path.join(base, "checkpoint"), os.path.join(base, "changelog"),
                os.path.join(base, "topic"))


def with_event_time(df: DataFrame, column: str = WATERMARK_COLUMN,
                    delay: str = WATERMARK_DELAY) -> DataFrame:
    """Declare ``column`` as event time with a watermark ``delay`` behind it.

    The running metrics group by position or band only, never by event
    time, so this watermark drops no late record and evicts no state.
    """
    return df.withWatermark(column, delay)


def running_metric(records: DataFrame, metric: Metric) -> DataFrame:
    """The streaming aggregate of ``metric`` over a stream of topic records."""
    decoded = messages.decode_application_messages(
        records, sorted(set(metric.fields) | {WATERMARK_COLUMN}), keep=[])
    return metric.aggregate(with_event_time(decoded))


def publishable(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Changed groups as records: key = JSON of the group, value = JSON row without NULLs."""
    return rows.select(F.to_json(F.struct(*keys)).alias("key"),
                       F.to_json(F.struct(*rows.columns)).alias("value"))


# Metric state is one row per group and the map side has already combined
# rows by group, so a few state partitions serve any input volume.
STATE_PARTITIONS = 8


def _store_then_publish(changed: DataFrame, batch_id: int, metric: Metric, paths: MetricPaths,
                        publish: Callable[[DataFrame, str], None] | None) -> None:
    """Store a micro-batch's changed groups in the changelog, then publish what was stored."""
    _, changelog, topic = paths.of(metric)
    written = sinks.write_batch(changed, changelog, batch_id, metric.keys)
    stored = changed.sparkSession.read.schema(changed.schema).parquet(written)
    records = publishable(stored, metric.keys)
    sinks.publish_records(records, topic, batch_id)
    if publish:
        publish(records, metric.topic)


def start_metric(records: DataFrame, metric: Metric, paths: MetricPaths,
                 available_now: bool = False, processing_time: str | None = None,
                 query_name: str | None = None,
                 state_partitions: int = STATE_PARTITIONS,
                 publish: Callable[[DataFrame, str], None] | None = None) -> StreamingQuery:
    """Start one running metric; it resumes from its checkpoint if one exists.

    ``state_partitions`` is fixed by the first start of a checkpoint; a
    restart keeps the checkpoint's value.  ``publish(records, topic_name)`` also
    sends each micro-batch's records elsewhere, again when it is replayed.
    """
    agg = running_metric(records, metric)

    def store_then_publish(batch: DataFrame, batch_id: int) -> None:
        _store_then_publish(batch, batch_id, metric, paths, publish)

    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", paths.of(metric)[0])
              .foreachBatch(store_then_publish))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    settings = dict(NO_EMPTY_BATCHES, **{"spark.sql.shuffle.partitions": str(state_partitions)})
    with session_settings(records.sparkSession, settings):
        return writer.start()


def combined_metrics(records: DataFrame) -> DataFrame:
    """All three metrics as one aggregate, so that each record is parsed once.

    Every record counts for one group of each metric: ``topic`` names the metric,
    and the keys of the other two are NULL.  Measures that a metric does not
    publish are left out later.
    """
    fields = sorted({field for metric in METRICS.values() for field in metric.fields} | {WATERMARK_COLUMN})
    decoded = with_event_time(messages.decode_application_messages(records, fields, keep=[]))
    banded = metrics.with_experience_band(metrics.with_score_band(decoded))
    keys = {key: banded.schema[key].dataType for metric in METRICS.values() for key in metric.keys}
    groups = F.array(*(F.struct(F.lit(metric.topic).alias("topic"), *(
        (F.col(key) if key in metric.keys else F.lit(None).cast(kind)).alias(f"_{key}") for key, kind in keys.items()))
        for metric in METRICS.values()))
    listed = banded.select("id", "score", "experience_years", "age", F.inline(groups))
    named = listed.withColumnsRenamed({f"_{key}": key for key in keys})
    bands = [key for key in keys if key not in metrics.POSITION_KEYS]
    return metrics.applications_per_position(named, "topic", *bands)


def start_combined_metrics(records: DataFrame, paths: MetricPaths, available_now: bool = False,
                           processing_time: str | None = None, state_partitions: int = STATE_PARTITIONS,
                           publish: Callable[[DataFrame, str], None] | None = None) -> StreamingQuery:
    """Run all three metrics in one query; it resumes from its checkpoint if one exists.

    Changelogs, topics and ``publish`` are those of ``start_metric``.  A folder is
    used either by this query or by single ones.
    """
    def store_then_publish(batch: DataFrame, batch_id: int) -> None:
        changed = checkpoint(batch)
        for metric in METRICS.values():
            measures = metrics.POSITION_MEASURES if metric.keys == metrics.POSITION_KEYS else ["application_count"]
            _store_then_publish(changed.where(F.col("topic") == metric.topic).select(*metric.keys, *measures),
                                batch_id, metric, paths, publish)

    writer = (combined_metrics(records).writeStream.outputMode("update")
              .option("checkpointLocation", os.path.join(paths.root, "checkpoint"))
              .foreachBatch(store_then_publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    settings = dict(NO_EMPTY_BATCHES, **{"spark.sql.shuffle.partitions": str(state_partitions)})
    with session_settings(records.sparkSession, settings):
        return writer.start()


def latest_state(spark: SparkSession, metric: Metric, paths: MetricPaths,
                 schema: StructType) -> DataFrame:
    """Each group's latest emitted row: the metric's current value."""
    _, changelog, _ = paths.of(metric)
    log = sinks.read_batches(spark, changelog, schema, with_batch_id=True)
    measures = [c for c in schema.fieldNames() if c not in metric.keys]
    return reporting.latest_per_key(log, metric.keys, [sinks.BATCH_COLUMN], measures)


def latest_published(spark: SparkSession, metric: Metric, paths: MetricPaths) -> DataFrame:
    """Each group's latest published record, as (topic, key, value)."""
    _, _, topic = paths.of(metric)
    schema = StructType([StructField("key", StringType()), StructField("value", StringType())])
    log = sinks.read_batches(spark, topic, schema, with_batch_id=True)
    latest = reporting.latest_per_key(log, ["key"], [sinks.BATCH_COLUMN], ["value"])
    return latest.select(F.lit(metric.topic).alias("topic"), "key", "value")


def run_metrics_job(spark: SparkSession, records: Callable[[], DataFrame], paths: MetricPaths,
                    available_now: bool = True,
                    processing_time: str | None = None,
                    publish: Callable[[DataFrame, str], None] | None = None) -> list[StreamingQuery]:
    """Run all three metrics from one topic together; stop all when one fails.

    ``records`` builds a fresh stream of topic records for each query;
    ``publish`` is that of ``start_metric``.
    Returns the queries once all have ended; re-raises the first failure
    after stopping the others.
    """
    queries = [start_metric(records(), metric, paths, available_now, processing_time,
                            publish=publish)
               for metric in METRICS.values()]
    try:
        while True:
            failed = [q for q in queries if q.exception() is not None]
            if failed:
                raise failed[0].exception()
            running = [q for q in queries if q.isActive]
            if not running:
                break
            running[0].awaitTermination(timeout=1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return queries
