"""Streaming jobs run to completion over a table read as a stream.

Each function starts its query over ``<root>/<table>.parquet`` with an
available-now trigger, in a fresh folder under the session's checkpoint
root, waits for it to drain the input and returns the final result: the
latest emitted row per group, or the stored rows.  Against a live topic the
same jobs run with a processing-time trigger instead.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from recruitflow.plans.intake import stored_applications
from recruitflow.schemas import CANDIDATE_FIELDS
from recruitflow.session import fresh_folder
from recruitflow.sources.sinks import read_batches
from recruitflow.sources.tables import read_table, read_table_stream, table_bytes
from recruitflow.streaming import intake as intake_stream
from recruitflow.streaming import metrics as metric_stream


# Input bytes per partition of the intake stream's deduplication state, which keeps
# only one number per submission: a few hundred MB of state a partition.
STATE_BYTES_PER_PARTITION = 16 * 1024 ** 3
# The same for candidate intake, which keeps the id and e-mail of every profile answer.
CLAIM_BYTES_PER_PARTITION = 256 * 1024 ** 2


def state_partitions_for(input_bytes: int, smallest: int = 8,
                         partition_bytes: int = STATE_BYTES_PER_PARTITION) -> int:
    """State partitions for an input of ``input_bytes``: one per ``partition_bytes``, and a few at least."""
    return max(smallest, -(-input_bytes // partition_bytes))


def _metric_result(spark: SparkSession, root: str, name: str) -> DataFrame:
    metric = metric_stream.METRICS[name]
    paths = metric_stream.MetricPaths(fresh_folder(spark, name))
    records = read_table_stream(spark, root, "application_messages")
    schema = metric_stream.running_metric(records, metric).schema
    query = metric_stream.start_metric(records, metric, paths, available_now=True)
    query.awaitTermination()
    return metric_stream.latest_state(spark, metric, paths, schema)


def position_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running per-position metrics over the application topic; final state."""
    return _metric_result(spark, root, "applications_per_position")


def score_band_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running per-score-band counts over the application topic; final state."""
    return _metric_result(spark, root, "applications_per_score_range")


def experience_band_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running per-experience-band counts over the application topic; final state."""
    return _metric_result(spark, root, "applications_per_experience_years")


def application_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """The three running metrics run together, from one parse; the latest published record per group.

    Returns (topic, key, value) rows: what a dashboard reading the three
    changelog topics would consider current.
    """
    paths = metric_stream.MetricPaths(fresh_folder(spark, "application-metrics"))
    metric_stream.start_combined_metrics(
        read_table_stream(spark, root, "application_messages"), paths, available_now=True).awaitTermination()
    results = [metric_stream.latest_published(spark, metric, paths)
               for metric in metric_stream.METRICS.values()]
    return results[0].unionByName(results[1]).unionByName(results[2])


def application_intake_stream(spark: SparkSession, root: str,
                              now: datetime | None = None) -> DataFrame:
    """Application intake run as a stream over the submissions; the stored rows."""
    moment = now or datetime.now(timezone.utc).replace(microsecond=0)
    paths = intake_stream.IntakePaths(fresh_folder(spark, "application-intake"))
    query = intake_stream.start_application_intake(
        read_table_stream(spark, root, "submissions"), read_table(spark, root, "candidate"),
        read_table(spark, root, "job_positions"), paths, moment, available_now=True,
        state_partitions=state_partitions_for(table_bytes(spark, root, "submissions")))
    query.awaitTermination()
    return stored_applications(spark, paths.store)


def candidate_intake_stream(spark: SparkSession, root: str) -> DataFrame:
    """Candidate intake run as a stream over the profile answers; the stored candidates."""
    paths = intake_stream.CandidatePaths(fresh_folder(spark, "candidate-intake"))
    query = intake_stream.start_candidate_intake(
        read_table_stream(spark, root, "profile_responses"), read_table(spark, root, "candidate"),
        paths, available_now=True,
        state_partitions=state_partitions_for(table_bytes(spark, root, "profile_responses"),
                                              partition_bytes=CLAIM_BYTES_PER_PARTITION))
    query.awaitTermination()
    return read_batches(spark, paths.store, CANDIDATE_FIELDS)
