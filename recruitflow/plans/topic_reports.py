"""Queries over the application topic: decoding, metrics, checks and reports.

Each function takes a session and the folder holding the tables and
returns a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recruitflow.operators import applications as application_ops
from recruitflow.operators import messages, metrics, reporting, store
from recruitflow.sources.tables import read_table

RECORD_KEYS = ["partition", "offset", "timestamp"]


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "application_messages")


def decode_application_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record as typed application columns; malformed ones all-NULL."""
    return messages.decode_application_messages(_messages(spark, root))


def quarantine_malformed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records whose value is not a JSON object, copied unchanged."""
    return messages.quarantine_malformed_messages(_messages(spark, root))


def dedupe_application_messages(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of each distinct (key, value) message."""
    return messages.dedupe_application_messages(_messages(spark, root))


def _position_inputs(records: DataFrame) -> DataFrame:
    return messages.decode_application_messages(records, metrics.POSITION_INPUTS, keep=[])


def applications_per_position(spark: SparkSession, root: str) -> DataFrame:
    """Per position: mean score, mean experience, application count, mean age."""
    return metrics.applications_per_position(_position_inputs(_messages(spark, root)))


def applications_per_position_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Per-position metrics with each published message counted once.

    Copies share key and value, and the metrics read only the value, so the
    distinct (key, value) pairs are all that is needed: a hash aggregate
    without buffers, combined map-side, and each message parsed once.
    """
    distinct_messages = _messages(spark, root).select("key", "value").distinct()
    return metrics.applications_per_position(_position_inputs(distinct_messages))


def applications_per_score_range(spark: SparkSession, root: str) -> DataFrame:
    """Application records per ten-point score band."""
    decoded = messages.decode_application_messages(_messages(spark, root), ["id", "score"],
                                                   keep=[])
    return metrics.applications_per_score_range(decoded)


def applications_per_experience_years(spark: SparkSession, root: str) -> DataFrame:
    """Application records per two-year experience band."""
    decoded = messages.decode_application_messages(
        _messages(spark, root), ["id", "experience_years"], keep=[])
    return metrics.applications_per_experience_years(decoded)


def distinct_applicants_per_position(spark: SparkSession, root: str) -> DataFrame:
    """Per position: applications and distinct applying candidates."""
    decoded = messages.decode_application_messages(
        _messages(spark, root), ["id", "position_id", "position_name"], keep=[])
    return metrics.distinct_applicants_per_position(decoded)


def approx_distinct_applicants_per_position(spark: SparkSession, root: str) -> DataFrame:
    """Per position: applications and a sketch estimate of distinct candidates."""
    decoded = messages.decode_application_messages(
        _messages(spark, root), ["id", "position_id", "position_name"], keep=[])
    return metrics.approx_distinct_applicants_per_position(decoded)


def position_metrics_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Per-position metrics as of each day records arrived."""
    decoded = messages.decode_application_messages(
        _messages(spark, root), metrics.POSITION_INPUTS, keep=["timestamp"])
    return metrics.position_metrics_changelog(decoded)


def position_metrics_by_submission_day(spark: SparkSession, root: str) -> DataFrame:
    """Per-position metrics by UTC day of submission, late records in their own day."""
    decoded = messages.decode_application_messages(
        _messages(spark, root), metrics.POSITION_INPUTS + ["submitted_at"], keep=[])
    return metrics.position_metrics_by_submission_day(decoded)


def score_band_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Score-band counts as of each day records arrived."""
    decoded = messages.decode_application_messages(
        _messages(spark, root), ["id", "score"], keep=["timestamp"])
    return metrics.score_band_changelog(decoded)


def experience_band_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Experience-band counts as of each day records arrived."""
    decoded = messages.decode_application_messages(
        _messages(spark, root), ["id", "experience_years"], keep=["timestamp"])
    return metrics.experience_band_changelog(decoded)


def late_application_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records that reached the topic more than a minute after submission."""
    decoded = messages.decode_application_messages(
        _messages(spark, root), ["position_id", "submitted_at"], keep=RECORD_KEYS)
    return metrics.late_records(decoded)


def publish_latency_by_day(spark: SparkSession, root: str) -> DataFrame:
    """How long records took to reach the topic, per day of submission.

    Records, median, 95th percentile and maximum seconds, and how many
    exceeded the one-minute watermark delay.
    """
    decoded = messages.decode_application_messages(
        _messages(spark, root), ["submitted_at"], keep=["timestamp"])
    return metrics.publish_latency_by_day(decoded)


def check_application_references(spark: SparkSession, root: str) -> DataFrame:
    """Published records naming a candidate or position that does not exist."""
    decoded = messages.decode_application_messages(
        _messages(spark, root), ["id", "position_id"], keep=["partition", "offset"],
        flag="is_object")
    return application_ops.check_application_references(
        decoded.where("is_object"), read_table(spark, root, "candidate"),
        read_table(spark, root, "job_positions"))


def reconcile_store_and_topic(spark: SparkSession, root: str) -> DataFrame:
    """Stored applications never published, published ones never stored, and repeats."""
    decoded = messages.decode_application_messages(
        _messages(spark, root), ["application_id", "submitted_at"], keep=[])
    return store.reconcile_store_and_topic(read_table(spark, root, "application"), decoded)


def band_applications(spark: SparkSession, root: str) -> DataFrame:
    """Every stored application labelled with its score and experience bands."""
    return metrics.band_applications(read_table(spark, root, "application"))


def repeat_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Candidates with several stored applications."""
    return store.repeat_applicants(read_table(spark, root, "application"))


def candidate_activity(spark: SparkSession, root: str) -> DataFrame:
    """How often, for how many positions and how well each stored candidate applied."""
    return store.candidate_activity(read_table(spark, root, "candidate"),
                                    read_table(spark, root, "application"))


def position_metrics_from_store(spark: SparkSession, root: str) -> DataFrame:
    """Per-position metrics recomputed from the store, as after deletes."""
    return store.position_metrics_from_store(read_table(spark, root, "application"),
                                             read_table(spark, root, "candidate"),
                                             read_table(spark, root, "job_positions"))


def encode_application_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stored applications rendered as application topic records."""
    return store.encode_applications(read_table(spark, root, "application"),
                                     read_table(spark, root, "candidate"),
                                     read_table(spark, root, "job_positions"))


def check_published_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Each metric group's latest published count beside a recount of the application topic."""
    decoded = messages.decode_application_messages(
        _messages(spark, root), ["id", "position_id", "score", "experience_years"], keep=[])
    updates = messages.decode_metric_updates(read_table(spark, root, "metric_updates")).where("parsed")
    return reporting.published_differences(updates, metrics.counts_by_topic(decoded))
