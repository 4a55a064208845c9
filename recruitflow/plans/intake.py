"""Intake queries and jobs: profile answers to candidates, submissions to applications.

The ``run_*`` jobs append accepted rows to the store, publish them, and
quarantine rejects with their reason.  The intake queries run the same steps
in a fresh work folder; the reject queries only list rejects.  Jobs are
idempotent: each write is committed once per batch (a replay writes
nothing), and the store's keys keep a rerun from adding a row twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.operators import applications, messages, profiles
from recruitflow.schemas import CANDIDATE_FIELDS, INTAKE_APPLICATION
from recruitflow.sources import sinks
from recruitflow.sources.tables import read_table
from recruitflow.session import checkpoint, fresh_folder


def moment(now: datetime | None) -> Column:
    """The run's fixed 'now', by default taken once on the driver at plan time."""
    moment = now or datetime.now(timezone.utc).replace(microsecond=0)
    return F.lit(moment).cast("timestamp")


def flatten_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Usable profile answers flattened to the eleven candidate fields."""
    return profiles.flatten_profiles(read_table(spark, root, "profile_responses"))


def check_candidate_domains(spark: SparkSession, root: str) -> DataFrame:
    """Every column rule each flattened profile breaks."""
    return profiles.check_candidate_domains(read_table(spark, root, "profile_responses"))


def check_candidate_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed profiles whose id or e-mail is already taken."""
    return profiles.check_candidate_uniqueness(read_table(spark, root, "candidate"),
                                               read_table(spark, root, "profile_responses"))


def _judged_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.judge_profiles(read_table(spark, root, "candidate"),
                                   read_table(spark, root, "profile_responses"))


def candidate_intake(spark: SparkSession, root: str) -> DataFrame:
    """New candidates that intake accepts from the profile answers.

    Runs the whole job in a fresh work folder: rejects are quarantined, and the
    returned rows are those stored and published.
    """
    to = fresh_folder(spark, "candidate-intake")
    return run_candidate_intake(
        spark, read_table(spark, root, "profile_responses"), read_table(spark, root, "candidate"),
        f"{to}/candidate", f"{to}/candidates_topic", f"{to}/quarantine", batch_id=0)


def candidate_intake_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Profile answers that yield no new candidate, each with its reason."""
    return profiles.rejected_responses(_judged_profiles(spark, root))


def run_candidate_intake(spark: SparkSession, responses: DataFrame, candidates: DataFrame,
                         store_path: str, topic_path: str, quarantine_path: str,
                         batch_id: int, outlets: sinks.Outlets = sinks.Outlets()) -> DataFrame:
    """Judge answers, then append, publish and quarantine; returns the appended rows.

    ``candidates`` is the current store, with or without this job's earlier
    appends of the same batch.  The judgement is checkpointed so that all writes
    share one computation and one lineage.  Published records are read back from
    what was stored, so only stored rows are ever published, and batches that an
    earlier run stored but did not publish are published now.
    """
    known = _without_own_rows(spark, candidates, store_path, batch_id)
    judged = checkpoint(profiles.judge_profiles(known, responses))
    written = sinks.write_batch(profiles.accepted_candidates(judged), store_path, batch_id, ["id"])
    rejects = profiles.rejected_responses(judged)
    sinks.write_batch(rejects, quarantine_path, batch_id, ["response_id"])
    publish_stored_candidates(spark, store_path, topic_path, outlets)
    return spark.read.schema(CANDIDATE_FIELDS).parquet(written)


def _without_own_rows(spark: SparkSession, candidates: DataFrame, store_path: str, batch_id: int) -> DataFrame:
    """The store as it was before this batch, so that a repeated run judges alike."""
    own = sinks.committed_attempts(spark, store_path, str(int(batch_id))).get(int(batch_id))
    if own is None:
        return candidates
    return candidates.join(spark.read.schema(CANDIDATE_FIELDS).parquet(own).select("id"), "id", "left_anti")


def publish_stored_candidates(spark: SparkSession, store_path: str, topic_path: str,
                              outlets: sinks.Outlets = sinks.Outlets()) -> None:
    """Publish every stored batch that the topic does not have, keyed by candidate id.

    The topic's own batch is written last, so a run that stops at an outlet sends
    the batch there again.
    """
    published = sinks.committed_attempts(spark, topic_path)
    for batch_id, folder in sorted(sinks.committed_attempts(spark, store_path).items()):
        if batch_id in published:
            continue
        stored = spark.read.schema(CANDIDATE_FIELDS).parquet(folder)
        options = dict(messages.MESSAGE_JSON_OPTIONS, ignoreNullFields="false")
        records = stored.select(F.col("id").alias("key"),
                                F.to_json(F.struct(*stored.columns), options).alias("value"))
        outlets.send(stored, records)
        sinks.publish_records(records, topic_path, batch_id)


def candidate_store(spark: SparkSession, root: str, appended_path: str) -> DataFrame:
    """The current candidate store: the table under ``root`` plus intake's committed appends."""
    base = read_table(spark, root, "candidate")
    return base.unionByName(sinks.read_batches(spark, appended_path, CANDIDATE_FIELDS))


def score_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct submission scored from age, experience and noise."""
    return applications.score_submissions(read_table(spark, root, "submissions"))


def build_applications(spark: SparkSession, root: str) -> DataFrame:
    """The full application message of each submission."""
    return applications.build_applications(read_table(spark, root, "submissions"),
                                           read_table(spark, root, "job_positions"))


def _judged_submissions(spark: SparkSession, root: str, now: datetime | None) -> DataFrame:
    return applications.judge_submissions(read_table(spark, root, "submissions"),
                                          read_table(spark, root, "candidate"),
                                          read_table(spark, root, "job_positions"), moment(now))


def application_intake(spark: SparkSession, root: str,
                       now: datetime | None = None) -> DataFrame:
    """Applications that intake accepts from the submissions.

    Runs the whole job in a fresh work folder: rejects are quarantined, and the
    returned rows are those stored and published.
    """
    to = fresh_folder(spark, "application-intake")
    return store_and_publish_applications(
        spark, checkpoint(_judged_submissions(spark, root, now)),
        spark.createDataFrame([], "id bigint"), f"{to}/application", f"{to}/applications_topic",
        f"{to}/quarantine", batch_id=0)


def application_intake_rejects(spark: SparkSession, root: str,
                               now: datetime | None = None) -> DataFrame:
    """Submissions that do not become applications, each with its reason."""
    return applications.rejected_submissions(_judged_submissions(spark, root, now))


def application_funnel_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Intake health per UTC day of submission: received, accepted, rejected by reason."""
    return applications.intake_funnel_by_day(_judged_submissions(spark, root, None))


def store_and_publish_applications(spark: SparkSession, judged: DataFrame, existing: DataFrame,
                                   store_path: str, topic_path: str, quarantine_path: str,
                                   batch_id: int,
                                   outlets: sinks.Outlets = sinks.Outlets()) -> DataFrame:
    """Append new accepted applications, publish what was stored, quarantine rejects.

    ``existing`` holds the stored applications; an application whose id is
    already stored is not appended again.  Messages are built from the rows
    read back from this batch's store folder, so a failed store publishes
    nothing, and a replayed batch finds its writes committed and adds nothing.
    """
    accepted = applications.accepted_applications(judged)
    written = sinks.append_new(accepted, existing.select(F.col("id").alias("application_id")),
                               "application_id", store_path, batch_id)
    sinks.write_batch(applications.rejected_submissions(judged), quarantine_path, batch_id, ["seq"])
    stored = spark.read.schema(INTAKE_APPLICATION).parquet(written)
    records = messages.application_message_value(stored.select("application_id").join(
        applications.application_messages_of(judged), "application_id"))
    sinks.publish_records(records, topic_path, batch_id)
    outlets.send(stored, records.select("key", "value"))
    return stored


def run_application_intake(spark: SparkSession, submissions: DataFrame, candidates: DataFrame,
                           positions: DataFrame, existing: DataFrame, store_path: str,
                           topic_path: str, quarantine_path: str, batch_id: int,
                           now: datetime | None = None,
                           outlets: sinks.Outlets = sinks.Outlets()) -> DataFrame:
    """Batch application intake with its side effects; returns the appended rows."""
    judged = checkpoint(applications.judge_submissions(submissions, candidates, positions,
                                                       moment(now)))
    return store_and_publish_applications(spark, judged, existing, store_path, topic_path,
                                          quarantine_path, batch_id, outlets)


def stored_applications(spark: SparkSession, store_path: str) -> DataFrame:
    """Applications appended by intake jobs."""
    return sinks.read_batches(spark, store_path, INTAKE_APPLICATION)
