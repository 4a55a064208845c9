"""Jobs that keep the stored tables and the application topic right, and reports from the store.

Updated tables are written as new snapshots, as deletes are: readers move to the
new folder once the write has committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.operators import audit, messages, store, updates
from recruitflow.schemas import CANDIDATE_COLUMNS
from recruitflow.session import checkpoint, fresh_folder
from recruitflow.sources import sinks
from recruitflow.sources.tables import read_table

RECORDS = "key string, value string"


def run_update_candidates(spark: SparkSession, responses: DataFrame, candidates: DataFrame,
                          new_table: str, quarantine_path: str, batch_id: int = 0) -> DataFrame:
    """Write the candidate table with all updates to ``new_table``; returns the changed rows.

    Answers refused for their e-mail are quarantined.
    """
    answers = checkpoint(updates.latest_answers(candidates, responses))
    sinks.write_batch(answers.where("refused").select("response_id", "id", "email"), quarantine_path, batch_id,
                      ["response_id"])
    merged = checkpoint(updates.updated_candidates(candidates, answers))
    merged.select(*CANDIDATE_COLUMNS).write.mode("errorifexists").parquet(new_table)
    return merged.where("changed").select(*CANDIDATE_COLUMNS)


def update_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidates whose stored data later profile answers change, after the change.

    Runs the whole job in a fresh work folder.
    """
    to = fresh_folder(spark, "update-candidates")
    return run_update_candidates(spark, read_table(spark, root, "profile_responses"),
                                 read_table(spark, root, "candidate"), f"{to}/candidate.parquet", f"{to}/quarantine")


def run_publish_missing(spark: SparkSession, applications: DataFrame, candidates: DataFrame,
                        positions: DataFrame, records: DataFrame, topic_path: str, batch_id: int,
                        outlets: sinks.Outlets = sinks.Outlets()) -> DataFrame:
    """Publish stored applications that neither ``records`` nor earlier repairs hold; returns them.

    The topic itself shows what is left to publish: a second run publishes nothing,
    and a repeated batch finds its records written.
    """
    repairs = sinks.read_batches(spark, topic_path, RECORDS, with_batch_id=True).where(
        F.col(sinks.BATCH_COLUMN) != batch_id)
    topic = records.select("value").unionByName(repairs.select("value"))
    decoded = messages.decode_application_messages(topic, ["application_id", "submitted_at"], keep=[])
    lost = checkpoint(store.unpublished_applications(applications, candidates, positions, decoded))
    outlets.send(lost, lost.select("key", "value"))
    sinks.publish_records(lost, topic_path, batch_id)
    return lost


def publish_missing_applications(spark: SparkSession, root: str) -> DataFrame:
    """Messages of stored applications that the topic lost, published in a fresh work folder."""
    tables = (read_table(spark, root, name) for name in (
        "application", "candidate", "job_positions", "application_messages"))
    return run_publish_missing(spark, *tables, f"{fresh_folder(spark, 'publish-missing')}/topic", 0)


def position_shortlist(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` best-scored applicants of every position, with contact data for invitations."""
    return store.position_shortlist(read_table(spark, root, "application"), read_table(spark, root, "candidate"),
                                    read_table(spark, root, "job_positions"), k)


def audit_store(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of the store break each declared rule."""
    return audit.audit_store(read_table(spark, root, "candidate"), read_table(spark, root, "job_positions"),
                             read_table(spark, root, "application"))
