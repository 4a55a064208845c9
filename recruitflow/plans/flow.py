"""The whole flow as one job: profile answers to candidates, submissions to applications, then metrics."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recruitflow.operators import applications as application_ops
from recruitflow.operators import metrics, store
from recruitflow.operators.joins import require_rows
from recruitflow.plans import intake
from recruitflow.schemas import APPLICATION, CANDIDATE_FIELDS, INTAKE_APPLICATION
from recruitflow.session import checkpoint, fresh_folder
from recruitflow.sources import sinks
from recruitflow.sources.tables import read_table
from recruitflow.streaming.metrics import publishable

ALLOCATED_IDS = "seq bigint, application_id bigint"


@dataclass(frozen=True)
class FlowPaths:
    """Where the flow appends rows, publishes records and quarantines rejects."""
    root: str

    def of(self, name: str) -> str:
        return os.path.join(self.root, name)


def _appended(spark: SparkSession, path: str, schema: StructType, last_batch: int) -> DataFrame:
    rows = sinks.read_batches(spark, path, schema, with_batch_id=True)
    return rows.where(F.col(sinks.BATCH_COLUMN) <= last_batch).drop(sinks.BATCH_COLUMN)


def grown_candidates(spark: SparkSession, candidates: DataFrame, paths: FlowPaths, last_batch: int) -> DataFrame:
    """The base table plus what runs up to ``last_batch`` appended."""
    return candidates.unionByName(_appended(spark, paths.of("candidate"), CANDIDATE_FIELDS, last_batch))


def grown_applications(spark: SparkSession, applications: DataFrame, paths: FlowPaths, last_batch: int) -> DataFrame:
    new = _appended(spark, paths.of("application"), INTAKE_APPLICATION, last_batch)
    columns = APPLICATION.fieldNames()
    return applications.select(*columns).unionByName(
        new.withColumnRenamed("application_id", "id").select(*columns))


def run_intake_to_metrics(spark: SparkSession, responses: DataFrame, submissions: DataFrame,
                          candidates: DataFrame, applications: DataFrame, positions: DataFrame,
                          paths: FlowPaths, batch_id: int, now: datetime | None = None,
                          candidate_outlets: sinks.Outlets = sinks.Outlets(),
                          application_outlets: sinks.Outlets = sinks.Outlets(),
                          publish_metrics: Callable[[DataFrame, str], None] | None = None) -> DataFrame:
    """Take in new candidates, then new applications, then publish and return the position metrics.

    ``candidates`` and ``applications`` are the base tables; what earlier runs
    appended under ``paths`` is added here.  Each submission is stored once:
    the ids given to accepted ones are kept, and later runs leave those out.  A
    repeated or resumed run of a batch finds its writes committed.  Fails before
    any work if there are no positions.
    """
    require_rows(positions, "the position table")
    intake.run_candidate_intake(
        spark, responses, grown_candidates(spark, candidates, paths, batch_id - 1), paths.of("candidate"),
        paths.of("candidates_topic"), paths.of("rejected_responses"), batch_id, candidate_outlets)
    people = grown_candidates(spark, candidates, paths, batch_id)

    kept = sinks.read_batches(spark, paths.of("application_ids"), ALLOCATED_IDS, with_batch_id=True)
    earlier = kept.where(F.col(sinks.BATCH_COLUMN) != batch_id)
    judged = checkpoint(application_ops.judge_submissions(
        submissions.join(earlier.select("seq"), "seq", "left_anti"), people, positions, intake.moment(now)))
    used = applications.select("id").unionByName(earlier.select(F.col("application_id").alias("id")))
    ids = sinks.write_batch(application_ops.with_free_ids(judged.where("reason IS NULL"), used),
                            paths.of("application_ids"), batch_id, ["seq"])
    judged = judged.drop("application_id").join(
        spark.read.schema(ALLOCATED_IDS).parquet(ids), "seq", "left")
    added = intake.store_and_publish_applications(
        spark, judged, spark.createDataFrame([], "id bigint"), paths.of("application"),
        paths.of("applications_topic"), paths.of("rejected_submissions"), batch_id, application_outlets)

    stored = grown_applications(spark, applications, paths, batch_id)
    per_position = checkpoint(store.position_metrics_from_store(stored, people, positions))
    for topic, keys, rows in (
            ("applications_per_position", metrics.POSITION_KEYS, per_position),
            ("applications_per_score_range", ["score_range"], metrics.applications_per_score_range(stored)),
            ("applications_per_experience_years", ["experience_years_range"],
             metrics.applications_per_experience_years(stored))):
        records = publishable(rows, keys)
        if publish_metrics:
            publish_metrics(records, topic)
        sinks.publish_records(records, paths.of(topic), batch_id)
    new = added.groupBy(F.col("position_id").alias("_position")).agg(F.count("*").alias("_new"))
    return per_position.join(new, F.col("position_id").eqNullSafe(F.col("_position")), "left").select(
        *per_position.columns, F.coalesce("_new", F.lit(0)).alias("new_applications"))


def intake_to_metrics(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Position metrics after one run of the whole flow over the tables, in a fresh work folder."""
    tables = (read_table(spark, root, name) for name in (
        "profile_responses", "submissions", "candidate", "application", "job_positions"))
    return run_intake_to_metrics(spark, *tables, FlowPaths(fresh_folder(spark, "intake-to-metrics")), 0, now)
