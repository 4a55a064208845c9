"""Application and candidate intake as streaming queries, and periodic overview snapshots.

Submissions are read as a stream with a declared schema.  Redeliveries are
removed across micro-batches by streaming deduplication on ``seq`` (its
state lives in the checkpoint), and each micro-batch is judged against the
candidate store and the position list as they stand.  In ``foreachBatch``
the accepted rows are stored first, then the stored rows are published and
the rejects quarantined, each write in the micro-batch's own folder.  A
micro-batch replayed after a failure finds its writes committed and adds
nothing, and a
restart resumes from the checkpoint, so every submission is stored and
published exactly once whatever the micro-batch boundaries.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recruitflow.operators import applications, profiles
from recruitflow.operators.joins import require_rows
from recruitflow.plans import intake
from recruitflow.operators.messages import MESSAGE_JSON_OPTIONS
from recruitflow.schemas import CANDIDATE_COLUMNS, CANDIDATE_FIELDS, OVERVIEW_SNAPSHOT
from recruitflow.session import checkpoint, session_settings
from recruitflow.sources import sinks
from recruitflow.streaming.metrics import NO_EMPTY_BATCHES


@dataclass(frozen=True)
class IntakePaths:
    """Checkpoint, store, topic and quarantine folders of one intake stream."""
    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def store(self) -> str:
        return os.path.join(self.root, "application")

    @property
    def topic(self) -> str:
        return os.path.join(self.root, "applications_topic")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")


def start_application_intake(submissions: DataFrame, candidates: DataFrame,
                             positions: DataFrame, paths: IntakePaths, now: datetime,
                             available_now: bool = False,
                             processing_time: str | None = None,
                             state_partitions: int | None = None,
                             outlets: sinks.Outlets = sinks.Outlets()) -> StreamingQuery:
    """Start (or resume) the intake stream; ``now`` fills missing submission times.

    The deduplication state holds one key per submission, so it grows with
    the input; ``state_partitions`` (default: the session's shuffle
    partitions) is fixed by the first start of a checkpoint.
    """
    require_rows(positions, "the position table")
    spark = submissions.sparkSession
    now_col = F.lit(now).cast("timestamp")
    fresh = submissions.dropDuplicates(["seq"])
    nothing_stored = spark.createDataFrame([], "id bigint")

    def store_then_publish(batch: DataFrame, batch_id: int) -> None:
        # Stored, quarantined and published rows all come from one judgement,
        # computed once per micro-batch.
        decoded = checkpoint(applications.decode_submissions(batch))
        named = applications.named_candidates(decoded, candidates)
        judged = checkpoint(applications.judge_decoded(decoded, named, positions, now_col))
        intake.store_and_publish_applications(
            spark, judged, nothing_stored, paths.store, paths.topic, paths.quarantine, batch_id,
            outlets)

    writer = (fresh.writeStream.outputMode("append")
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(store_then_publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    settings = dict(NO_EMPTY_BATCHES)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with session_settings(spark, settings):
        return writer.start()


@dataclass(frozen=True)
class CandidatePaths:
    """Checkpoint, store, topic and quarantine folders of a candidate intake stream."""
    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def store(self) -> str:
        return os.path.join(self.root, "candidate")

    @property
    def topic(self) -> str:
        return os.path.join(self.root, "candidates_topic")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")


def start_candidate_intake(responses: DataFrame, candidates: DataFrame, paths: CandidatePaths,
                           available_now: bool = False,
                           processing_time: str | None = None,
                           state_partitions: int | None = None,
                           outlets: sinks.Outlets = sinks.Outlets()) -> StreamingQuery:
    """Start (or resume) candidate intake over profile answers as they arrive.

    Each micro-batch is judged like the batch intake against the stored
    candidates and the claims of earlier micro-batches: the id and e-mail of
    every well-formed answer, accepted or not.  Claims are keyed state in the
    checkpoint, so a micro-batch reads the state of its own keys and never the
    history.  ``state_partitions`` is fixed by the first start.  Within a
    micro-batch, earlier means earlier (fetched_at, response_id); across
    micro-batches, earlier means arrived first.  A replayed micro-batch sees the
    state before it, so it never rejects its own rows.
    """
    spark = responses.sparkSession
    arriving = profiles.with_first_claims(responses)

    def judge_then_write(batch: DataFrame, batch_id: int) -> None:
        judged = checkpoint(profiles.judge_arrivals(candidates, checkpoint(batch)))
        written = sinks.write_batch(profiles.accepted_candidates(judged), paths.store, batch_id,
                                    ["id"])
        sinks.write_batch(profiles.rejected_responses(judged), paths.quarantine, batch_id,
                          ["response_id"])
        stored = spark.read.schema(CANDIDATE_FIELDS).parquet(written)
        options = dict(MESSAGE_JSON_OPTIONS, ignoreNullFields="false")
        records = stored.select(F.col("id").alias("key"),
                                F.to_json(F.struct(*CANDIDATE_COLUMNS), options).alias("value"))
        sinks.publish_records(records, paths.topic, batch_id)
        outlets.send(stored, records)

    writer = (arriving.writeStream.outputMode("append")
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(judge_then_write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    settings = dict(NO_EMPTY_BATCHES)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with session_settings(spark, settings):
        return writer.start()


def snapshot_now(spark: SparkSession, totals: DataFrame, history_path: str,
                 now: datetime | None = None) -> DataFrame:
    """Append one dated row of overview totals to the snapshot history.

    The row's batch is keyed by the snapshot's full time, so running the same
    snapshot twice keeps the first row instead of adding a copy.
    """
    moment = now or datetime.now(timezone.utc)
    row = totals.select(F.lit(moment).cast("timestamp").alias("taken_at"), "*")
    sinks.write_batch(row, history_path, round(moment.timestamp() * 1_000_000), ["taken_at"])
    return sinks.read_batches(spark, history_path, OVERVIEW_SNAPSHOT)


def start_snapshots(spark: SparkSession, totals: DataFrame, history_path: str,
                    checkpoint: str, interval_seconds: int = 10) -> StreamingQuery:
    """Take a snapshot every ``interval_seconds`` (1-60, default 10) until stopped.

    A one-row-per-tick rate stream drives a ``foreachBatch`` that recounts
    the store; the trigger interval is the refresh interval.
    """
    if not 1 <= interval_seconds <= 60:
        raise ValueError("the snapshot interval must be 1 to 60 seconds")
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def take(_: DataFrame, __: int) -> None:
        snapshot_now(spark, totals, history_path)

    return (ticks.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(take).trigger(processingTime=f"{interval_seconds} seconds").start())
