"""Streams equal their batch queries, across micro-batches and restarts.

The test splits a table into several Parquet files in a folder that plays
the topic.  A stream runs over the first files, stops, and is restarted
from its checkpoint after the rest arrive; one file is read per
micro-batch.
"""

from __future__ import annotations

import json
import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recruitflow.operators import messages
from recruitflow.plans import intake, topic_reports
from recruitflow.sources.sinks import committed_attempts, read_batches
from recruitflow.sources.tables import read_table, read_table_stream
from recruitflow.streaming import intake as intake_stream
from recruitflow.streaming import metrics as metric_stream
from tests.compare import same_rows, spark_rows
from tests.conftest import tables


def _split(source: str, target_root: str, name: str, parts: int, extra: pa.Table | None = None):
    """Write ``source`` as ``parts`` files; returns a function adding files first..last."""
    table = pq.read_table(source)
    folder = os.path.join(target_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    pieces = [table.slice(i * size, size) for i in range(parts)]
    if extra is not None:
        pieces.append(extra)

    def add(first: int, last: int) -> None:
        for i in range(first, min(last, len(pieces))):
            pq.write_table(pieces[i], os.path.join(folder, f"part-{i:03d}.parquet"))
    return add, len(pieces)


QUARANTINE = "seq bigint, reason string"
RECORDS = "key string, value string"

BATCH = {
    "applications_per_position": topic_reports.applications_per_position,
    "applications_per_score_range": topic_reports.applications_per_score_range,
    "applications_per_experience_years": topic_reports.applications_per_experience_years,
}


@pytest.mark.parametrize("name", sorted(metric_stream.METRICS))
def test_running_metric_equals_batch_across_restart(spark, scratch_dir, name):
    source = tables("sf0.01")
    add, count = _split(os.path.join(source, "application_messages.parquet"), scratch_dir,
                        "application_messages", 5)
    metric = metric_stream.METRICS[name]
    paths = metric_stream.MetricPaths(os.path.join(scratch_dir, "metrics"))

    def run():
        records = read_table_stream(spark, scratch_dir, "application_messages",
                                    max_files_per_trigger=1)
        metric_stream.start_metric(records, metric, paths, available_now=True).awaitTermination()
        return metric_stream.running_metric(records, metric).schema

    add(0, 2)
    run()
    add(2, count)
    schema = run()
    result = metric_stream.latest_state(spark, metric, paths, schema)
    expected = BATCH[name](spark, source)
    assert same_rows(spark_rows(result.select(*expected.columns)), spark_rows(expected)) is None
    batches = committed_attempts(spark, paths.of(metric)[1])
    assert sorted(batches) == list(range(count))


def test_intake_stream_equals_batch_with_redelivery_and_restart(spark, scratch_dir):
    source = tables("sf0.01")
    submissions = pq.read_table(os.path.join(source, "submissions.parquet"))
    # Redeliver the first 40 submissions once more, in a late micro-batch.
    add, count = _split(os.path.join(source, "submissions.parquet"), scratch_dir,
                        "submissions", 4, extra=submissions.slice(0, 40))
    now = datetime(2024, 7, 2, 0, 0, 0)
    paths = intake_stream.IntakePaths(os.path.join(scratch_dir, "intake"))
    candidates = read_table(spark, source, "candidate")
    positions = read_table(spark, source, "job_positions")

    def run():
        stream = read_table_stream(spark, scratch_dir, "submissions", max_files_per_trigger=1)
        intake_stream.start_application_intake(stream, candidates, positions, paths, now,
                                               available_now=True).awaitTermination()

    add(0, 2)
    run()
    add(2, count)
    run()
    stored = intake.stored_applications(spark, paths.store)
    expected = intake.application_intake(spark, source, now)
    assert stored.count() == stored.select("application_id").distinct().count()
    assert same_rows(spark_rows(stored), spark_rows(expected)) is None
    quarantined = read_batches(spark, paths.quarantine, QUARANTINE)
    assert same_rows(spark_rows(quarantined),
                     spark_rows(intake.application_intake_rejects(spark, source, now))) is None
    published = read_batches(spark, paths.topic, RECORDS)
    decoded = messages.decode_application_messages(
        published, ["application_id", "candidate_id"], keep=["key"])
    assert decoded.count() == stored.count()
    assert decoded.where("key = candidate_id").count() == stored.count()
    assert same_rows(spark_rows(decoded.select("application_id")),
                     spark_rows(stored.select("application_id"))) is None


def test_metrics_job_runs_all_three(spark, scratch_dir):
    source = tables("sf0.001")
    paths = metric_stream.MetricPaths(os.path.join(scratch_dir, "job"))
    sent = {}
    queries = metric_stream.run_metrics_job(
        spark, lambda: read_table_stream(spark, source, "application_messages"), paths,
        publish=lambda records, topic: sent.update({topic: records.count()}))
    assert sent == {topic: BATCH[topic](spark, source).count() for topic in metric_stream.METRICS}
    assert len(queries) == 3 and not any(q.isActive for q in queries)
    for metric in metric_stream.METRICS.values():
        published = metric_stream.latest_published(spark, metric, paths)
        assert published.count() == BATCH[metric.topic](spark, source).count()
    # The NULL band's record leaves its NULL key out of the JSON.
    values = {r.value for r in metric_stream.latest_published(
        spark, metric_stream.METRICS["applications_per_score_range"], paths).collect()}
    assert any(v.startswith('{"application_count":') for v in values)
    assert all("null" not in v for v in values)


def test_combined_metrics_equal_batch_across_restart(spark, scratch_dir):
    source = tables("sf0.01")
    add, count = _split(os.path.join(source, "application_messages.parquet"), scratch_dir,
                        "application_messages", 4)
    paths = metric_stream.MetricPaths(os.path.join(scratch_dir, "metrics"))
    for first, last in ((0, 2), (2, count)):
        add(first, last)
        records = read_table_stream(spark, scratch_dir, "application_messages", max_files_per_trigger=1)
        metric_stream.start_combined_metrics(records, paths, available_now=True).awaitTermination()
    plan = metric_stream.combined_metrics(read_table(spark, source, "application_messages"))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    for metric in metric_stream.METRICS.values():
        expected = BATCH[metric.topic](spark, source)
        result = metric_stream.latest_state(spark, metric, paths, expected.schema)
        assert same_rows(spark_rows(result.select(*expected.columns)), spark_rows(expected)) is None


def test_micro_batch_does_not_shuffle_the_candidate_table(spark):
    from recruitflow.operators import applications
    source = tables("sf0.01")
    candidates = read_table(spark, source, "candidate")
    decoded = applications.decode_submissions(read_table(spark, source, "submissions").where("seq < 50"))
    named = applications.named_candidates(decoded, candidates)
    plan = named._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert 0 < named.count() <= 50


def test_watermark_drops_nothing(spark, scratch_dir):
    # Made-up records: one submitted a day after the others, one days late,
    # and one without a submission time; all must be counted.
    values = [
        ('{"id": "a", "position_id": 1, "score": 40, "submitted_at": "2024-05-02T00:00:00Z"}',),
        ('{"id": "b", "position_id": 1, "score": 50, "submitted_at": "2024-05-01T00:00:00Z"}',),
        ('{"id": "c", "position_id": 1, "score": 60}',),
    ]
    folder = os.path.join(scratch_dir, "application_messages.parquet")
    os.makedirs(folder)
    for i, (value,) in enumerate(values):
        pq.write_table(pa.table({"partition": pa.array([0], pa.int32()),
                                 "offset": pa.array([i], pa.int64()),
                                 "key": [value[8:9]], "value": [value],
                                 "timestamp": pa.array([datetime(2024, 5, 3)],
                                                       pa.timestamp("us", tz="UTC"))}),
                       os.path.join(folder, f"part-{i}.parquet"))
    metric = metric_stream.METRICS["applications_per_position"]
    paths = metric_stream.MetricPaths(os.path.join(scratch_dir, "wm"))
    records = read_table_stream(spark, scratch_dir, "application_messages",
                                max_files_per_trigger=1)
    metric_stream.start_metric(records, metric, paths, available_now=True).awaitTermination()
    state = metric_stream.latest_state(spark, metric, paths,
                                       metric_stream.running_metric(records, metric).schema)
    row = state.collect()[0]
    assert row["application_count"] == 3 and row["total_score"] == 50.0


def test_decoded_topic_table_feeds_the_metrics(spark, scratch_dir):
    from recruitflow.operators import metrics
    from recruitflow.streaming.decoded_topic import read_decoded_topic, start_decoded_topic
    source = tables("sf0.01")
    add, count = _split(os.path.join(source, "application_messages.parquet"), scratch_dir,
                        "application_messages", 3)
    table = os.path.join(scratch_dir, "decoded")
    checkpoint = os.path.join(scratch_dir, "decoded-checkpoint")
    add(0, 1)
    start_decoded_topic(spark, scratch_dir, table, checkpoint).awaitTermination()
    add(1, count)
    start_decoded_topic(spark, scratch_dir, table, checkpoint).awaitTermination()
    decoded = read_decoded_topic(spark, table)
    expected = topic_reports.decode_application_messages(spark, source)
    assert same_rows(spark_rows(decoded.select(*expected.columns)), spark_rows(expected)) is None
    per_position = metrics.applications_per_position(decoded)
    assert same_rows(spark_rows(per_position),
                     spark_rows(topic_reports.applications_per_position(spark, source))) is None


def test_metrics_job_stops_all_when_one_fails(spark, scratch_dir):
    from pyspark.sql import functions as F
    from pyspark.errors import StreamingQueryException
    source = tables("sf0.001")
    paths = metric_stream.MetricPaths(os.path.join(scratch_dir, "failing"))
    calls = []

    def records():
        stream = read_table_stream(spark, source, "application_messages")
        calls.append(1)
        if len(calls) == 2:
            # This one stream fails as soon as it processes a record.
            stream = stream.withColumn("value", F.raise_error(F.lit("broken topic")))
        return stream

    with pytest.raises(StreamingQueryException):
        metric_stream.run_metrics_job(spark, records, paths, available_now=False,
                                      processing_time="1 second")
    assert not any(q.isActive for q in spark.streams.active)


def test_candidate_intake_stream_equals_batch_across_restart(spark, scratch_dir):
    import pyarrow.compute as pc
    source = tables("sf0.01")
    answers = pq.read_table(os.path.join(source, "profile_responses.parquet"))
    ordered = answers.take(pc.sort_indices(answers, sort_keys=[("fetched_at", "ascending"),
                                                               ("response_id", "ascending")]))
    ordered_path = os.path.join(scratch_dir, "ordered.parquet")
    pq.write_table(ordered, ordered_path)
    add, count = _split(ordered_path, scratch_dir, "profile_responses", 3)
    paths = intake_stream.CandidatePaths(os.path.join(scratch_dir, "candidates"))
    stored = read_table(spark, source, "candidate")

    def run():
        stream = read_table_stream(spark, scratch_dir, "profile_responses",
                                   max_files_per_trigger=1)
        query = intake_stream.start_candidate_intake(stream, stored, paths, available_now=True)
        query.awaitTermination()
        return query.lastProgress

    add(0, 1)
    run()
    add(1, count)
    progress = run()
    # The state holds each claimed id and e-mail once; no table of claims is read again.
    from recruitflow.operators import profiles
    made = profiles.claims(read_table(spark, source, "profile_responses")).where("kind <> 'none'")
    assert progress.stateOperators[0].numRowsTotal == made.select("kind", "claimed").distinct().count()
    assert sorted(os.listdir(paths.root)) == ["candidate", "candidates_topic", "checkpoint", "quarantine"]
    accepted = read_batches(spark, paths.store, stored.schema)
    assert same_rows(spark_rows(accepted),
                     spark_rows(intake.candidate_intake(spark, source))) is None
    rejected = read_batches(spark, paths.quarantine, "response_id bigint, reason string")
    assert same_rows(spark_rows(rejected),
                     spark_rows(intake.candidate_intake_rejects(spark, source))) is None
    published = read_batches(spark, paths.topic, RECORDS)
    assert published.count() == accepted.count()


def test_candidate_intake_stream_keeps_claims_without_a_call_per_claim(spark, scratch_dir):
    # Profile answers made up for the test; the second file repeats claims of the first.
    def answer(number, digit, email, status=200):
        body = {"results": [{"login": {"uuid": digit * 32}, "email": email}]}
        return {"response_id": number, "fetched_at": datetime(2024, 1, number), "status_code": status,
                "body": json.dumps(body)}

    files = [[answer(1, "a", "one@example.org"), answer(2, "b", "two@example.org", status=500),
              answer(3, "c", None), answer(4, "c", "four@example.org")],
             [answer(5, "A", "five@example.org"), answer(6, "b", "two@example.org"), answer(7, "d", None),
              answer(8, "e", "four@example.org"), answer(9, "f", "One@example.org"), answer(10, "f", "ten@example.org")]]
    schema = read_table(spark, tables("sf0.001"), "profile_responses").schema
    folder = os.path.join(scratch_dir, "profile_responses.parquet")
    paths = intake_stream.CandidatePaths(os.path.join(scratch_dir, "candidates"))
    stored = read_table(spark, tables("sf0.001"), "candidate").limit(0)
    for rows in files:
        spark.createDataFrame([tuple(row[name] for name in schema.names) for row in rows], schema
                              ).coalesce(1).write.mode("append").parquet(folder)
        query = intake_stream.start_candidate_intake(
            read_table_stream(spark, scratch_dir, "profile_responses"), stored, paths, available_now=True)
        query.awaitTermination()
        # Spark's own deduplication keeps the claims, and both its branches read one source.
        assert [state.operatorName for state in query.lastProgress.stateOperators] == ["dedupe"]
        assert len(query.lastProgress.sources) == 1
    rejected = read_batches(spark, paths.quarantine, "response_id bigint, reason string")
    assert {tuple(row) for row in rejected.collect()} == {
        (2, "unusable"), (4, "duplicate_id"), (5, "duplicate_id"), (8, "duplicate_email"), (10, "duplicate_id")}
    accepted = read_batches(spark, paths.store, stored.schema)
    assert sorted(row.id[0] for row in accepted.collect()) == ["a", "b", "c", "d", "f"]
