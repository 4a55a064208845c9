"""Reports, store changes and jobs on small made-up rows and round trips."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from recruitflow.operators import messages, reporting, store
from recruitflow.plans import intake, store_changes, topic_reports
from recruitflow.schemas import OVERVIEW_SNAPSHOT
from recruitflow.sources.sinks import Outlets, read_batches
from recruitflow.sources.tables import read_table
from recruitflow.streaming.intake import snapshot_now
from tests.compare import same_rows, spark_rows
from tests.conftest import tables

T0 = datetime(2024, 5, 1, 12, 0, 0)


@pytest.mark.parametrize("partitions", [1, 3, 7, 40])
def test_overview_deltas_across_partitions(spark, partitions):
    # Made-up refreshes: session "a" dominates and includes an exact repeat;
    # a drop in a total gives a negative delta.
    a_totals = [10, 14, 14, 12] + list(range(20, 80))
    rows = [("a", T0 + timedelta(seconds=10 * i if i != 2 else 10), t, 5, 9)
            for i, t in enumerate(a_totals)]
    rows += [("b", T0, 7, 1, 9), ("c", T0 + timedelta(seconds=5), 3, 3, 9),
             ("c", T0 + timedelta(seconds=6), 4, 3, 8)]
    df = spark.createDataFrame(rows, "session_id string, taken_at timestamp, "
                                     "total_applications bigint, total_candidates bigint, "
                                     "total_positions bigint")
    got = reporting.overview_deltas(df, partitions)
    by_key = sorted((r["session_id"], r["taken_at"], r["total_applications"],
                     r["delta_applications"], r["delta_positions"]) for r in got.collect())
    a_rows = [r for r in by_key if r[0] == "a"]
    # Rows sort by delta within the identical pair: one gets 0, the other 4.
    assert [r[3] for r in a_rows[:4]] == [0, 0, 4, -2]
    assert [r[3] for r in a_rows[4:]] == [8] + [1] * 59
    assert [r[3:] for r in by_key if r[0] != "a"] == [(0, 0), (0, 0), (1, -1)]


def _changelog(spark):
    # A made-up band changelog: band 30 went 2, 3, 5; band 40 has one update.
    rows = [(30, 2, 0), (40, 1, 1), (30, 3, 2), (30, 5, 3)]
    return spark.createDataFrame(
        [(band, n, T0 + timedelta(minutes=o), o) for band, n, o in rows],
        "score_range int, application_count bigint, timestamp timestamp, offset bigint")


def test_band_counts_latest_and_summed(spark):
    log = _changelog(spark)
    latest = {r[0]: r[1] for r in reporting.band_counts(log, "score_range", "latest").collect()}
    summed = {r[0]: r[1] for r in reporting.band_counts(log, "score_range", "sum").collect()}
    assert latest == {30: 5, 40: 1}
    assert summed == {30: 10, 40: 1}


def test_changelog_tail_can_repeat_and_miss_groups(spark):
    tail = reporting.changelog_tail(_changelog(spark), 2, "offset",
                                    ["offset", "score_range", "application_count"])
    assert [tuple(r) for r in tail.collect()] == [(2, 30, 3), (3, 30, 5)]


def test_share_of_zero_total_is_null(spark):
    counts = spark.createDataFrame([(0, 0), (2, 0)], "experience_years_range int, "
                                                     "application_count bigint")
    assert [r["percent"] for r in reporting.with_share(counts).collect()] == [None, None]
    counts = spark.createDataFrame([(0, 1), (2, 3)], "experience_years_range int, "
                                                     "application_count bigint")
    assert sorted(r["percent"] for r in reporting.with_share(counts).collect()) == [25.0, 75.0]


def test_delete_candidates_cascades_ignoring_case(spark):
    # Made-up candidates and applications; "zz" matches no candidate.
    candidates = spark.createDataFrame([("a1",), ("b2",)], "id string")
    apps = spark.createDataFrame(
        [(1, "a1", 1), (2, "a1", 2), (3, "b2", 1), (4, None, 1)],
        "id bigint, candidate_id string, position_id int")
    ids = store.id_set(spark, ["A1", "zz"], "candidate_id")
    kept_candidates, kept_apps = store.delete_candidates(candidates, apps, ids)
    assert [r.id for r in kept_candidates.collect()] == ["b2"]
    assert sorted(r.id for r in kept_apps.collect()) == [3, 4]


def test_delete_positions_clears_position(spark):
    positions = spark.createDataFrame([(1, "x"), (2, "y")], "id int, name string")
    apps = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 1), (4, "c", None)],
                                 "id bigint, candidate_id string, position_id int")
    kept_positions, kept_apps = store.delete_positions(positions, apps, [1, 99])
    assert [r.id for r in kept_positions.collect()] == [2]
    assert sorted((r.id, r.position_id) for r in kept_apps.collect()) == [
        (1, None), (2, 2), (3, None), (4, None)]


def test_delete_queries_on_tables(spark, scratch_dir):
    root = tables("sf0.01")
    apps = read_table(spark, root, "application")
    busiest = (apps.groupBy("candidate_id").count().orderBy(F.desc("count")).first())
    remaining = store_changes.delete_candidates_cascade(spark, root, [busiest[0].upper()])
    assert remaining.count() == apps.count() - busiest[1]
    new_root = os.path.join(scratch_dir, "snapshot")
    rewritten = store_changes.run_delete_positions(spark, root, [3], new_root)
    assert rewritten.where("position_id = 3").count() == 0
    assert rewritten.count() == apps.count()
    assert read_table(spark, new_root, "job_positions").where("id = 3").count() == 0


def test_reconcile_small(spark):
    # Made-up store and topic: 2 published twice, 3 never, 5 never stored,
    # 4 older than the first published application.
    apps = spark.createDataFrame(
        [(1, T0), (2, T0 + timedelta(days=1)), (3, T0 + timedelta(days=2)), (4, T0)],
        "id bigint, submitted_at timestamp")
    decoded = spark.createDataFrame(
        [(2, T0 + timedelta(days=1)), (2, T0 + timedelta(days=1)), (5, T0 + timedelta(days=1)),
         (None, None)], "application_id bigint, submitted_at timestamp")
    got = sorted(tuple(r) for r in store.reconcile_store_and_topic(apps, decoded).collect())
    assert got == [(2, "repeated", 2), (3, "unpublished", 0), (5, "not_stored", 1)]


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_encode_decode_round_trip(spark, data_set):
    root = tables(data_set)
    encoded = topic_reports.encode_application_messages(spark, root)
    decoded = messages.decode_application_messages(encoded, keep=["key"])
    apps = read_table(spark, root, "application")
    candidates = read_table(spark, root, "candidate")
    positions = read_table(spark, root, "job_positions")
    expected = (apps.withColumnRenamed("id", "application_id")
                .join(candidates, apps["candidate_id"] == candidates["id"])
                .join(positions.select(F.col("id").alias("position_id"),
                                       F.col("name").alias("position_name")),
                      "position_id", "left"))
    # Times are carried with millisecond precision.
    millis = ["submitted_at", "registered_at"]
    columns = ["key"] + [f.name for f in decoded.schema.fields if f.name != "key"]
    actual = decoded.select(*[F.date_trunc("millisecond", c).alias(c) if c in millis else c
                              for c in columns])
    wanted = expected.select(F.col("candidate_id").alias("key"), *[
        F.date_trunc("millisecond", c).alias(c) if c in millis else F.col(c)
        for c in columns[1:]])
    assert same_rows(spark_rows(actual), spark_rows(wanted)) is None
    raw = encoded.select("value").first()[0]
    assert '"gender":' in raw and raw.count('"') > 40 and '.' in raw.split('"submitted_at":"')[1]


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_set):
    root = tables(data_set)
    exact = {(r[0], r[1]): r[3] for r in
             topic_reports.distinct_applicants_per_position(spark, root).collect()}
    approx = topic_reports.approx_distinct_applicants_per_position(spark, root).collect()
    assert len(approx) == len(exact)
    for r in approx:
        truth = exact[(r[0], r[1])]
        assert abs(r[3] - truth) <= 0.05 * truth, (r, truth)


def test_snapshot_appends_one_row_per_moment(spark, scratch_dir):
    root = tables("sf0.001")
    totals = reporting.overview_totals(read_table(spark, root, "application"),
                                       read_table(spark, root, "candidate"),
                                       read_table(spark, root, "job_positions"))
    history = os.path.join(scratch_dir, "snapshots")
    snapshot_now(spark, totals, history, T0)
    snapshot_now(spark, totals, history, T0)
    rows = snapshot_now(spark, totals, history, T0 + timedelta(seconds=10)).collect()
    assert len(rows) == 2 and len({r.total_applications for r in rows}) == 1


def test_candidate_intake_job_rerun_adds_nothing(spark, scratch_dir):
    root = tables("sf0.01")
    responses = read_table(spark, root, "profile_responses")
    base = read_table(spark, root, "candidate")
    paths = [os.path.join(scratch_dir, p) for p in ("store", "topic", "quarantine")]
    sent = []
    outlets = Outlets(append=lambda rows: sent.append(rows.count()),
                      publish=lambda records: sent.append(records.select("key", "value").count()))
    first = intake.run_candidate_intake(spark, responses, base, *paths, batch_id=0, outlets=outlets)
    assert sent == [first.count()] * 2
    expected = intake.candidate_intake(spark, root)
    assert same_rows(spark_rows(first), spark_rows(expected)) is None
    current = intake.candidate_store(spark, root, paths[0])
    second = intake.run_candidate_intake(spark, responses, current, *paths, batch_id=1)
    assert second.count() == 0
    published = read_batches(spark, paths[1], "key string, value string")
    assert published.count() == first.count()
    assert published.where(F.col("value").contains('"gender":null')).count() == \
        first.where("gender IS NULL").count()


def test_application_intake_job_rerun_adds_nothing(spark, scratch_dir):
    root = tables("sf0.01")
    now = datetime(2024, 7, 2)
    args = [read_table(spark, root, n) for n in ("submissions", "candidate", "job_positions")]
    paths = [os.path.join(scratch_dir, p) for p in ("store", "topic", "quarantine")]
    nothing = spark.createDataFrame([], "id bigint")
    sent = []
    outlets = Outlets(append=lambda rows: sent.append(rows.count()),
                      publish=lambda records: sent.append(records.select("key", "value").count()))
    first = intake.run_application_intake(spark, *args, nothing, *paths, batch_id=0, now=now,
                                          outlets=outlets)
    assert sent == [first.count()] * 2
    assert same_rows(spark_rows(first),
                     spark_rows(intake.application_intake(spark, root, now))) is None
    stored = intake.stored_applications(spark, paths[0]).withColumnRenamed("application_id", "id")
    second = intake.run_application_intake(spark, *args, stored, *paths, batch_id=1, now=now)
    assert second.count() == 0
    assert read_batches(spark, paths[1], "key string, value string").count() == first.count()


def test_application_intake_fails_without_positions(spark):
    root = tables("sf0.001")
    empty = read_table(spark, root, "job_positions").limit(0)
    with pytest.raises(ValueError):
        intake.run_application_intake(
            spark, read_table(spark, root, "submissions"), read_table(spark, root, "candidate"),
            empty, spark.createDataFrame([], "id bigint"), "/nonexistent/a", "/nonexistent/b",
            "/nonexistent/c", batch_id=0)


def test_changelog_days_are_utc_in_any_session_zone(spark):
    root = tables("sf0.01")
    expected = spark_rows(topic_reports.score_band_changelog(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = spark_rows(topic_reports.score_band_changelog(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert same_rows(shifted, expected) is None


def test_replayed_batch_after_store_before_publish(spark, scratch_dir):
    # A run that stored batch 0 and died before publishing is replayed.
    root = tables("sf0.001")
    now = datetime(2024, 7, 2)
    args = [read_table(spark, root, n) for n in ("submissions", "candidate", "job_positions")]
    store_path, topic, quarantine = (os.path.join(scratch_dir, p)
                                     for p in ("store", "topic", "quarantine"))
    nothing = spark.createDataFrame([], "id bigint")
    judged = intake.applications.judge_submissions(*args, F.lit(now).cast("timestamp"))
    from recruitflow.sources import sinks
    sinks.append_new(intake.applications.accepted_applications(judged),
                     nothing.withColumnRenamed("id", "application_id"), "application_id",
                     store_path, 0)
    replayed = intake.run_application_intake(spark, *args, nothing, store_path, topic, quarantine,
                                             batch_id=0, now=now)
    stored = intake.stored_applications(spark, store_path)
    assert stored.count() == replayed.count() == intake.application_intake(spark, root, now).count()
    assert read_batches(spark, topic, "key string, value string").count() == stored.count()


def test_periodic_snapshots(spark, scratch_dir):
    import time
    from recruitflow.streaming.intake import start_snapshots
    root = tables("sf0.001")
    totals = reporting.overview_totals(read_table(spark, root, "application"),
                                       read_table(spark, root, "candidate"),
                                       read_table(spark, root, "job_positions"))
    history = os.path.join(scratch_dir, "history")
    query = start_snapshots(spark, totals, history, os.path.join(scratch_dir, "cp"), 1)
    try:
        deadline = time.time() + 60
        while time.time() < deadline and query.lastProgress is None:
            time.sleep(0.5)
        time.sleep(2.5)
    finally:
        query.stop()
    rows = read_batches(spark, history, OVERVIEW_SNAPSHOT).collect()
    assert len(rows) >= 1 and all(r.total_positions == 10 for r in rows)


def test_snapshot_deltas(spark):
    # Made-up snapshot history: totals 10, 14, 14, 12.
    history = spark.createDataFrame(
        [(T0 + timedelta(seconds=10 * i), t, 2, 9) for i, t in enumerate([10, 14, 14, 12])],
        "taken_at timestamp, total_applications bigint, total_candidates bigint, "
        "total_positions bigint")
    got = reporting.snapshot_deltas(history, 3).orderBy("taken_at").collect()
    assert [r.delta_applications for r in got] == [0, 4, 0, -2]
    assert [r.delta_candidates for r in got] == [0, 0, 0, 0]
