"""Updates, repairs, audit and shortlist on small made-up stores, and over whole tables."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import pytest

from recruitflow.operators.audit import audit_store
from recruitflow.operators.reporting import published_differences
from recruitflow.operators.store import position_shortlist
from recruitflow.plans import store_care, topic_reports
from recruitflow.schemas import APPLICATION, CANDIDATE_FIELDS, JOB_POSITIONS, PROFILE_RESPONSES
from recruitflow.sources.tables import read_table
from tests.compare import same_rows, spark_rows
from tests.conftest import tables

T0 = datetime(2024, 5, 1)


def made_up_id(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def candidates(spark, *rows):
    """Made-up candidates: (number, name, email)."""
    return spark.createDataFrame([(made_up_id(n), name, None, 30, email, None, None, None, None, None, None)
                                  for n, name, email in rows], CANDIDATE_FIELDS)


def answers(spark, *rows):
    """Made-up profile answers: (response, candidate number, first name, email)."""
    bodies = [(n, {"results": [{"login": {"uuid": made_up_id(of).replace("-", "").upper()}, "email": email,
                                "name": {"first": name, "last": "X"} if name else {}}]}) for n, of, name, email in rows]
    values = {name: None for name in PROFILE_RESPONSES.fieldNames()}
    return spark.createDataFrame([tuple((values | {
        "response_id": n, "fetched_at": T0 + timedelta(seconds=n // 10), "status_code": 200,
        "body": json.dumps(body)}).values()) for n, body in bodies], PROFILE_RESPONSES)


@pytest.mark.parametrize("sent, expected, refused", [
    # Two people swap their e-mails: each belongs to the other as stored.
    ([(1, 1, None, "b@x"), (2, 2, None, "a@x")], {}, {1, 2}),
    # Two people want the same free e-mail.
    ([(1, 1, None, "n@x"), (2, 2, None, "n@x"), (3, 3, "New", "m@x")], {3: ("New X", "m@x")}, {1, 2}),
    # Only the latest answer counts, also when it is refused; ties go to the greater number.
    ([(1, 1, "Old", "o@x"), (2, 1, "New", "b@x")], {}, {2}),
    ([(1, 1, "Old", "o@x"), (2, 1, "New", None)], {1: ("New X", "a@x")}, set()),
    # An e-mail in another case is another e-mail; unknown people and unchanged data give nothing.
    ([(1, 1, None, "B@x"), (2, 9, "Nobody", "z@x"), (3, 2, None, "b@x")], {1: ("A", "B@x")}, set()),
])
def test_updates_of_candidates(spark, scratch_dir, sent, expected, refused):
    stored = candidates(spark, (1, "A", "a@x"), (2, "B", "b@x"), (3, "C", None))
    table, quarantine = os.path.join(scratch_dir, "candidate.parquet"), os.path.join(scratch_dir, "quarantine")
    changed = store_care.run_update_candidates(spark, answers(spark, *sent), stored, table, quarantine).collect()
    assert {int(r.id[-3:]): (r.full_name, r.email) for r in changed} == expected
    after = {int(r.id[-3:]): (r.full_name, r.email) for r in spark.read.parquet(table).collect()}
    assert after == {1: ("A", "a@x"), 2: ("B", "b@x"), 3: ("C", None)} | expected
    from recruitflow.sources.sinks import read_batches
    assert {r.response_id for r in read_batches(spark, quarantine, "response_id bigint").collect()} == refused


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_missing_messages_are_published_once(spark, scratch_dir, data_set):
    root = tables(data_set)
    args = [read_table(spark, root, n) for n in ("application", "candidate", "job_positions", "application_messages")]
    first = store_care.run_publish_missing(spark, *args, scratch_dir, 0)
    lost = {r.application_id for r in topic_reports.reconcile_store_and_topic(spark, root)
            .where("issue = 'unpublished'").collect()}
    encoded = topic_reports.encode_application_messages(spark, root)
    expected = encoded.where(encoded.application_id.isin(*lost))
    assert lost and same_rows(spark_rows(first), spark_rows(expected)) is None
    assert store_care.run_publish_missing(spark, *args, scratch_dir, 1).count() == 0
    assert store_care.run_publish_missing(spark, *args, scratch_dir, 0).count() == first.count()
    assert store_care.sinks.read_batches(spark, scratch_dir, "key string, value string").count() == first.count()


def test_shortlist_ties_and_limit(spark):
    people = candidates(spark, *((n, f"N{n}", None) for n in range(1, 6)))
    rows = [(1, 1, 90, 5), (2, 2, 90, 3), (3, 3, 90, None), (4, 4, 95, 9), (5, 4, 95, 8), (6, 5, 90, 3),
            (7, 8, 99, 1), (8, 1, None, 1)]
    apps = spark.createDataFrame([(i, made_up_id(c), 1, "submitted", s, 1, d and T0 + timedelta(days=d))
                                  for i, c, s, d in rows] + [(9, made_up_id(1), 7, "submitted", 99, 1, T0)], APPLICATION)
    jobs = spark.createDataFrame([(1, "One"), (2, "Two")], JOB_POSITIONS)
    found = position_shortlist(apps, people, jobs, k=4)
    assert [(r.rank, r.application_id) for r in found.orderBy("rank").collect()] == [(1, 5), (2, 2), (3, 6), (4, 1)]
    assert "WindowGroupLimit" in found._jdf.queryExecution().executedPlan().toString()


AUDITED = {
    ("candidate", "id", "unique"): ("candidate", {"id": made_up_id(1).replace("-", "")}),
    ("candidate", "id", "format"): ("candidate", {"id": "0000"}),
    ("candidate", "email", "unique"): ("candidate", {"email": "a@x"}),
    ("job_positions", "id", "unique"): ("job_positions", {"id": 1}),
    ("job_positions", "name", "unique"): ("job_positions", {"name": "One"}),
    ("job_positions", "name", "length"): ("job_positions", {"name": "é" * 101}),
    ("application", "id", "unique"): ("application", {"id": 1}),
    ("application", "status", "length"): ("application", {"status": "s" * 21}),
    ("application", "candidate_id", "reference"): ("application", {"candidate_id": made_up_id(7)}),
    ("application", "position_id", "reference"): ("application", {"position_id": 7}),
} | {("candidate", column, "length"): ("candidate", {column: "é" * (limit + 1)}) for column, limit in {
    "full_name": 100, "email": 100, "city": 100, "country": 100, "phone": 50, "gender": 10, "nationality": 10}.items()}


def test_audit_finds_each_broken_rule(spark):
    schemas = {"candidate": CANDIDATE_FIELDS, "job_positions": JOB_POSITIONS, "application": APPLICATION}
    clean = {"candidate": {"id": made_up_id(1), "email": "a@x", "city": "c" * 100},
             "job_positions": {"id": 1, "name": "One"},
             "application": {"id": 1, "candidate_id": made_up_id(1).upper(), "position_id": 1}}
    fresh = {"candidate": {"id": made_up_id(2)}, "job_positions": {"id": 2}, "application": {"id": 2}}
    assert len(AUDITED) == 17
    for broken, (changed, values) in [(None, (None, {})), *AUDITED.items()]:
        frames = {}
        for name, schema in schemas.items():
            rows = [clean[name], fresh[name] | values] if name == changed else [clean[name], fresh[name]]
            frames[name] = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
        found = {(r.table_name, r.column_name, r.rule): r.violations
                 for r in audit_store(frames["candidate"], frames["job_positions"], frames["application"]).collect()}
        assert set(found) == set(AUDITED)
        assert {rule for rule, n in found.items() if n} == ({broken} - {None}), broken


def test_null_groups_of_both_sides_meet(spark):
    updates = spark.createDataFrame(
        [("applications_per_position", 1, T0, None, 5), ("applications_per_position", 2, T0, None, None),
         ("applications_per_position", 3, T0, 4, 2), ("other", 4, T0, 4, 2)],
        "topic string, offset bigint, timestamp timestamp, position_id int, application_count bigint").selectExpr(
            "*", "cast(null as int) score_range", "cast(null as int) experience_years_range")
    actual = spark.createDataFrame([("applications_per_position", None, 3), ("applications_per_score_range", None, 0)],
                                   "topic string, group_id int, application_count bigint")
    found = {(r.topic[17:], r.group_id): (r.published_count, r.actual_count, r.difference)
             for r in published_differences(updates, actual).collect()}
    assert found == {("position", None): (None, 3, -3), ("position", 4): (2, 0, 2), ("score_range", None): (None, 0, 0)}


def test_topic_is_read_once_for_the_recount(spark):
    plan = topic_reports.check_published_metrics(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 2
