"""Reports over a small made-up store whose results were worked out by hand."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pytest

from recruitflow.plans import intake, topic_reports


def at(day: int, *clock: int) -> datetime:
    return datetime(2024, 5, day, *(clock or (0,)))


# Made-up messages; "A" is candidate "a", X and position 9 are unknown, one text is broken.
KNOWN = ('{"id": "A", "age": 30, "position_id": 1, "position_name": "Engineer", "score": 50, '
         '"experience_years": 2, "submitted_at": "2024-05-01T10:00:00Z"}')
UNKNOWN = ('{"id": "X", "age": 20, "position_id": 9, "position_name": "Ghost", "score": 70, '
           '"experience_years": 4}')

TABLES = {
    "job_positions": ("id int, name string", [(1, "Engineer"), (2, "Analyst")]),
    "candidate": ("id string, age int", [("a", 30), ("b", 40)]),
    "application": (
        "id long, candidate_id string, position_id int, score int, experience_years int, submitted_at timestamp",
        [(1, "a", 1, 50, 2, at(1)), (2, "a", 2, 60, 4, at(2)), (3, "b", 1, None, None, at(3)),
         (4, "b", None, 70, 1, at(4)), (5, "c", 1, 80, 3, at(5))]),
    "application_messages": (
        "partition int, offset long, key string, value string, timestamp timestamp",
        [(0, 0, "a", KNOWN, at(1, 10, 1)), (0, 1, "a", KNOWN, at(1, 10, 2)),
         (1, 0, "x", UNKNOWN, at(2, 9)), (1, 1, None, "{oops", at(2, 9))]),
    "submissions": (
        "seq long, key string, value string, position_id int, submitted_at timestamp",
        [(1, "a", '{"id": "a"}', 1, at(1, 23, 59, 59)), (1, "a", '{"id": "a"}', 1, at(1, 23, 59, 59)),
         (2, "a", "{oops", 1, at(1)), (3, "z", '{"id": "z"}', 9, at(2)), (4, "b", '{"id": "b"}', 9, at(2)),
         (5, "b", '{"id": "b"}', None, None)]),
    "metric_updates": ("topic string, offset long, timestamp timestamp, value string", []),
    "dashboard_refreshes": ("session_id string, taken_at timestamp, total_applications long, "
                            "total_candidates long, total_positions long", []),
}


@pytest.fixture(scope="module")
def store(spark) -> str:
    folder = tempfile.mkdtemp(prefix="recruitflow-store-")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    # Exactly one minute is not late.
    topic_reports.late_application_messages: [(0, 1, 1, at(1, 10), at(1, 10, 2), 120.0)],
    topic_reports.repeat_applicants: [("a", 2, 2, at(1), at(2)), ("b", 2, 1, at(3), at(4))],
    topic_reports.position_metrics_from_store: [
        (1, "Engineer", 65.0, 2.5, 3, 35.0), (2, "Analyst", 60.0, 4.0, 1, 30.0),
        (None, None, 70.0, 1.0, 1, 40.0)],
    topic_reports.dedupe_application_messages: [
        (0, 0, "a", KNOWN, at(1, 10, 1)), (1, 0, "x", UNKNOWN, at(2, 9)), (1, 1, None, "{oops", at(2, 9))],
    topic_reports.check_application_references: [
        (1, 0, "unknown_candidate"), (1, 0, "unknown_position")],
    topic_reports.position_metrics_changelog: [
        (date(2024, 5, 1), 1, "Engineer", 50.0, 2.0, 2, 30.0),
        (date(2024, 5, 2), 9, "Ghost", 70.0, 4.0, 1, 20.0),
        (date(2024, 5, 2), None, None, None, None, 0, None)],
    intake.application_funnel_by_day: [
        (date(2024, 5, 1), 2, 1, 1, 0, 0), (date(2024, 5, 2), 2, 0, 0, 1, 1), (None, 1, 1, 0, 0, 0)],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report(spark, store, report):
    assert sorted(map(tuple, report(spark, store).collect()), key=str) == sorted(EXPECTED[report], key=str)
