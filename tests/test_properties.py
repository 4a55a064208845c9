"""Properties: expressions against plain Python, totals that must add up."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recruitflow.functions.bands import experience_band, score_band
from recruitflow.functions.scoring import application_score
from recruitflow.operators import messages
from recruitflow.plans import intake, topic_reports
from recruitflow.sources.tables import read_table
from tests.conftest import tables

INT32 = st.integers(min_value=-2**31, max_value=2**31 - 1)
MAYBE_INT = st.one_of(st.none(), INT32, st.integers(min_value=-20, max_value=120))


def _trunc_band(value, origin, width):
    """Band by truncating division; exact in floating point for 32-bit ints."""
    if value is None:
        return None
    return math.trunc((value - origin) / width) * width + origin


def _score(age, years, noise):
    if age is None or years is None:
        return None
    return min(max(8 * years + (10 if 25 <= age <= 35 else 0) + (noise or 0), 30), 100)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(MAYBE_INT, MAYBE_INT, MAYBE_INT), min_size=1, max_size=200))
def test_bands_and_score_match_python(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "i int, a int, b int, c int")
    got = df.orderBy("i").select(
        score_band(F.col("a")), experience_band(F.col("b")),
        application_score(F.col("a"), F.col("b"), F.col("c"))).collect()
    for (a, b, c), (s_band, e_band, score) in zip(rows, got):
        assert s_band == _trunc_band(a, 30, 10)
        assert e_band == _trunc_band(b, 0, 2)
        assert score == _score(a, b, c)


def test_band_counts_add_up_to_ids(spark):
    root = tables("sf0.01")
    ids = messages.decode_application_messages(
        read_table(spark, root, "application_messages"), ["id"], keep=[]) \
        .where("id IS NOT NULL").count()
    for query in (topic_reports.applications_per_score_range,
                  topic_reports.applications_per_experience_years,
                  topic_reports.applications_per_position):
        assert query(spark, root).agg(F.sum("application_count")).first()[0] == ids


def test_intake_outputs_partition_the_submissions(spark):
    root = tables("odd")
    now = datetime(2024, 7, 2)
    seqs = read_table(spark, root, "submissions").select("seq").distinct()
    accepted = intake.application_intake(spark, root, now).select(
        (F.col("application_id") - 1).alias("seq"))
    rejected = intake.application_intake_rejects(spark, root, now).select("seq")
    both = accepted.unionByName(rejected)
    assert both.count() == both.distinct().count() == seqs.count()
    assert both.exceptAll(seqs).count() == 0


def test_state_partitions_grow_with_input():
    from recruitflow.plans.streams import state_partitions_for
    assert state_partitions_for(0) == 8
    assert state_partitions_for(160 * 2**30 + 1) == 11
    assert state_partitions_for(100 * 2**40) == 6400


def test_publish_latency_quantiles_are_near_exact_ranks(spark):
    root = tables("sf0.01")
    report = {r.submitted_day: r for r in topic_reports.publish_latency_by_day(spark, root).collect()}
    decoded = messages.decode_application_messages(
        read_table(spark, root, "application_messages"), ["submitted_at"], keep=["timestamp"])
    exact = {}
    for row in decoded.where("submitted_at IS NOT NULL").collect():
        seconds = (row.timestamp - row.submitted_at).total_seconds()
        exact.setdefault(row.submitted_at.date(), []).append(seconds)
    assert set(report) == set(exact)
    for day, values in exact.items():
        values.sort()
        got = report[day]
        assert got.records == len(values)
        assert got.max_seconds == pytest.approx(values[-1])
        assert got.late_records == sum(v > 60 for v in values)
        for p, estimate in ((0.5, got.p50_seconds), (0.95, got.p95_seconds)):
            rank = sum(v <= estimate + 1e-9 for v in values)
            assert abs(rank - p * len(values)) <= max(1, 0.01 * len(values))
