"""The whole flow: what it adds, what it returns, and runs that are repeated or resumed."""

from __future__ import annotations

import os
from datetime import datetime

import duckdb
import pandas as pd
import pytest

from recruitflow.operators.applications import with_free_ids
from recruitflow.plans import flow, intake
from recruitflow.sources import sinks
from recruitflow.sources.tables import read_table
from tests.conftest import tables

NOW = datetime(2024, 7, 2)
TABLES = ["profile_responses", "submissions", "candidate", "application", "job_positions"]
RECORDS = "key string, value string"


def test_flow_needs_positions(spark, scratch_dir):
    inputs = [read_table(spark, tables("sf0.001"), name) for name in TABLES]
    with pytest.raises(ValueError):
        flow.run_intake_to_metrics(spark, *inputs[:4], inputs[4].limit(0), flow.FlowPaths(scratch_dir), 0, NOW)
    assert os.listdir(scratch_dir) == []


def test_ids_in_use_are_exchanged_for_free_ones(spark):
    wanted = spark.createDataFrame([(n, n + 1) for n in range(40)], "seq bigint, application_id bigint")
    used = spark.createDataFrame([(n,) for n in [*range(5, 30), 35, 1000]], "id bigint")
    found = {r.seq: r.application_id for r in with_free_ids(wanted, used).collect()}
    moved = [n for n in range(40) if n + 1 in {*range(5, 30), 35}]
    assert found == {n: n + 1 for n in range(40)} | {n: 1001 + i for i, n in enumerate(moved)}
    assert with_free_ids(wanted, used.limit(0)).exceptAll(wanted).count() == 0


@pytest.mark.parametrize("stopped_before", ["nothing", "publishing"])
@pytest.mark.parametrize("retry", [0, 1])
def test_candidate_intake_repeated_or_resumed(spark, scratch_dir, stopped_before, retry):
    root = tables("sf0.001")
    responses, base = read_table(spark, root, "profile_responses"), read_table(spark, root, "candidate")
    store, topic, quarantine = (os.path.join(scratch_dir, name) for name in ("store", "topic", "quarantine"))

    def stop(_):
        raise RuntimeError("the run stops here")
    outlets = sinks.Outlets(publish=stop if stopped_before == "publishing" else None)
    try:
        intake.run_candidate_intake(spark, responses, base, store, topic, quarantine, 0, outlets)
    except RuntimeError:
        assert sinks.read_batches(spark, topic, RECORDS).count() == 0
    expected = intake.candidate_intake(spark, root).count()
    current = intake.candidate_store(spark, root, store)
    sent = []
    outlets = sinks.Outlets(publish=lambda records: sent.append(records.count()))
    intake.run_candidate_intake(spark, responses, current, store, topic, quarantine, retry, outlets)
    assert intake.candidate_store(spark, root, store).count() == base.count() + expected
    assert sinks.read_batches(spark, topic, RECORDS).count() == expected
    assert sum(sent) == (expected if stopped_before == "publishing" else 0)
