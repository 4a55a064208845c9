"""Physical plans: no Python in the row path, no all-pairs joins, narrow scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from recruitflow.cli import available_queries
from recruitflow.plans import intake, topic_reports
from tests.conftest import tables

BATCH_QUERIES = [
    (module, name) for name, query in sorted(available_queries().items())
    for module in (topic_reports, intake) if query.__module__ == module.__name__
]


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("module,name", BATCH_QUERIES,
                         ids=[name for _, name in BATCH_QUERIES])
def test_plan_stays_in_the_jvm_and_pairs_nothing(spark, module, name):
    plan = _plan(getattr(module, name)(spark, tables("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} uses {node}"


@pytest.mark.parametrize("name", ["applications_per_position", "applications_per_score_range",
                                  "applications_per_experience_years",
                                  "distinct_applicants_per_position"])
def test_topic_metrics_read_only_the_value(spark, name):
    plan = _plan(getattr(topic_reports, name)(spark, tables("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan
