"""The command-line entry point."""

from __future__ import annotations

import os

from recruitflow import cli
from tests.compare import same_rows, spark_rows
from tests.conftest import tables


def test_list_names_every_query(capsys):
    cli.main(["list"])
    names = capsys.readouterr().out.split()
    assert "applications_per_position" in names and "application_intake_stream" in names
    assert "delete_candidates_cascade" not in names


def test_metrics_command_runs_and_resumes(spark, scratch_dir):
    from recruitflow.plans import topic_reports
    from recruitflow.streaming import metrics as metric_stream
    root = tables("sf0.001")
    work = os.path.join(scratch_dir, "metrics")
    cli.main(["metrics", "--tables", root, "--work", work])
    # A second run resumes from the checkpoints and finds nothing new to publish.
    cli.main(["metrics", "--tables", root, "--work", work])
    paths = metric_stream.MetricPaths(work)
    metric = metric_stream.METRICS["applications_per_score_range"]
    published = metric_stream.latest_published(spark, metric, paths)
    assert published.count() == topic_reports.applications_per_score_range(spark, root).count()


def test_decode_command_builds_the_typed_table(spark, scratch_dir):
    from recruitflow.plans import topic_reports
    from recruitflow.streaming.decoded_topic import read_decoded_topic
    root = tables("sf0.001")
    out = os.path.join(scratch_dir, "decoded")
    cli.main(["decode", "--tables", root, "--out", out,
              "--work", os.path.join(scratch_dir, "decode-checkpoint")])
    expected = topic_reports.decode_application_messages(spark, root)
    got = read_decoded_topic(spark, out).select(*expected.columns)
    assert same_rows(spark_rows(got), spark_rows(expected)) is None
