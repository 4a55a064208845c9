"""Run a query or a job from the command line (``spark-submit`` or ``python -m``).

    python -m recruitflow list
    python -m recruitflow query applications_per_position --tables /data/tables --out /data/out/p
    python -m recruitflow query experience_share --tables /data/tables --show 20
    python -m recruitflow metrics --tables /data/tables --work /shared/metrics --every "30 seconds"
    python -m recruitflow metrics --kafka broker:9092 --work /shared/metrics --every "30 seconds"
    python -m recruitflow decode --tables /data/tables --out /data/decoded --work /shared/decode

``query`` writes the result as Parquet (or shows a few rows); nothing large
is collected to the driver.  ``metrics`` runs the three running metrics
over the application topic until one fails or the process is stopped; a
restart with the same ``--work`` folder resumes from the checkpoints.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recruitflow.plans import dashboard, flow, intake, store_care, streams, topic_reports
from recruitflow.session import build_session
from recruitflow.sources.tables import read_table_stream
from recruitflow.sources.topics import KafkaTopic, read_topic_stream, write_topic
from recruitflow.streaming import decoded_topic
from recruitflow.streaming import metrics as metric_stream

QUERY_MODULES = (topic_reports, dashboard, intake, streams, flow, store_care)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query function taking (spark, tables_folder), by name."""
    found = {}
    for module in QUERY_MODULES:
        for name, function in vars(module).items():
            if (name.startswith("_") or not inspect.isfunction(function)
                    or function.__module__ != module.__name__):
                continue
            parameters = list(inspect.signature(function).parameters.values())
            required = [p for p in parameters if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "root"]:
                found[name] = function
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="recruitflow", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the available queries")
    query = commands.add_parser("query", help="run one query")
    query.add_argument("name")
    query.add_argument("--tables", required=True, help="folder holding the tables")
    query.add_argument("--out", help="write the result here as Parquet")
    query.add_argument("--show", type=int, default=0, help="print this many rows")
    job = commands.add_parser("metrics", help="run the three running metrics")
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder whose application_messages table is the topic")
    source.add_argument("--kafka", metavar="SERVERS",
                        help="read the live application topic from these Kafka servers")
    job.add_argument("--topic", default="applications_topic", help="Kafka topic name")
    job.add_argument("--publish-to", metavar="SERVERS",
                     help="also publish each metric to the Kafka topic of its name on these servers")
    job.add_argument("--work", required=True, help="shared folder for checkpoints and outputs")
    job.add_argument("--every", default=None, help='trigger interval, e.g. "30 seconds"; '
                                                  "without it, process what is there and stop")
    job.add_argument("--together", action="store_true",
                     help="one stream that parses each record once, instead of one per metric; "
                          "a work folder keeps the form of its first start")
    decode = commands.add_parser("decode", help="decode the application topic once into a table")
    decode.add_argument("--tables", required=True)
    decode.add_argument("--out", required=True, help="typed table, partitioned by arrival day")
    decode.add_argument("--work", required=True, help="shared folder for the checkpoint")
    decode.add_argument("--every", default=None, help="trigger interval; without it, stop when done")
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.command == "list":
        print("\n".join(sorted(queries)))
        return
    spark = build_session()
    if args.command == "query":
        result = queries[args.name](spark, args.tables)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        if args.show or not args.out:
            result.show(args.show or 20, truncate=False)
    elif args.command == "decode":
        query = decoded_topic.start_decoded_topic(
            spark, args.tables, args.out, args.work, available_now=args.every is None,
            processing_time=args.every)
        query.awaitTermination()
    else:
        def records() -> DataFrame:
            if args.kafka:
                return read_topic_stream(spark, KafkaTopic(args.kafka, args.topic))
            return read_table_stream(spark, args.tables, "application_messages")

        def publish(changed: DataFrame, topic: str) -> None:
            write_topic(changed, KafkaTopic(args.publish_to, topic))

        paths, sent = metric_stream.MetricPaths(args.work), publish if args.publish_to else None
        if args.together:
            metric_stream.start_combined_metrics(records(), paths, args.every is None, args.every,
                                                 publish=sent).awaitTermination()
        else:
            metric_stream.run_metrics_job(spark, records, paths, available_now=args.every is None,
                                          processing_time=args.every, publish=sent)


if __name__ == "__main__":
    main()
