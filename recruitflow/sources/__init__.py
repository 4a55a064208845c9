"""Scans and sinks: stored tables, topics and idempotent batch writes."""

from recruitflow.sources.sinks import (
    append_new, batch_folder, publish_records, read_batches, write_batch,
)
from recruitflow.sources.jdbc import append_jdbc, count_jdbc_rows, read_jdbc_table
from recruitflow.sources.tables import read_table, read_table_stream, seed_positions, table_path
from recruitflow.sources.topics import (
    KafkaTopic, read_topic_batch, read_topic_stream, write_topic,
)

__all__ = [
    "KafkaTopic", "append_jdbc", "append_new", "count_jdbc_rows", "read_jdbc_table",
    "seed_positions", "batch_folder", "publish_records", "read_batches",
    "read_table", "read_table_stream", "read_topic_batch", "read_topic_stream",
    "table_path", "write_batch", "write_topic",
]
