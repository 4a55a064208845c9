"""Topic records to typed rows and back.

Decoders keep one row per record, copies included, and never drop a
malformed record: its decoded fields are NULL, so it still reaches every
aggregate as the all-NULL group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recruitflow.functions.json import decode_object, is_json_object
from recruitflow.functions.text import parse_utc_timestamp
from recruitflow.schemas import APPLICATION_MESSAGE_VALUE, CANDIDATE_COLUMNS, METRIC_UPDATE_VALUE

RECORD_KEYS = ["partition", "offset", "timestamp"]
# JSON written to the application topic: time text in UTC with milliseconds.
MESSAGE_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}


def narrowed(schema: StructType, fields: list[str] | None) -> StructType:
    """The schema cut down to ``fields``, so the parser skips everything else."""
    if fields is None:
        return schema
    return StructType([f for f in schema.fields if f.name in set(fields)])


def decode_application_messages(records: DataFrame, fields: list[str] | None = None,
                                keep: list[str] | None = None,
                                flag: str | None = None) -> DataFrame:
    """Application topic records to typed application columns.

    ``fields`` narrows the decoded fields to what a caller needs; ``keep``
    chooses the record columns carried along (default partition, offset,
    timestamp); ``flag`` names an optional is-a-JSON-object column.
    """
    schema = narrowed(APPLICATION_MESSAGE_VALUE, fields)
    return decode_object(records, "value", schema,
                         keep if keep is not None else RECORD_KEYS, flag=flag)


def normalize_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Read text time columns as UTC timestamps; text without a full date and time becomes NULL.

    Columns that already are timestamps are left as they are.
    """
    types = dict(df.dtypes)
    return df.withColumns({c: parse_utc_timestamp(F.col(c)) for c in columns
                           if types.get(c) == "string"})


def quarantine_malformed_messages(records: DataFrame) -> DataFrame:
    """Records whose value is NULL, empty, not JSON, or JSON that is not an object.

    No parse into a schema is needed: the variant parse answers the question.
    """
    return records.where(~is_json_object(F.col("value"))).select(
        "partition", "offset", "key", "value", "timestamp")


def decode_metric_updates(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Metric changelog records to typed columns plus a ``parsed`` flag.

    With ``topic`` set only that changelog is read; the filter reaches the
    Parquet scan.
    """
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return decode_object(records, "value", METRIC_UPDATE_VALUE,
                         ["topic", "offset", "timestamp"], flag="parsed")


def parsed_metric_updates(records: DataFrame, topic: str, fields: list[str]) -> DataFrame:
    """Parsed records of one changelog, with ``timestamp``, ``offset`` and ``fields``."""
    decoded = decode_metric_updates(records, topic)
    return decoded.where("parsed").select("timestamp", "offset", *fields)


def dedupe_application_messages(records: DataFrame) -> DataFrame:
    """Keep the first delivery of each message: one row per distinct (key, value).

    Copies are grouped on the exact text of key and value (NULL equal to
    NULL, as grouping does); the earliest (timestamp, partition, offset)
    wins.  A minimum over a struct runs as a sort aggregate, combined
    map-side; leading the grouping with a 64-bit hash of key and value lets
    the sorter settle almost every comparison on that hash instead of on
    the long value text.  The text itself stays in the key, so equal hashes
    of different messages never merge.
    """
    first = (records
             .groupBy(F.xxhash64("key", "value").alias("_hash"), "key", "value")
             .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first")))
    return first.select("first.partition", "first.offset", "key", "value", "first.timestamp")


def application_message_value(df: DataFrame) -> DataFrame:
    """Render application rows as topic records: key = candidate id, value = JSON.

    ``df`` holds the eleven candidate columns and position_id,
    position_name, status, score, experience_years, candidate_id,
    application_id and submitted_at.  Every key is written, NULLs as JSON
    null; times are ISO-8601 UTC with milliseconds and a trailing Z.
    """
    ordered = CANDIDATE_COLUMNS + [
        "position_id", "position_name", "status", "score", "experience_years",
        "candidate_id", "application_id", "submitted_at"]
    options = dict(MESSAGE_JSON_OPTIONS, ignoreNullFields="false")
    return df.select(
        "application_id",
        F.col("candidate_id").alias("key"),
        F.to_json(F.struct(*ordered), options).alias("value"))
