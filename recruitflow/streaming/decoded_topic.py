"""Decode the application topic once, incrementally, into a typed table.

Parsing JSON is the largest cost of every topic query.  This job streams
the topic's records, decodes each once and appends the typed rows to a
Parquet table partitioned by UTC day of arrival, through Spark's
exactly-once file sink (its commit log lists the files of every committed
micro-batch, so readers never see a half-written batch and a restart
resumes from the checkpoint).  Repeated analytics then read typed columns,
pruned to what they use and to the days they need, instead of parsing
text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recruitflow.operators import messages
from recruitflow.schemas import APPLICATION_MESSAGE_VALUE, APPLICATION_MESSAGES
from recruitflow.sources.tables import read_table_stream

DAY_COLUMN = "arrival_day"


def decoded_records(records: DataFrame) -> DataFrame:
    """Topic records with their decoded fields, an object flag and the arrival day."""
    decoded = messages.decode_application_messages(
        records, keep=["partition", "offset", "key", "timestamp"], flag="is_object")
    utc_wall_clock = F.to_utc_timestamp(F.col("timestamp"), F.current_timezone())
    return decoded.withColumn(DAY_COLUMN, F.to_date(utc_wall_clock))


def start_decoded_topic(spark: SparkSession, root: str, table_path: str, checkpoint: str,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start (or resume) decoding ``<root>/application_messages`` into ``table_path``."""
    records = read_table_stream(spark, root, "application_messages")
    writer = (decoded_records(records).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .partitionBy(DAY_COLUMN)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(table_path)


def read_decoded_topic(spark: SparkSession, table_path: str) -> DataFrame:
    """The decoded table; only files of committed micro-batches are read."""
    columns = ([f.name for f in APPLICATION_MESSAGES.fields if f.name != "value"]
               + ["is_object"] + [f.name for f in APPLICATION_MESSAGE_VALUE.fields]
               + [DAY_COLUMN])
    return spark.read.parquet(table_path).select(*columns)
