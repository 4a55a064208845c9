"""Topics: Kafka when a broker is configured, else a file-backed topic.

Both forms give the same record columns (``topic, partition, offset, key,
value, timestamp`` with key and value as text), so every decoder and
aggregate runs unchanged on either.  The Kafka path needs the
spark-sql-kafka package on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic on ``servers`` (comma-separated host:port list)."""
    servers: str
    name: str


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def read_topic_batch(spark: SparkSession, topic: KafkaTopic) -> DataFrame:
    """Bounded replay of a Kafka topic, every partition from its first offset to the end."""
    raw = (spark.read.format("kafka")
           .option("kafka.bootstrap.servers", topic.servers)
           .option("subscribe", topic.name)
           .option("startingOffsets", "earliest")
           .option("endingOffsets", "latest")
           .load())
    return _kafka_records(raw)


def read_topic_stream(spark: SparkSession, topic: KafkaTopic,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Unbounded scan of a Kafka topic from its earliest offset."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", topic.servers)
              .option("subscribe", topic.name)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return _kafka_records(reader.load())


def write_topic(records: DataFrame, topic: KafkaTopic) -> None:
    """Publish ``key``/``value`` text records to a Kafka topic."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", topic.servers)
     .option("topic", topic.name)
     .save())
