"""Relational stores over JDBC: partitioned scans, pushed-down counts, batched appends.

Reads split the table on a numeric column so every executor reads a range
in parallel; counts run inside the database through the ``query`` option;
appends are batched per partition.  The driver jar of the database must be
on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Full scan of a table; with a partition column, one range per partition."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def count_jdbc_rows(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """``COUNT(*)`` computed by the database itself: one row, column ``n``."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT COUNT(*) AS n FROM {table}"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str,
                properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append rows; each partition inserts in batches of ``batch_size``."""
    writer = (df.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
