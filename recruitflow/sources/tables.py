"""Batch and streaming scans of the stored tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Every read declares its schema, so Parquet column pruning and filter
pushdown reach the scan and no schema is ever inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recruitflow.schemas import JOB_POSITIONS, TABLES

# The positions a new store starts with, ids 1-9 in this order.
SEED_POSITIONS = [
    "Data Analyst",
    "Frontend Developer",
    "Backend Developer",
    "DevOps Engineer",
    "HR Executive",
    "Sales Associate",
    "Project Manager",
    "QA Engineer",
    "UI/UX Designer",
]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Full scan of one stored table with its declared schema."""
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(root, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever file system holds it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def table_bytes(spark: SparkSession, root: str, name: str) -> int:
    """Stored size of a table in bytes, from the file system's metadata."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None,
                      schema: StructType | None = None) -> DataFrame:
    """Unbounded scan of one table: files arriving under it become micro-batches.

    ``<root>/<name>.parquet`` may be a single file (one micro-batch) or a
    folder that producers keep adding files to.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema or TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A single-file table is streamed by filtering its folder to that file.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
            os.path.dirname(path))
    return reader.parquet(path)


def seed_positions(spark: SparkSession, names: list[str] | None = None) -> DataFrame:
    """The position table of a new store: ids from 1 in list order."""
    names = SEED_POSITIONS if names is None else names
    return spark.createDataFrame(list(enumerate(names, start=1)), JOB_POSITIONS)
