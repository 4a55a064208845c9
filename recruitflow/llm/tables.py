"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.session import fresh_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back from there.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns but the text), ``text`` and ``row_key``, a hash of both.

    Packing the other columns keeps them clear of an operator's own names.  Rows
    that repeat in every column share a key, and so always share a result.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name != text]
    row = F.struct(*others) if others else F.struct(F.lit(True).alias("present"))
    return (docs.select(row.alias("row"), F.col(f"`{text}`").cast("string").alias("text"))
            .withColumn("row_key", F.xxhash64("row", "text")))
