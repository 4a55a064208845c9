"""Consecutive numbers for rows, given out in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recruitflow.session import checkpoint


def numbered(rows: DataFrame, order: str, column: str) -> DataFrame:
    """``rows`` with ``column`` counting from 1 in the order of the unique column ``order``.

    Rows are dealt out by ranges of ``order`` and numbered within each; a range
    then adds the sizes of the ranges before it.  Only those sizes, one row per
    range, pass through a single task.
    """
    ranged = checkpoint(rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(column, F.col("_offset") + place).drop("_range", "_offset"))
