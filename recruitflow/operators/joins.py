"""Join helpers with explicit rules for when a side may be broadcast.

A side is broadcast only when its size is known to be bounded: a
dimension whose row count has been checked against a limit.  A one-row
aggregate is used as a scalar subquery instead of being joined.  Anything
else is left to a shuffle join, where adaptive execution can still pick a
broadcast at run time or split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every executor, in rows.  Position lists
# are tens of rows; this leaves room while keeping the copy a few MB.
MAX_BROADCAST_ROWS = 100_000


def one_row_value(one_row: DataFrame) -> Column:
    """The single row of a global aggregate as a struct-valued scalar subquery.

    Spark runs the aggregate once and hands its value to every task as a
    constant: no join and no shuffle of the rows that use it.
    """
    return one_row.select(F.struct(*one_row.columns)).scalar()


def bounded_dimension(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast if it has at most ``max_rows`` rows.

    Counting a dimension is one cheap job.  Above the limit the frame is
    returned unmarked and joins fall back to shuffling.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def require_rows(df: DataFrame, what: str) -> None:
    """Fail before any work starts when a required input is empty."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty; nothing can be joined against it")
