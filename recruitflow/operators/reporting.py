"""Dashboard reports over metric changelogs, store counts and refresh history.

A changelog carries each group's new cumulative value, so its current
state is the latest row per group (``latest_per_key``).  Summing every
update (``reduce="sum"``) reproduces the inflated chart a naive reader of
the changelog draws, and ``changelog_tail`` the table of the last n updates
that may repeat or miss groups; both are kept as separate reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recruitflow.operators.joins import one_row_value
from recruitflow.operators.metrics import TOPIC_GROUPS
from recruitflow.session import checkpoint


def latest_per_key(log: DataFrame, keys: list[str], order: list[str],
                   fields: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple in each ``keys`` group.

    ``max`` over a struct led by the order columns is an ordinary hash
    aggregate with a partial step, so a group's history is never gathered
    in one place.
    """
    latest = log.groupBy(*keys).agg(
        F.max(F.struct(*order, *(f for f in fields if f not in order))).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{f}").alias(f) for f in fields])


def published_differences(updates: DataFrame, actual: DataFrame) -> DataFrame:
    """Each group's latest published count against ``actual`` (topic, group_id, application_count).

    Null groups are groups too.  A side that lacks the group, or a null count, is 0
    in the difference.
    """
    group = F.coalesce(*(F.when(F.col("topic") == topic, F.col(column)) for topic, column in TOPIC_GROUPS.items()))
    known = updates.where(F.col("topic").isin(*TOPIC_GROUPS)).withColumn("group_id", group)
    published = latest_per_key(known, ["topic", "group_id"], ["timestamp", "offset"],
                               ["timestamp", "application_count"]).alias("published")
    actual = actual.alias("actual")
    both = published.join(actual, (F.col("published.topic") == F.col("actual.topic"))
                          & F.col("published.group_id").eqNullSafe(F.col("actual.group_id")), "full_outer")
    zero = F.lit(0).cast("long")
    return both.select(
        F.coalesce("published.topic", "actual.topic").alias("topic"),
        F.coalesce("published.group_id", "actual.group_id").alias("group_id"),
        F.col("published.application_count").alias("published_count"),
        F.col("published.timestamp").alias("published_at"),
        F.coalesce("actual.application_count", zero).alias("actual_count"),
        (F.coalesce("published.application_count", zero)
         - F.coalesce("actual.application_count", zero)).alias("difference"))


def changelog_tail(log: DataFrame, n: int, order: str, columns: list[str]) -> DataFrame:
    """The last ``n`` records by ``order`` (all if fewer), ascending.

    A top-k: each partition keeps its own best n, and only those reach the
    final merge.
    """
    return log.orderBy(F.col(order).desc()).limit(n).select(*columns).orderBy(order)


def band_counts(log: DataFrame, band: str, reduce: str = "latest") -> DataFrame:
    """Bar heights per non-NULL band from a band-count changelog.

    ``latest`` takes each band's newest count (by timestamp, then offset);
    ``sum`` adds up every cumulative update, copies included.
    """
    log = log.where(F.col(band).isNotNull())
    if reduce == "latest":
        return latest_per_key(log, [band], ["timestamp", "offset"], ["application_count"])
    if reduce == "sum":
        return log.groupBy(band).agg(F.coalesce(F.sum("application_count"), F.lit(0)).alias("application_count"))
    raise ValueError(f"reduce must be 'latest' or 'sum', not {reduce!r}")


def with_share(counts: DataFrame, count: str = "application_count") -> DataFrame:
    """Add ``percent``: each count as a percentage of the sum of all counts.

    The sum is a one-row aggregate used as a scalar subquery, so the rows
    are never gathered into one partition.  NULL when the sum is 0.
    """
    total = one_row_value(counts.agg(F.sum(count).alias("total"))).getField("total")
    percent = F.try_divide(F.col(count).cast("double") * 100, total)
    return counts.withColumn("percent", F.when(total == 0, F.lit(None)).otherwise(percent))


def overview_totals(applications: DataFrame, candidates: DataFrame,
                    positions: DataFrame) -> DataFrame:
    """One row: row counts of the application, candidate and position tables."""
    apps = applications.agg(F.count(F.lit(1)).alias("total_applications"))
    cands = one_row_value(candidates.agg(F.count(F.lit(1)).alias("n"))).getField("n")
    poss = one_row_value(positions.agg(F.count(F.lit(1)).alias("n"))).getField("n")
    return apps.select("total_applications", cands.alias("total_candidates"),
                       poss.alias("total_positions"))


TOTALS = ["total_applications", "total_candidates", "total_positions"]
DELTAS = ["delta_applications", "delta_candidates", "delta_positions"]


def overview_deltas(refreshes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each total's change since the same session's previous refresh; 0 the first time.

    A session can hold a huge share of all refreshes, so rows are not
    grouped by session.  They are range-partitioned on (session_id,
    taken_at), which splits a busy session over several partitions by its
    times, and each row's partition number is pinned with a checkpoint.
    ``lag`` then runs within (partition, session), and the first row of
    each such run takes its predecessor from the last row of the nearest
    earlier non-empty partition: one row per partition, so that small frame
    is broadcast.  Two identical rows are adjacent, so one takes the delta
    against the row before and the other gets 0.
    """
    keys = ("session_id", "taken_at")
    # Without a fixed count, adaptive execution sizes the range partitions.
    ranged_rows = (refreshes.repartitionByRange(partitions, *keys) if partitions
                   else refreshes.repartitionByRange(*keys))
    ranged = checkpoint(ranged_rows.withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part", "session_id").orderBy("taken_at")
    local = ranged.select(
        "session_id", "taken_at", *TOTALS, "_part",
        F.row_number().over(within).alias("_rn"),
        *[F.lag(t).over(within).alias(f"_lag_{t}") for t in TOTALS])
    tails = ranged.groupBy("_part").agg(
        F.max(F.struct("session_id", "taken_at", *TOTALS)).alias("_tail"))
    # One row per partition: ordering them on one task is bounded by the
    # partition count, not by the data.
    before = tails.select(
        "_part", F.lag("_tail").over(Window.orderBy("_part")).alias("_before"))
    joined = local.join(F.broadcast(before), "_part", "left")
    same_session = F.col("_before.session_id") == F.col("session_id")
    deltas: list[Column] = []
    for total, delta in zip(TOTALS, DELTAS):
        previous = F.when(F.col("_rn") > 1, F.col(f"_lag_{total}")) \
            .when(same_session, F.col(f"_before.{total}"))
        deltas.append((F.col(total) - F.coalesce(previous, F.col(total))).alias(delta))
    return joined.select("session_id", "taken_at", *TOTALS, *deltas)


def snapshot_deltas(history: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each snapshot's change in every total since the snapshot before it; 0 for the first.

    ``history`` is the append-only snapshot table (taken_at and the three
    totals).  It is one long series, handled like a single refresh session.
    """
    series = history.withColumn("session_id", F.lit(""))
    return overview_deltas(series, partitions).drop("session_id")
