"""Store-side operators: deletes with their cascades, reconciliation, reports.

Deletes follow the store's foreign keys: removing a candidate removes its
applications, removing a position clears the position of its applications.
Running metrics only add, so after a delete they are recomputed in batch
from the store (``position_metrics_from_store``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from pyspark.sql.window import Window

from recruitflow.operators.applications import position_names
from recruitflow.operators.joins import bounded_dimension, one_row_value
from recruitflow.operators.messages import application_message_value
from recruitflow.operators.metrics import POSITION_KEYS
from recruitflow.session import checkpoint


def id_set(spark: SparkSession, ids: Iterable[str] | DataFrame, column: str) -> DataFrame:
    """A deletion set as a one-column frame; a Python list becomes a small frame."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).alias(column))
    dtype = IntegerType() if column == "position_id" else StringType()
    return spark.createDataFrame([(i,) for i in ids],
                                 StructType([StructField(column, dtype, True)]))


def delete_candidates(candidates: DataFrame, applications: DataFrame,
                      ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove candidates by id (ignoring case) and, by cascade, their applications.

    Returns ``(remaining_candidates, remaining_applications)``.  An
    application with a NULL candidate_id is kept.  The deletion set is
    broadcast only if its row count is within the broadcast limit.
    """
    keys = bounded_dimension(
        ids.select(F.lower(F.col(ids.columns[0])).alias("_key")).where("_key IS NOT NULL")
        .distinct())
    kept_candidates = candidates.join(keys, F.lower(candidates["id"]) == keys["_key"],
                                      "left_anti")
    kept_apps = applications.join(keys, F.lower(applications["candidate_id"]) == keys["_key"],
                                  "left_anti")
    return kept_candidates, kept_apps


def delete_positions(positions: DataFrame, applications: DataFrame,
                     ids: list[int]) -> tuple[DataFrame, DataFrame]:
    """Remove positions by id; their applications stay with position_id cleared.

    Position sets are small, so membership is a row-local ``isin`` test with
    no join at all.
    """
    ids = [int(i) for i in ids]
    kept_positions = positions.where(~F.col("id").isin(ids))
    cleared = F.when(F.col("position_id").isin(ids), F.lit(None).cast("int")) \
        .otherwise(F.col("position_id"))
    kept_apps = applications.withColumn("position_id", cleared)
    return kept_positions, kept_apps.select(*applications.columns)


def reconcile_store_and_topic(applications: DataFrame, decoded: DataFrame) -> DataFrame:
    """Stored vs published applications: 'unpublished', 'not_stored', 'repeated'.

    ``decoded`` carries ``application_id`` and ``submitted_at`` of each topic
    record.  Records are counted per id map-side first; the store's ids and
    the per-id counts then meet in one full outer join on the id.  Stored
    applications older than the earliest published one are not expected on
    the topic and are never called unpublished.
    """
    carried = decoded.where(F.col("application_id").isNotNull())
    # One row per published id, checkpointed: the join and the earliest
    # time both read it, so the topic is read and parsed once.
    per_id = checkpoint(carried.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min("submitted_at").alias("_first")))
    since = one_row_value(per_id.agg(F.min("_first").alias("since"))).getField("since")
    counts = per_id.drop("_first")
    stored = applications.select(F.col("id").alias("application_id"), "submitted_at",
                                 F.lit(True).alias("_in_store"))
    both = stored.join(counts, "application_id", "full_outer")
    in_store = F.coalesce(F.col("_in_store"), F.lit(False))
    issues = F.array(
        F.when(in_store & F.col("message_count").isNull()
               & (F.col("submitted_at") >= since), F.lit("unpublished")),
        F.when(~in_store, F.lit("not_stored")),
        F.when(F.col("message_count") >= 2, F.lit("repeated")),
    )
    return both.select("application_id", F.explode(F.array_compact(issues)).alias("issue"),
                       F.coalesce(F.col("message_count"), F.lit(0)).alias("message_count"))


def unpublished_applications(applications: DataFrame, candidates: DataFrame, positions: DataFrame,
                             decoded: DataFrame) -> DataFrame:
    """Stored applications missing from the topic, as the records that should be there.

    ``decoded`` is as in ``reconcile_store_and_topic``.  Applications of people who
    are no longer stored have no message and are left out.
    """
    missing = reconcile_store_and_topic(applications, decoded).where("issue = 'unpublished'")
    lost = applications.join(missing.select(F.col("application_id").alias("id")), "id", "left_semi")
    return encode_applications(lost, candidates, positions)


def encode_applications(applications: DataFrame, candidates: DataFrame, positions: DataFrame) -> DataFrame:
    """Stored applications of stored candidates as application topic records."""
    apps = applications.withColumnRenamed("id", "application_id")
    joined = apps.join(candidates, apps["candidate_id"] == candidates["id"], "inner")
    return application_message_value(joined.join(position_names(positions), "position_id", "left"))


def position_shortlist(applications: DataFrame, candidates: DataFrame, positions: DataFrame,
                       k: int = 10) -> DataFrame:
    """Per position its ``k`` best-scored applicants, with their contact data.

    Higher scores come first, then earlier submission (unknown last), then the
    smaller application id.  A person's applications for a position are first
    reduced to the best one, map-side.  The rank limit is applied within each task
    before rows are shuffled by position, and contact data joins only the few
    rows that are left.
    """
    order = [(-F.col("score")).alias("less"), F.col("submitted_at").isNull().alias("undated"),
             "submitted_at", F.col("id").alias("application_id")]
    scored = applications.where("score IS NOT NULL AND candidate_id IS NOT NULL").join(
        position_names(positions), "position_id")
    best = (scored.groupBy(*POSITION_KEYS, "candidate_id").agg(F.min(F.struct(*order)).alias("best"))
            .join(candidates.select(F.col("id").alias("candidate_id")), "candidate_id", "left_semi"))
    rank = F.row_number().over(Window.partitionBy("position_id").orderBy("best"))
    listed = best.withColumn("rank", rank).where(F.col("rank") <= k)
    contacts = candidates.select(F.col("id").alias("candidate_id"), "full_name", "email", "phone")
    return listed.join(contacts, "candidate_id").select(
        *POSITION_KEYS, "rank", "best.application_id", "candidate_id", "full_name", "email", "phone",
        (-F.col("best.less")).alias("score"), "best.submitted_at")


def repeat_applicants(applications: DataFrame) -> DataFrame:
    """Candidates with two or more stored applications, and over what period."""
    return (applications.where(F.col("candidate_id").isNotNull())
            .groupBy("candidate_id").agg(
                F.count(F.lit(1)).alias("application_count"),
                F.count_distinct("position_id").alias("distinct_positions"),
                F.min("submitted_at").alias("first_submitted_at"),
                F.max("submitted_at").alias("last_submitted_at"))
            .where(F.col("application_count") >= 2))


def candidate_activity(candidates: DataFrame, applications: DataFrame) -> DataFrame:
    """Per stored candidate: applications, positions, mean score and active time.

    Applications are first summed per (candidate, position), so a candidate with a
    huge number of them reaches the join as one row.  Candidates without
    applications have 0 counts and NULL measures.
    """
    pairs = applications.where(F.col("candidate_id").isNotNull()).groupBy("candidate_id", "position_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("bigint")).alias("score_sum"),
        F.count("score").alias("score_n"), F.min("submitted_at").alias("first"), F.max("submitted_at").alias("last"))
    activity = pairs.groupBy("candidate_id").agg(
        F.sum("n").alias("n"), F.count("position_id").alias("positions"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("score_n")).alias("mean_score"),
        ((F.unix_micros(F.max("last")) - F.unix_micros(F.min("first"))) / 1_000_000).alias("active_seconds"))
    return candidates.select(F.col("id").alias("candidate_id")).join(activity, "candidate_id", "left").select(
        "candidate_id", F.coalesce("n", F.lit(0)).alias("application_count"),
        F.coalesce("positions", F.lit(0)).alias("distinct_positions"), "mean_score", "active_seconds")


def position_metrics_from_store(applications: DataFrame, candidates: DataFrame,
                                positions: DataFrame) -> DataFrame:
    """Per-position metrics recomputed from stored applications.

    Applications are first summed per (candidate, position), so the join to
    candidate ages moves one row per pair instead of one per application,
    and a candidate with a huge number of applications is a handful of
    rows.  The mean age is weighted by each pair's application count, which
    equals the mean over applications.
    """
    pairs = applications.groupBy("candidate_id", "position_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("score").cast("bigint")).alias("score_sum"),
        F.count("score").alias("score_n"),
        F.sum(F.col("experience_years").cast("bigint")).alias("experience_sum"),
        F.count("experience_years").alias("experience_n"))
    ages = candidates.select(F.col("id").alias("candidate_id"), "age")
    with_age = pairs.join(ages, "candidate_id", "left")
    per_position = with_age.groupBy("position_id").agg(
        F.sum("n").alias("application_count"),
        F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n"),
        F.sum("experience_sum").alias("experience_sum"),
        F.sum("experience_n").alias("experience_n"),
        F.sum(F.col("age").cast("bigint") * F.col("n")).alias("age_sum"),
        F.sum(F.when(F.col("age").isNotNull(), F.col("n"))).alias("age_n"))
    names = bounded_dimension(positions.select(F.col("id").alias("position_id"),
                                               F.col("name").alias("position_name")))
    named = per_position.join(names, "position_id", "left")
    return named.select(
        *POSITION_KEYS,
        F.try_divide(F.col("score_sum").cast("double"), F.col("score_n")).alias("total_score"),
        F.try_divide(F.col("experience_sum").cast("double"), F.col("experience_n"))
        .alias("total_experience_years"),
        F.col("application_count"),
        F.try_divide(F.col("age_sum").cast("double"), F.col("age_n")).alias("average_age"))
