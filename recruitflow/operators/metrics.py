"""Application metrics: per position, per score band, per experience band.

Each aggregate is a hash aggregate with a map-side partial step, so the
shuffle carries one small row per group per input partition however many
records there are, and a group holding most records (the malformed group,
band 30, a load-test account) costs nothing extra.

Counts use ``count(id)``: records with a NULL id (malformed ones) form a
group but add 0, and copies of a record are all counted.  The two "total"
measures of a position are means; the names are the wire format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recruitflow.functions.bands import experience_band, score_band

POSITION_KEYS = ["position_id", "position_name"]
POSITION_MEASURES = ["total_score", "total_experience_years", "application_count", "average_age"]
POSITION_INPUTS = ["id", "position_id", "position_name", "score", "experience_years", "age"]


def with_score_band(df: DataFrame, column: str = "score") -> DataFrame:
    return df.withColumn("score_range", score_band(F.col(column)))


def with_experience_band(df: DataFrame, column: str = "experience_years") -> DataFrame:
    return df.withColumn("experience_years_range", experience_band(F.col(column)))


def applications_per_position(apps: DataFrame, *extra_keys: str) -> DataFrame:
    """Mean score, mean experience, count of ids and mean age per position.

    ``extra_keys`` are grouped on before the position, e.g. a day column.
    """
    return apps.groupBy(*extra_keys, *POSITION_KEYS).agg(
        F.avg("score").alias("total_score"),
        F.avg("experience_years").alias("total_experience_years"),
        F.count("id").alias("application_count"),
        F.avg("age").alias("average_age"),
    )


def applications_per_score_range(apps: DataFrame) -> DataFrame:
    """Count of ids per ten-point score band; empty bands are absent."""
    return (apps.select(score_band(F.col("score")).alias("score_range"), "id")
            .groupBy("score_range").agg(F.count("id").alias("application_count")))


def applications_per_experience_years(apps: DataFrame) -> DataFrame:
    """Count of ids per two-year experience band."""
    return (apps.select(experience_band(F.col("experience_years"))
                        .alias("experience_years_range"), "id")
            .groupBy("experience_years_range").agg(F.count("id").alias("application_count")))


#: The group column of each metric's changelog topic.
TOPIC_GROUPS = {
    "applications_per_position": "position_id",
    "applications_per_score_range": "score_range",
    "applications_per_experience_years": "experience_years_range",
}


def counts_by_topic(apps: DataFrame) -> DataFrame:
    """``topic``, ``group_id`` and ``application_count`` of all three metrics, from one pass.

    Records are first counted per combination of the three groups, a few hundred
    rows; only those are then listed once per metric.
    """
    combined = (with_experience_band(with_score_band(apps)).groupBy(*TOPIC_GROUPS.values())
                .agg(F.count("id").alias("n")))
    groups = F.array(*(F.struct(F.lit(topic).alias("topic"), F.col(column).alias("group_id"))
                       for topic, column in TOPIC_GROUPS.items()))
    return (combined.select("n", F.inline(groups)).groupBy("topic", "group_id")
            .agg(F.sum("n").alias("application_count")))


def distinct_applicants_per_position(apps: DataFrame) -> DataFrame:
    """Per position: count of ids and exact number of distinct ids.

    Spark plans the distinct count as an aggregate on (position, id) first,
    which collapses a candidate's repeated applications map-side.
    """
    return apps.groupBy(*POSITION_KEYS).agg(
        F.count("id").alias("application_count"),
        F.count_distinct("id").alias("distinct_candidates"),
    )


def approx_distinct_applicants_per_position(apps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per position: exact count of ids and a HyperLogLog++ distinct estimate.

    With a relative standard deviation of 1% an error of 5% is five standard
    deviations away, and a group without ids estimates 0.  The sketch is a
    fixed few kilobytes per group whatever the topic size.
    """
    return apps.groupBy(*POSITION_KEYS).agg(
        F.count("id").alias("application_count"),
        F.approx_count_distinct("id", rsd).alias("distinct_candidates_estimate"),
    )


def _running(total: Column, group: list[str]) -> Column:
    window = (Window.partitionBy(*group).orderBy("batch_day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(total).over(window)


def _batch_day(df: DataFrame) -> DataFrame:
    """The UTC calendar date of arrival, whatever the session time zone."""
    utc_wall_clock = F.to_utc_timestamp(F.col("timestamp"), F.current_timezone())
    return df.withColumn("batch_day", F.to_date(utc_wall_clock))


def position_metrics_changelog(apps: DataFrame) -> DataFrame:
    """The per-position update stream with one micro-batch per day of arrival.

    Records are first reduced to one row of sums per (day, position); the
    running sums over days then run on that small frame, one window
    partition per position.  Means are running sums over running counts,
    so each row equals the all-time aggregate as of that day.
    """
    daily = (_batch_day(apps).groupBy("batch_day", *POSITION_KEYS).agg(
        F.sum(F.col("score").cast("bigint")).alias("score_sum"),
        F.count("score").alias("score_n"),
        F.sum(F.col("experience_years").cast("bigint")).alias("experience_sum"),
        F.count("experience_years").alias("experience_n"),
        F.count("id").alias("id_n"),
        F.sum(F.col("age").cast("bigint")).alias("age_sum"),
        F.count("age").alias("age_n"),
    ))
    sums = ["score_sum", "score_n", "experience_sum", "experience_n", "id_n", "age_sum", "age_n"]
    running = daily.select("batch_day", *POSITION_KEYS,
                           *[_running(F.col(c), POSITION_KEYS).alias(c) for c in sums])
    return running.select(
        "batch_day", *POSITION_KEYS,
        F.try_divide(F.col("score_sum").cast("double"), F.col("score_n")).alias("total_score"),
        F.try_divide(F.col("experience_sum").cast("double"), F.col("experience_n"))
        .alias("total_experience_years"),
        F.col("id_n").alias("application_count"),
        F.try_divide(F.col("age_sum").cast("double"), F.col("age_n")).alias("average_age"),
    )


def _band_changelog(banded: DataFrame, band_column: str) -> DataFrame:
    daily = (_batch_day(banded).groupBy("batch_day", band_column)
             .agg(F.count("id").alias("day_count")))
    return daily.select("batch_day", band_column,
                        _running(F.col("day_count"), [band_column]).alias("application_count"))


def score_band_changelog(apps: DataFrame) -> DataFrame:
    """Per-day running count of ids for each score band that had records that day."""
    return _band_changelog(with_score_band(apps), "score_range")


def experience_band_changelog(apps: DataFrame) -> DataFrame:
    """Per-day running count of ids for each experience band that had records that day."""
    return _band_changelog(with_experience_band(apps), "experience_years_range")


def band_applications(apps: DataFrame) -> DataFrame:
    """Label stored applications with their score and experience bands."""
    return apps.select("id", score_band(F.col("score")).alias("score_range"),
                       experience_band(F.col("experience_years")).alias("experience_years_range"))


def late_records(apps: DataFrame, delay_seconds: int = 60) -> DataFrame:
    """Records that reached the topic more than ``delay_seconds`` after submission.

    Lateness is exact to the microsecond.  This is a report only: the
    running metrics still count these records.
    """
    micros = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("submitted_at"))
    return (apps.where(F.col("submitted_at").isNotNull())
            .where(micros > F.lit(delay_seconds * 1_000_000))
            .select("partition", "offset", "position_id", "submitted_at", "timestamp",
                    (micros / 1e6).alias("lateness_seconds")))


def position_metrics_by_submission_day(apps: DataFrame) -> DataFrame:
    """Per-position metrics by UTC day of submission (event time), not of arrival.

    A record that reached the topic days late counts toward the day it was
    submitted; records without a submission time form the NULL day.
    """
    utc_wall_clock = F.to_utc_timestamp(F.col("submitted_at"), F.current_timezone())
    dated = apps.withColumn("submitted_day", F.to_date(utc_wall_clock))
    return applications_per_position(dated, "submitted_day")


def publish_latency_by_day(apps: DataFrame, delay_seconds: int = 60,
                           accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of submission: how long records took to reach the topic.

    ``apps`` holds ``submitted_at`` and ``timestamp`` of each record; records
    without a submission time are left out.  The median and 95th percentile
    come from a quantile sketch of fixed size per day (rank error at most
    1/``accuracy`` of the day's records); the count, maximum and number
    later than ``delay_seconds`` are exact.
    """
    micros = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("submitted_at"))
    utc_wall_clock = F.to_utc_timestamp(F.col("submitted_at"), F.current_timezone())
    timed = (apps.where(F.col("submitted_at").isNotNull())
             .select(F.to_date(utc_wall_clock).alias("submitted_day"),
                     (micros / 1e6).alias("latency_seconds"), micros.alias("_micros")))
    quantiles = F.percentile_approx("latency_seconds", [0.5, 0.95], accuracy)
    return (timed.groupBy("submitted_day")
            .agg(F.count(F.lit(1)).alias("records"), quantiles.alias("_q"),
                 F.max("latency_seconds").alias("max_seconds"),
                 F.count_if(F.col("_micros") > delay_seconds * 1_000_000).alias("late_records"))
            .select("submitted_day", "records",
                    F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"),
                    "max_seconds", "late_records"))
