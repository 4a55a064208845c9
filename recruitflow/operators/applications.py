"""Application intake: submissions to scored, stored and published applications.

A submission is a candidate message (the JSON the candidate topic
carries) plus the applicant's choices: position, years of experience and
noise.  Rows with the same ``seq`` are redeliveries of one submission.

A submission is rejected with the first reason that applies:

``malformed``          the message is NULL or not a JSON object
``unknown_candidate``  the message id is NULL or matches no stored id (ignoring case)
``unknown_position``   a position is given but does not exist
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recruitflow.functions.json import decode_object
from recruitflow.functions.scoring import application_score
from recruitflow.operators.joins import bounded_dimension, one_row_value, require_rows
from recruitflow.operators.numbering import numbered
from recruitflow.schemas import CANDIDATE_COLUMNS, CANDIDATE_MESSAGE_VALUE

SUBMITTED = "submitted"
APPLICATION_OUTPUT = ["application_id", "candidate_id", "position_id", "position_name",
                      "status", "score", "experience_years", "submitted_at"]
CHOICES = ["seq", "position_id", "experience_years", "noise", "submitted_at"]


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per ``seq``.

    Redeliveries are exact copies of the first delivery, so dropping
    identical rows leaves one row per ``seq``.  ``distinct`` runs as a hash
    aggregate with a map-side step, so many copies of one submission are
    collapsed before the shuffle.
    """
    return submissions.distinct()


def decode_submissions(submissions: DataFrame,
                       fields: list[str] | None = None) -> DataFrame:
    """Distinct submissions with the candidate message decoded.

    Adds ``is_object`` and the message fields (narrowed to ``fields``).
    """
    schema = CANDIDATE_MESSAGE_VALUE
    if fields is not None:
        schema = type(schema)([f for f in schema.fields if f.name in set(fields)])
    return decode_object(distinct_submissions(submissions), "value", schema, CHOICES,
                         flag="is_object")


def score_column() -> Column:
    return application_score(F.col("age"), F.col("experience_years"), F.col("noise"))


def score_submissions(submissions: DataFrame) -> DataFrame:
    """Each distinct submission's score from message age, experience and noise.

    The age counts only when the message sends it as a JSON number.
    """
    decoded = decode_submissions(submissions, ["age"])
    return decoded.select("seq", "age", "experience_years", "noise",
                          score_column().alias("score"))


def position_names(positions: DataFrame) -> DataFrame:
    """The position dimension keyed by ``position_id``, broadcast after a size check."""
    return bounded_dimension(positions.select(F.col("id").alias("position_id"),
                                              F.col("name").alias("position_name")))


def build_applications(submissions: DataFrame, positions: DataFrame) -> DataFrame:
    """The full application message of every submission whose message is an object.

    Candidate fields come from the message; position, status, score,
    experience and time come from the submission, so they win over any
    field of the same name in the message.  No reference is checked.
    """
    decoded = decode_submissions(submissions).where("is_object")
    named = decoded.join(position_names(positions), "position_id", "left")
    return named.select(
        (F.col("seq") + 1).alias("application_id"),
        *CANDIDATE_COLUMNS[:1],
        F.col("id").alias("candidate_id"),
        *CANDIDATE_COLUMNS[1:],
        "position_id", "position_name",
        F.lit(SUBMITTED).alias("status"),
        score_column().alias("score"),
        "experience_years", "submitted_at")


def stored_candidate_keys(candidates: DataFrame) -> DataFrame:
    """Stored ids by lower-case match key, one row per key.

    The key is computed again from the chosen id: the join then shuffles these few
    columns anew, and Spark can split a candidate with a large share of all records.
    """
    return (candidates.where(F.col("id").isNotNull())
            .groupBy(F.lower(F.col("id"))).agg(F.min("id").alias("stored_candidate_id"))
            .select(F.lower("stored_candidate_id").alias("_candidate_key"), "stored_candidate_id"))


def named_candidates(decoded: DataFrame, candidates: DataFrame) -> DataFrame:
    """The ids of stored candidates that any of the ``decoded`` submissions names.

    For a few submissions against a large store: their ids are broadcast if there
    are few enough, so the store is filtered where it is read and never shuffled.
    """
    ids = bounded_dimension(decoded.select(F.lower("id").alias("_named")).where("_named IS NOT NULL").distinct())
    return candidates.select("id").join(ids, F.lower(candidates["id"]) == F.col("_named"), "left_semi")


def judge_submissions(submissions: DataFrame, candidates: DataFrame,
                      positions: DataFrame, now: Column) -> DataFrame:
    """Every distinct submission with ``reason`` (NULL = accepted) and its application.

    ``now`` replaces a missing submission time.  Fails before any work if
    there are no positions.
    """
    require_rows(positions, "the position table")
    return judge_decoded(decode_submissions(submissions), candidates, positions, now)


def judge_decoded(decoded: DataFrame, candidates: DataFrame, positions: DataFrame, now: Column) -> DataFrame:
    """``judge_submissions`` for the output of ``decode_submissions``."""
    keyed = decoded.withColumn("_candidate_key", F.lower(F.col("id")))
    matched = keyed.join(stored_candidate_keys(candidates), "_candidate_key", "left")
    named = matched.join(position_names(positions).withColumn("_known_position", F.lit(True)),
                         "position_id", "left")
    reason = (F.when(~F.col("is_object"), F.lit("malformed"))
              .when(F.col("stored_candidate_id").isNull(), F.lit("unknown_candidate"))
              .when(F.col("position_id").isNotNull() & F.col("_known_position").isNull(),
                    F.lit("unknown_position")))
    return named.select(
        "seq", reason.alias("reason"),
        (F.col("seq") + 1).alias("application_id"),
        F.col("stored_candidate_id").alias("candidate_id"),
        "position_id", "position_name",
        F.lit(SUBMITTED).alias("status"),
        score_column().alias("score"),
        "experience_years",
        F.coalesce(F.col("submitted_at"), now).alias("submitted_at"),
        F.col("submitted_at").alias("original_submitted_at"),
        *[F.col(c).alias(f"message_{c}") for c in CANDIDATE_COLUMNS])


def with_free_ids(accepted: DataFrame, used: DataFrame) -> DataFrame:
    """``seq`` and ``application_id`` of accepted submissions, none of them in ``used(id)``.

    An application keeps its own id if that is free.  The others get the numbers
    after the largest id in use or wanted, in the order of ``seq``.
    """
    wanted = accepted.select("seq", "application_id")
    taken = used.select(F.col("id").alias("application_id"))
    top = one_row_value(taken.unionByName(wanted.select("application_id"))
                        .agg(F.max("application_id").alias("id"))).getField("id")
    moved = numbered(wanted.join(taken, "application_id", "left_semi"), "seq", "_number")
    return wanted.join(taken, "application_id", "left_anti").select("seq", "application_id").unionByName(
        moved.select("seq", (top + F.col("_number")).alias("application_id")))


def accepted_applications(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).select(*APPLICATION_OUTPUT)


def rejected_submissions(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select("seq", "reason")


def application_messages_of(judged: DataFrame) -> DataFrame:
    """Accepted applications as full topic messages: message fields plus the application."""
    accepted = judged.where(F.col("reason").isNull())
    return accepted.select(*[F.col(f"message_{c}").alias(c) for c in CANDIDATE_COLUMNS],
                           *APPLICATION_OUTPUT)


def check_application_references(decoded: DataFrame, candidates: DataFrame,
                                 positions: DataFrame) -> DataFrame:
    """Published records whose candidate or position does not exist.

    ``decoded`` holds partition, offset, id and position_id of records
    whose value is a JSON object.  One row per (record, reason); a record
    can have both reasons.
    """
    keyed = decoded.withColumn("_candidate_key", F.lower(F.col("id")))
    matched = keyed.join(stored_candidate_keys(candidates), "_candidate_key", "left")
    named = matched.join(position_names(positions).withColumn("_known_position", F.lit(True)),
                         "position_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("stored_candidate_id").isNull(), F.lit("unknown_candidate")),
        F.when(F.col("position_id").isNotNull() & F.col("_known_position").isNull(),
               F.lit("unknown_position"))))
    return named.select("partition", "offset", F.explode(reasons).alias("reason"))


REJECT_REASONS = ["malformed", "unknown_candidate", "unknown_position"]


def intake_funnel_by_day(judged: DataFrame) -> DataFrame:
    """Per UTC day of submission: submissions, accepted, and rejects by reason.

    ``judged`` is the output of ``judge_submissions`` with the submission's
    own time in ``original_submitted_at``; a submission without a time
    falls in the NULL day.  One hash aggregate, combined map-side.
    """
    utc_wall_clock = F.to_utc_timestamp(F.col("original_submitted_at"), F.current_timezone())
    counts = [F.count(F.lit(1)).alias("submissions"),
              F.count_if(F.col("reason").isNull()).alias("accepted")]
    counts += [F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]
    return (judged.withColumn("submitted_day", F.to_date(utc_wall_clock))
            .groupBy("submitted_day").agg(*counts))
