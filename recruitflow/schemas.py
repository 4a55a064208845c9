"""Declared schemas of every table, topic record and JSON message.

Nothing is inferred: tables are read with these schemas and JSON text is
parsed with them, so a new or missing field never changes a plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The eleven candidate columns, in store order.
CANDIDATE_FIELDS = _struct(
    ("id", StringType()),
    ("full_name", StringType()),
    ("gender", StringType()),
    ("age", IntegerType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("city", StringType()),
    ("country", StringType()),
    ("nationality", StringType()),
    ("picture_url", StringType()),
    ("registered_at", TimestampType()),
)
CANDIDATE_COLUMNS = [f.name for f in CANDIDATE_FIELDS.fields]

JOB_POSITIONS = _struct(("id", IntegerType()), ("name", StringType()))

APPLICATION = _struct(
    ("id", LongType()),
    ("candidate_id", StringType()),
    ("position_id", IntegerType()),
    ("status", StringType()),
    ("score", IntegerType()),
    ("experience_years", IntegerType()),
    ("submitted_at", TimestampType()),
)

# Applications as intake stores them: the store's columns plus the position
# name, with the key named application_id as on the topic.
INTAKE_APPLICATION = _struct(
    ("application_id", LongType()),
    ("candidate_id", StringType()),
    ("position_id", IntegerType()),
    ("position_name", StringType()),
    ("status", StringType()),
    ("score", IntegerType()),
    ("experience_years", IntegerType()),
    ("submitted_at", TimestampType()),
)

PROFILE_RESPONSES = _struct(
    ("response_id", LongType()),
    ("fetched_at", TimestampType()),
    ("status_code", IntegerType()),
    ("body", StringType()),
)

SUBMISSIONS = _struct(
    ("seq", LongType()),
    ("key", StringType()),
    ("value", StringType()),
    ("position_id", IntegerType()),
    ("experience_years", IntegerType()),
    ("noise", IntegerType()),
    ("submitted_at", TimestampType()),
)

# A topic partition's records, as a file-backed topic stores them.
APPLICATION_MESSAGES = _struct(
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("key", StringType()),
    ("value", StringType()),
    ("timestamp", TimestampType()),
)

METRIC_UPDATES = _struct(
    ("topic", StringType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("value", StringType()),
)

DASHBOARD_REFRESHES = _struct(
    ("session_id", StringType()),
    ("taken_at", TimestampType()),
    ("total_applications", LongType()),
    ("total_candidates", LongType()),
    ("total_positions", LongType()),
)

OVERVIEW_SNAPSHOT = _struct(
    ("taken_at", TimestampType()),
    ("total_applications", LongType()),
    ("total_candidates", LongType()),
    ("total_positions", LongType()),
)

TABLES: dict[str, StructType] = {
    "job_positions": JOB_POSITIONS,
    "candidate": CANDIDATE_FIELDS,
    "application": APPLICATION,
    "profile_responses": PROFILE_RESPONSES,
    "submissions": SUBMISSIONS,
    "application_messages": APPLICATION_MESSAGES,
    "metric_updates": METRIC_UPDATES,
    "dashboard_refreshes": DASHBOARD_REFRESHES,
}

# JSON value of an application topic message.  Older messages carry only the
# candidate fields and the position, status, score and experience; newer ones
# also carry candidate_id, application_id and submitted_at.
APPLICATION_MESSAGE_VALUE = _struct(
    ("id", StringType()),
    ("candidate_id", StringType()),
    ("application_id", LongType()),
    ("position_id", IntegerType()),
    ("position_name", StringType()),
    ("status", StringType()),
    ("score", IntegerType()),
    ("experience_years", IntegerType()),
    ("submitted_at", TimestampType()),
    ("full_name", StringType()),
    ("gender", StringType()),
    ("age", IntegerType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("city", StringType()),
    ("country", StringType()),
    ("nationality", StringType()),
    ("picture_url", StringType()),
    ("registered_at", TimestampType()),
)

# JSON value of the three metric changelog topics, all fields together.
METRIC_UPDATE_VALUE = _struct(
    ("position_id", IntegerType()),
    ("position_name", StringType()),
    ("total_score", DoubleType()),
    ("total_experience_years", DoubleType()),
    ("application_count", LongType()),
    ("average_age", DoubleType()),
    ("score_range", IntegerType()),
    ("experience_years_range", IntegerType()),
)

# The part of a profile-service answer that intake reads.  Leaves are read as
# text so that an age sent as a string, or an unreadable date, can be told
# apart from a missing one.
PROFILE_BODY = StructType([
    StructField("results", ArrayType(_struct(
        ("login", _struct(("uuid", StringType()))),
        ("name", _struct(("first", StringType()), ("last", StringType()))),
        ("gender", StringType()),
        ("dob", _struct(("age", StringType()))),
        ("email", StringType()),
        ("phone", StringType()),
        ("location", _struct(("city", StringType()), ("country", StringType()))),
        ("nat", StringType()),
        ("picture", _struct(("large", StringType()))),
        ("registered", _struct(("date", StringType()))),
    )), True),
])

# Candidate message as carried in a submission's value: the eleven candidate
# fields; registered_at is ISO-8601 text.
CANDIDATE_MESSAGE_VALUE = CANDIDATE_FIELDS
