"""Candidate intake: profile-service answers to new stored candidates.

Every answer ends up either as one accepted candidate or as one rejected
answer with the first reason that applies, in this order:

``unusable``         status not 200, body not a JSON object, no results
``bad_id``           id missing or not a UUID
``too_long``         a text longer than the candidate table allows
``bad_value``        age or registration date present but unreadable
``duplicate_id``     id already stored, or in an earlier well-formed answer
``duplicate_email``  e-mail already stored, or in an earlier well-formed answer

"Earlier" is the order (fetched_at, response_id).  Ids compare ignoring
case and hyphen layout; e-mails compare exactly.  Only ``results[0]`` of an
answer is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recruitflow.functions.ids import is_uuid_text, normalize_uuid, uuid_match_key
from recruitflow.functions.json import decode_object
from recruitflow.functions.text import integer_text, parse_utc_timestamp
from recruitflow.schemas import CANDIDATE_COLUMNS, PROFILE_BODY
from recruitflow.session import checkpoint

OK_STATUS = 200
# Longest text each candidate column accepts, in characters.
MAX_LENGTHS = {
    "full_name": 100,
    "gender": 10,
    "email": 100,
    "phone": 50,
    "city": 100,
    "country": 100,
    "nationality": 10,
}


def _flat_columns() -> list[Column]:
    first = F.get(F.col("body.results"), 0)
    name = first.getField("name")
    return [
        first.getField("login").getField("uuid").alias("id"),
        F.concat(name.getField("first"), F.lit(" "), name.getField("last")).alias("full_name"),
        first.getField("gender").alias("gender"),
        first.getField("dob").getField("age").alias("age_text"),
        first.getField("email").alias("email"),
        first.getField("phone").alias("phone"),
        first.getField("location").getField("city").alias("city"),
        first.getField("location").getField("country").alias("country"),
        first.getField("nat").alias("nationality"),
        first.getField("picture").getField("large").alias("picture_url"),
        first.getField("registered").getField("date").alias("registered_text"),
    ]


def profile_fields(responses: DataFrame) -> DataFrame:
    """Every answer with a ``usable`` flag and its raw flattened fields.

    Age and registration date stay as their raw text (``age_text``,
    ``registered_text``) so rules can tell unreadable values from missing
    ones.  Fields of unusable answers are meaningless and never used.
    """
    decoded = decode_object(responses, "body", PROFILE_BODY,
                            ["response_id", "fetched_at", "status_code"], flag="_body_ok")
    decoded = decoded.select("response_id", "fetched_at", "status_code", "_body_ok",
                             F.struct("results").alias("body"))
    results = F.col("body.results")
    usable = (F.coalesce(F.col("status_code") == OK_STATUS, F.lit(False)) & F.col("_body_ok")
              & F.coalesce(F.size(results) > 0, F.lit(False)))
    return decoded.select("response_id", "fetched_at", usable.alias("usable"),
                          *_flat_columns())


def flatten_profiles(responses: DataFrame) -> DataFrame:
    """Usable answers as the eleven candidate fields, unvalidated.

    Age is a JSON number or text holding an integer, else NULL; the
    registration date is read as UTC, NULL when unreadable.  Text is kept
    exactly as sent.
    """
    fields = profile_fields(responses).where("usable")
    return fields.select("response_id", *_typed_candidate_columns())


def _typed_candidate_columns() -> list[Column]:
    typed = {
        "age": integer_text(F.col("age_text")).alias("age"),
        "registered_at": parse_utc_timestamp(F.col("registered_text")).alias("registered_at"),
    }
    return [typed.get(c, F.col(c)) for c in CANDIDATE_COLUMNS]


def stored_form_columns() -> list[Column]:
    """The candidate columns with ids in stored form: lower-case and hyphenated."""
    return [normalize_uuid(F.col("id")).alias("id") if name == "id" else column
            for name, column in zip(CANDIDATE_COLUMNS, _typed_candidate_columns())]


def _violations() -> Column:
    """Array of (column_name, rule) structs a flattened answer breaks."""
    rules = [
        F.when(F.col("id").isNull(), F.struct(F.lit("id").alias("column_name"),
                                              F.lit("null").alias("rule"))),
        F.when(~is_uuid_text(F.col("id")), F.struct(F.lit("id").alias("column_name"),
                                                    F.lit("format").alias("rule"))),
    ]
    for column, limit in MAX_LENGTHS.items():
        rules.append(F.when(F.length(F.col(column)) > limit,
                            F.struct(F.lit(column).alias("column_name"),
                                     F.lit("length").alias("rule"))))
    rules.append(F.when(F.col("age_text").isNotNull() & integer_text(F.col("age_text")).isNull(),
                        F.struct(F.lit("age").alias("column_name"), F.lit("type").alias("rule"))))
    rules.append(F.when(F.col("registered_text").isNotNull()
                        & parse_utc_timestamp(F.col("registered_text")).isNull(),
                        F.struct(F.lit("registered_at").alias("column_name"),
                                 F.lit("type").alias("rule"))))
    return F.array_compact(F.array(*rules))


def check_candidate_domains(responses: DataFrame) -> DataFrame:
    """One row per (answer, column, rule) broken; a clean answer gives none."""
    fields = profile_fields(responses).where("usable")
    return fields.select("response_id", F.inline(_violations()))


def _well_formed(responses: DataFrame) -> DataFrame:
    """Every answer with ``early_reason``: the first of the four row-local
    reasons that applies, or NULL for a well-formed answer.

    Judging reads this frame three times (the answers themselves and the
    claims on ids and e-mails); callers checkpoint it so each answer's JSON
    is parsed once.
    """
    fields = profile_fields(responses).withColumn("_broken", _violations())

    def breaks(field: str, value: str) -> Column:
        return F.exists(F.col("_broken"), lambda v: v.getField(field) == value)

    early = (F.when(~F.col("usable"), F.lit("unusable"))
             .when(breaks("column_name", "id"), F.lit("bad_id"))
             .when(breaks("rule", "length"), F.lit("too_long"))
             .when(breaks("rule", "type"), F.lit("bad_value")))
    return fields.withColumn("early_reason", early).drop("_broken")


def well_formed_candidates(responses: DataFrame) -> DataFrame:
    """Well-formed answers as candidates in stored form, with when and by which answer."""
    good = _well_formed(responses).where(F.col("early_reason").isNull())
    return good.select("response_id", "fetched_at", *stored_form_columns())


def _clashes(good: DataFrame, stored: DataFrame, key: str, conflict: str) -> DataFrame:
    """Answers whose ``key`` a stored candidate or an earlier answer has.

    All claims on a key are first summed up, combined map-side, and only
    contested keys are joined back: rows without a key and keys claimed once
    never reach the join.  The key is chosen anew from the sum, so the join
    shuffles it again and Spark can split a key that very many answers share.
    """
    order = F.struct("fetched_at", "response_id")
    nobody = F.lit(None).cast(good.select(order).schema[0].dataType)
    claims = good.select(key, order.alias("claimant")).unionByName(stored.select(key, nobody.alias("claimant")))
    contested = (claims.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_claimed"))
                 .agg(F.min("claimant").alias("_first"), F.count("claimant").alias("_answers"),
                      F.bool_or(F.col("claimant").isNull()).alias("_stored"), F.min(key).alias("_key"))
                 .where((F.col("_answers") > 1) | (F.col("_answers") == 1) & F.col("_stored")))
    met = good.join(contested.select("_key", "_first", "_stored"), good[key] == F.col("_key"))
    return met.where(F.col("_stored") | (order > F.col("_first"))).select(
        "response_id", F.lit(conflict).alias("conflict"),
        F.when(F.col("_stored"), "store").otherwise("input").alias("against"))


def _conflicts(candidates: DataFrame, judged: DataFrame) -> DataFrame:
    """One row per (well-formed answer, conflict): 'id' or 'email' against 'store' or 'input'."""
    good = judged.where(F.col("early_reason").isNull()).select(
        "response_id", "fetched_at", uuid_match_key(F.col("id")).alias("id_key"), "email")
    stored = candidates.select(uuid_match_key(F.col("id")).alias("id_key"), "email")
    return _clashes(good, stored, "id_key", "id").unionByName(_clashes(good, stored, "email", "email"))


def check_candidate_uniqueness(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per (answer, conflict) for well-formed answers that clash.

    ``against`` is 'store' when a stored candidate matches, else 'input'.
    The first of several equal answers is not a clash; each later one is.
    """
    return _conflicts(candidates, checkpoint(_well_formed(responses)))


def judge_profiles(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Every answer with its candidate fields and ``reason`` (NULL = accepted).

    Accepted ids are in stored form: lower-case and hyphenated.
    """
    return _with_reason(candidates, checkpoint(_well_formed(responses)))


def _with_reason(candidates: DataFrame, judged: DataFrame, clashes: DataFrame | None = None) -> DataFrame:
    found = _conflicts(candidates, judged).select("response_id", "conflict")
    if clashes is not None:
        found = found.unionByName(clashes)
    clashing = found.groupBy("response_id").agg(F.max("conflict").alias("conflict"))
    joined = judged.join(clashing, "response_id", "left")
    # 'id' sorts after 'email', so the maximum is the reason that applies first.
    reason = F.coalesce(F.col("early_reason"), F.concat(F.lit("duplicate_"), F.col("conflict")))
    return joined.select("response_id", "fetched_at", reason.alias("reason"), *stored_form_columns())


def _claims(answers: DataFrame) -> DataFrame:
    """The id and e-mail of every well-formed answer: ``response_id``, ``kind`` and ``claimed``."""
    # The generator keeps the rules that tell well-formed answers from being copied into filters.
    good = F.col("early_reason").isNull()
    claim = lambda kind, claimed: F.when(good & claimed.isNotNull(), F.struct(F.lit(kind).alias("kind"), claimed.alias("claimed")))
    made = F.array(claim("id", uuid_match_key(F.col("id"))), claim("email", F.col("email")))
    return answers.select("response_id", F.inline(F.array_compact(made)))


def claims(responses: DataFrame) -> DataFrame:
    """What well-formed answers claim: ``response_id``, ``kind`` ('id' or 'email') and ``claimed``."""
    return _claims(_well_formed(responses))


def with_first_claims(responses: DataFrame) -> DataFrame:
    """A stream's answers, and beside them each claim when it is made for the first time.

    Rows of claims have a ``kind`` and no answer; rows of answers have no ``kind``.  Only
    the distinct claims are kept as state.
    """
    answers = _well_formed(responses)
    first = claims(responses).select("kind", "claimed").dropDuplicates()
    return answers.unionByName(first, allowMissingColumns=True)


def judge_arrivals(candidates: DataFrame, arrived: DataFrame) -> DataFrame:
    """``judge_profiles`` for a micro-batch of ``with_first_claims``.

    A claim in it that is not made for the first time belongs to an earlier micro-batch.
    """
    answers = arrived.where(F.col("kind").isNull()).drop("kind", "claimed")
    first = arrived.where(F.col("kind").isNotNull()).select("kind", "claimed")
    taken = _claims(answers).join(first, ["kind", "claimed"], "left_anti")
    return _with_reason(candidates, answers, taken.select("response_id", F.col("kind").alias("conflict")))


def accepted_candidates(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).select(*CANDIDATE_COLUMNS)


def rejected_responses(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select("response_id", "reason")
