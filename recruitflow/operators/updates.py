"""Updates of stored candidates from later profile answers about them.

Only the latest well-formed answer about a candidate counts.  It is refused
when its e-mail belongs to somebody else: another candidate as stored, or
another candidate's latest answer.  So e-mails that were unique stay unique,
whatever the order in which updates are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recruitflow.operators.profiles import well_formed_candidates
from recruitflow.schemas import CANDIDATE_COLUMNS

FIELDS = CANDIDATE_COLUMNS[1:]


def latest_answers(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """The latest well-formed answer about each stored candidate, with ``refused``.

    Answers are reduced to one per id map-side, before any join.
    """
    newest = (well_formed_candidates(responses).groupBy("id")
              .agg(F.max(F.struct("fetched_at", "response_id", *FIELDS)).alias("answer"))
              .select("id", "answer.*"))
    about = newest.join(candidates.select("id"), "id", "left_semi")
    # One group per e-mail: it is contested if two different people have it.
    owners = (about.select("email", "id").unionByName(candidates.select("email", "id"))
              .where("email IS NOT NULL").groupBy("email").agg(F.min("id").alias("_one"), F.max("id").alias("_other")))
    contested = owners.where("_one <> _other").select("email", F.lit(True).alias("_contested"))
    return about.join(contested, "email", "left").select(
        "id", "response_id", *FIELDS, F.coalesce("_contested", F.lit(False)).alias("refused"))


def updated_candidates(candidates: DataFrame, answers: DataFrame) -> DataFrame:
    """Every candidate after its update, with ``changed`` telling whether any field differs.

    A field that the answer lacks keeps its stored value.
    """
    new = answers.where("NOT refused").select(F.col("id").alias("_id"), *(F.col(f).alias(f"_{f}") for f in FIELDS))
    merged = candidates.join(new, candidates["id"] == F.col("_id"), "left")
    differs = [F.col(f"_{f}").isNotNull() & ~F.col(f"_{f}").eqNullSafe(F.col(f)) for f in FIELDS]
    changed = differs[0]
    for difference in differs[1:]:
        changed = changed | difference
    return merged.select("id", *(F.coalesce(f"_{f}", f).alias(f) for f in FIELDS), changed.alias("changed"))
