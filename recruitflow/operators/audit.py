"""An audit of the store's declared rules, which stored files do not enforce.

Each table is scanned once for all its own rules.  References are checked per
distinct key, so a candidate with very many applications is one row there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recruitflow.functions.ids import is_uuid_text, uuid_match_key
from recruitflow.operators.profiles import MAX_LENGTHS

#: Longest texts that positions and applications accept, in characters.
POSITION_NAME_LENGTH, STATUS_LENGTH = 100, 20


def _repeated(value: Column) -> Column:
    return F.count(value) - F.count_distinct(value)


def _too_long(column: str, limit: int) -> Column:
    return F.count_if(F.length(column) > limit)


def _own_rules(table: DataFrame, name: str, rules: dict[tuple[str, str], Column]) -> DataFrame:
    counted = table.agg(*(count.alias(f"{column} {rule}") for (column, rule), count in rules.items()))
    return counted.select(F.inline(F.array(*(F.struct(
        F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
        F.col(f"`{column} {rule}`").alias("violations")) for column, rule in rules))))


def _without_parent(applications: DataFrame, key: Column, parents: DataFrame, parent: Column,
                    column: str) -> DataFrame:
    """Applications whose non-null ``key`` no parent has."""
    used = applications.groupBy(key.alias("_key")).agg(F.count("*").alias("n")).where("_key IS NOT NULL")
    missing = used.join(parents.select(parent.alias("_key")), "_key", "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
        F.lit("application").alias("table_name"), F.lit(column).alias("column_name"),
        F.lit("reference").alias("rule"), "violations")


def audit_store(candidates: DataFrame, positions: DataFrame, applications: DataFrame) -> DataFrame:
    """``table_name``, ``column_name``, ``rule`` and ``violations``, for every rule.

    Null values break no rule.  Candidate ids compare ignoring case and hyphens,
    all other values exactly.  A value held n times breaks uniqueness n - 1 times.
    """
    people = {("id", "unique"): _repeated(uuid_match_key(F.col("id"))),
              ("id", "format"): F.count_if(~is_uuid_text(F.col("id"))),
              ("email", "unique"): _repeated(F.col("email"))}
    people |= {(column, "length"): _too_long(column, limit) for column, limit in MAX_LENGTHS.items()}
    jobs = {("id", "unique"): _repeated(F.col("id")), ("name", "unique"): _repeated(F.col("name")),
            ("name", "length"): _too_long("name", POSITION_NAME_LENGTH)}
    sent = {("id", "unique"): _repeated(F.col("id")), ("status", "length"): _too_long("status", STATUS_LENGTH)}
    return (_own_rules(candidates, "candidate", people)
            .unionByName(_own_rules(positions, "job_positions", jobs))
            .unionByName(_own_rules(applications, "application", sent))
            .unionByName(_without_parent(applications, uuid_match_key(F.col("candidate_id")), candidates,
                                         uuid_match_key(F.col("id")), "candidate_id"))
            .unionByName(_without_parent(applications, F.col("position_id"), positions, F.col("id"), "position_id")))
