"""Deletes with the store's cascade rules, written as new table snapshots.

Tables are immutable snapshots under a root folder.  A delete writes the
affected tables to a new root, and readers move to it once the write has
committed, so a failed delete leaves the old snapshot untouched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from recruitflow.operators import store
from recruitflow.sources.tables import read_table, table_path


def delete_candidates_cascade(spark: SparkSession, root: str,
                              ids: Iterable[str] | DataFrame) -> DataFrame:
    """Applications that remain after deleting candidates ``ids`` (ignoring case)."""
    _, apps = store.delete_candidates(read_table(spark, root, "candidate"),
                                      read_table(spark, root, "application"),
                                      store.id_set(spark, ids, "candidate_id"))
    return apps


def delete_positions_set_null(spark: SparkSession, root: str, ids: Iterable[int]) -> DataFrame:
    """Every application, with position_id cleared where it is in ``ids``."""
    _, apps = store.delete_positions(read_table(spark, root, "job_positions"),
                                     read_table(spark, root, "application"), list(ids))
    return apps


def _write_store(spark: SparkSession, new_root: str, candidates: DataFrame, positions: DataFrame,
                 apps: DataFrame) -> DataFrame:
    """Write all three tables of the store, so the new root serves every store query."""
    for name, table in (("candidate", candidates), ("job_positions", positions), ("application", apps)):
        table.write.mode("errorifexists").parquet(table_path(new_root, name))
    return read_table(spark, new_root, "application")


def run_delete_candidates(spark: SparkSession, root: str, ids: Iterable[str] | DataFrame,
                          new_root: str) -> DataFrame:
    """Write the store without the deleted candidates and their applications to ``new_root``."""
    candidates, apps = store.delete_candidates(read_table(spark, root, "candidate"),
                                               read_table(spark, root, "application"),
                                               store.id_set(spark, ids, "candidate_id"))
    return _write_store(spark, new_root, candidates, read_table(spark, root, "job_positions"), apps)


def run_delete_positions(spark: SparkSession, root: str, ids: Iterable[int],
                         new_root: str) -> DataFrame:
    """Write the store without the deleted positions, and with their applications cleared."""
    positions, apps = store.delete_positions(read_table(spark, root, "job_positions"),
                                             read_table(spark, root, "application"), list(ids))
    return _write_store(spark, new_root, read_table(spark, root, "candidate"), positions, apps)
