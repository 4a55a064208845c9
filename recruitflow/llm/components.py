"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recruitflow.llm.tables import stored


def connected(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``node`` and ``component`` (one of its nodes) for every node of ``links(a, b)``.

    ``known`` is an earlier result: its components count as linked, so only links
    between them are followed.

    Each round merges every node into its least neighbour and keeps only links between
    different results, so the links shrink by a constant factor when node ids are
    random, as hashes are.  Only counts reach the driver.
    """
    if known is not None:
        for end in ("a", "b"):
            links = links.join(known.withColumnRenamed("node", end), end, "left").withColumn(
                end, F.coalesce("component", end)).drop("component")
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    if known is not None and links.isEmpty():
        return known
    labels = None
    while labels is None or not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        parents = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")), "parents")
        if labels is None:
            labels = parents.select(F.col("a").alias("node"), F.col("parent").alias("component"))
        else:
            labels = labels.join(parents, labels.component == parents.a, "left").select(
                "node", F.coalesce("parent", "component").alias("component"))
        links = stored(
            links.join(parents, "a").select(F.col("parent").alias("from"), F.col("b").alias("a"))
            .join(parents, "a").select(F.least("from", "parent").alias("a"),
                                       F.greatest("from", "parent").alias("b"))
            .where("a <> b").distinct(), "links")
    labels = stored(labels, "components")
    if known is None:
        return labels
    merged = labels.select(F.col("node").alias("component"), F.col("component").alias("into"))
    return stored(
        known.join(merged, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
        .union(labels.join(known, "node", "left_anti").select("node", "component")), "components")
