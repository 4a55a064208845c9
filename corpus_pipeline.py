"""From raw documents to packed training sequences.

Five stages, each over all that the one before it kept: poor texts go, one of each group
of near duplicates stays, passages that still repeat are cut, texts with benchmark
passages go, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.llm.decontamination import benchmark_overlap
from recruitflow.llm.near_dedup import near_duplicate_groups
from recruitflow.llm.packing import pack_sequences
from recruitflow.llm.quality import model_from_labels, score_quality
from recruitflow.llm.suffix_dedup import remove_repeated_strings
from recruitflow.llm.tables import read, stored

#: Texts scored lower are dropped.
MIN_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    model = model_from_labels(docs, read(spark, folder, "labels"))
    good = score_quality(docs, model).where(F.col("score") >= MIN_QUALITY)
    return good.select("row.*", "text").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The least ``doc_id`` of each group stays, and one row only where several have it."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                   F.monotonically_increasing_id().alias("number"))
    keyed = stored(docs.select(key.alias("key"), F.struct(*docs.columns).alias("document")), "keyed-documents")
    kept = near_duplicate_groups(keyed.select("key", "document.text"), "key").where("kept").select("id.number")
    return keyed.join(kept, F.col("key.number") == F.col("number"), "left_semi").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cutting may split a character; its remains become replacement characters."""
    cut = remove_repeated_strings(docs)
    text = F.when(F.col("n_removed") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(
        F.col("kept").cast("string"))
    return cut.select("row.*", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each row is judged by its own text, whatever other rows share its ``doc_id``."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    found = benchmark_overlap(whole, read(spark, folder, "benchmark"))
    return found.where("n_hit = 0").select("row.document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_sequences(docs.select("doc_id", "text")).select(
        "row.doc_id", "start", "n_tokens", "sequence_id", "place", "sequence_size")


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents, each stored before the next begins."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
