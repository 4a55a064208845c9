"""Drop lines that an earlier document already has, in an index that can also forget documents.

The index keeps exact tables: which document holds which line, and per line how many do and
which comes first.  Beside them lies one cuckoo filter per shard of lines, with the lines that
several documents hold.  Most lines are held once; the filters settle those, and only the
others are looked up.  Documents may be added and deleted at any time: a line that was dropped
comes back in the next document that holds it once the first one is gone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from recruitflow.llm.cuckoo import CuckooFilter
from recruitflow.llm.spans import slices
from recruitflow.llm.tables import read, stored
from recruitflow.llm.warc import file_system
from recruitflow.session import fresh_folder

#: Shorter lines (in code points, without white space around them) are never dropped.
MIN_LENGTH = 10
#: Lines of the first load per shard and filter.
SHARD_LINES = 1 << 20
SPACES = b" \t\n\v\f\r"
FILTERS = "shard int, width int, slots binary"


@dataclass(frozen=True)
class LineIndex:
    """``references`` (line, document), ``counts`` (line, documents, first) and the filters' folder."""
    references: DataFrame
    counts: DataFrame
    filters: str
    shards: int


def line_key(line: bytes) -> bytes | None:
    """The hash of a line without outer white space and with A-Z in lower case; None if short."""
    key = line.strip(SPACES).lower()
    if len(key) < MIN_LENGTH or len(key) < 4 * MIN_LENGTH and len(key.decode(errors="replace")) < MIN_LENGTH:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return pc.fill_null(batch.column("text").cast(pa.large_binary()), b"").to_pylist()


def _references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        lines, rows = [], []
        for row, text in enumerate(_texts(batch)):
            found = {line_key(line) for line in text.split(b"\n")} - {None}
            lines += found
            rows += [row] * len(found)
        places = np.frombuffer(b"".join(lines), np.uint32)[::4] >> 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(lines, pa.binary()), pa.array(places.astype(np.int32)),
             batch.column("document").take(pa.array(rows, pa.int64()))], names=["line", "place", "document"])


def line_references(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``line`` (a hash), ``place`` (a part of it) and ``document``, once per line of a row."""
    chosen = docs.select(F.col(f"`{key}`").alias("document"), F.col(f"`{text}`").cast("string").alias("text"))
    return chosen.mapInArrow(_references, StructType([
        StructField("line", BinaryType()), StructField("place", IntegerType()), chosen.schema["document"]]))


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("line", "place").agg(F.count("*").alias("documents"), F.min("document").alias("first"))


def _hashes(lines: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(lines.to_pylist()), np.uint64)[1::2]


def _opened(row: pa.Table) -> CuckooFilter:
    return CuckooFilter.from_bytes(row.column("slots")[0].as_py(), row.column("width")[0].as_py())


def _change_filter(key: tuple, old: pa.Table, changes: pa.Table) -> pa.Table:
    held = _hashes(changes.filter(pc.field("repeated")).column("line"))
    gone = _hashes(changes.filter(~pc.field("repeated")).column("line"))
    lines = _opened(old) if old.num_rows else CuckooFilter.for_size(2 * len(held))
    lines.remove(gone)
    lines.add(held)
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "width": pa.array([lines.width], pa.int32()),
                     "slots": pa.array([lines.to_bytes()], pa.binary())})


def _changed_filters(before: DataFrame, after: DataFrame, filters: str | None, shards: int) -> str:
    """Write all filters anew, with the lines whose counts rose above one or fell to it."""
    spark = after.sparkSession
    both = before.select("line", "place", F.col("documents").alias("old")).join(
        after.select("line", "place", F.col("documents").alias("new")), ["line", "place"], "full_outer")
    repeated = F.coalesce("new", F.lit(0)) > 1
    changes = both.where(repeated != (F.coalesce("old", F.lit(0)) > 1)).select(
        (F.col("place") % shards).alias("shard"), "line", repeated.alias("repeated"))
    old = spark.read.schema(FILTERS).parquet(filters) if filters else spark.createDataFrame([], FILTERS)
    to = fresh_folder(spark, "line-filters")
    (old.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_change_filter, FILTERS)
     .write.partitionBy("shard").parquet(to))
    return to


def index_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> LineIndex:
    """A new index of all lines of ``docs``."""
    references = stored(line_references(docs, key, text), "line-references")
    shards = -(-references.count() // SHARD_LINES) or 1
    counts = stored(_counted(references), "line-counts")
    return LineIndex(references, counts, _changed_filters(counts.limit(0), counts, None, shards), shards)


def add_documents(index: LineIndex, docs: DataFrame, key: str = "doc_id", text: str = "text") -> LineIndex:
    """The index with ``docs`` as well, which must not be in it yet."""
    references = stored(line_references(docs, key, text), "line-references")
    more = _counted(references)
    before = stored(index.counts.join(more, "line", "left_semi"), "line-counts")
    after = stored(before.unionByName(more).groupBy("line", "place").agg(
        F.sum("documents").alias("documents"), F.min("first").alias("first")), "line-counts")
    return LineIndex(index.references.unionByName(references), _replaced(index.counts, after),
                     _changed_filters(before, after, index.filters, index.shards), index.shards)


def delete_documents(index: LineIndex, documents: DataFrame) -> LineIndex:
    """The index without ``documents`` (its first column holds their ids)."""
    ids = documents.select(F.col(f"`{documents.columns[0]}`").alias("document")).distinct()
    gone = index.references.join(ids, "document", "left_semi").select("line").distinct()
    references = stored(index.references.join(ids, "document", "left_anti"), "line-references")
    before = stored(index.counts.join(gone, "line", "left_semi"), "line-counts")
    left = _counted(references.join(before, "line", "left_semi"))
    after = stored(before.select("line", "place").join(left, ["line", "place"], "left").select(
        "line", "place", F.coalesce("documents", F.lit(0)).alias("documents"), "first"), "line-counts")
    return LineIndex(references, _replaced(index.counts, after).where("documents > 0"),
                     _changed_filters(before, after, index.filters, index.shards), index.shards)


def _replaced(counts: DataFrame, changed: DataFrame) -> DataFrame:
    return stored(counts.join(changed, "line", "left_anti").unionByName(changed), "line-counts")


def _held_often(folder: str, shards: int) -> Callable:
    """Keep references whose line the filters hold; each task opens those of its own shards."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        opened: dict[int, CuckooFilter | None] = {}
        for batch in batches:
            of = batch.column("place").to_numpy() % shards
            hits, hashes = np.zeros(len(of), bool), _hashes(batch.column("line"))
            for shard in np.unique(of):
                if shard not in opened:
                    at = f"{path}/shard={shard}"
                    opened[shard] = _opened(pq.read_table(at, filesystem=system, partitioning=None)) if (
                        system.get_file_info(at).type == FileType.Directory) else None
                if opened[shard] is not None:
                    here = np.flatnonzero(of == shard)
                    hits[here] = opened[shard].contains(hashes[here])
            yield batch.filter(pa.array(hits))
    return convert


def repeated_lines(index: LineIndex, references: DataFrame) -> DataFrame:
    """``document`` and ``lines``: those of its lines that an earlier document holds.

    References are dealt out by ranges of (shard, line, document).  So a task needs few
    filters, and a line that a large share of all documents has is spread over many tasks.
    """
    dealt = references.repartitionByRange(F.col("place") % index.shards, "line", "document")
    often = dealt.mapInArrow(_held_often(index.filters, index.shards), references.schema)
    found = often.join(index.counts.select("line", "first"), "line").where(
        F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("document")))
    return found.groupBy("document").agg(F.collect_set("line").alias("lines"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts, dropped, kept = [], [], []
        for text, lines in zip(_texts(batch), batch.column("lines").to_pylist()):
            each = text.split(b"\n")
            lines = set(lines or ())
            left = [line for line in each if line_key(line) not in lines] if lines else each
            counts.append(len(each))
            dropped.append(len(each) - len(left))
            kept.append(b"\n".join(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()),
             pa.array(kept, pa.binary()).view(pa.string())], names=["row", "n_lines", "n_dropped", "kept"])


def drop_repeated_lines(docs: DataFrame, index: LineIndex | None = None, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``row`` (all columns but the text), ``n_lines``, ``n_dropped`` and ``kept``, for every row.

    A line stays in the document with the least id that holds it and goes from all others;
    white space around it and the case of A-Z make no difference.  ``index`` (by default one
    of ``docs`` alone) must hold ``docs``.  Rows with one id are one document, and null ids
    come last.  A null or empty text is one empty line.
    """
    references = line_references(docs, key, text) if index else None
    index = index or index_lines(docs, key, text)
    lines = stored(repeated_lines(index, references or index.references), "repeated-lines")
    texts = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != text)).alias("row"),
                        F.col(f"`{text}`").cast("string").alias("text"))
    schema = StructType([texts.schema["row"], StructField("n_lines", LongType()), StructField("n_dropped", LongType()),
                         StructField("kept", texts.schema["text"].dataType)])
    return (texts.join(lines, F.col(f"row.`{key}`").eqNullSafe(F.col("document")), "left")
            .select("row", "text", "lines").mapInArrow(_without, schema))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that documents before it have."""
    found = drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
