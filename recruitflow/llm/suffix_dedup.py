"""Remove long byte strings that occur more than once in a corpus.

Each group of candidate passages is searched with a suffix order: intervals of its
Burrows-Wheeler transform are extended backwards, breadth first, so common prefixes
appear by increasing length, and the search stops at the minimum length.  Suffixes
still undivided then share at least that many bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from recruitflow.llm.repeats import Windows, covered, repeated_spans
from recruitflow.llm.spans import slices, text_bytes
from recruitflow.llm.suffixes import repeated_windows
from recruitflow.llm.tables import keyed_texts, read

#: Strings of this many bytes are removed where they repeat.
MIN_BYTES = 200
#: Candidates are routed by strings of this many bytes.
GRAM_BYTES = 32


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        gone = covered(batch.column("spans"), offsets, len(data))
        total = np.concatenate([[0], np.cumsum(gone)])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        borders = offsets[:-1][np.diff(offsets) > 0]
        begins[borders] = gone[borders]
        runs = np.concatenate([[0], np.cumsum(begins)])
        kept = [data[b:e][~gone[b:e]].tobytes() for b, e in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(np.diff(offsets)), pa.array(np.diff(total[offsets])),
             pa.array(np.diff(runs[offsets])), pa.array(kept, pa.binary())],
            names=["row", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, text: str = "text", min_bytes: int = MIN_BYTES,
                            gram_bytes: int = GRAM_BYTES) -> DataFrame:
    """Cut every byte covered by a ``min_bytes`` string that also starts anywhere else.

    Strings are judged on the input, never cross texts, and may repeat within one
    text.  Returns ``row`` (a struct of all other input columns), ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the bytes left).
    One row per input row; repeated rows lose what they share.  A null text is empty.
    """
    texts = keyed_texts(docs, text)
    windows = Windows(min_bytes, min(gram_bytes, min_bytes), of_words=False)
    schema = StructType([texts.schema["row"], *(StructField(name, LongType()) for name in
                                                ("n_bytes", "n_removed", "n_spans")),
                         StructField("kept", BinaryType())])
    return repeated_spans(texts, windows, repeated_windows).mapInArrow(_cut, schema)


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated-string removal leaves of every document, as counts and a digest."""
    result = remove_repeated_strings(read(spark, folder, "documents").select("doc_id", "text"))
    return result.select("row.doc_id", "n_bytes", "n_removed", "n_spans",
                         F.sha2("kept", 256).alias("kept_sha256"))
