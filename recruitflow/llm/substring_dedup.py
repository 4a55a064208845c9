"""Remove long word sequences that occur more than once in a corpus.

Each group of candidate passages gets a compressed full-text index (a wavelet tree
over its Burrows-Wheeler transform).  The passages then stream through it: backward
search gives, for each word, the longest sequence ending there that occurs again, and
sequences of the threshold or more are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from recruitflow.llm.fm_index import repeated_windows
from recruitflow.llm.repeats import Windows, covered, repeated_spans
from recruitflow.llm.spans import slices, text_bytes, word_spans
from recruitflow.llm.tables import keyed_texts, read

#: Sequences of this many words are removed where they repeat.
MIN_WORDS = 35
#: Candidates are routed by sequences of this many words.
GRAM_WORDS = 6


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep: np.ndarray,
               firsts: np.ndarray) -> list[bytes]:
    """Each text's kept words, joined by one space."""
    lengths = np.where(keep, ends - starts + 1, 0)
    spaced = np.full(int(lengths.sum()), 0x20, np.uint8)
    depth = np.zeros(len(data) + 1, np.int8)
    depth[starts[keep]] += 1
    depth[ends[keep]] -= 1
    places = np.concatenate([[0], np.cumsum(lengths)])
    inside = np.ones(len(spaced), bool)
    inside[places[1:][keep] - 1] = False
    spaced[inside] = data[np.cumsum(depth[:-1]) > 0]
    borders = places[firsts]
    return [spaced[b:max(b, e - 1)].tobytes() for b, e in zip(borders[:-1], borders[1:])]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, firsts = word_spans(data, offsets)
        gone = covered(batch.column("spans"), firsts, len(starts))
        total = np.concatenate([[0], np.cumsum(gone)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(np.diff(firsts)), pa.array(np.diff(total[firsts])),
             pa.array(join_words(data, starts, ends, ~gone, firsts), pa.binary())],
            names=["row", "n_words", "n_removed", "kept"])


def remove_repeated_sequences(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
                              gram_words: int = GRAM_WORDS) -> DataFrame:
    """Cut every word covered by a ``min_words`` sequence that also starts anywhere else.

    Words are parted by ASCII white space.  Sequences are judged on the input, never
    cross texts, and may repeat within one text.  Returns ``row`` (a struct of all other
    input columns), ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by one
    space, in UTF-8).  One row per input row.  A null text has no words.
    """
    texts = keyed_texts(docs, text)
    windows = Windows(min_words, min(gram_words, min_words), of_words=True)
    schema = StructType([texts.schema["row"], StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept", BinaryType())])
    return repeated_spans(texts, windows, repeated_windows).mapInArrow(_cut, schema)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated-sequence removal leaves of every document, as counts and a digest."""
    result = remove_repeated_sequences(read(spark, folder, "documents").select("doc_id", "text"))
    return result.select("row.doc_id", "n_words", "n_removed",
                         F.sha2("kept", 256).alias("kept_sha256"))
