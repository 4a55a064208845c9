"""Find benchmark passages in training text by winnowed fingerprints.

From every run of consecutive word grams the one with the least hash is kept, so two
texts that share a full window always keep a common fingerprint inside it.  Both
sides' fingerprints join, and each hit is extended word by word to the passage's ends.

A fixed-size bit filter of the benchmark's fingerprints keeps most training ones from
leaving their task.  It never drops a hit, whatever the benchmark's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.llm.spans import (ALPHANUMERIC, LOWER, SpanHasher, slices, sliding_minimum,
                                   text_bytes, word_spans)
from recruitflow.llm.tables import keyed_texts, read, stored

#: A shared passage has at least this many words.
WINDOW_WORDS = 10
#: Fingerprints are hashes of this many words.
GRAM_WORDS = 5
#: Bits of the benchmark filter (half a megabyte), at most as many numbers reach the driver.
FILTER_BITS = 1 << 22

PRINTS = "array<struct<print: long, size: int, place: int, around: binary>>"


def _fingerprints(words: np.ndarray, firsts: np.ndarray, window: int, gram: int, sizes: list[int],
                  wanted: np.ndarray | None, filler: int) -> tuple[np.ndarray, pa.StructArray]:
    """Fingerprints of every text: how many each has, and their fields.

    ``around`` holds the hashes of the words that a window over the fingerprint can
    reach; places outside the text hold ``filler``.  Windows of each size in ``sizes``
    are fingerprints as a whole, for benchmark items shorter than ``window``.
    """
    hasher = SpanHasher(words)
    text_end = np.repeat(firsts[1:], np.diff(firsts))
    found = []
    grams = hasher.windows(gram)
    least = sliding_minimum(grams, window - gram + 1)
    valid = np.arange(len(least)) + window <= text_end[:len(least)]
    chosen = np.zeros(len(words), bool)
    for step in range(window - gram + 1):
        chosen[step:step + len(least)] |= valid & (grams[step:step + len(least)] == least)
    found.append((window, np.flatnonzero(chosen), grams))
    for size in sizes:
        whole = hasher.windows(size)
        fits = np.arange(len(whole)) + size <= text_end[:len(whole)]
        found.append((size, np.flatnonzero(fits), whole))
    reach = window - gram
    padded = np.full(len(words) + 2 * window, filler, np.uint64)
    padded[reach:reach + len(words)] = words
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    parts = []
    for size, places, hashes in found:
        prints = hashes[places]
        if wanted is not None:
            low = prints & np.uint64(FILTER_BITS - 1)
            hit = (wanted[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1
            places, prints = places[hit], prints[hit]
        owner = text[places]
        around = places[:, None] + np.arange(-reach, window)
        inside = (around >= firsts[owner][:, None]) & (around < firsts[owner + 1][:, None])
        values = np.where(inside, padded[np.where(inside, around + reach, 0)], np.uint64(filler))
        parts.append((owner, prints, np.full(len(places), size), places - firsts[owner], values))
    owner, prints, size, place, around = (np.concatenate(column) for column in zip(*parts))
    turn = np.argsort(owner, kind="stable")
    fields = pa.StructArray.from_arrays(
        [pa.array(prints[turn].view(np.int64)), pa.array(size[turn].astype(np.int32)),
         pa.array(place[turn].astype(np.int32)),
         pa.array([row.tobytes() for row in around[turn]], pa.binary())],
        names=["print", "size", "place", "around"])
    return np.bincount(owner, minlength=len(firsts) - 1), fields


def _print_texts(window: int, gram: int, sizes: list[int], wanted: np.ndarray | None,
                 of_items: bool) -> Callable:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            data = LOWER[data]
            starts, ends, firsts = word_spans(data, offsets, ALPHANUMERIC)
            words = SpanHasher(data).spans(starts, ends)
            counts, prints = _fingerprints(words, firsts, window, gram, sizes, wanted, 1 + of_items)
            if of_items:  # a short item is one window; others have no shorter ones
                size = prints.field("size").to_numpy()
                owner = np.repeat(np.arange(len(counts)), counts)
                own = (size == window) | (size == np.diff(firsts)[owner])
                prints, counts = prints.filter(pa.array(own)), np.bincount(
                    owner[own], minlength=len(counts))
            bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("row_key"), pa.array(np.diff(firsts)),
                 pa.ListArray.from_arrays(bounds, prints)],
                names=["row", "row_key", "n_words", "prints"])
    return convert


def _extend(window: int, gram: int) -> Callable:
    """Grow each hit over equal words on both sides, and keep whole windows."""
    reach = window - gram

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint64)
                           .reshape(-1, reach + window) for name in ("around", "item_around"))
            same = left == right
            before = np.cumprod(same[:, :reach][:, ::-1], axis=1, dtype=np.int32).sum(axis=1)
            after = np.cumprod(same[:, reach:], axis=1, dtype=np.int32).sum(axis=1)
            whole = before + after >= batch.column("size").to_numpy()
            place = batch.column("place").to_numpy()
            found = pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("item"),
                 pa.array((place - before).astype(np.int32)), pa.array((place + after).astype(np.int32))],
                names=["row_key", "item", "begin", "end"])
            yield found.filter(pa.array(whole))
    return convert


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text",
                      window_words: int = WINDOW_WORDS, gram_words: int = GRAM_WORDS) -> DataFrame:
    """Words of every text that lie in a passage shared with a benchmark item.

    A passage is ``window_words`` consecutive item words, or a whole shorter item.
    Words are runs of ASCII letters and digits and all non-ASCII characters; A-Z count
    as a-z.  Returns ``row`` (a struct of all input columns but the text), ``n_words``,
    ``n_hit`` (words inside shared passages) and ``items`` (sorted ids, as strings, of
    the items found).  One row per input row.  A null text has no words.
    """
    schema = f"row_key long, n_words long, prints {PRINTS}"
    sizes = list(range(1, window_words))
    items = keyed_texts(benchmark.select(F.col(f"`{item_id}`").cast("string").alias("item"),
                                         F.col(f"`{item_text}`").alias("text")))
    items = stored(
        items.mapInArrow(_print_texts(window_words, gram_words, sizes, None, of_items=True),
                         f"row struct<item: string>, {schema}")
        .select("row.item", F.explode("prints").alias("print")).select("item", "print.*"), "items")
    short = [row["size"] for row in items.where(F.col("size") < window_words)
             .select("size").distinct().collect()]
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    bits = items.select(F.expr(f"cast(print & {FILTER_BITS - 1} as int)").alias("bit")).distinct()
    bit = bits.toPandas()["bit"].to_numpy(np.int64)
    np.bitwise_or.at(wanted, bit >> 3, (1 << (bit & 7)).astype(np.uint8))

    texts = keyed_texts(docs, text)
    row_type = texts.schema["row"].dataType.simpleString()
    printed = stored(texts.mapInArrow(
        _print_texts(window_words, gram_words, short, wanted, of_items=False),
        f"row {row_type}, {schema}"), "fingerprints")
    hits = (printed.select("row_key", F.explode("prints").alias("print")).select("row_key", "print.*")
            .distinct().join(items.select("print", "size", "item",
                                          F.col("around").alias("item_around")), ["print", "size"])
            .mapInArrow(_extend(window_words, gram_words),
                        "row_key long, item string, begin int, end int"))
    found = hits.groupBy("row_key").agg(
        F.collect_set("item").alias("items"), F.collect_set(F.struct("begin", "end")).alias("spans"))
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["begin"], s["end"] - 1)))
    return printed.select("row", "row_key", "n_words").join(found, "row_key", "left").select(
        "row", "n_words", F.coalesce(F.size(F.array_distinct(places)), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort("items"), F.array().cast("array<string>")).alias("items"))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How far every document overlaps the benchmark, and with which items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, read(spark, folder, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
