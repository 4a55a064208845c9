"""Find long passages that occur more than once anywhere in a corpus.

A passage is a window of a fixed number of symbols (bytes or words).  Equal
windows hold the same least gram hash, so that hash routes them to one group:

1. Every text is cut into runs of windows that share their least gram.  A run is
   a few numbers per row, and only runs whose gram occurs again go on.
2. Runs with equal content are counted once, with a weight, before their text moves.
3. An index over each group of runs tells which windows occur again.
4. The answer returns to every run with that content, and so to its text.

No step holds a whole document group, and copies cost one row per run, not a pair
per copy.  A group holds *distinct* contexts of one gram only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recruitflow.llm.spans import (NOT_SPACE, SpanHasher, slices, sliding_minimum, text_bytes,
                                   word_spans)
from recruitflow.llm.tables import stored

#: An index is built over about this many bytes of runs at a time.
INDEX_BYTES = 1 << 20

RUNS = "row_key long, gram long, content long, first int, last int, occurrences int"


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` symbols, routed by grams of ``gram`` symbols."""

    length: int
    gram: int
    of_words: bool

    def symbols(self, data: np.ndarray, offsets: np.ndarray):
        """Symbols, each text's first symbol, and each symbol's first and past-last byte."""
        if not self.of_words:
            places = np.arange(len(data) + 1)
            return data, offsets, places[:-1], places[1:]
        starts, ends, firsts = word_spans(data, offsets, NOT_SPACE)
        return SpanHasher(data).spans(starts, ends), firsts, starts, ends


def window_runs(windows: Windows, symbols: np.ndarray, firsts: np.ndarray):
    """Runs of consecutive windows of one text that share their least gram hash.

    Returns per run: text, first and last window (relative to the text), gram hash,
    content hash of all symbols it covers, and how many places of that gram it holds.
    """
    hasher = SpanHasher(symbols)
    grams = hasher.windows(windows.gram)
    least = sliding_minimum(grams, windows.length - windows.gram + 1)
    counts = np.maximum(np.diff(firsts) - windows.length + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    if not len(texts):
        return (np.zeros(0, np.int64),) * 6
    begins = np.cumsum(counts) - counts
    places = np.arange(len(texts)) - begins[texts] + firsts[texts]
    value = least[places]
    same = np.zeros(len(places), bool)
    same[1:] = (value[1:] == value[:-1]) & (texts[1:] == texts[:-1])
    # The least gram left the window at its start, and an equal one took over.
    again = np.zeros(len(places), np.int64)
    again[1:] = same[1:] & (grams[places[:-1]] == value[:-1])
    heads = np.flatnonzero(~same)
    tails = np.append(heads[1:], len(places)) - 1
    occurrences = 1 + np.add.reduceat(again, heads)
    text = texts[heads]
    content = hasher.spans(places[heads], places[tails] + windows.length)
    return (text, places[heads] - firsts[text], places[tails] - firsts[text], value[heads],
            content, occurrences)


def _runs_of_texts(windows: Windows) -> Callable:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            symbols, firsts, _, _ = windows.symbols(*text_bytes(batch.column("text")))
            text, first, last, gram, content, occurrences = window_runs(windows, symbols, firsts)
            keys = batch.column("row_key").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[text], pa.int64()), pa.array(gram.view(np.int64)),
                 pa.array(content.view(np.int64)), pa.array(first.astype(np.int32)),
                 pa.array(last.astype(np.int32)), pa.array(occurrences.astype(np.int32))],
                names=["row_key", "gram", "content", "first", "last", "occurrences"])
    return convert


def _cut_runs(windows: Windows) -> Callable:
    """The text of each listed run."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            _, firsts, starts, ends = windows.symbols(data, offsets)
            runs = batch.column("runs")
            text = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy())
            runs = runs.flatten()
            field = {name: runs.field(name).to_numpy(zero_copy_only=False)
                     for name in ("first", "last")}
            begin = starts[firsts[text] + field["first"]]
            end = ends[firsts[text] + field["last"] + windows.length - 1]
            yield pa.RecordBatch.from_arrays(
                [runs.field("gram"), runs.field("content"), runs.field("weight"),
                 pa.array([data[b:e].tobytes() for b, e in zip(begin, end)], pa.binary())],
                names=["gram", "content", "weight", "passage"])
    return convert


def _search_groups(search: Callable, windows: Windows) -> Callable:
    """Index whole gram groups, about ``INDEX_BYTES`` at a time, and list repeated windows.

    Rows arrive sorted by gram, so a group is complete when the next gram begins.
    """
    def answer(part: pa.Table) -> pa.RecordBatch:
        data, offsets = text_bytes(part.column("passage").combine_chunks())
        symbols, firsts, _, _ = windows.symbols(data, offsets)
        repeated = search(symbols, firsts, part.column("weight").to_numpy(), windows.length)
        stretches = np.cumsum(np.bincount(firsts[:-1], minlength=len(repeated) + 1)[:-1]) * 2
        stretches = np.where(repeated, stretches, -1)
        changes = np.flatnonzero(np.diff(stretches, prepend=-1, append=-1))
        begins = changes[:-1][repeated[changes[:-1]]] if len(changes) else changes
        ends = changes[1:][repeated[changes[:-1]]] if len(changes) else changes
        owner = np.searchsorted(firsts, begins, side="right") - 1
        return pa.RecordBatch.from_arrays(
            [part.column("gram").combine_chunks().take(pa.array(owner)),
             part.column("content").combine_chunks().take(pa.array(owner)),
             pa.array((begins - firsts[owner]).astype(np.int32)),
             pa.array((ends - firsts[owner] + windows.length - 1).astype(np.int32))],
            names=["gram", "content", "begin", "end"])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in slices(batches, "passage"):
            held.append(batch)
            size += batch.column("passage").nbytes
            if size < INDEX_BYTES:
                continue
            table = pa.Table.from_batches(held)
            grams = table.column("gram").to_numpy()
            whole = int(np.searchsorted(grams, grams[-1]))
            if whole:
                yield answer(table.slice(0, whole))
            held = table.slice(whole).to_batches()
            size = sum(batch.column("passage").nbytes for batch in held)
        if held:
            yield answer(pa.Table.from_batches(held))
    return convert


def repeated_spans(texts: DataFrame, windows: Windows, search: Callable) -> DataFrame:
    """``row``, ``text`` and ``spans`` for every row of ``texts`` (see ``keyed_texts``).

    ``spans`` lists (begin, end) symbol ranges covered by windows that occur again;
    they may touch or overlap.  It is null where there are none.  ``search(symbols,
    firsts, weights, length)`` marks the window starts that occur again.
    """
    runs = stored(texts.select("row_key", "text").mapInArrow(_runs_of_texts(windows), RUNS), "runs")
    repeated = (runs.groupBy("gram").agg(F.sum("occurrences").alias("places"))
                .where("places > 1").select("gram"))
    runs = stored(runs.join(repeated, "gram", "left_semi"), "repeated-runs")
    distinct = runs.groupBy("gram", "content").agg(
        F.count("*").alias("weight"), F.min(F.struct("row_key", "first", "last")).alias("at"))
    samples = distinct.groupBy(F.col("at.row_key").alias("row_key")).agg(F.collect_list(F.struct(
        "gram", "content", "weight", "at.first", "at.last")).alias("runs"))
    passages = (texts.join(samples, "row_key").select("text", "runs")
                .mapInArrow(_cut_runs(windows), "gram long, content long, weight long, passage binary")
                .repartition("gram").sortWithinPartitions("gram"))
    found = stored(passages.mapInArrow(_search_groups(search, windows),
                                       "gram long, content long, begin int, end int"), "found")
    spans = (runs.join(found, ["gram", "content"])
             .groupBy("row_key")
             .agg(F.collect_set(F.struct((F.col("first") + F.col("begin")).alias("begin"),
                                         (F.col("first") + F.col("end")).alias("end"))).alias("spans")))
    return texts.join(spans, "row_key", "left").select("row", "text", "spans")


def covered(spans: pa.ListArray, firsts: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` symbols lie in any span of their text."""
    text = np.repeat(np.arange(len(spans)), np.nan_to_num(
        spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    flat = spans.flatten()
    depth = np.zeros(count + 1, np.int32)
    np.add.at(depth, firsts[text] + flat.field("begin").to_numpy(zero_copy_only=False), 1)
    np.add.at(depth, firsts[text] + flat.field("end").to_numpy(zero_copy_only=False), -1)
    return np.cumsum(depth[:-1]) > 0
