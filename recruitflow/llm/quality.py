"""Text quality by a factorisation machine.

Features are hashed words and binned structure statistics (length, capitals, symbols,
repetition).  The model weighs every feature and every pair of features, the pairs
through short factor vectors, so a text is scored in time linear in its features: half
of each factor's squared sum less its sum of squares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from recruitflow.llm.spans import LOWER, SpanHasher, slices, text_bytes, word_spans
from recruitflow.llm.tables import keyed_texts, read

#: Training uses at most this many labelled texts, drawn by a hash of their id.
MAX_TRAINING_ROWS = 8_000
WORD_BITS = 16
BINS = 24
FACTORS = 4

#: Byte classes whose share of a text is a feature: capitals, digits, symbols, exclamation
#: and question marks, full stops and commas, line feeds.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,", b"\n"]
STATISTICS = len(_CLASSES) + 6
N_FEATURES = (1 << WORD_BITS) + STATISTICS * BINS


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values, and where each text's features start.

    Every text has its statistics first, so none is without features.
    """
    starts, ends, firsts = word_spans(data, offsets)
    words = SpanHasher(LOWER[data]).spans(starts, ends)
    sizes, counts = np.diff(offsets), np.diff(firsts)
    shares = []
    for members in _CLASSES:
        table = np.zeros(256, bool)
        table[list(members)] = True
        shares.append(_share(_per_text(table[data], offsets), sizes))
    owner = np.repeat(np.arange(len(counts)), counts)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    shares.append(_share(_per_text(same, firsts), counts))
    pairs = SpanHasher(words).windows(2)
    pairs = np.append(pairs, np.zeros(len(words) - len(pairs), np.uint64))
    pairs[firsts[1:][counts > 0] - 1] = 0
    for values in (words, pairs):
        for begin, end in zip(firsts[:-1], firsts[1:]):
            values[begin:end].sort()
    distinct = np.ones(len(words), bool)
    distinct[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    new_pairs = np.ones(len(words), bool)
    new_pairs[1:] = (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1])
    kinds = _per_text(distinct, firsts)
    shares += [1 - _share(kinds, counts), 1 - _share(_per_text(new_pairs, firsts), counts)]
    shares += [np.minimum(np.log2(counts + 1) / 20, 1), np.minimum(_share(sizes, counts) / 40, 1),
               np.minimum(_share(counts, _per_text(data == 10, offsets) + 1) / 200, 1)]
    # Square roots give small shares finer bins.
    bins = np.minimum((np.sqrt(np.stack(shares, axis=1)) * BINS).astype(np.int64), BINS - 1)
    bins += (1 << WORD_BITS) + np.arange(STATISTICS) * BINS

    bounds = np.concatenate([[0], np.cumsum(kinds + STATISTICS)])
    numbers, values = np.empty(bounds[-1], np.int32), np.empty(bounds[-1], np.float32)
    own = bounds[:-1, None] + np.arange(STATISTICS)
    numbers[own], values[own] = bins, 1
    rest = np.ones(len(numbers), bool)
    rest[own] = False
    numbers[rest] = words[distinct] >> np.uint64(64 - WORD_BITS)
    values[rest] = np.repeat(0.5 / np.sqrt(np.maximum(kinds, 1)), kinds)
    return numbers, values, bounds


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # one row per feature: its weight, then its factors

    def _sums(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray):
        scaled = self.weights[numbers] * values[:, None]
        return np.add.reduceat(scaled, starts), np.add.reduceat(scaled[:, 1:] ** 2, starts)

    def predict(self, numbers: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        sums, squares = self._sums(numbers, values, bounds[:-1])
        pairs = (sums[:, 1:] ** 2 - squares).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + sums[:, 0] + pairs, -30, 30)))

    @classmethod
    def fit(cls, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
            epochs: int = 16, batch: int = 500, rate: float = 0.08,
            decay: float = 2e-5) -> FactorisationMachine:
        """Logistic loss by Adagrad over shuffled batches."""
        draw = np.random.default_rng(0)
        share = (labels.sum() + 1) / (len(labels) + 2)
        weights = np.zeros((N_FEATURES, 1 + FACTORS), np.float32)
        weights[:, 1:] = draw.normal(0, 0.05, (N_FEATURES, FACTORS))
        model = cls(float(np.log(share / (1 - share))), weights)
        if len(set(labels.tolist())) < 2:
            model.weights[:] = 0
            return model
        steps = np.full_like(weights, 1e-4)
        for _ in range(epochs):
            turn = draw.permutation(len(labels))
            for begin in range(0, len(turn), batch):
                chosen = turn[begin:begin + batch]
                numbers = np.concatenate([texts[i][0] for i in chosen])
                values = np.concatenate([texts[i][1] for i in chosen])
                lengths = np.array([len(texts[i][0]) for i in chosen])
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                sums, _ = model._sums(numbers, values, bounds[:-1])
                error = model.predict(numbers, values, bounds) - labels[chosen]
                pull = np.repeat(error, lengths) * values
                factors = np.repeat(sums[:, 1:], lengths, axis=0) - weights[numbers, 1:] * values[:, None]
                for column in range(1 + FACTORS):
                    slope = pull if column == 0 else pull * factors[:, column - 1]
                    slope = np.bincount(numbers, slope, N_FEATURES) / len(chosen)
                    slope += decay * weights[:, column]
                    steps[:, column] += slope ** 2
                    weights[:, column] -= rate * slope / np.sqrt(steps[:, column])
                model.bias -= rate * float(error.mean())
        return model


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        numbers, values, bounds = features(*text_bytes(batch.column("text")))
        bounds = pa.array(bounds, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.ListArray.from_arrays(bounds, pa.array(numbers)),
             pa.ListArray.from_arrays(bounds, pa.array(values))], names=["label", "numbers", "values"])


def train_quality_model(labelled: DataFrame) -> FactorisationMachine:
    """A model of ``label`` (0 or 1) by ``text``.  The caller bounds the number of rows."""
    rows = labelled.where("label is not null").select(F.col("label").cast("int"), "text").mapInArrow(
        _extract, "label int, numbers array<int>, values array<float>").toPandas()
    return FactorisationMachine.fit(list(zip(rows["numbers"], rows["values"])),
                                    rows["label"].to_numpy(np.float64))


def _score(model) -> Callable:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.value.predict(*features(*text_bytes(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), pa.array(scores.astype(np.float64))],
                                             names=["row", "text", "score"])
    return convert


def score_quality(docs: DataFrame, model: FactorisationMachine, text: str = "text") -> DataFrame:
    """``row`` (all columns but the text), ``text`` and ``score``, the probability of label 1.

    One row per input row, whole texts, in one pass without a shuffle.  Null and empty
    texts are scored by their statistics.
    """
    texts = keyed_texts(docs, text).select("row", "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*texts.schema, StructField("score", DoubleType())])
    return texts.mapInArrow(_score(shared), schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Marks a fifth of all ids, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def model_from_labels(docs: DataFrame, labels: DataFrame,
                      max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Train on at most ``max_rows`` labelled documents that are not held out."""
    chosen = (labels.where(~held_out() & F.col("quality").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
              .select("doc_id", F.col("quality").alias("label")))
    return train_quality_model(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 0.3 or more predicts a good one."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = model_from_labels(docs, read(spark, folder, "labels"))
    return score_quality(docs, model).select("row.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
