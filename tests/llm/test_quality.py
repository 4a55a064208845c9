"""The quality classifier on held-out texts, and its scores against the pairwise sum."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from recruitflow.llm.quality import (FACTORS, FactorisationMachine, model_from_labels, score_quality)


def test_score_equals_the_sum_over_all_pairs():
    draw = np.random.default_rng(0)
    model = FactorisationMachine(0.3, draw.normal(0, .3, (50, 1 + FACTORS)))
    texts = [(draw.integers(0, 50, n), draw.random(n)) for n in (1, 4, 9)]
    numbers, values = (np.concatenate(part) for part in zip(*texts))
    scores = model.predict(numbers, values, np.array([0, 1, 5, 14]))
    for (numbers, values), score in zip(texts, scores):
        total = model.bias + (model.weights[numbers, 0] * values).sum()
        for i, j in combinations(range(len(numbers)), 2):
            total += model.weights[numbers[i], 1:] @ model.weights[numbers[j], 1:] * values[i] * values[j]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_separates_held_out_texts(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8)))
    rows = []
    for number in range(600):  # made-up clean texts, shouted ones and ones full of symbols
        words = [word() for _ in range(draw.randint(20, 200))]
        kind = number % 4
        if kind == 0:
            words = [w.upper() + "!!" for w in words] if number % 8 else [w + "***" for w in words]
        rows.append((number, " ".join(words), int(kind > 0)))
    rows += [(1000, None, None), (1001, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = docs.where("score is not null").selectExpr("doc_id", "score as quality")
    result = score_quality(docs, model_from_labels(docs, labels)).collect()
    assert len(result) == len(rows)
    assert all(0 <= r.score <= 1 for r in result)
    wrong = [r for r in result if r.row.score is not None and r.text and (r.score >= .3) != r.row.score]
    assert len(wrong) <= 6
    unlabelled = model_from_labels(docs, labels.limit(0))
    assert score_quality(docs, unlabelled).count() == len(rows)
    assert score_quality(docs.limit(0), unlabelled).count() == 0
