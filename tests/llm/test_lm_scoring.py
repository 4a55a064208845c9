"""Language-model scores against a plain model built from dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from recruitflow.llm.lm_scoring import Question, _pack, _unpack, score_texts
from recruitflow.llm.ngram_trie import EliasFano, Level


def test_elias_fano_finds_every_value_and_no_other():
    draw = np.random.default_rng(0)
    for limit in (1, 50, 10_000, 1 << 40):
        values = np.unique(draw.integers(0, limit, 3000).astype(np.uint64))
        coded = EliasFano.encode(values, limit)
        asked = np.concatenate([values, draw.integers(0, limit, 3000).astype(np.uint64)])
        place = {int(v): i for i, v in enumerate(values)}
        assert coded.find(asked).tolist() == [place.get(int(v), -1) for v in asked]
        assert (coded.at(np.arange(len(values))) == values).all()


def test_a_level_answers_from_its_file(scratch_dir):
    draw = np.random.default_rng(1)
    contexts = draw.integers(0, 1 << 56, 900, dtype=np.uint64)[draw.integers(0, 900, 20_000)] | np.uint64(7 << 56)
    words = draw.integers(1, 1 << 64, 20_000, dtype=np.uint64)
    chances = 10 ** draw.uniform(-6, -2, 20_000)
    Level.build(8, contexts, words, chances).save(f"{scratch_dir}/model/level")
    level = Level.load(f"{scratch_dir}/model/level")
    assert np.abs(np.log10(level.chances(contexts, words) / chances)).max() < 0.02
    assert not level.chances(contexts, ~words).any() and not level.chances(words, words).any()
    distinct, of = np.unique(contexts, return_inverse=True)
    assert np.allclose(level.chances(distinct, np.zeros_like(distinct)), np.bincount(of, chances), rtol=1e-5)


def test_a_level_looks_up_each_run_of_a_context_once(monkeypatch):
    contexts = np.repeat(np.arange(1, 51, dtype=np.uint64) << np.uint64(40), 20)
    words = np.tile(np.arange(20, dtype=np.uint64) << np.uint64(32), 50)
    kept = words != 0
    level = Level.build(8, contexts[kept], words[kept], np.full(kept.sum(), 0.05))
    looked_up, find = [], EliasFano.find
    monkeypatch.setattr(EliasFano, "find", lambda self, values: looked_up.append(len(values)) or find(self, values))
    assert np.allclose(level.chances(contexts, words), np.where(kept, 0.05, 0.95))
    assert looked_up == [50]


def test_packed_columns_leave_out_bytes_that_are_always_zero():
    draw = np.random.default_rng(3)
    columns = [draw.integers(0, 1 << 62, 100), np.zeros(0, np.int64), np.zeros(1000, np.int64),
               draw.integers(0, 250, 1000) << 32, np.array([-1, 0])]
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(_unpack(_pack(*columns)), columns, strict=True))
    assert len(_unpack(_pack(columns[2]))[0]) == 1000 and not _unpack(_pack(columns[1]))[0].size
    assert len(_pack(np.zeros(1 << 20, np.int64))) < 50


def test_a_question_names_each_context_once():
    draw = np.random.default_rng(2)
    contexts = np.sort(draw.integers(1, 1 << 56, 4000, dtype=np.uint64)).repeat(draw.integers(1, 4, 4000))
    first = np.diff(contexts, prepend=np.uint64(0)) != 0
    words = np.where(first, 0, draw.integers(1, 1 << 32, len(contexts), dtype=np.uint64) << np.uint64(32))
    sizes = (contexts % np.uint64(250)).astype(np.int64)
    question = Question(contexts, words, (~first).astype(np.int64), sizes)
    packed = question.packed()
    assert all((a == b).all() for a, b in zip(Question.unpacked(packed), question))
    # Seven bytes for a context, one for its size, four for a word, and little for the rest.
    assert sum(map(len, packed)) < 8 * first.sum() + 4 * (~first).sum() + len(first)


def test_steps_open_the_chunks_instead_of_shuffling_them(spark, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, *path, **settings):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, *path, **settings)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    docs = spark.createDataFrame([(i, f"a b{i % 3} c") for i in range(9)], "doc_id long, text string")
    result = score_texts(docs, F.col("doc_id") < 6)
    plans.append(result._jdf.queryExecution().executedPlan().toString())
    assert any("ReadSchema: struct<rows:array" in plan for plan in plans)
    assert not any("data:array<binary>" in plan for plan in plans)


@pytest.mark.parametrize("size", [2, 7])
def test_common_contexts_may_be_divided(spark, size):
    docs = spark.createDataFrame([(i, f"a b{i % 3} c a b{i % 5}") for i in range(40)], "doc_id long, text string")
    whole = {r.row.doc_id: r.score for r in score_texts(docs, docs).collect()}
    divided = {r.row.doc_id: r.score for r in score_texts(docs, docs, context_tokens=size).collect()}
    assert divided == pytest.approx(whole, abs=0.05)


def plain_model(texts: list[list[str]], order: int):
    """Interpolated absolute discounting over n-grams seen at least twice."""
    counts: dict[int, Counter] = defaultdict(Counter)
    for words in texts:
        line = ["</s>", *words, "</s>"]
        for n in range(1, order + 1):
            for i in range(1, len(line)):
                if i - n + 1 >= (0 if n == 2 else 1 if n == 1 else 0):
                    counts[n][tuple(line[i - n + 1:i + 1])] += 1
    total, distinct = sum(counts[1].values()), len(counts[1])
    kept = {1: {g: c for g, c in counts[1].items() if c > 1}}
    for n in range(2, order + 1):
        kept[n] = {g: c for g, c in counts[n].items() if c > 1 and g[:-1] in kept[n - 1]
                   and g[-1:] in kept[1]}

    def probability(gram: tuple[str, ...]) -> float:
        n = len(gram)
        if n == 1:
            return (counts[1][gram] + 1) / (total + distinct + 1)
        lower, context = probability(gram[1:]), gram[:-1]
        if context not in kept[n - 1]:
            return lower
        size = kept[n - 1][context]
        rest = 1 - sum((c - .75) / size for g, c in kept[n].items() if g[:-1] == context)
        rest = max(rest, 1e-9)
        own = (kept[n][gram] - .75) / size if gram in kept[n] else 0
        return own + rest * lower
    return total, counts[1], probability


@pytest.mark.parametrize("order", [1, 2, 3])
def test_matches_a_plain_model(spark, order):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(40)]
    texts = [[draw.choice(words[:draw.choice([4, 40])]) for _ in range(draw.randint(0, 30))]
             for _ in range(80)] + [["Once"], ["once", "never"]]
    docs = spark.createDataFrame([(i, " ".join(t), 1.0) for i, t in enumerate(texts)] + [(None, None, 2.0)],
                                 "doc_id long, text string, score double").repartition(3)
    found = score_texts(docs, docs.where("doc_id < 60"), order=order).collect()
    assert len(found) == len(texts) + 1
    total, counts, probability = plain_model([[w.lower() for w in t] for t in texts[:60]], order)
    for row in found:
        text = [w.lower() for w in texts[row.row.doc_id]] if row.row.doc_id is not None else []
        line = ["</s>", *text, "</s>"]
        assert (row.n_tokens, row.train_tokens) == (len(text) + 1, total)
        assert row.n_known == sum(counts[(w,)] > 0 for w in line[1:])
        assert row.base_score == pytest.approx(sum(math.log10(probability((w,))) for w in line[1:]))
        exact = sum(math.log10(probability(tuple(line[max(0, i - order + 1):i + 1])))
                    for i in range(1, len(line)))
        assert row.score == pytest.approx(exact, abs=0.02 * len(line))


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a a")], "doc_id long, text string")
    found = score_texts(docs, docs.where("doc_id = 2")).where("row.doc_id = 1").collect()
    assert [(r.n_tokens, r.n_known) for r in found] == [(3, 2), (3, 2)]
    assert found[0].base_score == pytest.approx(math.log10(3 / 6) + math.log10(1 / 6) + math.log10(2 / 6))
    assert score_texts(docs, docs.limit(0)).count() == 3
    assert score_texts(docs.limit(0), docs).count() == 0


def test_rare_ngrams_keep_their_context_in_a_large_corpus(spark):
    common = " ".join(["filler"] * 1000)
    rows = [(i, common) for i in range(7000)] + [(i, "red green blue") for i in range(7000, 7002)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    asked = spark.createDataFrame([(1, "red green blue"), (2, "blue green red")], "doc_id long, text string")
    known, mixed = (r.score for r in score_texts(asked, docs).orderBy("row.doc_id").collect())
    # Each later token follows both its contexts two times of two.
    assert known > mixed + 10
    first = math.log10(1.25 / 7002 + 3 * .75 / 7002 * 3 / 7_014_015)
    assert known == pytest.approx(first + 3 * math.log10(1 - .375 ** 2), abs=0.01)


def test_a_condition_trains_on_own_rows(spark):
    docs = spark.createDataFrame([(i, f"a b{i % 3} c a b{i % 5}") for i in range(40)] + [(None, None)],
                                 "doc_id long, text string")
    by_table = score_texts(docs, docs.where("doc_id < 30")).orderBy("row.doc_id").collect()
    assert score_texts(docs, F.col("doc_id") < 30).orderBy("row.doc_id").collect() == by_table


def test_the_word_before_the_last_counts(spark):
    docs = spark.createDataFrame([(i, "a x b" if i % 2 else "c x d") for i in range(100)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a x b"), (2, "a x d")], "doc_id long, text string")
    usual, odd = (r.score for r in score_texts(asked, docs).orderBy("row.doc_id").collect())
    assert usual > odd + 1
