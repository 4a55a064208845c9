"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from recruitflow.llm import spelling_variants as variants


def distance_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [o for o in counts if distance_one(w, o)] for w in counts}
    best = {w: min(others, key=lambda o: (-counts[o], o)) for w, others in near.items() if others}
    form = {w: o for w, o in best.items() if counts[o] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


def result(frame) -> dict[str, tuple]:
    rows = frame.select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("levels", [1, 4, variants.LEVELS])
def test_matches_all_pairs(spark, monkeypatch, levels):
    monkeypatch.setattr(variants, "DEALT_LEVELS", levels)
    draw = random.Random(levels)
    counts = {}
    for _ in range(60):  # made-up words, each with changed copies of itself
        word = "".join(draw.choice("aeintgéz") for _ in range(draw.randint(5, 9)))
        for _ in range(12):
            counts[word] = draw.choice([3, 5, 6, 10, 40, 80, 1000])
            place = draw.randrange(len(word))
            word = word[:place] + draw.choice(["", "a", "hg", "ÿ"]) + word[place + draw.randint(0, 1):]
            word = word if len(word) >= 5 else "aeint"
    counts |= {"a" * 3000: 7, "a" * 2999 + "b": 20, "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert result(variants.spelling_variants(frame)) == expected(counts)


def test_words_are_counted_with_their_slips(spark):
    draw = random.Random(9)
    words = ["Abcdef", "abcdef", "ÀBCDEF", "àbcdef", "xyzzyx", "five5five", "tréso×r", "word"]
    docs = [(n if n % 50 else None, " ".join(draw.choices(words, k=40))) for n in range(600)] + [(7, None), (8, "")]
    counted = Counter()
    for number, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            slip = crc32(f"{'' if number is None else number}:{run}".encode())
            counted[run if slip % 97 else run[:slip % len(run)] + run[slip % len(run) + 1:]] += 1
    found = variants.word_counts(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.word: r.n for r in found.collect()} == {w: n for w, n in counted.items() if len(w) >= 5 and n >= 3}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert variants.spelling_variants(variants.word_counts(docs)).count() == 0
