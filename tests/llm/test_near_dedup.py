"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

import pytest

from recruitflow.llm.near_dedup import near_duplicate_groups


def brute_force(docs: list[tuple[int, str | None]], words: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for number, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        tokens = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[number] = {tuple(tokens[i:i + words]) for i in range(max(len(tokens) - words + 1, 1))
                        } if tokens else set()
    least = {number: number for number in sets}

    def root(n):
        while least[n] != n:
            n = least[n]
        return n
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                least[high] = low
    return {number: (len(sets[number]), root(number)) for number in sets}


@pytest.mark.parametrize("words", [2, 5])
def test_matches_all_pairs(spark, words):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    texts: list[str | None] = [None, "", "One", "one ", "two words", "Two  words", "\n"]
    for _ in range(12):  # made-up families of copies with ever more changed words
        family = [word() for _ in range(draw.choice([30, 80, 300]))]
        for _ in range(14):
            copy = list(family)
            for _ in range(draw.randint(0, len(copy) // 12)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += texts[10:13] * 5
    docs = list(enumerate(texts))
    draw.shuffle(docs)
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"),
                                  shingle_words=words).collect()
    expected = brute_force(sorted(docs), words)
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.id == r.component_id) for r in found)


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = "some words that two rows share with a third"
    docs = spark.createDataFrame([(None, text), (None, text), (7, text), (None, "else"), (8, None)],
                                 "doc_id long, text string")
    found = sorted((r.id or 0, r.component_id or 0, r.kept) for r in near_duplicate_groups(docs).collect())
    assert found == [(0, 0, True), (0, 7, False), (0, 7, False), (7, 7, True), (8, 8, True)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
