"""Benchmark overlap against a search of every item window in every text."""

from __future__ import annotations

import random
import re

from recruitflow.llm.decontamination import benchmark_overlap


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text: str | None, items: dict[str, str | None], length: int):
    words = words_of(text)
    hit, found = set(), []
    for item, item_text in items.items():
        own = words_of(item_text)
        size = min(length, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        places = [i for i in range(len(words) - size + 1) if tuple(words[i:i + size]) in windows]
        if places:
            found.append(item)
            hit |= {i + j for i in places for j in range(size)}
    return len(words), len(hit), sorted(found)


def test_matches_search_of_every_window(spark):
    draw = random.Random(2)
    word = lambda: draw.choice(["a", "b", "ä", "of", "The", "x1"]) + draw.choice("abcdefgh")
    items: dict[str, str | None] = {str(i): " ".join(word() for _ in range(draw.randint(1, 40)))
                                    for i in range(30)}
    items |= {"90": None, "91": "", "92": "ab " * 20, "93": items["3"], "94": "?!"}
    texts: list[str | None] = [None, "", "ab " * 50, "...", "ab"]
    for _ in range(80):  # made-up texts with whole and partial benchmark passages
        parts = []
        for _ in range(3):
            source = words_of(draw.choice(list(items.values())))
            start = draw.randint(0, len(source))
            parts += [word() for _ in range(draw.randint(0, 30))]
            parts += [w.upper() if w.isascii() else w for w in source[start:start + draw.randint(0, 20)]]
        texts.append(draw.choice([" ", ", ", "\n"]).join(parts))
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)],
                                 "doc_id int, text string, n_hit string")
    bench = spark.createDataFrame([(int(i), t) for i, t in items.items()], "item_id int, text string")
    found = {r.row.doc_id: r for r in benchmark_overlap(docs, bench).collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        row = found[number]
        assert row.row.n_hit == "kept"
        assert (row.n_words, row.n_hit, row["items"]) == expected(text, items, 10), text


def test_repeated_rows_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id int, text string")
    bench = spark.createDataFrame([(5, text)], "item_id int, text string")
    assert [r.n_hit for r in benchmark_overlap(docs, bench).collect()] == [11, 11, 11]
    assert [r.n_hit for r in benchmark_overlap(docs, bench.limit(0)).collect()] == [0, 0, 0]
    assert benchmark_overlap(docs.limit(0), bench).count() == 0
