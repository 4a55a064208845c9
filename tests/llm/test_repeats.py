"""Repeated strings and word sequences against a brute-force count of every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from recruitflow.llm.substring_dedup import remove_repeated_sequences
from recruitflow.llm.suffix_dedup import remove_repeated_strings

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def expected(texts: list[str | None], length: int, of_words: bool):
    """(symbols, removed symbols, removed runs, digest of the rest) per text."""
    sequences = [WORDS.findall((t or "").encode()) if of_words else [
        bytes([b]) for b in (t or "").encode()] for t in texts]
    windows = Counter(tuple(s[i:i + length]) for s in sequences for i in range(len(s) - length + 1))
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            if windows[tuple(s[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        kept = (b" " if of_words else b"").join(x for x, cut in zip(s, gone) if not cut)
        runs = sum(cut and not before for cut, before in zip(gone, [False, *gone]))
        yield len(s), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def made_up_texts() -> list[str | None]:
    """Made-up texts: shared passages, copies, near copies, periodic text and odd ones."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    passages = [" ".join(word() for _ in range(draw.randint(5, 60))) for _ in range(12)]
    texts: list[str | None] = [None, "", " \n ", "a", "ab " * 200, "x" * 300, "ab " * 90]
    for _ in range(60):
        parts = [draw.choice(passages) if draw.random() < .4 else
                 " ".join(word() for _ in range(draw.randint(1, 40))) for _ in range(4)]
        texts.append(draw.choice([" ", "\n", "\t "]).join(parts))
    texts += texts[10:14] * 3
    near = texts[20].split(" ")
    texts += [" ".join([*near[:i], "other", *near[i + 1:]]) for i in range(0, len(near), 9)]
    return texts


@pytest.mark.parametrize("length", [1, 12, 40])
@pytest.mark.parametrize("of_words", [False, True])
def test_matches_brute_force(spark, length, of_words):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_bytes int").repartition(3)
    if of_words:
        result = remove_repeated_sequences(docs, min_words=length)
        runs = None
    else:
        result = remove_repeated_strings(docs, min_bytes=length)
        runs = "n_spans"
    found = {r.row.doc_id: r for r in result.collect()}
    assert len(found) == len(texts)
    for i, (size, gone, spans, digest) in enumerate(expected(texts, length, of_words)):
        row = found[i]
        assert row.row.n_bytes == i  # an input column named like a result stays apart
        assert (row[1], row.n_removed) == (size, gone), texts[i]
        assert runs is None or row[runs] == spans
        assert hashlib.sha256(bytes(row.kept)).hexdigest() == digest, texts[i]


def test_repeated_rows_and_empty_tables(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (None, text), (1, "other words here")],
                                 "doc_id long, text string")
    left = sorted(bytes(r.kept) for r in remove_repeated_strings(docs, min_bytes=10).collect())
    assert left == [b"", b"", b"other words here"]
    left = sorted(bytes(r.kept) for r in remove_repeated_sequences(docs, min_words=3).collect())
    assert left == [b"", b"", b"other words here"]
    assert remove_repeated_strings(docs.limit(0)).count() == 0
    assert remove_repeated_sequences(docs.limit(0)).count() == 0
