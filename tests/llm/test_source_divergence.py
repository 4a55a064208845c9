"""Divergences against a plain computation with Python's whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from recruitflow.llm import source_divergence
from recruitflow.llm.source_divergence import scaled_shares, term_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(docs, min_documents: int) -> set[tuple]:
    counts, held, found = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in docs:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    for lang, documents in held.items():
        kept = {term for term, n in documents.items() if n >= min_documents}
        sources = sorted(s for of, s in counts if of == lang)

        def shares(used: Counter) -> dict[str, int]:
            total = sum(used[t] for t in kept)
            return {t: 1 + 10**9 * (used[t] + 5) // (total + 5 * len(kept)) for t in kept}
        own = {s: shares(counts[lang, s]) for s in sources}
        common = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(common[t] - own[s][t], t) for t in kept if counts[lang, s][t] and own[s][t] > common[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                found |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


def test_matches_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "SHARD_CELLS", 200)  # many shards from few terms
    draw = random.Random(4)
    words = [f"{a}{b}" for a in "abcdeéßñ中" for b in ("x", "Y", "zz", "É", "k k", "_m", "7n")]
    docs = [(draw.choice(["en", "de", None, ""]), draw.choice(["web", "books", "news", None, "ä"]),
             " ".join(draw.choices(words, k=draw.randint(0, 60)))) for _ in range(400)]
    docs += [("en", "web", "common " * 500)] * 5 + [("fr", "a", "too rare"), ("fr", "b", None), ("xx", "only", "")]
    found = term_divergence(spark.createDataFrame(docs, "lang string, source string, text string"), min_documents=20)
    rows = [tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(docs, 20)


def test_texts_counted_in_several_slices(spark):
    text = "ünï çödé 中文 " * 40_000
    docs = spark.createDataFrame([("en", source, text) for source in "abcabc"], "lang string, source string, text string")
    found = term_divergence(docs.coalesce(1), min_documents=6).collect()
    assert {(r.part, r.value) for r in found} == {("pair", 0)} and len(found) == 6


def test_shares_are_exact_for_huge_counts():
    counts = np.array([0, 7, 10**13, 8 * 10**14 + 3])
    total = int(counts.sum())
    assert scaled_shares(counts, total, 4).tolist() == [1 + 10**9 * (int(c) + 5) // (total + 20) for c in counts]


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([("a", "en", "one word", 3), ("b", "en", None, 4)],
                                 "source string, lang string, text string, term int")
    assert sorted((r.source, r.item, r.value) for r in term_divergence(docs).collect()) == [("a", "b", 0), ("b", "a", 0)]
    assert term_divergence(docs.limit(0)).count() == 0
