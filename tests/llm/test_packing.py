"""Packed sequences: every token once, no overflow, and little waste."""

from __future__ import annotations

import random

import numpy as np

from recruitflow.llm.packing import cheapest_fit, cost, pack_sequences


def test_every_token_has_one_place(spark):
    draw = random.Random(8)
    lengths = [0, 1, 63, 64, 65, 500] + [draw.randint(0, 150) for _ in range(300)]
    rows = [(i, "w " * n, 5) for i, n in enumerate(lengths)] + [(None, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    packed = pack_sequences(docs, sizes=(16, 32, 64), overhead=2).collect()
    tokens = {}
    places: dict[int, list] = {}
    for r in packed:
        tokens.setdefault(r.row.doc_id, []).append((r.start, r.n_tokens))
        places.setdefault(r.sequence_id, []).append((r.place, r.n_tokens, r.sequence_size))
    for number, n in [*enumerate(lengths), (None, 0)]:
        at = 0
        for start, count in sorted(tokens[number]):
            assert start == at
            at += count
        assert at == n + 1
    for parts in places.values():
        at = 0
        for place, count, size in sorted(parts):
            assert place == at and size in (16, 32, 64)
            at += count
        assert at <= size and (size == 16 or at > size // 2)  # no smaller size would do
    assert pack_sequences(docs.limit(0)).count() == 0
    twice = pack_sequences(docs.where("doc_id = 5").union(docs.where("doc_id = 5"))).collect()
    assert sum(r.n_tokens for r in twice) == 2 * 501 and len({(r.sequence_id, r.place) for r in twice}) == 2


def test_waste_is_small():
    lengths = np.random.default_rng(1).integers(1, 4000, 5000)
    number, _, sizes = cheapest_fit(lengths)
    assert (np.bincount(number, lengths) <= sizes).all()
    assert lengths.sum() / sizes.sum() > 0.97


def partitions(pieces: list[int]):
    if not pieces:
        yield []
        return
    for rest in partitions(pieces[1:]):
        yield [pieces[0], *rest]
        for i, total in enumerate(rest):
            yield [*rest[:i], total + pieces[0], *rest[i + 1:]]


def test_small_cases_against_the_best_packing():
    draw, sizes, exact = random.Random(3), (10, 16, 40), 0
    for _ in range(120):
        lengths = [draw.randint(1, draw.choice([8, 16, 40])) for _ in range(draw.randint(1, 7))]
        attention = draw.choice([20, 100, 10 ** 6])
        best = min(cost(np.array([min(s for s in sizes if s >= total) for total in totals]), 2, attention)
                   for totals in partitions(lengths) if max(totals) <= 40)
        found = cost(cheapest_fit(np.array(lengths), sizes, 2, attention)[2], 2, attention)
        assert best - 1e-9 <= found <= 1.5 * best
        exact += found < best + 1e-9
    assert exact > 80


def test_sizes_are_mixed_where_that_is_cheaper():
    short, long = np.full(600, 500), np.full(60, 3900)
    assert set(cheapest_fit(np.concatenate([short, long]))[2]) == {512, 4096}
    assert set(cheapest_fit(np.full(600, 390), attention=10 ** 9)[2]) == {4096}
