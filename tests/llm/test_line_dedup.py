"""Line removal against a brute-force reading of the rule, also after insertions and deletions."""

from __future__ import annotations

import random
import re

import numpy as np

from recruitflow.llm.cuckoo import CuckooFilter
from recruitflow.llm.line_dedup import (add_documents, delete_documents, drop_repeated_lines, index_lines,
                                        line_dedup)

SCHEMA = "doc_id long, text string"


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def expected(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    first: dict[str, int] = {}
    for number, text in docs:
        for line in (text or "").split("\n"):
            first[key(line)] = min(number, first.get(key(line), number))
    result = {}
    for number, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == number]
        result[number] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def made_up_documents(draw: random.Random, start: int, count: int) -> list[tuple[int, str | None]]:
    """Made-up texts that share lines, some of them in nearly every text."""
    shared = [f"Shared line number {n}" for n in range(30)] + ["short", "éèçàüöäßñ", "éèçàüöäßñø", "İSTANBUL ve x"]
    texts: list[str | None] = [None, "", "\n", "\n\n  \n", "SHARED line number 1\r", " shared line number 1"]
    for n in range(count - len(texts)):
        lines = [draw.choice(shared) if draw.random() < .5 else f"line {draw.random()}" for _ in range(draw.randint(1, 9))]
        lines += ["  The Common Line\t"] * (draw.random() < .8)
        draw.shuffle(lines)
        texts.append("\n".join(lines))
    return list(enumerate(texts, start))


def result(docs, index=None) -> dict[int, tuple[int, int, str]]:
    return {r.row.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in drop_repeated_lines(docs, index).collect()}


def test_first_load_insertions_and_deletions(spark):
    draw = random.Random(1)
    first, second = made_up_documents(draw, 100, 80), made_up_documents(draw, 20, 60)
    index = index_lines(spark.createDataFrame(first, SCHEMA))
    assert result(spark.createDataFrame(first, SCHEMA), index) == expected(first)

    index = add_documents(index, spark.createDataFrame(second, SCHEMA))
    assert result(spark.createDataFrame(first + second, SCHEMA), index) == expected(first + second)

    gone = {number for number, _ in first + second if draw.random() < .5}
    left = [row for row in first + second if row[0] not in gone]
    index = delete_documents(index, spark.createDataFrame([(n,) for n in gone], "doc_id long"))
    assert result(spark.createDataFrame(left, SCHEMA), index) == expected(left)
    counts = {r.line: (r.documents, r.first) for r in index.counts.collect()}
    anew = index_lines(spark.createDataFrame(left, SCHEMA))
    assert counts == {r.line: (r.documents, r.first) for r in anew.counts.collect()}


def test_odd_rows(spark):
    line = "a line that many rows have"
    rows = [(None, line, "x"), (None, line, "y"), (5, line, "z"), (5, line, "z"), (6, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    found = sorted((r.row.doc_id or 0, r.row.lines or "", r.n_dropped) for r in drop_repeated_lines(docs).collect())
    assert found == [(0, "x", 1), (0, "y", 1), (5, "z", 0), (5, "z", 0), (6, "", 0)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_query_columns(spark, scratch_dir):
    import hashlib
    docs = [(3, "A repeated line\nown words here"), (1, "a repeated line  "), (2, None)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(tuple(r) for r in line_dedup(spark, scratch_dir).collect()) == [
        (1, 1, 0, digest("a repeated line  ")), (2, 1, 0, digest("")), (3, 2, 1, digest("own words here"))]


def test_filter_holds_what_was_added_and_forgets_what_was_removed():
    hashes = np.random.default_rng(2).integers(0, 2**64, 30_000, dtype=np.uint64)
    lines = CuckooFilter.for_size(10_000)  # grows beyond its first size
    lines.add(hashes[:20_000])
    lines = CuckooFilter.from_bytes(lines.to_bytes(), lines.width)
    assert lines.contains(hashes[:20_000]).all()
    assert lines.contains(hashes[20_000:]).mean() < 0.002
    lines.remove(hashes[:10_000])
    assert lines.contains(hashes[10_000:20_000]).all()
    assert lines.contains(hashes[:10_000]).mean() < 0.002
