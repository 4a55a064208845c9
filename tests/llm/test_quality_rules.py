"""Text measures against plain Python, and the guarantee behind learned cutoffs."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from recruitflow.llm.quality_rules import MEASURES, apply_rules, binomial_tail, measure


def expected(text: str | None):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    hit = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(hit))


def test_measures_match_plain_python(spark):
    draw = random.Random(6)
    texts: list[str | None] = [None, "", "\n\n", "a", "ab " * 40, "x\n" * 9, "é# <a>\ty\x0bz", " a b c d e"]
    for size in (3, 8, 40):
        for _ in range(25):
            texts.append("".join(draw.choice("ab#é") * draw.randint(1, 2) + draw.choice([" ", "\n", "  "])
                                 for _ in range(draw.randint(1, size * 4))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in measure(docs).collect():
        assert tuple(row.measured)[:5] == expected(texts[row.row.doc_id]), repr(texts[row.row.doc_id])


def test_binomial_tail_is_exact(spark):
    cases = [(k, n, p) for n in (1, 20, 300) for k in (0, 1, 3, 15) for p in (.05, .3) if k < n * p]
    rows = spark.createDataFrame(cases, "k int, n int, p double").select(
        "k", "n", "p", binomial_tail(F.col("k"), F.col("n"), F.col("p")).alias("tail")).collect()
    for r in rows:
        exact = sum(comb(r.n, i) * r.p ** i * (1 - r.p) ** (r.n - i) for i in range(r.k + 1))
        assert abs(r.tail - exact) < 1e-9


def test_cutoffs_spare_good_texts_and_need_enough_labels(spark):
    draw = random.Random(7)
    rows = []
    for number in range(4000):  # made-up texts; every eighth is full of symbols
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(20)]
        bad = number % 8 == 0
        rows.append((number, draw.choice(["en", None]), " ".join(w + "#" * (4 * bad) for w in words)))
    rows += [(9000 + i, "rare", "one#### two## three four five six seven eight nine ten") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 8 != 0).alias("good"))
    result = apply_rules(measure(docs), labels).collect()
    assert len(result) == len(rows)
    kept = {r.row.doc_id: r.kept for r in result}
    assert all(kept[n] == (n % 8 != 0) for n in range(4000))
    assert all(kept[9000 + i] for i in range(20))  # too few labels to reject anything
    assert all(r.kept for r in apply_rules(measure(docs), labels.limit(0)).collect())
    assert apply_rules(measure(docs.limit(0)), labels).count() == 0


def made_up_measures(draw: random.Random, number: int, lang: str) -> tuple:
    """A made-up text's measures: bad texts have many symbols, and some good ones repeat lines."""
    good = draw.random() < .85
    shares = (0.0 if good else draw.uniform(.02, .4), draw.uniform(0, .03), draw.choice([0.0] * 9 + [.4]), 0.0)
    return number, lang, good, (100, 500, 0, 0, 0, *shares)


def test_small_strata_reject_bad_texts_and_spare_held_out_good_ones(spark):
    draw = random.Random(8)
    rows = [made_up_measures(draw, n, lang) for lang, count in (("en", 3000), ("de", 420), ("fr", 400), ("xx", 60))
            for n in range(first_number(lang), first_number(lang) + 3 * count)]
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, good boolean, measured struct<" + ", ".join(
        [f"{f}: long" for f in fields] + [f"{m}: double" for m in MEASURES]) + ">")
    measured = frame.select(F.struct("doc_id", "lang", "good").alias("row"), "measured")
    labels = frame.where("doc_id % 3 = 0").select("doc_id", "good")
    held_out = apply_rules(measured, labels).where("row.doc_id % 3 > 0").groupBy("row.lang", "row.good").agg(
        F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {(r.lang, r.good): r.kept for r in held_out.collect()}
    for lang in ("en", "de", "fr"):
        assert kept[lang, False] < .1 and kept[lang, True] >= .98
    assert kept["xx", False] == kept["xx", True] == 1


def first_number(lang: str) -> int:
    return {"en": 0, "de": 30_000, "fr": 60_000, "xx": 90_000}[lang]


def test_clashing_columns_and_repeated_rows(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "en", text, 5, "x", "y")] * 2 + [(None, None, None, 6, "x", "y")],
                                 "doc_id long, lang string, text string, measured int, base_failed string, kept string")
    labels = docs.select("doc_id", F.lit(True).alias("good"))
    found = sorted((r.row.measured, r.base_failed, r.kept) for r in apply_rules(measure(docs), labels).collect())
    assert found == [(5, False, True), (5, False, True), (6, True, False)]
