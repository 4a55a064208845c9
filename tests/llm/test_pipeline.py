"""Every pipeline stage takes effect and passes on the columns of documents."""

from __future__ import annotations

import random

from corpus_pipeline import (STAGES, cut_repeated_passages, drop_benchmark_texts,
                             keep_one_of_near_duplicates)


def test_stages(spark, scratch_dir):
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("abcdefghijkl") for _ in range(draw.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    texts: list[str | None] = [text(draw.randint(60, 200)) for _ in range(300)]
    for number in range(0, 60):  # made-up junk
        texts[number] = " ".join(w.upper() + "!!" for w in (texts[number] or "").split())
    question, passage = text(30), text(60)
    texts[100] = texts[101] = text(90)
    texts[102] = f"{text(80)} {question} {text(50)}"
    texts[103], texts[104] = f"{text(80)} {passage} {text(40)}", f"{text(70)} {passage} {text(90)}"
    texts[299] = None
    docs = spark.createDataFrame(
        [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long")
    folder = scratch_dir
    spark.createDataFrame([(i, int(i >= 60)) for i in range(298)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    left = {}
    for step, (name, stage) in enumerate(STAGES):
        result = stage(spark, docs, folder)
        if step < len(STAGES) - 1:
            assert result.dtypes == docs.dtypes
            result.write.parquet(f"{folder}/{step}")
            docs = spark.read.parquet(f"{folder}/{step}")
            left[name] = {r.doc_id: r.text for r in docs.collect()}
        else:
            assert {r.doc_id for r in result.collect()} == set(left["benchmark passages"])
    good = left["quality"]
    assert len(set(range(60)) & set(good)) <= 3 and len(set(range(60, 299)) - set(good)) <= 3
    assert 101 not in left["near duplicates"] and 100 in left["near duplicates"]
    assert len(left["near duplicates"]) == len(good) - 1
    assert passage[5:-5] not in left["repeated passages"][103] + left["repeated passages"][104]
    assert set(left["repeated passages"]) - set(left["benchmark passages"]) == {102}
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijkl") for _ in range(6)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "src", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def test_one_of_several_equal_rows_keeps_its_text(spark, scratch_dir):
    near = words(2, 100)
    docs = documents(spark, [(1, words(1, 80)), (1, words(1, 80)), (None, near), (None, near + " more"),
                             (None, words(3, 80)), (5, words(4, 80)), (5, words(5, 80))])
    kept = keep_one_of_near_duplicates(spark, docs.repartition(3), scratch_dir)
    left = [(r.doc_id, r.text) for r in cut_repeated_passages(spark, kept, scratch_dir).collect()]
    assert len(left) == 5 and all(len(text) > 500 for _, text in left)
    assert sorted(i or 0 for i, _ in left) == [0, 0, 1, 5, 5]


def test_clean_rows_stay_beside_benchmark_texts_with_their_id(spark, scratch_dir):
    question = words(6, 20)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    docs = documents(spark, [(None, f"before {question} after"), (None, "clean one"), (7, question), (7, "clean two")])
    left = drop_benchmark_texts(spark, docs, scratch_dir)
    assert left.dtypes == docs.dtypes
    assert {(r.doc_id, r.text) for r in left.collect()} == {(None, "clean one"), (7, "clean two")}
