"""The corpus queries' own columns and digests, on small made-up tables."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

from recruitflow.llm.decontamination import decontamination
from recruitflow.llm.near_dedup import near_duplicates
from recruitflow.llm.quality_rules import quality_rules
from recruitflow.llm.substring_dedup import substring_dedup
from recruitflow.llm.suffix_dedup import suffix_dedup
from recruitflow.llm.warc import warc_round_trip
from tests.llm.test_near_dedup import brute_force
from tests.llm.test_quality_rules import expected as measures
from tests.llm.test_repeats import expected as repeats


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts that share passages just above and just below the limits."""
    draw = random.Random(12)
    words = lambda count: " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 7))) for _ in range(count))
    passages = [words(count) for count in (33, 34, 35, 36, 60, 90)]
    made: list[str | None] = [None, "", " \n", "One"]
    for _ in range(40):
        parts = [draw.choice(passages) if draw.random() < .5 else words(draw.randint(1, 40)) for _ in range(3)]
        made.append("\n".join(parts))
    return made + made[6:9] + [made[9].upper() + " end"]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    to = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string"
                          ).write.parquet(f"{to}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(len(texts))], "doc_id long, quality int").write.parquet(f"{to}/labels.parquet")
    items = [("b", " ".join(texts[5].split()[3:15])), ("a", "one"), ("c", "never found anywhere"), ("n", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{to}/benchmark.parquet")
    spark.createDataFrame([(1, "u", "<p>é"), (2, "v", "<p>é"), (3, "w", None)], "page_id long, url string, html string"
                          ).write.parquet(f"{to}/pages.parquet")
    return to


def rows(frame, *columns: str) -> list[tuple]:
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_repeated_strings_of_200_bytes(spark, folder, texts):
    found = rows(suffix_dedup(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert found == [(i, *each) for i, each in enumerate(repeats(texts, 200, False))]
    assert any(r[2] for r in found)


def test_repeated_sequences_of_35_words(spark, folder, texts):
    found = rows(substring_dedup(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256")
    assert found == [(i, n, gone, digest) for i, (n, gone, _, digest) in enumerate(repeats(texts, 35, True))]
    assert any(r[2] for r in found)


def test_near_duplicates_by_two_words(spark, folder, texts):
    found = rows(near_duplicates(spark, folder), "doc_id", "n_shingles", "component_id", "kept")
    assert found == [(i, n, root, i == root) for i, (n, root) in brute_force(list(enumerate(texts)), 2).items()]


def test_benchmark_passages(spark, folder, texts):
    found = {r.doc_id: r for r in decontamination(spark, folder).collect()}
    assert len(found) == len(texts)
    digest = lambda items: hashlib.sha256(items.encode()).hexdigest()
    assert (found[3].n_words, found[3].n_hit, found[3].n_items, found[3].items_sha256) == (1, 1, 1, digest("a"))
    assert found[5].n_hit >= 10 and found[5].items_sha256 == digest("b") and found[5].contaminated
    assert (found[0].n_words, found[0].n_hit, found[0].items_sha256, found[0].contaminated) == (0, 0, digest(""), False)


def test_quality_counts(spark, folder, texts):
    found = rows(quality_rules(spark, folder), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert found == [(i, *measures(text)) for i, text in enumerate(texts)]


def test_archived_pages(spark, folder):
    digest = lambda body: base64.b32encode(hashlib.sha1(body.encode()).digest()).decode()
    found = {r.page_id: tuple(r)[1:] for r in warc_round_trip(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()}
    assert found == {1: (5, digest("<p>é"), "revisit", 2), 2: (5, digest("<p>é"), "response", None),
                     3: (0, digest(""), "response", None)}
