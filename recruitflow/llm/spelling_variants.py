"""Group spelling variants: words that differ from a more frequent one by a single letter.

Words lie in a trie by how often each letter group occurs in them.  One inserted, deleted or
replaced letter changes these counts by a surplus and a deficit of one at most, so a
depth-first search that may spend one of each meets every near word; the words at its leaves
are then compared letter by letter.  The trie's first levels deal the words out to tasks: a
word is also sent to the later branches that it can still reach, so each pair of branches
meets in exactly one task.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.llm.spans import slices
from recruitflow.llm.tables import read, stored

RUN = re.compile("[a-zÀ-ÿ]{5,}")
MIN_LENGTH, MIN_COUNT = 5, 3
#: A form is at least so many times as frequent as its variant.
FORM_FACTOR = 2
#: One in so many (document, word) pairs loses a letter while words are counted.
SLIP = 97
#: Letter groups, one per level of the trie; all other letters share the last level.
LETTER_GROUPS = ("e", "a", "i", "n", "r", "t", "o", "s", "l", "u", "d", "c", "m", "p", "gh", "bv", "fk", "wyjxqz")
LEVEL = {letter: level for level, letters in enumerate(LETTER_GROUPS) for letter in letters}
LEVELS = len(LETTER_GROUPS) + 1
#: Levels that deal words out for up to so many words; each doubling adds a level.
DEALT_LEVELS, DEALT_WORDS = 4, 1 << 20
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 1 << 18

COUNTS = "word string, n long"
NEAR = "word string, n_near long, near_n long, near string"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[str] = Counter()
    for batch in slices(batches):
        for document, text in zip(batch.column("document").to_pylist(), batch.column("text").to_pylist()):
            runs = Counter(RUN.findall((text or "").encode().lower().decode()))
            start = crc32(f"{document or ''}:".encode())
            for run, n in runs.items():
                slip = crc32(run.encode(), start)
                if slip % SLIP == 0:
                    place = slip % len(run)
                    run = run[:place] + run[place + 1:]
                held[run] += n
        if len(held) >= HELD_WORDS:
            yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                             names=["word", "n"])
            held = Counter()
    yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                     names=["word", "n"])


def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``word`` and ``n``: letter runs of at least five letters that occur at least three times.

    A run loses one letter in documents where its checksum says so, everywhere alike.
    """
    chosen = docs.select(F.col(f"`{key}`").cast("string").alias("document"),
                         F.col(f"`{text}`").cast("string").alias("text"))
    return (chosen.mapInArrow(_count_words, COUNTS).where(F.length("word") >= MIN_LENGTH)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))


def letter_counts(word: str) -> tuple[int, ...]:
    counts = [0] * LEVELS
    for letter in word:
        counts[LEVEL.get(letter, LEVELS - 1)] += 1
    return tuple(counts)


def later_branches(branch: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
    """Branches after ``branch`` that differ by a surplus and a deficit of one at most."""
    for up in range(len(branch)):
        for down in (None, *range(len(branch))):
            if up != down:
                changed = list(branch)
                changed[up] += 1
                if down is not None:
                    changed[down] -= 1
                if tuple(changed) > branch and min(changed) >= 0:
                    yield tuple(changed)
    # A deficit alone always leads to an earlier branch.


def _dealt(levels: int) -> Callable:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            branches, rows, home = [], [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                own = letter_counts(word)[:levels]
                reached = [own, *later_branches(own)]
                branches += [".".join(map(str, branch)) for branch in reached]
                rows += [row] * len(reached)
                home += [True] + [False] * (len(reached) - 1)
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(branches, pa.string()), taken.column("word"), taken.column("n"),
                                              pa.array(home, pa.bool_())], names=["branch", "word", "n", "home"])
    return convert


class Leaf:
    """Words with the same letter counts, found by their first or last letters."""
    __slots__ = ("words", "_halves")

    def __init__(self) -> None:
        self.words: list[str] = []
        self._halves: dict[int, tuple[dict[str, list[str]], dict[str, list[str]]]] = {}

    def sharing_half(self, word: str) -> Collection[str]:
        """Words that begin or end like ``word``: one changed letter leaves one half as it is."""
        if len(self.words) < 3:
            return self.words
        half = min(len(word), len(self.words[0])) // 2
        if half not in self._halves:
            starts, ends = self._halves[half] = defaultdict(list), defaultdict(list)
            for other in self.words:
                starts[other[:half]].append(other)
                ends[other[-half:]].append(other)
        starts, ends = self._halves[half]
        alike, also = starts.get(word[:half], ()), ends.get(word[-half:], ())
        return {*alike, *also} if alike and also else alike or also


def trie(words: list[str]) -> dict:
    root: dict = {}
    for word in words:
        node, counts = root, letter_counts(word)
        for count in counts[:-1]:
            node = node.setdefault(count, {})
        node.setdefault(counts[-1], Leaf()).words.append(word)
    return root


def meeting_leaves(one: dict | Leaf, other: dict | Leaf, surplus: int = 1, deficit: int = 1) -> Iterator[tuple[Leaf, Leaf]]:
    """Pairs of leaves within the budget, depth first; within one trie each pair comes once."""
    if isinstance(one, Leaf):
        yield one, other
        return
    for count, child in one.items():
        if count in other:
            yield from meeting_leaves(child, other[count], surplus, deficit)
        if surplus and count + 1 in other:
            yield from meeting_leaves(child, other[count + 1], 0, deficit)
        if deficit and one is not other and count - 1 in other:
            yield from meeting_leaves(child, other[count - 1], surplus, 0)


def one_letter_apart(one: str, other: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter makes one word the other."""
    if len(one) > len(other):
        one, other = other, one
    place = next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), len(one))
    return one != other and one[place + (len(one) == len(other)):] == other[place + 1:]


def _near_words(table: pa.Table) -> pa.Table:
    """Per word its near words within one branch's task: how many, and the most frequent."""
    count = dict(zip(table.column("word").to_pylist(), table.column("n").to_pylist()))
    homes, guests = [], []
    for word, home in zip(table.column("word").to_pylist(), table.column("home").to_pylist()):
        (homes if home else guests).append(word)
    found: dict[str, tuple[int, int, str]] = {}

    def note(word: str, near: str) -> None:
        n, most, best = found.get(word, (0, 0, ""))
        if (-count[near], near) < (-most, best):
            most, best = count[near], near
        found[word] = n + 1, most, best

    own = trie(homes)
    for tree in (own, trie(guests)) if homes else ():
        for one, other in meeting_leaves(tree, own):
            for word in one.words:
                for near in other.sharing_half(word):
                    if (one is not other or word < near) and one_letter_apart(word, near):
                        note(word, near)
                        note(near, word)
    return pa.table([pa.array(found.keys(), pa.string()), *(
        pa.array([row[i] for row in found.values()], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string())))],
        names=["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and its most frequent near word, for words(word, n) that have any."""
    levels = min(LEVELS, DEALT_LEVELS + (words.count() // DEALT_WORDS).bit_length())
    dealt = words.select("word", "n").mapInArrow(_dealt(levels), "branch string, word string, n long, home boolean")
    return (dealt.groupBy("branch").applyInArrow(_near_words, NEAR).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near"))


def followed_to_the_last(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` from forms(word, form): each round doubles the steps taken.

    Counts at least double with every step, so chains are short and have no loops.
    """
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "forms")
    while not roots.where("open").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("open")), "forms")
    return roots.select("word", "root")


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of words(word, n).

    A word's form is the most frequent word that is one letter apart (the least one of
    several), if it is at least twice as frequent as the word; else null.  The root is
    where following forms ends.
    """
    near = stored(words.select("word", "n").join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("near_n") >= FORM_FACTOR * F.col("n"), F.struct("near", "near_n")).alias("form")), "near-words")
    roots = followed_to_the_last(near.where("form is not null").select("word", F.col("form.near").alias("form")))
    return near.join(roots, "word", "left").select(
        "word", F.col("form.near").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("form.near_n").alias("form_n"))


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among all words of the documents."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return spelling_variants(stored(word_counts(docs), "word-counts"))
