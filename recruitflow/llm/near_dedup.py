"""Near-duplicate groups by MinHash sketches with compressed registers.

A text's sketch keeps, per register, the least hash of its shingles as a leading-zero
count and a few mantissa bits.  Bands of registers propose candidates, the corrected
share of equal registers ranks them, and full shingle sets confirm every link.

Texts with equal sets form one class, so copies cost nothing further.  A band bucket
of any size links its members to one of them, and only members that stay apart from
the bucket's main group are compared with the bucket's other members, in cells of
bounded size that give links instead of pairs.  So no link between different sets is
lost, and a group of copies is never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.llm.components import connected
from recruitflow.llm.spans import LOWER, SpanHasher, mix, slices, text_bytes, word_spans
from recruitflow.llm.tables import read, stored

#: 32 bands of 5 registers miss a pair at similarity 0.8 about three times in a million.
BANDS, ROWS = 32, 5
MANTISSA_BITS = 10
#: The register estimate may lie this far below the threshold before a pair is dropped:
#: five standard deviations at similarity 0.8.
SLACK = 0.16
#: Members of a bucket are compared in cells of about so many shingles a side.
CELL_SHINGLES = 2_000_000

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_FLIPS = (_SEEDS[:BANDS * ROWS] >> np.uint64(32)).astype(np.uint32)
_FACTORS = (_SEEDS[BANDS * ROWS:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of ``words``-word shingles, and where each text's set starts.

    A shorter text is one shingle; a text without words has none.
    """
    starts, ends, firsts = word_spans(LOWER[data], offsets)
    hasher = SpanHasher(SpanHasher(LOWER[data]).spans(starts, ends))
    lengths = np.diff(firsts)
    counts = np.where(lengths > 0, np.maximum(lengths - words + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(counts)), counts)
    begin = np.arange(bounds[-1]) - bounds[owner] + firsts[owner]
    hashes = hasher.spans(begin, np.minimum(begin + words, firsts[owner + 1]))
    for start, end in zip(bounds[:-1], bounds[1:]):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    kept = np.concatenate([[0], np.cumsum(new)])
    return hashes[new], kept[bounds]


def compressed_registers(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of registers for each non-empty set beginning at ``starts``.

    Every register has its own hash function: splitting one hash's range over the
    registers would leave those of short texts empty.
    """
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    registers = np.empty((len(starts), BANDS * ROWS), np.uint16)
    for number, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS)):
        least = np.minimum.reduceat((short ^ flip) * factor, starts)
        # A float's exponent counts leading zeros, and its first mantissa bits follow.
        bits = np.maximum(least, 1).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
        registers[:, number] = bits - np.uint64(1023 << MANTISSA_BITS)
    return registers


def _sketch(words: int) -> Callable:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, bounds = shingle_sets(*text_bytes(batch.column("text")), words)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            keys = np.zeros(len(sizes), np.int64)
            sketches: list[bytes | None] = [None] * len(sizes)
            if len(full):
                keys[full] = SpanHasher(hashes).spans(bounds[full], bounds[full + 1]).view(np.int64)
                for place, registers in zip(full, compressed_registers(hashes, bounds[full])):
                    sketches[place] = registers.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row_key"), pa.array(sizes), pa.array(keys, mask=sizes == 0),
                 pa.array(sketches, pa.binary())],
                names=["id", "row_key", "n_shingles", "set_key", "sketch"])
    return convert


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        registers = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16)
        value = np.tile(np.arange(BANDS, dtype=np.uint64), (batch.num_rows, 1))
        for row in range(ROWS):
            value = mix(value ^ registers.reshape(-1, BANDS, ROWS)[:, :, row])
        yield pa.RecordBatch.from_arrays(
            [pa.array(value.ravel().view(np.int64)),
             pa.array(np.repeat(batch.column("set_key").to_numpy(), BANDS))],
            names=["bucket", "set_key"])


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similarity from equal registers, less those that compression makes equal by chance."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint16)
                       .reshape(batch.num_rows, -1) for name in ("sketch_a", "sketch_b"))
        n, m = (batch.column(name).to_numpy().astype(float) for name in ("size_a", "size_b"))
        chance = 0.72 / (1 << MANTISSA_BITS) * n * m / (n + m) ** 2
        likeness = ((left == right).mean(axis=1) - chance) / (1 - chance)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(likeness)],
                                         names=["a", "b", "likeness"])


def _full_sets(words: int) -> Callable:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, bounds = shingle_sets(*text_bytes(batch.column("text")), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key"), pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))],
                names=["set_key", "shingles"])
    return convert


def _split_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of every bucket that holds several groups, with the bucket's largest group."""
    placed = stored(members.join(groups, members.set_key == groups.node, "left").select(
        "bucket", "set_key", F.coalesce("component", "set_key").alias("group")), "placed")
    main = (placed.groupBy("bucket", "group").count().groupBy("bucket")
            .agg(F.max(F.struct("count", "group")).alias("main"), F.count("*").alias("groups"))
            .where("groups > 1").select("bucket", F.col("main.group").alias("main")))
    return placed.join(main, "bucket")


def _with_main_group(split: DataFrame) -> DataFrame:
    """Each member outside a bucket's main group, with one member drawn from that group."""
    drawn = split.where("group = main").groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("set_key", "bucket"), "set_key")).alias("drawn"))
    return split.where("group <> main").join(drawn, "bucket").select(
        F.col("set_key").alias("a"), F.col("drawn.set_key").alias("b"))


def _cells(members: DataFrame) -> DataFrame:
    """Every bucket's strays and members, dealt out so that each two meet in one cell.

    Both sides of a bucket are cut into parts of about ``CELL_SHINGLES``, and a cell
    holds one part of each: its strays (``asks``) and the members they may link to.
    """
    parts = members.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(F.col("stray"), F.col("size"))) / CELL_SHINGLES).alias("stray_parts"),
        F.ceil(F.sum("size") / CELL_SHINGLES).alias("member_parts"))
    dealt = members.join(parts, "bucket")

    def side(asks: bool, own: str, other: str) -> DataFrame:
        return dealt.where("stray" if asks else "true").select(
            "bucket", "set_key", "group", F.lit(asks).alias("asks"),
            F.pmod(F.xxhash64("set_key"), F.col(f"{own}_parts")).alias(f"{own}_part"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)).alias(f"{other}_part"))
    return side(True, "stray", "member").unionByName(side(False, "member", "stray"))


def _cell_links(percent: int) -> Callable:
    """One link, if any, between each stray of a cell and each other group in it.

    The strays' shingles form one sorted index, so common ones are counted, not paired.
    """
    def compare(cell: pa.Table) -> pa.Table:
        keys, groups, asks = (cell[name].to_numpy() for name in ("set_key", "group", "asks"))
        sets = cell["shingles"].combine_chunks()
        strays = np.flatnonzero(asks)
        sizes = np.array([len(sets[row]) for row in strays], np.int64)
        index = np.concatenate([*(sets[row].values.to_numpy() for row in strays), np.zeros(0, np.int64)])
        turn = np.argsort(index)
        index, owner = index[turn], np.repeat(np.arange(len(strays)), sizes)[turn]
        found: list[np.ndarray] = []
        for row in np.flatnonzero(~asks):
            shingles = sets[row].values.to_numpy()
            begin = np.searchsorted(index, shingles, side="left")
            count = np.searchsorted(index, shingles, side="right") - begin
            places = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
            common = np.bincount(owner[places], minlength=len(strays))
            linked = ((100 * common >= percent * (sizes + len(shingles) - common))
                      & (groups[strays] != groups[row]))
            linked = strays[linked]
            found.append(np.stack([keys[linked], np.full(len(linked), groups[row]), np.full(len(linked), keys[row])]))
        links = np.concatenate([*found, np.zeros((3, 0), np.int64)], axis=1)
        _, first = np.unique(links[:2], axis=1, return_index=True)
        return pa.table({"a": links[0, first], "b": links[2, first]})
    return compare


def _links_of_strays(split: DataFrame, classes: DataFrame, full_sets: DataFrame,
                     percent: int) -> DataFrame:
    """Links between members of ``split`` buckets that join different groups."""
    members = stored(split.select("bucket", "set_key", "group", (F.col("group") != F.col("main")).alias("stray"))
                     .join(classes.select("set_key", "size"), "set_key"), "members")
    return (_cells(members).join(full_sets, "set_key").groupBy("bucket", "stray_part", "member_part")
            .applyInArrow(_cell_links(percent), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Rows link where at least ``percent`` of their joint distinct shingles are common;
    ``component_id`` is the least id reachable over links, and ``kept`` marks its row.
    Letters A-Z count as a-z.  A text without words links with nothing.  A row without
    an id joins its group, but gives its id only to a group that has no other.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"),
                        F.col(f"`{text}`").cast("string").alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("id", "text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = stored(texts.mapInArrow(
        _sketch(shingle_words), f"id {id_type}, row_key long, n_shingles long, set_key long, sketch binary"),
        "sketches")
    classes = stored(sketches.where("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("row_key").alias("row_key"), F.first("n_shingles").alias("size"),
        F.first("sketch").alias("sketch")), "shingle-sets")

    members = classes.select("set_key", "sketch").mapInArrow(_bands, "bucket long, set_key long")
    # Links lead to ever smaller keys, so a group of near copies grows into one tree.
    leaders = members.groupBy("bucket").agg(
        F.min("set_key").alias("leader"), F.count("*").alias("members")).where("members > 1")
    members = stored(members.join(leaders, "bucket").select("bucket", "set_key", "leader"),
                     "buckets")

    def likely(pairs: DataFrame) -> DataFrame:
        """The given pairs (a, b), once each, that may reach the threshold."""
        side = lambda name: classes.select(F.col("set_key").alias(name), F.col("size").alias(
            f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))
        sized = (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
                 .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")))
        return (sized.mapInArrow(_estimate, "a long, b long, likeness double")
                .where(F.col("likeness") >= percent / 100 - SLACK))

    chosen = classes.join(members.select("set_key").distinct(), "set_key", "left_semi")
    full_sets = stored(texts.join(chosen.select("row_key", "set_key"), "row_key")
                       .select("set_key", "text")
                       .mapInArrow(_full_sets(shingle_words), "set_key long, shingles array<long>")
                       .dropDuplicates(["set_key"]), "full-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda name: full_sets.select(F.col("set_key").alias(name),
                                             F.col("shingles").alias(f"set_{name}"))
        common = F.size(F.array_intersect("set_a", "set_b"))
        return (pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
                .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common))
                .select("a", "b"))

    def best_links(pairs: DataFrame) -> DataFrame:
        """Each first text's most likely partner, if the full sets confirm it."""
        best = likely(pairs).groupBy("a").agg(F.max(F.struct("likeness", "b")).alias("best"))
        return stored(confirmed(best.select("a", "best.b")), "links")

    links = best_links(members.where("set_key <> leader").select(
        F.col("set_key").alias("a"), F.col("leader").alias("b")))
    groups = connected(links)
    # Most strays join their bucket's main group through one member drawn from it.
    groups = connected(best_links(_with_main_group(_split_buckets(members, groups))), groups)
    groups = connected(_links_of_strays(_split_buckets(members, groups), classes, full_sets, percent), groups)

    labelled = classes.select("set_key", "id").join(
        groups, classes.set_key == groups.node, "left").select(
        "set_key", "id", F.coalesce("component", "set_key").alias("component"))
    least = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    named = labelled.join(least, "component").select("set_key", "component_id")
    result = sketches.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
    group_id = F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select("id", "n_shingles", group_id.alias("component_id"),
                         F.col("id").eqNullSafe(group_id).alias("kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on pairs of words."""
    return near_duplicate_groups(read(spark, folder, "documents"), shingle_words=2).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
