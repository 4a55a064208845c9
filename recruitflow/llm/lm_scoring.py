"""Score texts with an n-gram language model learned from a corpus.

Every word of the training texts counts, and every longer n-gram that occurs at least
twice.  Texts are kept in chunks.  A chunk asks for the totals of its distinct n-grams and
gives its own counts with the question, so a common n-gram costs one entry per chunk,
however often it occurs.  N-grams are sharded by context: a shard sums the counts, builds
one level of an Elias-Fano trie from them in the shared folder, and answers with the
probabilities that it finds there.  No machine ever holds the whole model.

Chunks and the answers to them stay in the shared folder, where the tasks open what they
need.  Only questions and new answers are shuffled, each of them once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Generator, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from recruitflow.llm.ngram_trie import Level
from recruitflow.llm.spans import LOWER, SpanHasher, mix, slices, text_bytes, word_spans
from recruitflow.llm.tables import keyed_texts, read, stored
from recruitflow.llm.warc import file_system
from recruitflow.session import fresh_folder, session_settings

#: N-grams of up to this many words.
ORDER = 3
#: Longer n-grams count from this many occurrences on, at any size of the corpus.
LEAST = 2
#: Taken from each n-gram's count for words not seen after its context.
DISCOUNT = 0.75
#: The token that ends every text.
END = np.uint64(1)
#: A chunk has about so many tokens, and a shard answers for at most four times as many.
CHUNK_TOKENS = 1 << 20
#: There are at least two to this power shards.
SHARD_BITS = 8

#: Contexts that occur so often, or more, are divided by next word, a part for each such number.
CONTEXT_TOKENS = 1 << 26
#: Spark deletes the shuffle files of a step when it ends, not when the driver next collects garbage.
DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

#: Keys of the number of training tokens and of distinct training words.
_TOKENS, _WORDS = mix(np.arange(2, 4, dtype=np.uint64))
_FACTOR, _PART = np.uint64(0x9FB21C651E98DF25), np.uint64(0xA0761D6478BD642F)


#: Steps of the logarithms and sums that shards answer with.
LOG_UNIT, SUM_UNIT = 1000, 1 << 20
#: The bits of a context's hash that are sent.  Of 10 to the 11 contexts, one in 2,800 is
#: mistaken for another; of a million, most likely none.
CONTEXT_BITS = ~np.uint64(0xFFFF)


def marked(words: np.ndarray) -> np.ndarray:
    """The half of each word's hash that a trie keeps; never 0."""
    return np.maximum(words >> np.uint64(32), np.uint64(1)) << np.uint64(32)


class Shape(NamedTuple):
    """The longest n-grams, the power of two of the shards, and the size of a context's parts."""
    order: int
    bits: int
    context_tokens: int


class Question(NamedTuple):
    """Contexts in order, next words, this chunk's counts of them, and how often the contexts occur.

    Word 0 asks for the probability of all successors, and comes before the context's other
    words.  Where ``sizes`` is 0, the key in ``contexts`` is only counted.
    """
    contexts: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_counts(cls, keys: np.ndarray, shares: np.ndarray) -> Question:
        return cls(keys, np.zeros(len(keys), np.uint64), shares.astype(np.int64), np.zeros(len(keys), np.int64))

    def packed(self) -> list[bytes]:
        """The question with each context and its size only once."""
        first = np.diff(self.contexts, prepend=~self.contexts[:1]) != 0
        heads = np.flatnonzero(first)
        return [_pack(np.diff(self.contexts[heads], prepend=np.uint64(0)), np.diff(heads, append=len(first)),
                      self.sizes[heads], self.words[~first], self.shares)]

    @classmethod
    def unpacked(cls, parts: Sequence[bytes]) -> Question:
        steps, runs, sizes, later, shares = _unpack(parts[0])
        words = np.zeros(len(shares), np.uint64)
        first = np.zeros(len(shares), bool)
        first[np.cumsum(runs) - runs] = True
        words[~first] = later.view(np.uint64)
        return cls(np.repeat(np.cumsum(steps.view(np.uint64)), runs), words, shares, np.repeat(sizes, runs))


class Answer(NamedTuple):
    """Twice the totals of all counts, plus one where this chunk is to report the key, and coded probabilities.

    For all successors of a context, their coded probability stands in place of the total.
    """
    found: np.ndarray
    codes: np.ndarray


def _distinct(values: np.ndarray, limit: int = 1 << 64) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct value, in the order of values, and the number of each value in that order.

    Values lie below ``limit``.  Where a value and its place fit one number, these are
    sorted, which is several times as fast as sorting places by value.
    """
    size = len(values).bit_length()
    if (limit - 1).bit_length() + size <= 64:
        ordered = values.astype(np.uint64) << np.uint64(size)
        ordered |= np.arange(len(values), dtype=np.uint64)
        ordered.sort()
        turn = (ordered & np.uint64((1 << size) - 1)).astype(np.int64)
        ordered >>= np.uint64(size)
    else:
        turn = np.argsort(values)
        ordered = values[turn]
    new = np.diff(ordered, prepend=~ordered[:1]) != 0
    numbers = np.empty(len(values), np.int64)
    numbers[turn] = np.cumsum(new) - 1
    return turn[new], numbers


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each closed by ``END``, and how many tokens each text has."""
    data, offsets = text_bytes(batch.column("text"))
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, offsets)
    tokens = np.full(len(starts) + len(firsts) - 1, END, np.uint64)
    inside = np.ones(len(tokens), bool)
    inside[firsts[1:] + np.arange(len(firsts) - 1)] = False
    tokens[inside] = SpanHasher(data).spans(starts, ends)
    return tokens, np.diff(firsts) + 1


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit values with equal bytes side by side, compressed together.

    Bytes that are 0 in a whole column are left out.
    """
    heads, planes = [len(columns)], []
    for values in columns:
        used = int(np.bitwise_or.reduce(values.view(np.uint64))).to_bytes(8, "little")
        table = values.view(np.uint8).reshape(-1, 8)
        planes += [table[:, place].tobytes() for place in range(8) if used[place]]
        heads.append(len(values) << 8 | sum(1 << place for place in range(8) if used[place]))
    return np.array(heads).tobytes() + pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> list[np.ndarray]:
    base = 8 + 8 * int.from_bytes(packed[:8], "little")
    heads = np.frombuffer(packed[8:base], np.int64).tolist()
    size = sum((head >> 8) * (head & 255).bit_count() for head in heads)
    planes = np.frombuffer(pa.decompress(packed[base:], decompressed_size=size, codec="zstd"), np.uint8)
    columns, begin = [], 0
    for head in heads:
        values = np.zeros(head >> 8, np.int64)
        table = values.view(np.uint8).reshape(-1, 8)
        for place in range(8):
            if head >> place & 1:
                table[:, place] = planes[begin:begin + len(values)]
                begin += len(values)
        columns.append(values)
    return columns


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as word numbers, frequent words first, with the hash of each word."""
    partition, number = TaskContext.get().partitionId(), 0

    def chunk(held: list[tuple]) -> pa.RecordBatch:
        tokens, lengths, trains, rows = zip(*held)
        coded = pa.array(np.concatenate([[END], *tokens])).dictionary_encode()
        words, codes = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        turn = np.argsort(-np.bincount(codes))
        rank = np.empty(len(turn), np.int64)
        rank[turn] = np.arange(len(turn))
        parts = [words[turn], rank[codes], np.concatenate(lengths), np.concatenate(trains).astype(np.int64)]
        rows = pa.concat_arrays(rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([(partition << 32) + number]), pa.array([len(codes)]),
             pa.array([[_pack(*parts)]], pa.list_(pa.binary())),
             pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)],
            names=["chunk", "n_tokens", "data", "rows"])

    held: list[tuple] = []
    for batch in slices(batches):
        held.append((*_tokens(batch), batch.column("trains").to_numpy(zero_copy_only=False),
                     batch.column("row")))
        if sum(len(tokens) for tokens, *_ in held) >= CHUNK_TOKENS:
            yield chunk(held)
            held, number = [], number + 1
    if held:
        yield chunk(held)


def _read_chunk(words: np.ndarray, ids: np.ndarray, lengths: np.ndarray, trains: np.ndarray,
                shape: Shape) -> Generator[Callable[[], Question], Answer, dict[str, np.ndarray]]:
    """Ask for all that the chunk's texts need, then return their scores.

    Longer n-grams are looked at only where both their context and their last words are
    frequent enough, since they cannot be more frequent.  Absolute discounting gives what
    it takes from a context's n-grams to the shorter context.  A question is put together
    only when it is called for, since most have been answered before.
    """
    tokens, keys = words[ids], words
    breaks = np.concatenate([[0], np.cumsum(lengths)])
    counted = np.append(keys, _TOKENS)
    turn = np.argsort(counted)

    def trained() -> np.ndarray:
        return np.concatenate([[0], np.repeat(trains, lengths)])

    def of_words() -> Question:
        counts = np.bincount(ids, trained(), len(words))
        return Question.of_counts(counted[turn], np.append(counts, trained().sum())[turn])

    answer = yield of_words
    found = np.empty_like(answer.found)
    found[turn] = answer.found
    n_train, count = found[-1] >> 1, found[:-1] >> 1
    counts = single = count[ids]
    distinct = np.count_nonzero((found[:-1] & 1 == 1) & (count > 0))
    # Words by their places in the order of hashes, which are shorter to sort by.
    marks, spoken = marked(counted[turn]), np.empty_like(turn)
    spoken[turn] = np.arange(len(turn))
    spoken = spoken[ids]
    steps = []
    for level in range(2, shape.order + 1):
        context = counts[:-1].copy()
        if level > 2:  # longer contexts never reach over the end of a text
            context[breaks[:-1]] = 0
        places = np.flatnonzero(context >= LEAST) + 1
        # Contexts, divided where they are too common for one shard.
        before = ids[places - 1]
        sizes = np.zeros(len(keys), np.int64)
        sizes[before] = context[places - 1]
        of = np.flatnonzero(sizes)
        owner = (np.cumsum(sizes > 0) - 1)[before]
        sizes = sizes[of]
        parts = 1 + sizes // shape.context_tokens
        begins = np.cumsum(parts) - parts
        part = np.arange(parts.sum()) - np.repeat(begins, parts)
        routes = np.append((np.repeat(keys[of], parts) + part.astype(np.uint64) * _PART) & CONTEXT_BITS, _WORDS)
        turn = np.argsort(routes)
        rank = np.empty(len(routes), np.int64)
        rank[turn] = np.arange(len(routes))
        # Distinct n-grams, in the order of their contexts.
        likely = np.flatnonzero(counts[places] >= LEAST)
        at, held = places[likely], owner[likely]
        last = spoken[at]
        within = begins[held]
        if len(part) > len(of):
            within += ((marks[last] >> np.uint64(32)) % parts[held].astype(np.uint64)).astype(np.int64)
        within = rank[within]
        some, gram_ids = _distinct(within * len(marks) + last, len(routes) * len(marks))
        # A context's own entry comes first, and then one for each next word.
        within = within[some]
        entries = 1 + np.bincount(within, minlength=len(routes))
        of_grams, of_routes = np.arange(len(some)) + within + 1, (np.cumsum(entries) - entries)[rank]

        def of_contexts() -> Question:
            asked, shares = np.zeros(entries.sum(), np.uint64), np.zeros(entries.sum(), np.int64)
            asked[of_grams], shares[of_grams] = marks[last[some]], np.bincount(gram_ids, trained()[at], len(some))
            shares[of_routes[-1]] = distinct
            return Question(np.repeat(routes[turn], entries), asked, shares,
                            np.repeat(np.append(np.repeat(sizes, parts), 0)[turn], entries))

        answer = yield of_contexts
        n_distinct = answer.found[of_routes[-1]] >> 1
        taken = np.bincount(np.repeat(np.arange(len(of)), parts), answer.found[of_routes[:-1]] / SUM_UNIT, len(of))
        codes, own = answer.codes[of_grams], np.zeros(len(places))
        own[likely] = np.where(codes > 0, np.exp(-codes / LOG_UNIT), 0)[gram_ids]
        steps.append((places, own, np.maximum(1 - taken, 1e-9)[owner]))
        if level < shape.order:
            counts = np.zeros(len(tokens), np.int64)
            counts[at] = (answer.found[of_grams] >> 1)[gram_ids]
            keys, ids = mix(keys[before[likely[some]]] * _FACTOR + tokens[at[some]]), np.zeros(len(tokens), np.int64)
            ids[at] = gram_ids
    if shape.order == 1:
        answer = yield lambda: Question.of_counts(np.array([_WORDS]), np.array([distinct]))
        n_distinct = answer.found[0] >> 1

    plain = (single + 1) / (n_train + n_distinct + 1)
    chance = plain.copy()
    for places, own, rest in steps:
        chance[places] = own + rest * chance[places]
    of_texts = lambda values: np.add.reduceat(values[1:], breaks[:-1])
    return {"n_tokens": lengths, "n_known": of_texts((single > 0).astype(np.int64)),
            "train_tokens": np.full(len(lengths), n_train),
            "base_score": of_texts(np.log10(plain)), "score": of_texts(np.log10(chance))}


def _opened(folder: str, chunk: int, *names: str) -> pa.Table:
    """The columns called ``names`` of what ``folder`` holds of one chunk."""
    system, path = file_system(f"{folder}/chunk={chunk}")
    return pq.read_table(path, filesystem=system, columns=list(names), partitioning=None, use_threads=False)


def _resumed(data: Sequence[bytes], answers: Iterator[pa.Table], shape: Shape) -> Question | dict[str, np.ndarray]:
    """The question of the chunk with this ``data`` after these ``answers``, or its scores."""
    words, *others = _unpack(data[0])
    reading = _read_chunk(words.view(np.uint64), *others, shape)
    question = next(reading)
    for answer in answers:
        parts = [_unpack(parts[0]) for parts in answer.sort_by("shard")["data"].to_pylist()]
        try:
            question = reading.send(Answer(*map(np.concatenate, zip(*parts))))
        except StopIteration as end:
            return end.value
    return question()


def _ask(chunks: str, answers: list[str], shape: Shape) -> Callable:
    """The next question of each chunk, parted by shard."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in batch.column("chunk").to_pylist()):
            data = _opened(chunks, chunk, "data")["data"][0].as_py()
            question = _resumed(data, (_opened(folder, chunk, "shard", "data") for folder in answers), shape)
            shards = (question.contexts >> np.uint64(64 - shape.bits)).astype(np.int64)
            heads = np.flatnonzero(np.diff(shards, prepend=-1))
            parts = [slice(begin, end) for begin, end in zip(heads, [*heads[1:], len(shards)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk] * len(parts), pa.int64()), pa.array(shards[heads]),
                 pa.array([Question(*(values[part] for values in question)).packed() for part in parts],
                          pa.list_(pa.binary()))], names=["chunk", "shard", "asked"])
    return convert


def _answer(step: int, shape: Shape, folder: str) -> Callable:
    """Totals of a shard's keys for every chunk, and probabilities from the trie built of them.

    The lowest bit of a total marks one chunk per key.  Probabilities travel as logarithms
    in small whole numbers, and the sum over a context's successors in place of its total.
    """
    def convert(table: pa.Table) -> pa.Table:
        asked = [Question.unpacked(parts) for parts in table["asked"].to_pylist()]
        question = Question(*map(np.concatenate, zip(*asked)))
        contexts, words = question[:2]
        # Sorted by context and word, equal contexts are looked up once and neighbours lie close together.
        heads = np.flatnonzero(np.diff(contexts, prepend=~contexts[:1]))
        some, place = _distinct(contexts[heads])
        if len(heads) < len(contexts):
            spoken, word = _distinct(words >> np.uint64(32), 1 << 32)
            place = np.repeat(place, np.diff(heads, append=len(contexts)))
            some, place = _distinct(place * len(spoken) + word, len(some) * len(spoken))
        totals = np.bincount(place, question.shares, len(some)).astype(np.int64)
        found = 2 * totals[place]
        found[some] += 1
        codes = np.zeros(len(some), np.int64)
        contexts, words, sizes = contexts[some], words[some], question.sizes[some]
        if sizes.any():
            kept = (words != 0) & (totals >= LEAST)
            path = f"{folder}/{step}-{table['shard'][0].as_py()}-{uuid.uuid4().hex}"
            Level.build(shape.bits, contexts[kept], words[kept], (totals[kept] - DISCOUNT) / sizes[kept]).save(path)
            chances, whole = Level.load(path).chances(contexts, words), (words == 0) & (sizes > 0)
            known = ~whole & (chances > 0)
            codes[known] = np.maximum(np.rint(-np.log(chances[known]) * LOG_UNIT), 1)
            if step == shape.order:
                found[sizes[place] > 0] = 0
            found = np.where(whole[place], np.rint(chances * SUM_UNIT).astype(np.int64)[place], found)
        cuts = np.cumsum([len(each.contexts) for each in asked])[:-1]
        parts = zip(np.split(found, cuts), np.split(codes[place], cuts))
        return pa.table({"chunk": table["chunk"], "shard": table["shard"],
                         "data": pa.array([[_pack(*each)] for each in parts], pa.list_(pa.binary()))})
    return convert


def _score(chunks: str, answers: list[str], shape: Shape) -> Callable:
    """Scores of a chunk's rows, given with the last answers to it."""
    def convert(table: pa.Table) -> pa.Table:
        chunk, last = table["chunk"][0].as_py(), table["shard"].is_valid()
        rows = table["rows"].filter(pc.invert(last))[0].values
        data = _opened(chunks, chunk, "data")["data"][0].as_py()
        known = chain((_opened(folder, chunk, "shard", "data") for folder in answers),
                      [table.select(["shard", "data"]).filter(last)])
        return pa.table({"row": rows, **_resumed(data, known, shape)}).filter(rows.is_valid())
    return convert


def _by_chunk(df: DataFrame, purpose: str) -> str:
    """Write ``df`` to a new shared folder, where each chunk has a folder of its own."""
    path = fresh_folder(df.sparkSession, purpose)
    with session_settings(df.sparkSession, DROP_SHUFFLES):
        df.write.option("compression", "zstd").partitionBy("chunk").parquet(path)
    return path


def score_texts(docs: DataFrame, training: DataFrame | Column, text: str = "text",
                order: int = ORDER, context_tokens: int = CONTEXT_TOKENS) -> DataFrame:
    """log10 probabilities of every text under a model of the texts in ``training``.

    ``training`` is a table, or a condition on ``docs`` for a model of some of its own
    rows.  Tokens are words parted by ASCII white space, A-Z as a-z, and one end per text.
    Returns ``row`` (a struct of all input columns but the text), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (each token by
    its own count, plus one) and ``score`` (each token after those before it).  One row
    per input row.  A null text is empty, and so is a single end.
    """
    if isinstance(training, Column):
        others = [F.col(f"`{name}`") for name in docs.columns if name != text]
        row = F.struct(*others) if others else F.struct(F.lit(True).alias("present"))
        texts = docs.select(row.alias("row"), F.col(f"`{text}`").cast("string").alias("text"),
                            F.coalesce(training, F.lit(False)).alias("trains"))
    else:
        texts = keyed_texts(docs, text).select("row", "text", F.lit(False).alias("trains"))
        texts = texts.unionByName(training.select(
            F.lit(None).cast(texts.schema["row"].dataType).alias("row"),
            F.col(f"`{text}`").cast("string").alias("text"), F.lit(True).alias("trains")))
    row_type = texts.schema["row"].dataType
    chunk_type = StructType([StructField("chunk", LongType()), StructField("n_tokens", LongType()),
                             StructField("data", ArrayType(BinaryType())), StructField("rows", ArrayType(row_type))])
    spark = docs.sparkSession
    folder = fresh_folder(spark, "language-model")
    chunk_folder = _by_chunk(texts.mapInArrow(_chunks, chunk_type), "chunks")
    chunks = spark.read.schema(chunk_type).parquet(chunk_folder)
    n_tokens, n_chunks = chunks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.count("*")).first()
    shape = Shape(order, max(SHARD_BITS, (n_tokens // (4 * CHUNK_TOKENS)).bit_length()), context_tokens)

    answer_folders: list[str] = []
    last = max(order, 2)
    for step in range(1, last + 1):
        # The rows are few and short, but each stands for a chunk's work.
        questions = chunks.select("chunk").repartition(max(n_chunks, 1)).mapInArrow(
            _ask(chunk_folder, answer_folders.copy(), shape), "chunk long, shard long, asked array<binary>")
        answers = questions.groupBy("shard").applyInArrow(
            _answer(step, shape, folder), "chunk long, shard long, data array<binary>")
        if step < last:
            answer_folders.append(_by_chunk(answers.repartition("chunk"), f"totals-{step}"))
    known = chunks.select("chunk", "rows").unionByName(answers, allowMissingColumns=True)
    scores = known.groupBy("chunk").applyInArrow(
        _score(chunk_folder, answer_folders, shape), StructType([
            StructField("row", row_type), *(StructField(name, LongType()) for name in
                                            ("n_tokens", "n_known", "train_tokens")),
            *(StructField(name, DoubleType()) for name in ("base_score", "score"))]))
    with session_settings(spark, DROP_SHUFFLES):
        return stored(scores, "scores")


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = score_texts(docs, ~held_out)
    return scored.select("row.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
                         ).withColumn("held_out", held_out)
