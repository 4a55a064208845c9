"""Pack texts into training sequences of several permitted lengths.

Best fit, longest pieces first: a piece goes into the open sequence it fills best, and if
none has room, a sequence opens.  In the end each sequence shrinks to the smallest
permitted size for its contents.  Long sequences waste less room, but attention makes each
of their tokens dearer.  So every block of pieces is packed once per size to open, the
costs of the whole packings are compared, and the cheapest is kept.

Only lengths matter, so texts stay where they are: each task packs its own rows in
blocks of bounded size, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from recruitflow.llm.spans import slices, text_bytes, word_spans
from recruitflow.llm.tables import keyed_texts, read

#: Permitted sequence lengths in tokens.
SIZES = (512, 1024, 2048, 4096)
#: Fixed cost of one more sequence, in tokens.
OVERHEAD = 16
#: A sequence of so many tokens costs twice as much as its tokens alone, for attention.
ATTENTION = 16_384
#: A task packs about this many pieces at a time.
BLOCK_PIECES = 100_000


def cost(sizes: np.ndarray, overhead: int = OVERHEAD, attention: int = ATTENTION) -> float:
    """What sequences of these sizes cost to train on, in tokens."""
    return float((sizes * (1 + sizes / attention) + overhead).sum())


def best_fit(lengths: np.ndarray, sizes: tuple[int, ...], opened: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the size of each sequence.

    New sequences have ``opened`` tokens, or the next permitted size for a longer piece.
    """
    permitted = np.array(sorted(sizes))
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rooms_for = np.maximum(permitted[np.searchsorted(permitted, lengths)], opened)
    used: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(permitted[-1] + 1)]
    rooms = 0  # bit r is set while an open sequence has r tokens of room
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = int(rooms_for[piece]), len(used)
            used.append(0)
        number[piece], offset[piece] = sequence, used[sequence]
        used[sequence] += length
        room -= length
        by_room[room].append(sequence)
        rooms |= 1 << room
    return number, offset, permitted[np.searchsorted(permitted, np.array(used, np.int64))]


def cheapest_fit(lengths: np.ndarray, sizes: tuple[int, ...] = SIZES, overhead: int = OVERHEAD,
                 attention: int = ATTENTION) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest of the packings that open each of the ``sizes``, as ``best_fit`` gives it.

    No piece may be longer than the largest size.
    """
    return min((best_fit(lengths, sizes, opened) for opened in sorted(sizes, reverse=True)),
               key=lambda packing: cost(packing[2], overhead, attention))


def cut_lengths(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces of at most ``longest`` tokens: text, first token, length."""
    pieces = -(-tokens // longest)
    text = np.repeat(np.arange(len(tokens)), pieces)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
    return text, start, np.minimum(tokens[text] - start, longest)


def _pack(sizes: tuple[int, ...], overhead: int, attention: int) -> Callable:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = TaskContext.get().partitionId() << 40
        rows: list[pa.Array] = []
        pieces: list[tuple[np.ndarray, ...]] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal opened
            text, start, length = (np.concatenate(column) for column in zip(*pieces))
            number, offset, size = cheapest_fit(length, sizes, overhead, attention)
            result = pa.RecordBatch.from_arrays(
                [pa.concat_arrays(rows).take(pa.array(text)), pa.array(start), pa.array(length),
                 pa.array(number + opened), pa.array(offset.astype(np.int32)),
                 pa.array(size[number].astype(np.int32))],
                names=["row", "start", "n_tokens", "sequence_id", "place", "sequence_size"])
            opened += len(size)
            return result

        for batch in slices(batches):
            _, _, firsts = word_spans(*text_bytes(batch.column("text")))
            text, start, length = cut_lengths(np.diff(firsts) + 1, max(sizes))
            pieces.append((text + sum(map(len, rows)), start, length))
            rows.append(batch.column("row"))
            held += len(text)
            if held >= BLOCK_PIECES:
                yield packed()
                rows, pieces, held = [], [], 0
        if held:
            yield packed()
    return convert


def pack_sequences(docs: DataFrame, text: str = "text", sizes: tuple[int, ...] = SIZES,
                   overhead: int = OVERHEAD, attention: int = ATTENTION) -> DataFrame:
    """Assign every token of every text to a sequence of one of the permitted ``sizes``.

    Tokens are words parted by ASCII white space, then one end per text; a null text is
    just its end.  Returns one row per piece: ``row`` (a struct of all input columns but
    the text), ``start`` and ``n_tokens`` (which tokens of the text), ``sequence_id``,
    ``place`` (its first token there) and ``sequence_size``.  Texts longer than the
    largest size become several pieces.
    """
    texts = keyed_texts(docs, text).select("row", "text")
    schema = StructType([texts.schema["row"], *(StructField(name, LongType()) for name in (
        "start", "n_tokens", "sequence_id")), StructField("place", IntegerType()),
        StructField("sequence_size", IntegerType())])
    return texts.mapInArrow(_pack(sizes, overhead, attention), schema)


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes."""
    packed = pack_sequences(read(spark, folder, "documents").select("doc_id", "text"))
    return packed.select("row.doc_id", "start", "n_tokens", "sequence_id", "place", "sequence_size")
